"""Mix documents of several sources to target weights.

Each source gets a target number of words; its documents are then taken whole, none,
one or several times, so that the words taken come close to the target. The expected
number of copies is the same for all documents of a source. Its whole part is taken for
certain, and the fraction is settled by pivotal rounding: two documents with open
fractions trade copies, weighted by their sizes so that the expected words stay the same,
until one of them is decided; which one gains is drawn at random in proportion. Blocks of
documents are settled in parallel, each leaves one open document, and these meet in the
next level of a reduction tree, whose last open document is rounded by itself. Long
documents are settled first; the words by which they miss their share are spread over the
open fractions of the shorter ones, so in the end a source misses its target by less than
the size of one of its short documents.

All draws are hashes of the rows, so reruns agree. Rows repeated exactly share one
decision. Null and empty texts have size 0 and are never taken. Null is a source of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.llm.text import word_count
from ridelens.session import materialize

#: Documents settled together in one block.
BLOCK = 200
#: Classes of size settled one after the other, as multiples of a source's mean size.
SIZE_CLASSES = (1.0, 0.1, 0.0)
MOST_COPIES = 3
#: Parts into which the rows of a source are dealt to meet the source's figures.
SHARES = 32


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = MOST_COPIES) -> DataFrame:
    """Target words per source from rows (source, source_size).

    Sources in code-point order, null last, take the weights in turn and share all
    words. No target exceeds ``most`` times the source's size; what exceeds it is shared
    out again by weight. Sorting by the level at which a source is full settles that in
    one pass. The input has one row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    weighed = sizes.withColumn("weight", turn.cast("double")).withColumn("cap", F.col("source_size") * float(most))
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    levelled = weighed.withColumn("level", left / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
    full = F.col("level") * F.col("weight") >= F.col("cap")
    level = F.min_by(F.when(~full, F.col("level")), F.when(~full, F.col("cap") / F.col("weight"))).over(everything)
    return levelled.withColumn("target", F.when(full, F.col("cap")).otherwise(level * F.col("weight"))).select("source", "source_size", "target")


def _draw(*of: Column | str) -> Column:
    """A number from 0 to 1 that depends on its arguments only."""
    return F.pmod(F.xxhash64(*of), F.lit(1 << 40)) / float(1 << 40)


def _settle(units: Column) -> Column:
    """Pivotal rounding of an array of (size, unit, open): struct (left, done)."""
    def trade(state: Column, new: Column) -> Column:
        old = state["left"]
        ratio = new["size"] / old["size"]
        gain, loss = F.least(1 - old["open"], new["open"] * ratio), F.least(old["open"], (1 - new["open"]) * ratio)
        change = F.when(_draw(old["unit"], new["unit"]) * (gain + loss) < loss, gain).otherwise(-loss)
        first, second = old["open"] + change, new["open"] - change / ratio
        settled = F.least(first, 1 - first) <= F.least(second, 1 - second)
        rest = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.when(settled, second).otherwise(first)))
        keep, gone = (F.when(settled, x).otherwise(y) for x, y in ((new, old), (old, new)))
        keep = F.struct(keep["size"].alias("size"), keep["unit"].alias("unit"), rest.alias("open"))
        done = F.struct(gone["size"].alias("size"), gone["unit"].alias("unit"), F.round(F.when(settled, first).otherwise(second)).cast("int").alias("extra"))
        return F.struct(keep.alias("left"), F.concat(state["done"], F.array(done)).alias("done"))

    start = F.struct(units[0].alias("left"), F.expr("cast(array() as array<struct<size:double,unit:bigint,extra:int>>)").alias("done"))
    return F.aggregate(F.slice(units, 2, F.greatest(F.size(units) - 1, F.lit(0))), start, trade)


def _with_source(rows: DataFrame, figures: DataFrame) -> DataFrame:
    """Rows (source, unit, ...) with the figures of their source.

    Every source's figures are copied ``SHARES`` times, so that the rows of a busy source
    spread over as many tasks.
    """
    copied = figures.select(F.col("source").alias("of"), F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("at"), *[c for c in figures.columns if c != "source"])
    shared = rows.withColumn("share", F.pmod(F.xxhash64("unit"), F.lit(SHARES)))
    return shared.join(copied, F.col("source").eqNullSafe(F.col("of")) & (F.col("share") == F.col("at"))).drop("of", "at", "share")


def _balanced(units: DataFrame, missed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Settle units (source, unit, open, size), after taking off the words their source has in excess.

    Returns the units with the copies ``wanted`` of them, and (source, unit, size, extra).
    """
    words = units.groupBy(F.col("source").alias("of")).agg(F.sum("size").alias("words"))
    excess = missed.join(words, F.col("source").eqNullSafe(F.col("of"))).select("source", (F.col("missed") / F.col("words")).alias("excess"))
    shifted = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("open") - F.col("excess")))
    units = units.withColumnRenamed("open", "wanted").withColumn("open", F.col("wanted"))
    level = units = materialize(_with_source(units, excess).withColumn("open", shifted).drop("excess"))
    decided = []
    while True:
        blocks = level.groupBy("source").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        most = blocks.agg(F.max("blocks")).first()[0] or 1
        dealt = _with_source(level, blocks).withColumn("block", F.pmod(F.xxhash64("unit", "blocks"), "blocks"))
        members = F.reverse(F.array_sort(F.collect_list(F.struct("size", "unit", "open"))))
        settled = materialize(dealt.groupBy("source", "block").agg(members.alias("units")).select("source", _settle(F.col("units")).alias("s")))
        decided.append(settled.select("source", F.explode("s.done").alias("d")).select("source", "d.*"))
        level = settled.select("source", "s.left.*")
        if most == 1:
            break
    chosen = level.select("source", "size", "unit", (_draw("unit", F.lit(7)) < F.col("open")).cast("int").alias("extra"))
    for part in decided:
        chosen = chosen.union(part)
    return units, chosen


def copies(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How often each row is taken: its key, ``unit`` (the row's hash), size, source_size, target and copies."""
    rows = docs.select(F.col(key).alias("_key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), row_unit(key, text, source).alias("unit"))
    rows = materialize(rows)
    targets = materialize(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")).fillna(0, ["source_size"])))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = targets.select("source", "source_size", "target", F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("open"))
    rows = _with_source(rows, plan)

    units = rows.where("size > 0 and open > 0").groupBy("source", "unit", "open").agg(F.sum("size").cast("double").alias("size"))
    units = materialize(_with_source(units, units.groupBy("source").agg(F.avg("size").alias("mean"))))
    missed = units.groupBy("source").agg(F.lit(0.0).alias("missed"))
    decided, above = None, F.lit(True)
    for least in SIZE_CLASSES:
        inside = units.where(above & (F.col("size") > F.col("mean") * least)).drop("mean")
        above = F.col("size") <= F.col("mean") * least
        inside, chosen = _balanced(inside, missed)
        words = inside.select("source", (-F.col("wanted") * F.col("size")).alias("missed")).union(chosen.select("source", F.col("extra") * F.col("size")))
        missed = materialize(missed.union(words).groupBy("source").agg(F.sum("missed").alias("missed")))
        decided = chosen if decided is None else decided.union(chosen)
    rows = rows.join(decided.select("unit", "extra"), "unit", "left")
    taken = F.col("whole") + F.coalesce("extra", F.lit(0))
    taken = F.when(F.col("size") > 0, taken).otherwise(0).cast("int")
    return rows.select(F.col("_key").alias(key), "unit", "size", "source_size", "target", taken.alias("copies"))


def row_unit(key: str, text: str, source: str) -> Column:
    """The hash by which a row keeps its decision."""
    return F.xxhash64(F.col(key), F.col(text), F.coalesce(F.col(source), F.lit("\0")))


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The documents of the mix, each as many times as it is taken."""
    taken = copies(docs, key, text, source).where("copies > 0").select("unit", "copies").distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), row_unit(key, text, source).alias("unit"))
    repeated = rows.join(taken, "unit").select("row", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select("row.*")
