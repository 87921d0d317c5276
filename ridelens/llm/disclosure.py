"""Personal data in texts: patterns, and terms that give a protected person away.

Addresses, IP numbers, card and phone numbers are found by pattern and check. A value
that recurs in the corpus is a protected entity. Words in its texts may reveal it just as
well: if most texts that use a word belong to one entity, knowing the word tells who is
meant, wherever in the text it stands. The corpus gives the estimate, P(entity | term) = texts with both / texts with the
term, and terms at or above a disclosure threshold are marked wherever they occur.

Copies of one text would make all their rare words look revealing. An entity therefore
counts as recurring only if different words lead up to it in several texts.

Everything runs as DataFrame expressions. Positions count code points, the end is
exclusive. Null and empty texts have no spans; repeated rows get the same spans each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.text import lower_ascii
from ridelens.session import materialize

#: Possessive repeats and the checks of what stands before keep long runs of characters linear.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
TERM = "term"
SPACES = r"[\x20\x09-\x0D]+"
#: Characters before an entity whose words tell copied texts from others.
NEAR = 80
#: Rows up to which a list of terms or hits is sent to all tasks; beyond it, it is joined by shuffling.
SMALL = 100_000


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return ~match.rlike(r"(?:^|\.)0*(?:[1-9][0-9]{3,}|[3-9][0-9]{2}|2(?:5[6-9]|[6-9][0-9]))(?:\.|$)")
    if kind == "card":
        return F.when(F.length(_digits(match)).between(14, 19), _luhn(_digits(match))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(match)).between(10, 15)
    return F.lit(True)


def _occurrences(text: Column, pattern: Column) -> Column:
    """Array of (start, end, value) of the pattern's matches: gaps come from splitting at them."""
    gaps = F.split(text, pattern, -1)
    found = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda m, i: F.struct(F.length(gaps[i]).alias("gap"), m.alias("value")))

    def place(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        end = start + F.length(m["value"])
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(F.struct(start.alias("start"), end.alias("end"), m["value"].alias("value")))).alias("found"))

    first = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)").alias("found"))
    return F.aggregate(found, first, place, lambda s: s["found"])


def _marked(found: Column, kind: int) -> Column:
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end"), m["value"].alias("value")))


def personal_spans(text: Column) -> Column:
    """Array of (start, place of the kind in KINDS, end, value), by start and kind; never null."""
    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int,value:string>>)")

    def of_kind(i: int, kind: str) -> Column:
        valid = F.filter(_occurrences(text, F.lit(PATTERNS[kind])), lambda m: _valid(kind, m["value"]))
        return F.when(text.rlike(PATTERNS[kind]), _marked(valid, i)).otherwise(none)

    return F.array_sort(F.concat(*(of_kind(i, kind) for i, kind in enumerate(KINDS))))


def _sized(rows: DataFrame) -> DataFrame:
    """Ready to be joined: sent to all tasks if it has few rows."""
    rows = materialize(rows)
    return F.broadcast(rows) if rows.limit(SMALL + 1).count() <= SMALL else rows


def disclosing_terms(found: DataFrame, docs: DataFrame, text: str = "text", least: float = 0.5, texts: int = 3) -> DataFrame:
    """Terms that reveal an entity with probability ``least`` or more, seen with it in ``texts`` texts or more.

    ``found`` has (text_hash, spans, before): the spans of each text and the words that lead up to them.
    """
    seen = found.select("text_hash", F.explode(F.arrays_zip("spans", "before")).alias("s")).select(
        "text_hash", F.concat_ws(":", "s.spans.kind", F.lower("s.spans.value")).alias("entity"), "s.before")
    recurring = (seen.groupBy("entity", "before").count()
                 .groupBy("entity").count().where(F.col("count") >= texts).select("entity"))
    once = docs.select(F.xxhash64(F.col(text)).alias("text_hash"), F.col(text).alias("text")).dropDuplicates(["text_hash"])
    terms = F.explode(F.array_distinct(F.split(lower_ascii(F.col("text")), SPACES)))
    holders = seen.join(recurring, "entity").select("entity", "text_hash").distinct()
    both = (once.join(_sized(holders), "text_hash").select("entity", terms.alias("term")).where(F.col("term").rlike(r"\p{L}{3}") & ~F.col("term").contains("@"))
            .groupBy("entity", "term").count().where(F.col("count") >= texts))
    words = once.select(terms.alias("word"))
    uses = words.groupBy(F.xxhash64("word").alias("word")).agg(F.count("*").alias("texts"))
    return (both.withColumn("word", F.xxhash64("term")).join(uses, "word")
            .where(F.col("count") >= least * F.col("texts")).select("term", "word").distinct())


def term_spans(docs: DataFrame, terms: DataFrame, text: str = "text") -> DataFrame:
    """(text_hash, terms) of the texts that use any of the terms, with the places where they do."""
    row = F.xxhash64(F.col(text))
    words = docs.select(row.alias("text_hash"), F.explode(F.array_distinct(F.split(lower_ascii(F.col(text)), SPACES))).alias("term"))
    used = words.join(_sized(terms.select("term")), "term").groupBy("text_hash").agg(F.collect_set("term").alias("used"))
    quoted = F.array_join(F.transform("used", lambda t: F.concat(F.lit(r"\Q"), F.replace(t, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))), "|")
    pattern = F.concat(F.lit(r"(?<![^\x20\x09-\x0D])(?:"), quoted, F.lit(r")(?![^\x20\x09-\x0D])"))
    hits = docs.select(row.alias("text_hash"), lower_ascii(F.col(text)).alias("_text")).join(_sized(used), "text_hash").dropDuplicates(["text_hash"])
    return hits.select("text_hash", _marked(_occurrences(F.col("_text"), pattern), len(KINDS)).alias("terms"))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: the key, ``text_hash``, ``spans`` by pattern and ``terms`` by disclosure."""
    value = F.coalesce(F.col(text), F.lit(""))

    def before(s: Column) -> Column:
        part = F.substring(value, F.greatest(s["start"] - NEAR, F.lit(0)) + 1, F.least(s["start"], F.lit(NEAR)))
        # The first word may be cut, unless the text itself begins there.
        return F.slice(F.filter(F.split(lower_ascii(part), SPACES), lambda w: w != ""), F.when(s["start"] > NEAR, 2).otherwise(1), F.lit(NEAR))

    spans = docs.select(F.col(key), F.xxhash64(F.col(text)).alias("text_hash"), value.alias("_text"), personal_spans(value).alias("spans"))
    value = F.col("_text")
    found = materialize(spans.select(key, "text_hash", "spans", F.transform("spans", before).alias("before")))
    with_any = found.where(F.size("spans") > 0).dropDuplicates(["text_hash"])
    terms = term_spans(docs, disclosing_terms(with_any, docs, text), text)
    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int,value:string>>)")
    return found.drop("before").join(_sized(terms), "text_hash", "left").withColumn("terms", F.coalesce("terms", none))


def joined_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, (*KINDS, TERM)))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def sanitise(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with personal data generalised to its kind and disclosing terms removed.

    Where spans overlap, the first one is replaced and the rest of the later one goes with it.
    """
    spans = find_personal_data(docs, key, text).select("text_hash", F.array_sort(F.concat("spans", "terms")).alias("found")).where(F.size("found") > 0)
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS], F.lit("[...]"))
    value = F.col("text")

    def replace(state: Column, s: Column) -> Column:
        gap = F.substring(value, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        new = F.when(s["start"] >= state["at"], F.get(names, s["kind"])).otherwise("")
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["out"], F.array(gap, new)).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("out"))
    clean = F.aggregate("found", start, replace, lambda s: F.concat(F.array_join(s["out"], ""), F.substring(value, s["at"] + 1, F.length(value))))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text).alias("text"), F.xxhash64(F.col(text)).alias("text_hash"))
    marked = rows.join(_sized(spans.dropDuplicates(["text_hash"])), "text_hash", "left")
    new = F.when(F.col("found").isNull(), value).otherwise(clean)
    return marked.select(*[new.alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns])
