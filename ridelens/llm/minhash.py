"""Near-duplicate texts by HyperMinHash.

A text is the set of its word shingles. For each of ``REGISTERS`` hash functions the
smallest hash of the set is kept as a 16-bit register: its leading zeros and the ten
bits that follow. Registers are grouped into bands; texts that agree in a whole band
become candidates. The share of equal registers, corrected for registers that agree
by chance, estimates the similarity of a candidate pair, and pairs that could reach
the threshold are confirmed on their full sets.

Copies: texts with equal sets form one class and take part once. Each band bucket has a
leader, the class with the smallest set. Buckets with the same leader are compared inside
one task, which returns one link per class and no pairs. What is too large for a task is
cut into blocks: each is compared within itself and with the leader, then two by two.
Classes joined to the leader are joined to each other, so two blocks compare only those
that are apart from it with the rest.

Defined cases: a null text, or one without words, has an empty set and links with
nothing. A text with fewer words than a shingle is one shingle. Repeated rows and rows
that share a key are judged each by its own text. Rows without a key stay alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.llm.components import connected_components
from ridelens.llm.text import words_of
from ridelens.session import materialize

BANDS, ROWS = 24, 5
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
#: Standard errors that an estimate may lie below the threshold before a pair is given up.
SLACK = 4.0
#: Shingles compared inside one task; each text counts as TEXT_WEIGHT more, which bounds their number.
TASK_SHINGLES, TEXT_WEIGHT = 1 << 21, 1 << 10
#: Different shingles whose holders are multiplied at once.
CHUNK = 4096

_seeds = np.random.default_rng(20).integers(1, 2**63, size=(2, REGISTERS), dtype=np.uint64)
_XOR, _ODD = _seeds[0], _seeds[1] * np.uint64(2) + np.uint64(1)


class _WordHashes(dict):
    """64-bit hashes of words, remembered for the words seen lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 300_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, size: int, hashes: dict | None = None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles of a text."""
    words = words_of(text)
    if not words:
        return np.empty(0, np.uint64)
    hashes = _WordHashes() if hashes is None else hashes
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(size, len(h))
    total = np.full(len(h) - width + 1, width, np.uint64)
    for i in range(width):
        total = _mix(total + h[i:len(h) - width + 1 + i])
    return np.unique(total)


def registers(shingles: np.ndarray) -> np.ndarray:
    """Leading zeros and mantissa bits of the smallest hash per function, as 16-bit numbers."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 512):
        part = (shingles[i:i + 512, None] ^ _XOR) * _ODD
        np.minimum(least, part.min(axis=0), out=least)
    # A float holds just this: an exponent, which counts the zeros, then the leading bits.
    bits = np.maximum(least, np.uint64(1)).astype(np.float32).view(np.uint32)
    return ((bits >> np.uint32(23 - MANTISSA_BITS)) - np.uint32(127 << MANTISSA_BITS)).astype(np.uint16)


def _signatures(size: int):
    bands = np.arange(1, BANDS + 1, dtype=np.uint64)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for batch in batches:
            rows = []
            for text in batch["_text"]:
                s = shingle_set(text, size, hashes)
                if not len(s):
                    rows.append((0, None, None, None, None))
                    continue
                r = registers(s)
                keys = bands.copy()
                for column in r.reshape(BANDS, ROWS).T:
                    keys = _mix(keys + column)
                prints = [int(x.sum(dtype=np.uint64).view(np.int64)) for x in (s, _mix(s + np.uint64(1)))]
                rows.append((len(s), *prints, keys.view(np.int64), r.tobytes()))
            out = pd.DataFrame(rows, columns=["n_shingles", "p1", "p2", "bands", "registers"])
            yield pd.concat([batch[["_id", "_hash"]].reset_index(drop=True), out.astype({"p1": "Int64", "p2": "Int64"})], axis=1)

    return sign


def estimated_similarity(registers: np.ndarray) -> np.ndarray:
    """Jaccard similarity of all pairs of rows, estimated from their registers.

    Different smallest hashes agree in a register when zeros and mantissa agree by
    chance, at most about 2 ** -MANTISSA_BITS of the time; that share is taken off.
    """
    equal = np.zeros((len(registers), len(registers)), np.uint8)
    for column in registers.T:
        equal += column[:, None] == column
    chance = np.float32(2.0 ** -MANTISSA_BITS)
    return (equal / np.float32(REGISTERS) - chance) / (1 - chance)


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each pair of sets shares."""
    holder = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, shingle, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = holders[shingle] > 1
    holder, shingle = holder[shared], (np.cumsum(holders > 1) - 1)[shingle[shared]]
    order = np.argsort(shingle)
    holder, shingle = holder[order], shingle[order]
    common, different = np.zeros((len(sets), len(sets)), np.float32), int((holders > 1).sum())
    for first in range(0, different, CHUNK):
        part = slice(*np.searchsorted(shingle, [first, first + CHUNK]))
        holds = np.zeros((len(sets), min(CHUNK, different - first)), np.float32)
        holds[holder[part], shingle[part] - first] = 1
        common += holds @ holds.T
    return common.astype(np.int64)


def first_reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it reaches, itself included."""
    first = np.full(len(linked), -1)
    for start in range(len(linked)):
        if first[start] >= 0:
            continue
        reached = np.array([start])
        while len(reached):
            first[reached] = start
            reached = np.flatnonzero(linked[reached].any(axis=0) & (first < 0))
    return first


def _compare(percent: int, blocks_meet: bool):
    least = percent / 100 - SLACK * (percent / 100 * (1 - percent / 100) / REGISTERS) ** 0.5

    def compare(group: pa.Table) -> pa.Table:
        """Each class with the first one that it is linked to, directly or through others of the group."""
        group = group.take(np.lexsort([group["hash"], group["id"], ~np.asarray(group["leads"])]))
        n, signs = np.asarray(group["n"]), b"".join(group["registers"].to_pylist())
        likely = estimated_similarity(np.frombuffer(signs, np.uint16).reshape(-1, REGISTERS)) >= least
        likely &= np.minimum(n[:, None], n) * 100 >= np.maximum(n[:, None], n) * percent
        if blocks_meet:
            led, block = np.asarray(group["led"]), np.asarray(group["block"])
            likely &= (block[:, None] != block) & ~(led[:, None] & led)
        np.fill_diagonal(likely, False)
        linked, some = np.zeros_like(likely), np.flatnonzero(likely.any(axis=0))
        if len(some):
            sets = [np.frombuffer(x, np.uint64) for x in group["shingles"].take(some).to_pylist()]
            common, among = common_shingles(sets), np.ix_(some, some)
            linked[among] = likely[among] & (common * 100 >= (n[some][:, None] + n[some] - common) * percent)
        first = first_reached(linked)
        ends = {"led": pa.array(first == 0), "to_id": group["id"].take(first), "to_hash": group["hash"].take(first)}
        kept = group.select(["leader", "blocks", "block", "id", "hash", "leads"])
        for name, column in ends.items():
            kept = kept.append_column(name, column)
        # A class without links matters only where other blocks follow.
        return kept.filter(pa.array((first != np.arange(len(n))) | (np.asarray(group["blocks"]) > 1)))

    return compare


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Groups of texts that are linked by a similarity of ``percent`` or more, directly or through others.

    Returns one row per row of ``docs``: the key, ``text_hash`` (tells apart rows that
    share a key), ``n_shingles``, ``component`` (the group's smallest key) and ``kept``,
    which holds for one key of each group.
    """
    rows = docs.select(F.col(key).cast("long").alias("_id"), F.xxhash64(F.col(text)).alias("_hash"), F.col(text).alias("_text"))
    signed = materialize(rows.mapInPandas(_signatures(words), "_id long, _hash long, n_shingles long, p1 long, p2 long, bands array<long>, registers binary"))

    usable = signed.where("n_shingles > 0 and _id is not null")
    first = F.min(F.struct(F.struct(F.col("_id").alias("id"), F.col("_hash").alias("hash")).alias("node"), "bands", "registers"))
    classes = materialize(usable.groupBy("n_shingles", "p1", "p2").agg(first.alias("first")).select("n_shingles", "p1", "p2", "first.*"))

    groups = connected_components(_links(classes, rows, words, percent))
    members = classes.join(groups, "node", "left").select("n_shingles", "p1", "p2", F.coalesce("component.id", "node.id").alias("component"))
    found = signed.join(members, ["n_shingles", "p1", "p2"], "left")
    component = F.when(F.col("_id").isNotNull(), F.coalesce("component", "_id"))
    return found.select(F.col("_id").alias(key), F.col("_hash").alias("text_hash"), "n_shingles", component.alias("component"),
                        F.coalesce(F.col("_id") == component, F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                            percent: int = 80) -> DataFrame:
    """The documents left when one of each group stays; of repeated rows one stays too."""
    kept = near_duplicates(docs, key, text, words, percent).where("kept").select(F.col(key).alias("id"), "text_hash").distinct()
    same = F.col(f"all.{key}").eqNullSafe(F.col("kept.id")) & (F.xxhash64(f"all.{text}") == F.col("kept.text_hash"))
    return docs.alias("all").join(kept.alias("kept"), same, "left_semi").dropDuplicates([key, text])


def _links(classes: DataFrame, rows: DataFrame, words: int, percent: int, most: int = TASK_SHINGLES) -> DataFrame:
    """Links (a, b) that join the classes of each group; a task compares about ``most`` shingles."""
    sizes = classes.select("node", F.col("n_shingles").alias("n"), F.posexplode("bands").alias("band", "value"))
    buckets = sizes.select(F.xxhash64("band", "value").alias("key"), "node", "n")
    first = buckets.groupBy("key").agg(F.min(F.struct("n", "node")).alias("first"), F.count("*").alias("held"))
    leaders = first.where("held > 1").select("key", F.col("first.node").alias("leader"))
    members = materialize(buckets.join(leaders, "key").select("leader", "node", "n").distinct())

    def add_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for batch in batches:
            yield batch.drop(columns="_text").assign(shingles=[shingle_set(t, words, hashes).tobytes() for t in batch["_text"]])

    met = classes.join(members.select("node").distinct(), "node", "left_semi").select("node.id", "node.hash", "registers")
    texts = rows.join(met, (F.col("_id") == F.col("id")) & (F.col("_hash") == F.col("hash"))).select("id", "hash", "registers", "_text")
    sets = materialize(texts.mapInPandas(add_sets, "id long, hash long, registers binary, shingles binary").dropDuplicates(["id", "hash"]))

    weight = F.sum(F.col("n") + TEXT_WEIGHT)
    blocks = members.groupBy("leader").agg(F.ceil(weight / most).cast("int").alias("blocks"))
    leads = F.col("node") == F.col("leader")
    block = F.when(leads, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(F.pmod(F.xxhash64("node"), "blocks").cast("int")))
    dealt = members.join(blocks, "leader").select(F.xxhash64("leader").alias("leader"), "node.*", "n", leads.alias("leads"), "blocks", F.explode(block).alias("block"))
    found = "leader long, blocks int, block int, id long, hash long, leads boolean, led boolean, to_id long, to_hash long"
    inside = materialize(dealt.join(sets, ["id", "hash"]).groupBy("leader", "block").applyInArrow(_compare(percent, False), found))
    links = inside

    cut = inside.where("blocks > 1 and not leads")
    if not cut.isEmpty():
        others = cut.groupBy("leader", F.col("block").alias("other")).agg(F.bool_or(~F.col("led")).alias("apart"))
        pairs = cut.join(others, "leader").where("block != other and (apart or not led)").withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
        sized = pairs.drop("to_id", "to_hash", "other", "apart").join(members.select("node.*", "n").distinct(), ["id", "hash"]).join(sets, ["id", "hash"])
        links = links.union(materialize(sized.groupBy("leader", "low", "high").applyInArrow(_compare(percent, True), found)))
    ends = links.select(F.struct("id", "hash").alias("a"), F.struct(F.col("to_id").alias("id"), F.col("to_hash").alias("hash")).alias("b"))
    return ends.where("a != b")
