"""Phrases whose words stand together more often than their counts explain.

Every text is cut at punctuation and line ends into pieces, and those into words. Phrases
are counted in each task by a HAT-trie: a shallow trie over word ids whose leaves are hash
containers. A container that grows too large bursts into a trie node with containers of its
own. When the trie holds too many phrases, its largest subtree is written out as a sorted
run and emptied, so memory is bounded. Spark merges the runs, partitioned by the first words
of the phrases.

A phrase can't be more frequent than a phrase inside it. So pairs are counted first, and
longer phrases only where both pairs in them are frequent. Tasks know these pairs by a bit
table of fixed size; where two pairs share a bit, a phrase is counted in vain, never missed.

A phrase is scored by its weakest cut: with a occurrences of the phrase, and l and r of the
two parts, a * a / (l * r). Phrases that mostly occur inside a longer one are left out. All
counts are kept per language.

Defined cases: null texts are empty; a null language is ``und``. Repeated rows count each
time. Phrases of equal score are ordered by count, then by their text. An empty table, or
one without frequent phrases, gives no rows.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.session import materialize

#: Phrases that a trie holds before its largest subtree is written out, and a container before it bursts.
TRIE_PHRASES, CONTAINER_PHRASES = 1_000_000, 20_000
#: Bits of a word number by which one trie node tells its children apart.
NODE_BITS = 5
#: Bits of a word number inside a phrase; a task starts anew with its words when they are used up.
WORD_BITS = 21
#: Words counted at a time.
PART_WORDS = 1 << 18
#: Bits that number the entries of the table of frequent pairs.
PAIR_BITS = 27
#: Scores are given in millionths.
SCALE = 1_000_000

_LIMITS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b"." * 9)


class PhraseTrie:
    """Counts phrases given as packed word numbers, the first word in the highest bits."""

    def __init__(self, length: int):
        self.top, self.shift = WORD_BITS * (length - 1), 0
        self.root: list = [Counter() for _ in range(1 << NODE_BITS)]
        self.sizes = [0] * len(self.root)

    def _child(self, phrases: np.ndarray, depth: int) -> np.ndarray:
        """The children that lead to phrases: by the first word's lowest bits, then its next ones."""
        return phrases >> (self.top + depth * NODE_BITS) & ((1 << NODE_BITS) - 1)

    def _add(self, node: Counter | list, phrases: np.ndarray, counts: np.ndarray | None, depth: int) -> Counter | list:
        if isinstance(node, Counter):
            if counts is None:
                node.update(phrases.tolist())
            else:
                node.update(dict(zip(phrases.tolist(), counts.tolist())))
            if len(node) <= CONTAINER_PHRASES or (depth + 1) * NODE_BITS > WORD_BITS:
                return node
            phrases, counts = _sorted_run(node)
            node = [Counter() for _ in range(1 << NODE_BITS)]
        child = self._child(phrases, depth)
        order = np.argsort(child, kind="stable")
        ends = np.searchsorted(child[order], np.arange(len(node) + 1))
        for i in np.flatnonzero(np.diff(ends)):
            part = order[ends[i]:ends[i + 1]]
            node[i] = self._add(node[i], phrases[part], None if counts is None else counts[part], depth + 1)
        return node

    def add(self, phrases: np.ndarray) -> None:
        self.root = self._add(self.root, phrases, None, 0)
        self.sizes = [_size(node) for node in self.root]

    def spill(self, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Sorted runs (phrases, counts) of the largest subtrees, until no more than ``most`` phrases are left."""
        while sum(self.sizes) > most:
            largest = int(np.argmax(self.sizes))
            yield _sorted_run(self.root[largest])
            self.root[largest], self.sizes[largest] = Counter(), 0


def _size(node: Counter | list) -> int:
    return len(node) if isinstance(node, Counter) else sum(map(_size, node))


def _sorted_run(node: Counter | list) -> tuple[np.ndarray, np.ndarray]:
    if isinstance(node, list):
        runs = [_sorted_run(child) for child in node]
        phrases, counts = (np.concatenate(parts) for parts in zip(*runs))
    else:
        phrases, counts = (np.fromiter(x, np.int64, len(node)) for x in (node.keys(), node.values()))
    order = np.argsort(phrases)
    return phrases[order], counts[order]


class _Words:
    """Numbers of the words of a task, from 1, and their 64-bit ids; 0 stands between pieces."""

    def __init__(self):
        self.numbers: dict[str, dict[bytes, int]] = {}
        self._ids = array("Q", [0])

    def __len__(self) -> int:
        return len(self._ids)

    def of(self, lang: str, words: list[bytes]) -> np.ndarray:
        numbers = self.numbers.setdefault(lang, {b".": 0})
        for word in set(words).difference(numbers):
            numbers[word] = len(self._ids)
            self._ids.append(xxhash.xxh3_64_intdigest(lang.encode() + b"\0" + word))
        return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))

    def ids(self) -> np.ndarray:
        return np.array(self._ids).view(np.int64)


def _words_of(text: str) -> list[bytes]:
    """Lower-cased words, with a dot between pieces."""
    return text.encode("utf-8", "replace").lower().translate(_LIMITS).replace(b".", b" . ").split()


def _pair_bit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = (a.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ b.view(np.uint64)
    return ((mixed * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - PAIR_BITS)).view(np.int64)


def _pair_table(pairs: DataFrame) -> np.ndarray:
    """A bit for each of the given pairs (w1, w2); the table has 2 ** PAIR_BITS bits, however many there are."""
    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([_pair_bit(*(np.asarray(batch[c]) for c in ("w1", "w2")))], names=["bit"])

    at, inside = F.shiftright("bit", 3).alias("at"), F.expr("shiftleft(1, cast(bit & 7 as int))")
    rows = pairs.select("w1", "w2").mapInArrow(bits, "bit long").groupBy(at).agg(F.bit_or(inside).alias("bits")).toArrow()
    table = np.zeros(1 << (PAIR_BITS - 3), np.uint8)
    table[np.asarray(rows["at"])] = np.asarray(rows["bits"])
    return table


def _phrases(length: int, frequent: Broadcast | None = None):
    """Count a task's phrases of ``length`` words, all of them or those made of ``frequent`` pairs.

    Rows are (w1, w2, ..., n) with the words' ids. When all are counted, there are also rows
    (lang, word, w1, n) of single words and (lang, n) of all words.
    """
    names = [f"w{i + 1}" for i in range(length)]
    part = (1 << WORD_BITS) - 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, trie, uses = _Words(), PhraseTrie(length), np.zeros(1, np.int64)

        def rows(counts: np.ndarray, **columns) -> pa.RecordBatch:
            given = [*([("lang", pa.string()), ("word", pa.string())] if frequent is None else []), *((name, pa.int64()) for name in names)]
            return pa.record_batch([pa.array(columns[c], t) if c in columns else pa.nulls(len(counts), t) for c, t in given] + [pa.array(counts)],
                                   names=[c for c, _ in given] + ["n"])

        def spilled(most: int) -> Iterator[pa.RecordBatch]:
            ids = words.ids()
            for phrases, counts in trie.spill(most):
                yield rows(counts, **{name: ids[phrases >> WORD_BITS * (length - 1 - i) & part] for i, name in enumerate(names)})

        def single() -> Iterator[pa.RecordBatch]:
            ids = words.ids()
            for lang, numbers in words.numbers.items():
                at = np.fromiter(numbers.values(), np.int64, len(numbers))[1:]
                yield rows(uses[at], lang=[lang] * len(at), word=[w.decode("utf-8", "replace") for w in numbers][1:], w1=ids[at])
                yield rows(uses[at].sum(keepdims=True), lang=[lang])

        def texts() -> Iterator[tuple[str, list[bytes], int]]:
            """Words of each text, long ones in parts that overlap by all but one word of a phrase."""
            for batch in batches:
                for lang, text in zip(batch["lang"], batch["text"]):
                    found = _words_of(text.as_py())
                    for first in range(0, len(found), PART_WORDS):
                        yield lang.as_py(), found[first:first + PART_WORDS + length - 1], min(len(found) - first, PART_WORDS)

        def add(waiting: list[np.ndarray]) -> None:
            run = np.concatenate([np.zeros(1, np.int64), *waiting])
            windows = [run[i:len(run) - length + 1 + i] for i in range(length)]
            windows = [w[np.logical_and.reduce([v > 0 for v in windows])] for w in windows]
            if frequent is not None:
                ids, both = words.ids(), np.ones(len(windows[0]), bool)
                for a, b in zip(windows, windows[1:]):
                    bit = _pair_bit(ids[a], ids[b])
                    both &= (frequent.value[bit >> 3] >> (bit & 7) & 1).astype(bool)
                windows = [w[both] for w in windows]
            trie.add(sum(w << WORD_BITS * (length - 1 - i) for i, w in enumerate(windows)))

        waiting, size = [], 0
        for lang, found, own in texts():
            numbers = words.of(lang, found)
            waiting += numbers, np.zeros(1, np.int64)
            size += len(numbers)
            if frequent is None:
                if len(uses) < len(words):
                    uses = np.concatenate([uses, np.zeros(len(words), np.int64)])
                np.add.at(uses, numbers[:own], 1)
            if size >= PART_WORDS:
                add(waiting)
                waiting, size = [], 0
                yield from spilled(TRIE_PHRASES)
                if len(words) > part - 2 * PART_WORDS:
                    yield from spilled(0)
                    if frequent is None:
                        yield from single()
                    words, uses = _Words(), np.zeros(1, np.int64)
        if waiting:
            add(waiting)
        yield from spilled(0)
        if frequent is None:
            yield from single()

    return count


def collocations(docs: DataFrame, most: int, least: int = 10, inside: int = 50, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``most`` strongest phrases of two or three words of each language.

    Phrases occur at least ``least`` times; one is left out if ``inside`` per cent of its
    occurrences lie in the same longer phrase. Returns lang, rank, phrase, the counts ``a`` of
    the phrase, ``l`` and ``r`` of its parts and ``n`` of all words, and score.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    two = texts.mapInArrow(_phrases(2), "lang string, word string, w1 long, w2 long, n long")
    two = materialize(two.groupBy("lang", "word", "w1", "w2").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | F.col("w1").isNull()))
    words = two.where("word is not null").select("w1", "lang", "word", "n")
    pairs = two.where("w2 is not null").select("w1", "w2", F.col("n").alias("a"))
    table = docs.sparkSession.sparkContext.broadcast(_pair_table(pairs))
    three = texts.mapInArrow(_phrases(3, table), "w1 long, w2 long, w3 long, n long").repartition("w1", "w2")
    three = materialize(three.groupBy("w1", "w2", "w3").agg(F.sum("n").alias("a")).where(F.col("a") >= least))

    first, second = (words.select(F.col("w1").alias(f"w{i}"), F.col("word").alias(f"x{i}"), F.col("n").alias(f"n{i}"), *more) for i, more in ((1, ["lang"]), (2, [])))
    pairs = materialize(pairs.join(first, "w1").join(second, "w2"))
    longer = three.select("w1", "w2", "a").union(three.select("w2", "w3", "a")).groupBy("w1", "w2").agg(F.max("a").alias("longer"))
    apart = pairs.join(longer, ["w1", "w2"], "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * inside))
    ends = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("x2").alias("x3"), F.col("n2").alias("n3"), F.col("a").alias("a23"))
    triples = three.join(pairs.withColumnRenamed("a", "a12"), ["w1", "w2"]).join(ends, ["w2", "w3"])

    def cut(left: str, right: str, words_left: int) -> Column:
        a, parts = F.col("a").cast("decimal(19,0)"), F.col(left).cast("decimal(19,0)") * F.col(right)
        return F.struct(F.call_function("div", a * a * SCALE, parts).alias("score"), F.lit(words_left).alias("cut"), F.col(left).alias("l"), F.col(right).alias("r"))

    found = apart.select("lang", F.concat_ws(" ", "x1", "x2").alias("phrase"), "a", cut("n1", "n2", 1).alias("cut")).union(
        triples.select("lang", F.concat_ws(" ", "x1", "x2", "x3"), "a", F.least(cut("n1", "a23", 1), cut("a12", "n3", 2))))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    totals = two.where("w1 is null").select("lang", F.col("n").alias("all"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("all").alias("n"), "cut.score")
