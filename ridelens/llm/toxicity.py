"""Toxicity by compression distance.

Two zstandard dictionaries are trained on labelled documents: one on ordinary
text, one on toxic text. A window of a few words that reads like toxic text
compresses better with the toxic dictionary, and the bytes it saves are the signal.
Saved bytes of all windows of a text are summed up in a few figures, which a small
logistic model, fitted on the same labelled documents, turns into a score.

Toxic texts consist of ordinary words for the most part, and a dictionary trained on all
of them would hold little else. So the toxic one is trained on what is left of their windows
without ordinary words: a word stays if toxic texts use it in many more contexts than
ordinary texts do. Contexts are counted, not occurrences, as a word that is only frequent
because one text was copied a thousand times has few of them. Each compressor for toxic text
also knows the ordinary dictionary, so ordinary words save nothing either way.

Fitting uses a bounded sample of labelled rows; scoring covers every window of every
text. Null and empty texts get the score that the model gives to a text without any
saved byte. With labels of one class only, every text gets that class's share.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

#: Words in a window; two sizes, as the best one depends on where a window happens to start.
WINDOWS = (12, 7)
#: Bytes that a window must save to count, weakly and strongly.
SAVED = (3, 5)
ORDINARY_BYTES, TOXIC_BYTES = 40 * 1024, 8 * 1024
#: Lower levels index only some positions of a dictionary, which makes ordinary windows differ by chance.
LEVEL = 7
FORMAT = {"write_checksum": False, "write_content_size": False, "write_dict_id": False}


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries and the weights that turn saved bytes into a score."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


class _Compressors:
    """Measures how many bytes each window saves with the toxic dictionary."""

    def __init__(self, model: ToxicityModel):
        self.ordinary, self.toxic = (
            zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT), **FORMAT).compress
            for content in (model.ordinary, model.toxic))

    def saved(self, words: list[str], size: int) -> np.ndarray:
        windows = [" ".join(words[i:i + size]).encode("utf-8", "replace") for i in range(0, len(words), size)] or [b""]
        return np.array([len(self.ordinary(w)) - len(self.toxic(w)) for w in windows])

    def features(self, text: str | None) -> list[float]:
        words, out = (text or "").lower().split(), [1.0]
        best = []
        for size in WINDOWS:
            saved = self.saved(words, size)
            weak, strong = ((saved >= least).sum() for least in SAVED)
            best.append(saved.max())
            out += [np.log1p(weak), np.log1p(strong), min(saved.max(), 8), np.log1p(10 * weak / len(saved))]
        return [*out, float(min(best) >= SAVED[0]), np.log1p(len(words))]


def _contexts(texts: list[str]) -> Counter:
    """For each word, the number of different words that stand before it."""
    numbers, pairs = {"": 0}, [np.empty(0, np.int64)]
    for text in texts:
        row = np.array([0, *(numbers.setdefault(word, len(numbers)) for word in text.lower().split())], np.int64)
        pairs.append(row[:-1] << 32 | row[1:])
    counts = np.bincount(np.unique(np.concatenate(pairs)) & 0xFFFFFFFF, minlength=len(numbers))
    return Counter({word: int(counts[i]) for word, i in numbers.items() if i})


def distinctive_words(toxic: list[str], ordinary: list[str], most: int = 2000) -> list[str]:
    """Words that toxic texts use in clearly more contexts, the clearest first."""
    least = max(4, len(toxic) // 120)
    a, b = _contexts(toxic), _contexts(ordinary)
    scale = max(sum(b.values()), 1) / max(sum(a.values()), 1)
    ratio = {w: np.log((n + 0.5) / (b[w] + 0.5) * scale) for w, n in a.items() if n >= least}
    found = {w: a[w] * r for w, r in ratio.items() if r > 2.5}
    return sorted(found, key=lambda w: (-found[w], w))[:most]


def _trained(texts: Iterable[list[str]], most: int) -> bytes:
    """Content of a dictionary of ``most`` bytes, trained on windows of the texts' words."""
    size = WINDOWS[0]
    windows = [" ".join(w[i:i + size]).encode("utf-8", "replace") for w in texts for i in range(0, len(w), size)]
    windows = windows[::max(1, len(windows) // 40_000)]
    try:
        return zstandard.train_dictionary(most + 8192, windows).as_bytes()[-most:]
    except zstandard.ZstdError:  # too little text to train on: the text itself is the dictionary
        return b" ".join(windows)[-most:] or b" " * 8


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit(toxic: list[str], ordinary: list[str]) -> ToxicityModel:
    """Train both dictionaries and calibrate the score on labelled texts."""
    if not toxic or not ordinary:
        share = (len(toxic) + 0.5) / (len(toxic) + len(ordinary) + 1)
        return ToxicityModel(b" " * 8, b" " * 8, (float(np.log(share / (1 - share))),))
    common, own = _trained((t.lower().split() for t in ordinary), ORDINARY_BYTES), set(distinctive_words(toxic, ordinary))
    found = _trained(([w for w in t.lower().split() if w in own] for t in toxic), TOXIC_BYTES)
    model = ToxicityModel(common, found + b" " + common, ())
    compressors = _Compressors(model)
    x = np.array([compressors.features(t) for t in [*toxic, *ordinary]])
    y = np.r_[np.ones(len(toxic)), np.zeros(len(ordinary))]
    return ToxicityModel(model.ordinary, model.toxic, tuple(_logistic(x, y)))


def fit_labelled(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 label: str = "toxic", most_per_class: int = 3000, most_chars: int = 50_000) -> ToxicityModel:
    """Fit on at most about ``most_per_class`` labelled documents of each class.

    Rows are picked by a hash of their key, so reruns agree. Documents of more than
    ``most_chars`` characters are left out of fitting, which bounds what reaches the
    driver; they are scored whole like all others. A key labelled twice counts as toxic
    if any of its labels says so.
    """
    marked = labels.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(label).alias("_toxic")).where("_toxic in (0, 1)")
    sizes = {r["_toxic"]: r["count"] for r in marked.groupBy("_toxic").count().collect()}
    share = F.when(F.col("_toxic") == 1, most_per_class / max(sizes.get(1, 0), 1)).otherwise(most_per_class / max(sizes.get(0, 0), 1))
    picked = marked.where(F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(1_000_000)) < share * 1_000_000)
    rows = (docs.select(F.col(key), F.col(text).alias("_text")).where(F.length("_text") <= most_chars)
            .join(F.broadcast(picked), key).select("_toxic", "_text").distinct().collect())
    rows.sort(key=lambda r: r["_text"])
    return fit([r["_text"] for r in rows if r["_toxic"] == 1], [r["_text"] for r in rows if r["_toxic"] == 0])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of each text; higher means more likely toxic."""
    weights = np.array(model.weights)

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        if len(weights) == 1:
            return pd.Series(1 / (1 + np.exp(-weights[0])), index=texts.index)
        compressors = _Compressors(model)
        x = np.array([compressors.features(t) for t in texts]).reshape(-1, len(weights))
        return pd.Series(1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))), index=texts.index)

    return score(text)
