"""Words of a text, shared by the operators that count or compare them.

A word is a run of characters other than the space and the controls 9 to 13; only
A to Z are lower-cased, so results don't depend on a locale or Unicode version.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_TABLE = {ord(c): c.lower() for c in UPPER}


def lower_ascii(text: Column) -> Column:
    """The text with A to Z lower-cased and nothing else changed."""
    return F.translate(text, UPPER, UPPER.lower())


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text in UTF-8; none for null.

    Bytes are lower-cased and split just as a word is defined above, which text isn't.
    """
    return text.encode("utf-8", "replace").lower().split() if text else []


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether a row falls into one fold of ``folds``, by the CRC-32 of its key as text."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(False))
