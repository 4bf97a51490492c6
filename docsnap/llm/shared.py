"""Helpers that several training-data operators use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsnap.session import scratch_folder

# White space between words: space, tab, line feed, vertical tab, form feed
# and carriage return.  Every other character belongs to a word.
WORD = r"[^\x20\x09-\x0D]+"

# A key is heavy when it holds more than this share of all rows, so there are
# never more than 1,000 heavy keys, whatever the size of the data.
HEAVY_SHARE = 0.001


# Translation tables for UTF-8 text that lower ASCII letters and turn all other
# ASCII characters into spaces; the second keeps digits as well.  Characters
# outside ASCII stay as they are.
LETTERS = bytes(c if c > 127 or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))
LETTERS_AND_DIGITS = bytes(c if 48 <= c <= 57 else LETTERS[c] for c in range(256))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once into the shared checkpoint folder and read it back.

    Later steps then neither repeat the work nor depend on files that only a
    lost executor held, and the planner knows the size of the table."""
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def attach(rows: DataFrame, groups: DataFrame, key: str, copies: str = "copies") -> DataFrame:
    """Left join of ``rows`` to ``groups``, which has one row per ``key``.

    ``groups[copies]`` says how many of the rows hold the key.  Heavy keys
    (at most 1 / ``HEAVY_SHARE`` of them) are broadcast, so a key that holds a
    third of all rows is never gathered in one task; the other keys are
    shuffled.  Rows whose key is null or unknown keep null columns.  ``groups``
    should be a stored table, since it is read three times."""
    total = groups.agg(F.sum(copies)).first()[0] or 0
    heavy = groups.where(F.col(copies) > F.lit(total * HEAVY_SHARE)).drop(copies)
    light = groups.where(F.col(copies) <= F.lit(total * HEAVY_SHARE)).drop(copies)
    return rows.join(F.broadcast(heavy), key).unionByName(
        rows.join(F.broadcast(heavy.select(key)), key, "left_anti").join(light, key, "left")
    )
