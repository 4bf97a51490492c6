"""SimHash fingerprints of documents, and search within a Hamming radius.

Each pair of neighbouring words is a term that weighs as much as it has
characters.  A term's hash votes with that weight on each of 64 signed bits.
The votes for bits i and i + 32 are summed in the two halves of one number, so
Spark adds 32 sums per text.

For the search, the 64 bits are cut into blocks.  Two fingerprints that differ
in at most ``radius`` bits agree on all but ``radius`` blocks, so there is one
table per choice of the other blocks, in which they are equal.  All steps are
DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsnap.llm.shared import attach, stored

HALVES = 0x0000000100000001
BLOCKS = 6
RADIUS = 3


def text_fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """Columns ``keys`` and bits, the fingerprint as a bigint, for each row of
    ``texts``.  Rows with equal keys must have equal texts and count as one.
    Letter case and the kind of white space do not matter; null texts and texts
    without words have fingerprint zero."""
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    listed = texts.select(*keys, words.alias("_words"))
    terms = F.zip_with("_words", F.slice("_words", 2, F.size("_words")), lambda a, b: F.struct(
        F.xxhash64(a, b).alias("_hash"), (F.length(a) + F.coalesce(F.length(b), F.lit(0))).cast("bigint").alias("_weight")))
    votes = listed.select(*keys, F.inline_outer(terms))
    sums = [F.sum(F.shiftrightunsigned("_hash", i).bitwiseAND(F.lit(HALVES)) * F.col("_weight")).alias(f"_{i}") for i in range(32)]
    summed = votes.groupBy(*keys).agg(*sums, F.sum("_weight").alias("_all"))
    bits = [F.when(2 * half > F.col("_all"), F.lit(_signed(1 << bit))).otherwise(F.lit(0))
            for i in range(32)
            for bit, half in ((i, F.col(f"_{i}").bitwiseAND(F.lit(0xFFFFFFFF))), (i + 32, F.shiftrightunsigned(f"_{i}", 32)))]
    return summed.select(*keys, reduce(Column.bitwiseOR, bits).alias("bits"))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def as_hex(bits: str) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def likeness(a: str, b: str) -> Column:
    """The share of bits in which two fingerprints agree."""
    return 1 - F.bit_count(F.col(a).bitwiseXOR(F.col(b))) / 64


def table_masks(radius: int = RADIUS, blocks: int = BLOCKS) -> list[int]:
    """For each table, the bits on which it compares fingerprints."""
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    parts = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(parts, blocks - radius)]


def pairs_within(prints: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """All pairs (a < b) of the distinct fingerprints ``prints.bits`` that
    differ in at most ``radius`` bits, each once.  Pairs are only met inside
    one entry of a table, which agree on about half of the bits."""
    masks = [_signed(m) for m in table_masks(radius, blocks)]
    tables = F.posexplode(F.array(*map(F.lit, masks))).alias("table", "mask")
    index = prints.select("bits", tables).select("table", F.col("bits").bitwiseAND(F.col("mask")).alias("entry"), "bits")
    left, right = index.withColumnRenamed("bits", "a"), index.withColumnRenamed("bits", "b")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    first = F.coalesce(*[F.when(differ.bitwiseAND(F.lit(m)) == 0, F.lit(i)) for i, m in enumerate(masks)])
    near = (F.col("a") < F.col("b")) & (F.bit_count(differ) <= radius) & (first == left["table"])
    same = (left["table"] == right["table"]) & (left["entry"] == right["entry"])
    return left.join(right, same & near).select("a", "b")


def count_near(documents: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``documents`` (a stored table with bits) with near_texts: the number of
    other fingerprints within ``radius`` bits, and copies: the number of
    documents with the same fingerprint."""
    prints = stored(documents.groupBy("bits").agg(F.count(F.lit(1)).alias("copies")), "fingerprints")
    links = pairs_within(prints, radius).select(F.explode(F.array("a", "b")).alias("bits"))
    counts = links.groupBy("bits").agg(F.count(F.lit(1)).alias("near_texts"))
    groups = prints.join(counts, "bits", "left").select(
        "bits", F.coalesce("near_texts", F.lit(0)).alias("near_texts"), "copies", F.col("copies").alias("held"))
    return attach(documents, stored(groups, "fingerprints"), "bits", "held")
