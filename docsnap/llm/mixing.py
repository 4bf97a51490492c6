"""Mixing sources of documents to target weights.

Sizes are counted in words.  Each source gets a target; what a source cannot
fill even when repeated ``most`` times goes to the others by weight.  Within a
source, documents follow a hash of their id, so their order is random but the
same in every run.  The range of the hash is cut into buckets; prefix sums over
the buckets find the one in which the budget ends, and only that bucket is
sorted to find the exact document.  A document is then taken or not by
comparing its hash with that of the cut, which needs no shuffle of its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsnap.llm.shared import WORD, stored

WEIGHTS = (5.0, 2.0, 1.0)
MOST = 3
# The hash has 63 bits, of which the upper 14 number the bucket.
BUCKET_BITS = 14


def word_count(text: Column) -> Column:
    """The number of words of a text; null counts as empty."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("bigint")


def order_key(seed: int) -> Column:
    """A document's place in the random order of its source."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """Targets per source from ``sizes`` (source, source_size).

    Sources in ascending order, null last, weigh ``weights``, repeating.  They
    share the sum of all sizes by weight, but none gets over ``most`` times its
    own size; the excess is shared again.  That is a common level times the
    weight, capped, where the level is the largest that any number of capped
    sources asks for."""
    everyone = Window.partitionBy(F.lit(0))
    ranked = sizes.withColumn("place", F.row_number().over(everyone.orderBy(F.col("source").asc_nulls_last())))
    each = F.array(*map(F.lit, weights))
    ranked = ranked.withColumn("weight", F.element_at(each, ((F.col("place") - 1) % len(weights) + 1).cast("int")))
    ranked = ranked.withColumn("cap", most * F.col("source_size").cast("double"))
    first_capped = everyone.orderBy(F.col("cap") / F.col("weight"), "place")
    capped = F.coalesce(F.sum("cap").over(first_capped.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(first_capped.rowsBetween(0, Window.unboundedFollowing))
    asked = ranked.withColumn("asked", (F.sum("source_size").over(everyone) - capped) / others)
    level = F.max("asked").over(everyone)
    return asked.select("source", "source_size", F.least("cap", level * F.col("weight")).alias("target"))


def cuts(sized: DataFrame, seed: int = 0, weights: tuple[float, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """Where each source ends, from ``sized`` (doc_id, source, size).

    Returns source, source_size, target, epochs (how often every document is
    taken) and last_key: documents up to it are taken once more.  The last
    document is taken if more than half of it fits."""
    keyed = sized.select("source", "size", order_key(seed).alias("key"))
    keyed = keyed.withColumn("bucket", F.shiftright("key", 63 - BUCKET_BITS))
    buckets = stored(keyed.groupBy("source", "bucket").agg(F.sum("size").alias("words")), "mixing")
    aims = targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    aims = aims.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    aims = stored(aims, "mixing")
    before = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
    summed = buckets.select(F.col("source").alias("at"), F.col("bucket").alias("last_bucket"), "words", before.alias("before"))
    ends = stored(summed.join(aims.select("source", "rest"), F.col("at").eqNullSafe(F.col("source")))
                  .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("words")))
                  .select("at", "last_bucket", "before", "rest"), "mixing")
    inside = keyed.join(ends, F.col("source").eqNullSafe(F.col("at")) & (F.col("bucket") == F.col("last_bucket")))
    running = F.sum("size").over(Window.partitionBy("at").orderBy("key").rowsBetween(Window.unboundedPreceding, 0))
    middle = F.col("before") + running - F.col("size") / 2
    last = inside.withColumn("middle", middle).where(F.col("middle") < F.col("rest")).groupBy(F.col("at").alias("ended")).agg(F.max("key").alias("key"))
    found = ends.join(last, F.col("at").eqNullSafe(F.col("ended")), "left").select(
        "at", F.coalesce("key", F.shiftleft("last_bucket", 63 - BUCKET_BITS) - 1).alias("last_key"))
    return stored(aims.join(found, F.col("source").eqNullSafe(F.col("at")), "left").select(
        "source", "source_size", "target", "epochs", F.coalesce("last_key", F.lit(-1)).alias("last_key")), "mixing")


def with_copies(docs: DataFrame, ends: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with source_size, target and copies: how often the mix takes
    each row.  There is one row per source in ``ends``, so the planner
    broadcasts it unless there are very many sources."""
    ends = ends.withColumnRenamed("source", "_source")
    extra = (order_key(seed) <= F.col("last_key")).cast("int")
    return (docs.join(ends, docs["source"].eqNullSafe(ends["_source"])).withColumn("copies", F.col("epochs") + extra)
            .drop("_source", "epochs", "last_key"))


def mixing_plan(docs: DataFrame, seed: int = 0, weights: tuple[float, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """What the mix takes of each row of ``docs`` (doc_id, source, text):
    doc_id, size, source_size, target, and taken, the words taken with repeats.

    A null source is a source of its own, a null text has no words, and rows
    that share a doc_id (or have none) are taken together."""
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing")
    mixed = with_copies(sized, cuts(sized, seed, weights, most), seed)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = 0, weights: tuple[float, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as its source's target
    asks for, or not at all."""
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing")
    rows = docs.select(F.struct(*map(_quoted, docs.columns)).alias("row"), "doc_id", "source")
    copies = with_copies(rows, cuts(sized, seed, weights, most), seed).where("copies > 0")
    return copies.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
