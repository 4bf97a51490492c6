"""Ranked search of documents by pipelined term partitioning.

Terms are dealt to successive stages, from rare to common.  Documents are dealt
into shards.  For every shard a bundle per search item passes through the stages
and carries the scores of the documents found so far; each stage adds what its
own terms contribute, all in whole numbers.  Rare terms come first, so bundles
stay small until the last stage, which adds the common terms and keeps the best
documents of its shard.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from docsnap.llm.shared import LETTERS_AND_DIGITS, stored

TOP = 50
# A term belongs to the first stage whose share of documents it does not exceed.
STAGE_SHARES = [0.001, 0.02, 1.0]
# Documents in a shard (a power of two), and search items that travel together.
SHARD = 1 << 14
ITEMS = 256
# Stands for a missing id, which comes after all others.
NO_ID = (1 << 63) - 1
BUNDLE = pa.schema({"block": pa.int64(), "shard": pa.int64(), "item_id": pa.int64(), "terms": pa.list_(pa.int64()),
                    "at": pa.list_(pa.int32()), "ids": pa.list_(pa.int64()), "scores": pa.list_(pa.int64())})


def term_counts(texts: DataFrame) -> DataFrame:
    """For each row of ``texts`` (row, id, text) its terms: row, id, size (terms
    with repeats), term and times.  The term '' stands for the whole text."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Counter(text.translate(LETTERS_AND_DIGITS).split()) for text in batch.column("text").cast(pa.binary()).to_pylist()]
            sizes = np.array([terms.total() for terms in found], np.int64)
            for terms, size in zip(found, sizes, strict=True):
                if size:
                    terms[b""] = size
            lengths = np.array([len(terms) for terms in found], np.int64)
            rows = np.repeat(np.arange(len(found)), lengths)
            yield pa.RecordBatch.from_pydict({
                "row": batch.column("row").take(rows), "id": batch.column("id").take(rows), "size": sizes[rows],
                "term": pa.array([t for terms in found for t in terms], pa.binary()).cast(pa.string()),
                "times": pa.array([n for terms in found for n in terms.values()], pa.int64())})

    return texts.mapInArrow(counted, "row bigint, id bigint, size bigint, term string, times bigint")


def numbered(texts: DataFrame, key: str) -> DataFrame:
    """row, id and text, where rows are numbered in turn within a partition."""
    return texts.select(F.monotonically_increasing_id().alias("row"), F.coalesce(F.col(key).cast("bigint"), F.lit(NO_ID)).alias("id"),
                        F.coalesce("text", F.lit("")).alias("text"))


def _visit(last: bool):
    """One stage: add the contributions of its postings to a shard's bundles."""
    def visit(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        term, at, gain = (postings.column(c).to_numpy() for c in ("term", "at", "gain"))
        ids = np.zeros(SHARD, np.int64)
        ids[at] = postings.column("id").to_numpy()
        order = np.argsort(term, kind="stable")
        term, at, gain = term[order], at[order], gain[order]
        out = []
        for bundle in bundles.to_pylist():
            scores = np.zeros(SHARD, np.int64)
            carried = np.array(bundle["at"], np.int64)
            scores[carried] = bundle["scores"]
            ids[carried] = bundle["ids"]
            bounds = np.searchsorted(term, bundle["terms"]), np.searchsorted(term, bundle["terms"], "right")
            for begin, end in zip(*bounds, strict=True):  # a document is once in the postings of a term
                scores[at[begin:end]] += gain[begin:end]
            found = np.flatnonzero(scores)
            if last and len(found) > TOP:
                found = found[np.lexsort((ids[found], -scores[found]))[:TOP]]
            out.append({**bundle, "at": found, "ids": ids[found], "scores": scores[found]})
        return pa.Table.from_pylist(out, schema=BUNDLE)

    return visit


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` (at most ``TOP``) best documents of ``docs`` (doc_id, text) for
    each item of ``items`` (item_id, text): item_id, rank, doc_id and score.

    Terms are runs of letters and digits; ASCII letters match in either case.  A
    term counts more the fewer documents hold it, and a repeated term less each
    time, the sooner the shorter the document.  Only scores above 0 count; equal
    scores rank by doc_id, documents without an id last.  Items that share an id
    are searched as one, with each of their terms once.  Repeated documents are
    ranked one by one.  Null and empty texts are never found and find nothing."""
    wanted = term_counts(numbered(items, "item_id")).where("term != ''").select(F.col("id").alias("item_id"), "term").distinct()
    wanted = stored(wanted, "search")
    blocks = wanted.select("item_id").distinct().count() // ITEMS + 1
    wanted = wanted.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)))
    terms = wanted.select("term").distinct().unionByName(docs.sparkSession.createDataFrame([("",)], "term string"))
    terms = stored(terms.coalesce(1).withColumn("number", F.monotonically_increasing_id()), "search")
    found = stored(term_counts(numbered(docs, "doc_id")).join(terms, "term").drop("term"), "search")
    held = found.groupBy("number").agg(F.count(F.lit(1)).alias("df"), F.sum("times").alias("times")).join(terms, "number")
    held = stored(held, "search")
    whole = held.where("term = ''").first()
    n, length = (whole.df, whole.times) if whole else (0, 1)

    weight = F.floor(1000 * F.log((2 * F.lit(n) + 2) / (2 * F.col("df") + 1)))
    stage = F.coalesce(*[F.when(F.col("df") <= share * n, i) for i, share in enumerate(STAGE_SHARES)])
    weights = held.join(wanted.select("term", "block").distinct(), "term").select("number", "block", weight.alias("weight"), stage.alias("stage"))
    found = found.join(weights, "number").withColumns({"n": F.lit(n), "length": F.lit(length)})
    gain = F.expr("weight * ((1000000000 * times) div (1000 * times + 20 * (50 + (50 * size * n) div length)))")
    postings = stored(found.select(
        "block", F.shiftright("row", SHARD.bit_length() - 1).alias("shard"), F.col("number").alias("term"),
        F.col("row").bitwiseAND(F.lit(SHARD - 1)).cast("int").alias("at"), "id", gain.alias("gain"), "stage").where("gain > 0"), "search")

    bundles = wanted.join(terms, "term").groupBy("block", "item_id").agg(F.collect_list("number").alias("terms"))
    nothing = lambda kind: F.array().cast(f"array<{kind}>")
    bundles = postings.select("block", "shard").distinct().join(bundles, "block").select(
        "block", "shard", "item_id", "terms", nothing("int").alias("at"), nothing("bigint").alias("ids"), nothing("bigint").alias("scores"))
    for i in range(len(STAGE_SHARES)):
        own = postings.where(F.col("stage") == i).toDF(*postings.columns).groupBy("block", "shard")
        bundles = bundles.groupBy("block", "shard").cogroup(own).applyInArrow(_visit(i == len(STAGE_SHARES) - 1), from_arrow_schema(BUNDLE))
    best = bundles.select("item_id", F.inline(F.arrays_zip("ids", "scores")))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("scores"), "ids"))
    given = lambda c: F.nullif(F.col(c), F.lit(NO_ID))
    return best.withColumn("rank", rank).where(F.col("rank") <= top).select(
        given("item_id").alias("item_id"), "rank", given("ids").alias("doc_id"), F.col("scores").alias("score"))
