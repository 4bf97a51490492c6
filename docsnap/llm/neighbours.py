"""Approximate nearest neighbours with learned partitions.

A sample of the vectors is joined into a neighbour graph, which is cut into
parts of equal size that separate few neighbours.  A small neural network learns
to name the part of a vector.  Every vector is indexed under its most probable
part; a query is compared with all vectors of its several most probable parts,
by their exact distance.  How many parts a query needs is measured on held-out
vectors of the sample against brute force.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsnap.llm.shared import stored

# The model is fitted on at most so many vectors, whatever the size of the table.
SAMPLE = 10_000
# Parts hold about VECTOR_BLOCK vectors each, but there are at least PARTS, and
# each is learned from at least PART_SAMPLE vectors of the sample.
PARTS, PART_SAMPLE = 16, 100
NEIGHBOURS = 10
HIDDEN = 128
RECALL = 0.97
# Vectors and queries of a part that one task compares.
VECTOR_BLOCK, QUERY_BLOCK = 20_000, 2_000


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and vector (array<double>) of the rows of ``vectors`` (vec_id,
    embedding) that can be compared: not null, not zero, every component finite,
    and of the most common length.  Rows that share a vec_id count as one."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.where("vec_id is not null").groupBy("vec_id").agg(F.min(vector).alias("vector"))
    rows = stored(rows.where(finite & F.exists("vector", lambda x: x != 0)), "vectors")
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (sizes["size"] if sizes else 0))


def _near(points: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """Brute force: the k nearest points of each query."""
    squares = (points**2).sum(1)
    found = [np.argpartition(squares - 2 * q @ points.T, k - 1, axis=1)[:, :k] for q in np.array_split(queries, max(1, len(queries) // 100))]
    return np.concatenate(found)


def balanced_parts(graph: np.ndarray, count: int, rng: np.random.Generator, passes: int = 15) -> np.ndarray:
    """Cut a neighbour graph into ``count`` parts of equal size.  In each pass
    the nodes with the strongest wish go first to the part of most of their
    neighbours that still has room."""
    size = len(graph)
    room = -(-size // count)
    parts = rng.permutation(np.arange(size) % count)
    both = np.concatenate([np.stack([np.repeat(np.arange(size), graph.shape[1]), graph.ravel()], 1),
                           np.stack([graph.ravel(), np.repeat(np.arange(size), graph.shape[1])], 1)])
    for _ in range(passes):
        votes = np.zeros((size, count))
        np.add.at(votes, (both[:, 0], parts[both[:, 1]]), 1)
        votes[np.arange(size), parts] += 0.5
        order = np.argsort(-(votes.max(1) - votes.mean(1)), kind="stable")
        left = np.full(count, room)
        for node, wish in zip(order.tolist(), np.argsort(-votes[order], axis=1, kind="stable"), strict=True):
            part = next(p for p in wish if left[p])
            parts[node] = part
            left[part] -= 1
    return parts


@dataclass
class Router:
    """A network with one hidden layer that names a vector's probable parts."""

    layers: list[np.ndarray]
    probes: int = 1

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum(vectors @ w1 + b1, 0) @ w2 + b2

    def ranked(self, vectors: np.ndarray, count: int) -> np.ndarray:
        return np.argsort(-self.scores(vectors), axis=1, kind="stable")[:, :count]


def train_router(vectors: np.ndarray, wanted: np.ndarray, rng: np.random.Generator, epochs: int = 25) -> Router:
    """Fit the network to the share of each part among a vector's neighbours."""
    shapes = [(vectors.shape[1], HIDDEN), (HIDDEN,), (HIDDEN, wanted.shape[1]), (wanted.shape[1],)]
    layers = [rng.normal(size=s) * np.sqrt(2 / s[0]) if len(s) > 1 else np.zeros(s) for s in shapes]
    first, second, step = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(vectors)), max(1, len(vectors) // 256)):
            x, step = vectors[rows], step + 1
            inner = np.maximum(x @ layers[0] + layers[1], 0)
            out = inner @ layers[2] + layers[3]
            out = np.exp(out - out.max(1, keepdims=True))
            error = (out / out.sum(1, keepdims=True) - wanted[rows]) / len(rows)
            back = error @ layers[2].T * (inner > 0)
            for i, slope in enumerate((x.T @ back, back.sum(0), inner.T @ error, error.sum(0))):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                layers[i] -= 0.003 * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return Router(layers)


def fit(sample: np.ndarray, wished: int = PARTS, seed: int = 11) -> Router:
    """Learn ``wished`` parts, or as many as a sample can teach; a tenth of the
    sample measures the recall."""
    rng = np.random.default_rng(seed)
    held, points = np.split(sample, [len(sample) // 10])
    count = min(wished, len(points) // PART_SAMPLE)
    if count < 2:
        return Router([np.zeros((sample.shape[1], 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)])
    graph = _near(points, points, NEIGHBOURS + 1)
    parts = balanced_parts(graph, count, rng)
    wanted = np.zeros((len(points), count))
    np.add.at(wanted, (np.repeat(np.arange(len(points)), graph.shape[1]), parts[graph.ravel()]), 1 / graph.shape[1])
    router = train_router(points, wanted, rng)
    home = router.ranked(points, 1)[:, 0]
    ranks = np.argsort(router.ranked(held, count), axis=1)  # the place of each part in a query's list
    places = np.take_along_axis(ranks, home[_near(points, held, NEIGHBOURS)], axis=1)
    recall = [(places < probes).mean() for probes in range(1, count + 1)]
    router.probes = next(i for i, r in enumerate(recall, 1) if r >= RECALL)
    return router


def fit_on_sample(rows: DataFrame) -> Router:
    """Fit the parts in one task, on at most ``SAMPLE`` of the stored ``rows``
    (vec_id, vector).  A hash of the id chooses them, so reruns agree."""
    total = rows.count()
    wished = max(PARTS, total // VECTOR_BLOCK)
    share = min(1.0, 0.95 * SAMPLE / max(1, total))
    chosen = F.shiftrightunsigned(F.xxhash64("vec_id"), 1) <= int(share * ((1 << 63) - 1024))
    sample = rows.where(chosen).limit(SAMPLE).coalesce(1).sortWithinPartitions(F.xxhash64("vec_id"), "vec_id")

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = [b.column(0).flatten().to_numpy().reshape(b.num_rows, -1) for b in batches if b.num_rows]
        router = fit(np.concatenate(points) if points else np.empty((0, 1)), wished)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(router)])], names=["router"])

    found = sample.select("vector").mapInArrow(learned, "router binary").first()
    return pickle.loads(found.router) if found else fit(np.empty((0, 1)))


def routed(vector: Column, router: Router, count: int) -> Column:
    """The ``count`` most probable parts of a vector."""
    @F.pandas_udf("array<int>")
    def parts(vectors):
        found = router.ranked(np.stack(vectors.to_numpy()), count) if len(vectors) else []
        return vectors.__class__(list(found), index=vectors.index, dtype=object)

    return parts(vector)


def _compare(k: int):
    def compare(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if vectors.num_rows and queries.num_rows:
            ids = vectors.column("vec_id").to_numpy()
            points = vectors.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            asked = queries.column("vector").combine_chunks().flatten().to_numpy().reshape(queries.num_rows, -1)
            for query_id, query in zip(queries.column("query_id").to_pylist(), asked, strict=True):
                scores = np.sqrt(((points - query) ** 2).sum(1))
                scores[ids == query_id] = np.inf
                within = np.flatnonzero(scores <= np.partition(scores, min(k, len(scores)) - 1)[min(k, len(scores)) - 1])
                best = within[np.lexsort((ids[within], scores[within]))][:k]
                found += [(query_id, int(ids[i]), float(scores[i])) for i in best if np.isfinite(scores[i])]
        columns = list(zip(*found, strict=True)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    return compare


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest vectors found for each query, both (vec_id, embedding).

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance;
    ties go to the smaller vec_id, and a query never finds its own id.  Vectors
    that cannot be compared (see :func:`usable`) take no part; a table of a few
    hundred vectors is searched whole."""
    rows = usable(vectors)
    router = fit_on_sample(rows)
    indexed = stored(rows.withColumn("part", routed(F.col("vector"), router, 1)[0]), "vectors")
    asked = indexed.join(queries.select("vec_id").distinct(), "vec_id", "left_semi")
    asked = stored(asked.select(F.col("vec_id").alias("query_id"), "vector", F.explode(routed(F.col("vector"), router, router.probes)).alias("part")), "vectors")
    blocks = lambda rows, size: rows.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias("blocks"))
    # One row per part, of which there are at most SAMPLE / PART_SAMPLE.
    counts = F.broadcast(blocks(indexed, VECTOR_BLOCK).join(blocks(asked, QUERY_BLOCK).withColumnRenamed("blocks", "query_blocks"), "part"))
    own = lambda key, count: F.pmod(F.xxhash64(key), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    left = indexed.join(counts, "part").select("vec_id", "vector", "part", own("vec_id", "blocks").alias("i"), every("query_blocks").alias("j"))
    right = asked.join(counts, "part").select("query_id", "vector", "part", own("query_id", "query_blocks").alias("j"), every("blocks").alias("i"))
    found = (left.groupBy("part", "i", "j").cogroup(right.groupBy("part", "i", "j"))
             .applyInArrow(_compare(k), "query_id bigint, vec_id bigint, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
