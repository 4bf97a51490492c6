"""Quality scores of documents from a kernel model over text statistics.

Each text is reduced to a few statistics (shares of letter cases, digits and
symbols, word and line lengths, repetition).  Random Fourier features turn them
into a space where a linear model behaves like one with a Gaussian kernel.  The
ridge model is fitted from normal equations: every partition sums its own, and
Spark adds the sums.  An isotonic curve, fitted on labelled rows that the ridge
model has not seen, turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsnap.llm.shared import stored

# Random features, the width of the kernel, and the ridge penalty.
FEATURES = 256
WIDTH = 0.05
PENALTY = 1e-3
# The model's output is pooled into so many equal steps before the isotonic fit.
STEPS = 2000
THRESHOLD = 0.7
SYMBOLS = {"pipes": b"|", "shouts": b"!?", "signs": b"#$%&*+/<=>@\\^_`~", "stops": b".", "commas": b",;:"}
STATISTICS = ["upper", "lower", "digits", *SYMBOLS, "foreign", "word_length", "words", "new_words", "new_lines"]


def statistics(text: str) -> list[float]:
    """The statistics of one text, in the order of ``STATISTICS``."""
    data = text.encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines, size = data.split(), data.split(b"\n"), max(1, len(data))
    number = max(1, len(words))
    return [
        counts[65:91].sum() / size, counts[97:123].sum() / size, counts[48:58].sum() / size,
        *(min(3.0, counts[list(signs)].sum() / number) for signs in SYMBOLS.values()),
        counts[128:].sum() / size, min(40.0, size / number), np.log1p(len(words)),
        len(set(words)) / number, len(set(lines)) / len(lines),
    ]


def text_statistics(text: Column) -> Column:
    """The statistics of a text column as an array; null counts as empty."""
    @F.pandas_udf("array<double>")
    def counted(texts):
        return texts.map(statistics)

    return counted(F.coalesce(text, F.lit("")))


@dataclass
class QualityModel:
    """Scaling, random features, ridge weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray | None = None
    curve: np.ndarray | None = None

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.mean) / self.scale, -5, 5)
        waves = np.cos(scaled @ self.directions + self.shifts) * np.sqrt(2 / len(self.shifts))
        return np.column_stack((waves, np.ones(len(stats))))

    def step(self, stats: np.ndarray) -> np.ndarray:
        """The pooled step of the ridge model's output, which runs from -0.5 to 1.5."""
        raw = self.features(stats) @ self.weights
        return np.clip((raw + 0.5) / 2 * STEPS, 0, STEPS - 1).astype(np.int64)


def fit(labelled: DataFrame, calibrate: Column, seed: int = 7) -> QualityModel:
    """Fit the model on ``labelled`` (stats, label 0 or 1).

    Rows where ``calibrate`` is true serve the calibration, the others the
    ridge model.  Without labelled rows every score is 0.5."""
    rows = labelled.where("label in (0, 1)").select("stats", F.col("label").cast("double").alias("label"), calibrate.alias("held"))
    training = rows.where("not held")
    size = len(STATISTICS)
    moments = training.agg(*[f(F.col("stats")[i]) for i in range(size) for f in (F.avg, F.stddev_pop)]).first()
    moments = np.array([m or 0.0 for m in moments]).reshape(size, 2)
    rng = np.random.default_rng(seed)
    model = QualityModel(moments[:, 0], np.maximum(moments[:, 1], 1e-6),
                         rng.normal(size=(size, FEATURES)) * np.sqrt(2 * WIDTH), rng.uniform(0, 2 * np.pi, FEATURES))
    model.weights = _ridge(training, model)
    model.curve = _isotonic(rows.where("held"), model)
    return model


def _ridge(training: DataFrame, model: QualityModel) -> np.ndarray:
    """Solve the normal equations, summed by partition and then by row."""
    width = FEATURES + 1

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width + 1))
        for batch in batches:
            if batch.num_rows:
                x = model.features(_matrix(batch.column(0)))
                total += x.T @ np.column_stack((x, batch.column(1).to_numpy()))
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["row", "sums"])

    parts = training.select("stats", "label").mapInArrow(summed, "row int, sums array<double>")

    def added(group: pa.Table) -> pa.Table:
        total = _matrix(group.column("sums").combine_chunks()).sum(0)
        return pa.table({"row": group.column("row")[:1], "sums": pa.array([total], pa.list_(pa.float64()))})

    sums = parts.groupBy("row").applyInArrow(added, "row int, sums array<double>").orderBy("row").collect()
    total = np.array([r.sums for r in sums]) if sums else np.zeros((width, width + 1))
    return np.linalg.solve(total[:, :width] + PENALTY * np.eye(width), total[:, width])


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _isotonic(held: DataFrame, model: QualityModel) -> np.ndarray:
    """The share of good rows at each step of the model's output, pooled where
    it would fall.  Steps between those seen are interpolated."""
    @F.pandas_udf("bigint")
    def stepped(stats):
        return stats.__class__(model.step(np.stack(stats.to_numpy()))) if len(stats) else stats.astype("int64")

    counted = held.groupBy(stepped("stats").alias("step")).agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("good"))
    pools: list[list[float]] = []  # good, n, first step, last step
    for row in sorted(counted.collect()):
        pools.append([row.good, row.n, row.step, row.step])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            good, n, _, last = pools.pop()
            pools[-1][:2] = pools[-1][0] + good, pools[-1][1] + n
            pools[-1][3] = last
    if not pools:
        return np.full(STEPS, 0.5)
    ends = [(step, good / n) for good, n, first, last in pools for step in sorted({first, last})]
    return np.interp(np.arange(STEPS), *zip(*ends, strict=True))


def scored(stats: Column, model: QualityModel) -> Column:
    """Probability that a text with these statistics is good."""
    @F.pandas_udf("double")
    def probability(column):
        return column.__class__(model.curve[model.step(np.stack(column.to_numpy()))]) if len(column) else column.astype("float64")

    return probability(stats)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) with a model learned from
    ``labels`` (doc_id, quality).

    A quarter of the ids (CRC-32 of the decimal id, remainder 2 modulo 4) is held
    out: their labels are never used.  Another quarter calibrates.  Returns
    doc_id, held_out, score (0 to 1) and predicted (1 from ``THRESHOLD`` on).
    Null texts count as empty; null ids are scored and never learned from; a
    document with several labels counts once per label."""
    part = F.crc32(F.col("doc_id").cast("string")) % 4
    stats = stored(docs.select("doc_id", text_statistics(F.col("text")).alias("stats")), "quality")
    known = labels.select("doc_id", F.col("quality").alias("label")).where(part != 2)
    model = fit(stats.join(known, "doc_id"), part == 3)
    score = stats.select("doc_id", F.coalesce(part == 2, F.lit(False)).alias("held_out"), scored(F.col("stats"), model).alias("score"))
    return score.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose own text the model of :func:`quality_scores`
    accepts, with their columns as they were."""
    part = F.crc32(F.col("doc_id").cast("string")) % 4
    known = labels.select("doc_id", F.col("quality").alias("label")).where((part != 2) & F.col("quality").isNotNull())
    labelled = docs.select("doc_id", "text").join(known, "doc_id")
    model = fit(stored(labelled.select("doc_id", "label", text_statistics(F.col("text")).alias("stats")), "quality"), part == 3)
    return docs.where(scored(text_statistics(F.col("text")), model) >= THRESHOLD)
