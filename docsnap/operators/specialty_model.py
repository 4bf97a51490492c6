"""Predict a specialty category for free text that no keyword rule matches.

Rows whose specialty the ordered keyword rules classify become training
examples (text -> category).  Character trigrams of the text are hashed
into features and a multinomial naive Bayes model - trained by Spark ML
over the whole table - predicts a category for the texts no rule matches.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsnap.functions.places import first_contained
from docsnap.functions.text import py_strip


def _first_specialty(text):
    return F.lower(py_strip(F.substring_index(text, ",", 1)))


def labelled_texts(staged: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Staged specialty texts with the rule category, or null when no rule
    matches (blank and null tokens are dropped)."""
    first = _first_specialty(F.col("specialty_text"))
    rows = staged.select(first.alias("text")).where(
        F.col("text").isNotNull() & ~F.col("text").isin("", "nan", "none")
    )
    category = first_contained(F.col("text"), rules, F.lit(None).cast("string"))
    return rows.select("text", category.alias("category"))


def build_pipeline(num_features: int = 1 << 14, smoothing: float = 0.5) -> Pipeline:
    """Label indexer, character trigrams, hashing and naive Bayes as one
    pipeline.
    """
    return Pipeline(
        stages=[
            StringIndexer(inputCol="category", outputCol="label", handleInvalid="keep"),
            RegexTokenizer(inputCol="padded", outputCol="chars", pattern="", gaps=True, toLowercase=False,
                           minTokenLength=1),
            NGram(n=3, inputCol="chars", outputCol="trigrams"),
            HashingTF(inputCol="trigrams", outputCol="features", numFeatures=num_features),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
        ]
    )


def _with_padding(df: DataFrame) -> DataFrame:
    return df.withColumn("padded", F.concat(F.lit("^"), F.col("text"), F.lit("$")))


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the pipeline on the texts that carry a category."""
    examples = _with_padding(labelled.where(F.col("category").isNotNull()))
    return build_pipeline().fit(examples)


def predict(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """Adds ``predicted_category`` and ``confidence`` to ``texts`` (column
    ``text``)."""
    scored = model.transform(_with_padding(texts.withColumn("category", F.lit(None).cast("string"))))
    labels = model.stages[0].labels
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    out = to_label.transform(scored)
    return out.withColumn("confidence", F.array_max(vector_to_array(F.col("probability"))))


def infer_categories(staged: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """One row per distinct unmatched first specialty: rows carrying it, the
    predicted category and the model's probability for it."""
    labelled = labelled_texts(staged, rules)
    model = train(labelled)
    unmatched = labelled.where(F.col("category").isNull()).groupBy("text").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )
    scored = predict(model, unmatched)
    return scored.select(
        F.col("text").alias("specialty_text"), "rows", "predicted_category", "confidence"
    )
