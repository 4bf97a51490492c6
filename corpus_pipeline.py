"""From raw documents to training tokens, in stages that each read what the
stage before them wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docsnap.llm.jobs import table
from docsnap.llm.mixing import mixed_documents
from docsnap.llm.near_copies import without_near_copies
from docsnap.llm.personal_data import without_personal_data
from docsnap.llm.quality import good_documents
from docsnap.llm.shared import stored
from docsnap.llm.tokens import token_digests


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    return good_documents(docs, table(spark, data_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_copies(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return without_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their targets."""
    return mixed_documents(docs)


def count_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts and check that they decode again."""
    return token_digests(docs)


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_copy),
    ("personal data", mask_personal_data),
    ("mixing", mix_sources),
    ("tokens", count_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
