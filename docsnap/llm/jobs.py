"""Jobs over the stored text tables.  Each takes a session and the folder that
holds the tables, and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsnap.llm.divergence import source_divergence
from docsnap.llm.main_text import extracted
from docsnap.llm.mixing import mixing_plan
from docsnap.llm.near_copies import near_copies
from docsnap.llm.neighbours import nearest
from docsnap.llm.personal_data import personal_spans
from docsnap.llm.quality import quality_scores
from docsnap.llm.search import ranked_documents
from docsnap.llm.tokens import token_digests
from docsnap.llm.toxicity import toxicity_scores
from docsnap.llm.warc import archived_pages
from docsnap.sources.tables import table_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the stored text tables."""
    return spark.read.parquet(table_path(data_dir, name))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix of the sources takes."""
    return mixing_plan(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learned from the labelled ones."""
    return quality_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", extracted(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    return token_digests(table(spark, data_dir, "documents"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages as read back from WARC archives of them."""
    return archived_pages(table(spark, data_dir, "pages"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    return personal_spans(table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document, learned from votes and labels."""
    return toxicity_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in the words they use."""
    return source_divergence(table(spark, data_dir, "documents"))


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return ranked_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
