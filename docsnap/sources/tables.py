"""Read the stored tables with their declared schemas.

``data_dir`` is a folder holding one Parquet data set per table
(``<data_dir>/<table>.parquet``), as a file or as a partitioned folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docsnap.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its explicit schema (never inferred)."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored snapshots."""
    return read_table(spark, data_dir, "listing_history")


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed HTTP responses."""
    return read_table(spark, data_dir, "responses")


def archived_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed HTTP responses of runs whose load was interrupted."""
    return read_table(spark, data_dir, "archived_responses")


def staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged spreadsheet rows."""
    return read_table(spark, data_dir, "staged_rows")


def specialty_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered specialty keyword rules."""
    return read_table(spark, data_dir, "specialty_rules")


def city_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """City detection, alias and prefix rules."""
    return read_table(spark, data_dir, "city_rules")


def name_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word lists for name cleaning."""
    return read_table(spark, data_dir, "name_words")


def crawl_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per crawl run and platform."""
    return read_table(spark, data_dir, "crawl_runs")
