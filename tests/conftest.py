"""Shared fixtures: one local session, the test-data folders, and DuckDB
over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from docsnap.session import build_session

PROJECT_TABLES = [
    "listing_history", "responses", "staged_rows", "specialty_rules", "city_rules",
    "name_words", "crawl_runs",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(master="local[*]", shuffle_partitions=8, driver_memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        con.execute(f"create view {t} as select * from '{data_dir}/{t}.parquet'")
    return con


def normalize(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def rows_of(df) -> list:
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)


def sql_rows(data_dir: str, sql: str) -> list:
    return sorted((tuple(normalize(v) for v in r) for r in duck(data_dir).execute(sql).fetchall()), key=repr)
