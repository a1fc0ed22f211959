"""Shared fixtures: one local Spark session, the test table folders and a DuckDB connection."""

from __future__ import annotations

import math
import os

import pytest

from cadenza.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "cadenza-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "6g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck_views(data_dir: str):
    import duckdb
    from cadenza.sources.tables import TABLE_NAMES
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value, places: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist(), places)
    return value


def normalized_rows(rows, places: int = 5) -> list:
    out = [tuple(_norm(v, places) for v in row) for row in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]
