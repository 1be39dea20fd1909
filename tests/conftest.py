"""Shared fixtures: one local Spark session and DuckDB views of the test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest

from critiq.session import build_session

PROJECT_TABLES = ["reviews", "businesses", "interactions", "rating_train", "rating_test"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="critiq-tests-")
    session = build_session(
        "local[4]", "critiq-tests", shuffle_partitions=4,
        extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
               "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tmp_root():
    return tempfile.mkdtemp(prefix="critiq-out-")


def duck(scale: str = "sf0.01"):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(data_dir(scale), f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def normalise(rows) -> list:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def spark_rows(df) -> list:
    return normalise(df.collect())


def duck_rows(con, sql: str) -> list:
    return normalise(con.execute(sql).fetchall())


def read_report(spark, path: str) -> str:
    """A text report's lines, read back in part-file order and joined with newlines."""
    from pyspark.sql import functions as F
    parts = (spark.read.text(path)
             .withColumn("_file", F.input_file_name())
             .withColumn("_pos", F.monotonically_increasing_id()))
    rows = parts.orderBy("_file", "_pos").select("value").collect()
    return "\n".join(r.value for r in rows)
