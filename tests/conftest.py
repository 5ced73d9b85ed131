"""Shared fixtures: one local Spark session and DuckDB views over the sample tables.

TEST_DATA_DIR must name the folder that holds the sample folders (sf0.001,
sf0.01, sf0.1 and the small 'odd' copy with nulls and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from courtside.sources.raw import RAW_TABLES

SAMPLE_TABLES = tuple(RAW_TABLES) + ("conversations", "team_conferences")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="courtside-test-")
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck():
    """DuckDB connections with the raw tables of each sample folder as views."""
    cache: dict[str, duckdb.DuckDBPyConnection] = {}

    def get(sample: str) -> duckdb.DuckDBPyConnection:
        if sample not in cache:
            con = duckdb.connect()
            con.execute("SET TimeZone='UTC'")
            for t in SAMPLE_TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM "
                            f"read_parquet('{data_dir(sample)}/{t}.parquet')")
            cache[sample] = con
        return cache[sample]
    return get
