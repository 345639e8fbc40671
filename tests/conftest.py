"""Shared fixtures: one local Spark session and DuckDB views over the sample tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table directories is given by
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tessera.session import build_session

TABLES = ["trip_lines", "wiki_lines", "book_lines", "search_queries", "page_categories",
          "fare_bands"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 8, extra={"spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get(
            "spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-test-"))
    yield session


@pytest.fixture(scope="session")
def tables_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(tables_dir):
    import duckdb
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    yield con
    con.close()
