"""The reference-SQL comparison over the odd sample: nulls, repeated rows, repeated keys."""

from __future__ import annotations

import duckdb
import pytest

from conftest import TABLES, data_dir
from tessera.plans import catalog
from test_reference_sql import CASES


@pytest.fixture(scope="module")
def odd_duck():
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir('odd')}/{name}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables_match_reference_sql(name, spark, odd_duck):
    from compare import assert_same_rows
    actual = getattr(catalog, name)(spark, data_dir("odd")).toPandas()
    assert_same_rows(actual, odd_duck.execute(CASES[name]).df())
