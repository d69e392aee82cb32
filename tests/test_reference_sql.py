"""Each analysis with a DuckDB reference statement returns the same rows and columns."""

from __future__ import annotations

import duckdb
import pytest

import reelstats.queries as Q
from reelstats.plans.reference_sql import reference_sql, reference_sql_names
from reelstats.sources.tables import TABLE_SCHEMAS, table_path
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for name in TABLE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(sf001, name)}')")
    return con


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, sf001, duck, name):
    expected = duck.execute(reference_sql(name)).fetchall()
    columns = [d[0] for d in duck.description]
    df = getattr(Q, name)(spark, sf001)
    assert df.columns == columns
    assert_same_rows([tuple(r) for r in df.collect()], expected)
