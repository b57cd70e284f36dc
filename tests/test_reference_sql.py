"""Each job with a reference SQL file returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from ticketlake.plans.sql import reference_sql, reference_sql_names
from tests.compare import assert_same_rows
from tests.jobs import job

TABLES = ("request_store", "agency_dim", "request_feed", "request_pages")


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.sql(sql).fetchall(), [d[0] for d in con.sql(sql).description]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, data_dir, dataset, name):
    root = f"{data_dir}/{dataset}"
    expected, expected_cols = duckdb_rows(root, reference_sql(name))
    df = job(name)(spark, root)
    assert df.columns == expected_cols
    assert_same_rows(df.collect(), expected, f"{name} on {dataset}")
