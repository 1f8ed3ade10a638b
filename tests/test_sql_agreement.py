"""Every job with an independent DuckDB statement returns the same rows,
on the sample tables and on the odd copy (nulls, repeats, repeated keys)."""

from __future__ import annotations

import pytest

from starloom import jobs
from starloom.plans import duckdb_sql
from tests.compare import assert_same, duck

STATEMENTS = duckdb_sql.statements()
NO_AUDIT = {"clean_customers", "clean_products", "clean_sales", "clean_demographics",
            "clean_locations", "clean_categories"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def con(spark, folder, tmp_path_factory):
    con = duck(folder)
    for name in ("clean_customers", "clean_products"):
        path = str(tmp_path_factory.mktemp("clean") / name)
        getattr(jobs, name)(spark, folder).drop("dwh_create_date").write.parquet(path)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}/*.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, folder, con, name):
    df = getattr(jobs, name)(spark, folder)
    if name in NO_AUDIT:
        df = df.drop("dwh_create_date")
    assert_same(df, con, STATEMENTS[name])
