"""Each job that ships a SQL statement of its result returns exactly the rows DuckDB computes from
the same raw tables."""

import glob
import os

import duckdb
import pytest

from roamledger.plans import margin, usage_jobs
from roamledger.sql import oracle_statements
from tests.helpers import normalise

JOBS = {
    "sku_canonicalize": usage_jobs.sku_canonicalize,
    "legacy_order_clean": margin.legacy_order_clean,
    "tokopedia_settlement_clean": margin.tokopedia_settlement_clean,
    "area_label_parse": usage_jobs.area_label_parse,
    "area_rate_lookup": usage_jobs.area_rate_lookup,
    "interval_trim": usage_jobs.interval_trim,
}


def test_every_statement_has_a_job():
    assert set(oracle_statements()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_statement(spark, data_dir, name):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        table = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(oracle_statements()[name])
    expected = normalise(rel.fetchall())
    df = JOBS[name](spark, data_dir)
    assert [c for c in df.columns] == list(rel.columns)
    got = normalise([tuple(r) for r in df.collect()])
    assert got == expected
