"""Jobs compared with SQL statements of their expected result, run by DuckDB over the same tables."""

import duckdb
import pytest

from commitlake.operators import api, harvest as harvest_ops
from commitlake.plans import harvest
from helpers import plain

TABLES = ["commit_records", "archive_records", "api_responses", "harvest_orgs"]


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(rows):
    return sorted((tuple(plain(v) if not isinstance(v, tuple) else v for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("job,sql", [
    (harvest.api_status_summary, api.API_STATUS_SUMMARY_SQL),
    (harvest.api_refetch_history, api.API_REFETCH_HISTORY_SQL),
    (harvest.harvest_listing_status, harvest_ops.HARVEST_LISTING_STATUS_SQL),
])
def test_against_sql(spark, data_dir, job, sql):
    got = _norm([plain(r) for r in job(spark, data_dir).collect()])
    want = _norm(_duck(data_dir, sql))
    assert got == want
