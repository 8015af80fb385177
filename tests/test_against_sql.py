"""Reports against plain SQL restatements run in DuckDB on the same files."""

import decimal
import os

import duckdb
import pytest

from tradeledger import jobs
from tradeledger.oracle import ORACLE_SQL
from tradeledger.sources.schemas import BOOK_TABLES


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.0001"))
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(small_folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in BOOK_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(small_folder, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, small_folder, duck, name):
    got = getattr(jobs, name)(spark, small_folder)
    expected = duck.execute(ORACLE_SQL[name]).fetchall()
    got_rows = [tuple(r) for r in got.collect()]
    assert len(got_rows) == len(expected)
    assert _rows(got_rows) == _rows(expected)
