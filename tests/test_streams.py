"""Each stream equals its batch job, over several micro-batches and a restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tradeledger.operators import ingest, posting, reports
from tradeledger.operators.sides import PURCHASE, SALE, SIDES
from tradeledger.sources.books import Books
from tradeledger.streaming import streams


@pytest.fixture(scope="module")
def books(spark, small_folder):
    return Books(spark, small_folder)


def _inbox(books, table, root, parts=3):
    path = os.path.join(root, f"inbox_{table}")
    books.table(table).repartition(parts).write.mode("overwrite").parquet(path)
    return path


def _set(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_stock_stream_equals_batch_across_restart(spark, books):
    root = tempfile.mkdtemp(prefix="stream-test-")
    inbox = _inbox(books, "requests", root, parts=4)
    state = os.path.join(root, "state")
    streams.stream_stock_ledger(spark, books, inbox, state, max_files=1)
    # A restart over the same inbox and checkpoint adds nothing.
    got = streams.stream_stock_ledger(spark, books, inbox, state, max_files=2)
    expected = streams.batch_stock_verdicts(books)
    cols = ["request_id", "kind", "accepted"]
    assert _set(got, cols) == _set(expected, cols)


def test_ingest_stream_equals_batch(spark, books):
    root = tempfile.mkdtemp(prefix="stream-test-")
    got = streams.stream_ingest_orders(spark, books, _inbox(books, "requests", root),
                                       os.path.join(root, "state"), max_files=1)
    parts = [ingest.ingest_orders(books, s).verdicts for s in (PURCHASE, SALE)]
    expected = parts[0].unionByName(parts[1])
    cols = ["request_id", "accepted", "total_amount"]
    assert _set(got, cols) == _set(expected, cols)


def test_order_totals_stream_equals_batch(spark, books):
    root = tempfile.mkdtemp(prefix="stream-test-")
    sources = {s.name: _inbox(books, s.lines, root) for s in SIDES}
    got = streams.stream_order_totals(spark, sources, os.path.join(root, "state"), max_files=1)
    expected = reports.order_totals(books).filter(F.col("line_count") > 0)
    assert _set(got.withColumnRenamed("order_id", "id"), ["side", "id", "total_amount", "line_count"]) \
        == _set(expected, ["side", "id", "total_amount", "line_count"])


def test_stock_stream_keeps_balances_and_shortages(spark, books):
    root = tempfile.mkdtemp(prefix="stream-")
    streams.stream_stock_ledger(spark, books, _inbox(books, "requests", root), os.path.join(root, "s"), max_files=1)
    lines = streams.stock_movements(spark, os.path.join(root, "s"))
    cmds, _ = posting.stock_commands(books)
    batch = posting.post_stock(books, cmds, posting.opening_stock(books))
    columns = ["cmd_id", "line_no", "balance_after"]
    assert sorted(map(tuple, lines.filter("accepted").select(columns).collect())) == sorted(
        map(tuple, batch.movements.select(columns).collect()))
    short = ["cmd_id", "short_grain_id", "available_kg", "requested_kg"]
    assert sorted(map(tuple, lines.filter("not accepted").select(short).distinct().collect())) == sorted(
        map(tuple, batch.decisions.filter("not accepted").select(short).collect()))
