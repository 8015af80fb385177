"""Plan checks: filters reach the scan, no row-at-a-time Python anywhere."""

import pytest

from tradeledger import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filter_reaches_the_scan(spark, small_folder):
    text = plan_text(jobs.sales_kpis(spark, small_folder))
    assert "PushedFilters" in text and "sale_date" in text.split("PushedFilters")[1][:400]


def test_movement_filters_reach_the_scan(spark, small_folder):
    text = plan_text(jobs.list_movements(spark, small_folder))
    pushed = text.split("PushedFilters")[1][:600]
    assert "warehouse_id" in pushed and "created_at" in pushed


def test_scan_reads_only_needed_columns(spark, small_folder):
    text = plan_text(jobs.sales_trend(spark, small_folder))
    schema = text.split("ReadSchema")[1][:300]
    assert "buyer_id" not in schema and "notes" not in schema


@pytest.mark.parametrize("name", ["overview", "profit_by_grain", "sale_detail", "buyer_profile",
                                  "running_stock_balance", "validate_books",
                                  "ingest_sale_requests"])
def test_no_row_at_a_time_python(spark, small_folder, name):
    text = plan_text(getattr(jobs, name)(spark, small_folder))
    assert "BatchEvalPython" not in text


def test_profit_never_joins_lines_to_lines(spark, small_folder):
    df = jobs.profit_by_grain(spark, small_folder)
    logical = df._jdf.queryExecution().optimizedPlan().toString()
    # Both line tables are aggregated before any join.
    assert logical.count("Aggregate") >= 2
