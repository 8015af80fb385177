"""Ready-to-run jobs: each takes a session and a folder of book tables.

Every function reads the tables it needs from ``folder`` (one Parquet file
per table, named after the table) and returns the job's result DataFrame
with its default parameters.  Jobs that write files write below the
session's checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tradeledger.functions import formatting as fmt
from tradeledger.operators import (
    changes, documents, figures, ingest, ledger, listings, margins, masters, posting, quality, rankings, reports,
    settlement, statements, views)
from tradeledger.operators.sides import PURCHASE, SALE
from tradeledger.plans import dashboard, publish, request_log
from tradeledger.session import ensure_utc, scratch_path
from tradeledger.sources import exports
from tradeledger.sources.books import Books, load_books as _load_books
from tradeledger.streaming import streams


def books_of(spark: SparkSession, folder: str) -> Books:
    ensure_utc(spark)
    return Books(spark, folder)


def _out_dir(spark: SparkSession, name: str) -> str:
    return scratch_path(spark, "exports", f"{name}-{uuid.uuid4().hex[:12]}")


# ---------------------------------------------------------------- dashboard

def overview(spark, folder):
    return reports.overview(books_of(spark, folder))


def overview_nested(spark, folder):
    return dashboard.overview_nested(books_of(spark, folder))


def sales_kpis(spark, folder):
    return reports.sales_kpis(books_of(spark, folder))


def purchase_kpis(spark, folder):
    return reports.purchase_kpis(books_of(spark, folder))


def inventory_kpis(spark, folder):
    return reports.inventory_kpis(books_of(spark, folder))


def outstanding_totals(spark, folder):
    return reports.outstanding_totals(books_of(spark, folder))


def profit_by_grain(spark, folder):
    return reports.profit_by_grain(books_of(spark, folder), fan_out=True)


def profit_by_grain_unfanned(spark, folder):
    return reports.profit_by_grain(books_of(spark, folder), fan_out=False)


def sales_trend(spark, folder):
    return reports.sales_trend(books_of(spark, folder))


def purchase_trend(spark, folder):
    return reports.purchase_trend(books_of(spark, folder))


def outstanding_receivables(spark, folder):
    return reports.outstanding_receivables(books_of(spark, folder))


def outstanding_payables(spark, folder):
    return reports.outstanding_payables(books_of(spark, folder))


def warehouse_stock(spark, folder):
    return reports.warehouse_stock(books_of(spark, folder))


def warehouse_utilization(spark, folder):
    return reports.warehouse_utilization(books_of(spark, folder))


def cash_position(spark, folder):
    return reports.cash_position(books_of(spark, folder))


def low_stock_count(spark, folder):
    return reports.low_stock_count(books_of(spark, folder))


def order_totals(spark, folder):
    return reports.order_totals(books_of(spark, folder))


def order_total_drift(spark, folder):
    return reports.order_total_drift(books_of(spark, folder))


def orders_in_period(spark, folder):
    return reports.orders_in_period(books_of(spark, folder))


def line_subtotals(spark, folder):
    return reports.line_subtotals(books_of(spark, folder))


def order_balances(spark, folder):
    return reports.order_balances(books_of(spark, folder))


# ---------------------------------------------------------------- views and lists

def current_inventory(spark, folder):
    return views.current_inventory(books_of(spark, folder))


def purchases_summary(spark, folder):
    return views.purchases_summary(books_of(spark, folder))


def sales_summary(spark, folder):
    return views.sales_summary(books_of(spark, folder))


def payments_with_party(spark, folder):
    return views.payments_with_party(books_of(spark, folder))


def active_grains(spark, folder):
    return listings.active_grains(books_of(spark, folder))


def search_suppliers(spark, folder):
    return listings.search_suppliers(books_of(spark, folder))


def search_buyers(spark, folder):
    return listings.search_buyers(books_of(spark, folder))


def list_purchases(spark, folder):
    return listings.list_purchases(books_of(spark, folder))


def list_sales(spark, folder):
    return listings.list_sales(books_of(spark, folder))


def list_payments(spark, folder):
    return listings.list_payments(books_of(spark, folder))


def list_inventory(spark, folder):
    return listings.list_inventory(books_of(spark, folder))


def list_movements(spark, folder):
    return listings.list_movements(books_of(spark, folder))


def lookup_by_id(spark, folder):
    return listings.lookup_by_id(books_of(spark, folder))


def top_grains(spark, folder):
    return rankings.top_grains(books_of(spark, folder))


def top_suppliers(spark, folder):
    return rankings.top_suppliers(books_of(spark, folder))


def top_buyers(spark, folder):
    return rankings.top_buyers(books_of(spark, folder))


def recent_sales(spark, folder):
    return rankings.recent_sales(books_of(spark, folder))


def recent_purchases(spark, folder):
    return rankings.recent_purchases(books_of(spark, folder))


# ---------------------------------------------------------------- documents

def sale_detail(spark, folder):
    return documents.sale_detail(books_of(spark, folder))


def purchase_detail(spark, folder):
    return documents.purchase_detail(books_of(spark, folder))


def warehouse_detail(spark, folder):
    return documents.warehouse_detail(books_of(spark, folder))


def supplier_profile(spark, folder):
    return documents.supplier_profile(books_of(spark, folder))


def buyer_profile(spark, folder):
    return documents.buyer_profile(books_of(spark, folder))


# ---------------------------------------------------------------- ledgers

def running_stock_balance(spark, folder):
    return ledger.running_stock_balance(books_of(spark, folder))


def inventory_snapshot(spark, folder):
    return ledger.inventory_snapshot(books_of(spark, folder))


def stock_reconciliation(spark, folder):
    return ledger.stock_reconciliation(books_of(spark, folder))


def stock_ledger(spark, folder):
    return ledger.stock_ledger(books_of(spark, folder))


def payment_progress(spark, folder):
    return settlement.payment_progress(books_of(spark, folder))


# ---------------------------------------------------------------- request log

def ingest_purchase_requests(spark, folder):
    return publish.publish_ingest(books_of(spark, folder), PURCHASE, _out_dir(spark, "purchases"))


def ingest_sale_requests(spark, folder):
    return publish.publish_ingest(books_of(spark, folder), SALE, _out_dir(spark, "sales"))


def normalize_quantities(spark, folder):
    return ingest.normalize_quantities(books_of(spark, folder))


def normalize_prices(spark, folder):
    return ingest.normalize_prices(books_of(spark, folder))


def order_quotes(spark, folder):
    return ingest.order_quotes(books_of(spark, folder))


def number_documents(spark, folder):
    return ingest.number_documents(books_of(spark, folder), PURCHASE)


def post_purchases(spark, folder):
    """Publishes the books with the purchased stock and returns the stock per pair."""
    posted = publish.publish_posting(books_of(spark, folder), _out_dir(spark, "posted_purchases"), ["purchase"])
    return posted.stock.select("grain_id", "warehouse_id", "quantity_kg", "reorder_level", "added_kg")


def post_sales(spark, folder):
    """Publishes the books after purchases and sales and returns the verdict of every sale."""
    posted = publish.publish_posting(books_of(spark, folder), _out_dir(spark, "posted_sales"), ["purchase", "sale"])
    return posted.decisions.where("kind = 'sale'").select(
        F.col("cmd_id").alias("request_id"), "seq", "accepted", "short_grain_id", "available_kg", "requested_kg")


def adjust_stock(spark, folder):
    """Publishes the books after manual adjustments and returns every verdict."""
    books = books_of(spark, folder)
    posted = publish.publish_posting(books, _out_dir(spark, "adjustments"), ["adjust"])
    return posting.adjustment_requests(books).select("request_id", "seq").join(
        posted.movements.select("request_id", "balance_after"), "request_id", "left").select(
        "request_id", "seq", F.col("balance_after").isNotNull().alias("accepted"), "balance_after")


def recount_stock(spark, folder):
    return publish.publish_recounts(books_of(spark, folder), _out_dir(spark, "recounts"))


def remove_stock(spark, folder):
    return publish.publish_removals(books_of(spark, folder), _out_dir(spark, "removals"))


def apply_request_log(spark, folder):
    """Publishes the books after the whole request log and returns every request with the reason for its refusal."""
    out = _out_dir(spark, "request_log")
    request_log.publish_request_log(books_of(spark, folder), out)
    return spark.read.parquet(f"{out}/applied_requests.parquet")


def request_log_totals(spark, folder):
    """Publishes the books after the whole request log and returns each table's count and control total."""
    return request_log.publish_request_log(books_of(spark, folder), _out_dir(spark, "request_log"))


def set_reorder_levels(spark, folder):
    return posting.set_reorder_levels(books_of(spark, folder))


def _published_payments(spark, folder, side):
    """Publishes the books with the accepted payments and returns the verdicts."""
    outcomes = publish.publish_payments(books_of(spark, folder), side, _out_dir(spark, f"{side.name}_payments"))
    return outcomes.select(settlement.VERDICT)


def apply_supplier_payments(spark, folder):
    return _published_payments(spark, folder, PURCHASE)


def apply_buyer_payments(spark, folder):
    return _published_payments(spark, folder, SALE)


def payment_ledger(spark, folder):
    return settlement.payment_ledger(books_of(spark, folder))


def buyer_credit_balances(spark, folder):
    return settlement.buyer_credit_balances(books_of(spark, folder))


def set_order_status(spark, folder):
    return changes.set_order_status(books_of(spark, folder))


def amend_sales(spark, folder):
    return publish.publish_amended_sales(books_of(spark, folder), _out_dir(spark, "amended_sales")).drop("updated_at")


def delete_sales(spark, folder):
    return publish.publish_deleted_sales(books_of(spark, folder), _out_dir(spark, "deleted_sales"))


def register_parties(spark, folder):
    return publish.publish_parties(books_of(spark, folder), _out_dir(spark, "parties"))


def assign_party_codes(spark, folder):
    return changes.assign_party_codes(books_of(spark, folder))


def patch_parties(spark, folder):
    return changes.patch_parties(books_of(spark, folder))


def deactivate_masters(spark, folder):
    return changes.deactivate_masters(books_of(spark, folder))


def apply_master_changes(spark, folder):
    """Publishes the new grains and warehouses with the rejects and returns the verdicts."""
    requested = spark.read.parquet(os.path.join(folder, "master_changes.parquet"))
    done = masters.apply_master_changes(books_of(spark, folder), requested)
    publish.write_snapshot({**done.tables, "rejected_changes": done.rejects}, _out_dir(spark, "masters"))
    return done.verdicts


def retire_warehouses(spark, folder):
    return publish.publish_retired_warehouses(books_of(spark, folder), _out_dir(spark, "retired_warehouses"))


# ---------------------------------------------------------------- formatting

def convert_bags(spark, folder):
    inv = books_of(spark, folder).inventory
    return inv.select("id", fmt.bags("quantity_kg").alias("quantity_bags"),
                      fmt.bags("reorder_level").alias("reorder_level_bags"))


def format_amounts(spark, folder):
    p = books_of(spark, folder).payments
    return p.select("id", fmt.currency("amount").alias("amount_text"))


def format_dates(spark, folder):
    s = books_of(spark, folder).sale_orders
    return s.select("id", fmt.short_date("sale_date").alias("sale_date_text"),
                    fmt.short_date("delivery_date").alias("delivery_date_text"))


def label_codes(spark, folder):
    p = books_of(spark, folder).payments
    return p.select("id", fmt.direction_label("direction").alias("direction_label"),
                    fmt.method_label("method").alias("method_label"))


def format_figures(spark, folder):
    return figures.format_figures(books_of(spark, folder))


# ---------------------------------------------------------------- quality

def check_required(spark, folder):
    return quality.check_required(books_of(spark, folder))


def check_domains(spark, folder):
    return quality.check_domains(books_of(spark, folder))


def check_unique(spark, folder):
    """Sets repeated rows apart from the earliest row of their key and returns the repeated keys."""
    books = books_of(spark, folder)
    publish.publish_checked(books, _out_dir(spark, "unique_rows"), ["unique"])
    return quality.check_unique(books)


def check_references(spark, folder):
    return quality.check_references(books_of(spark, folder))


def validate_books(spark, folder):
    """Writes valid and faulty rows of every table apart and returns the number of violations."""
    books = books_of(spark, folder)
    publish.publish_checked(books, _out_dir(spark, "checked_books"))
    return quality.validate_books(books)


# ---------------------------------------------------------------- sources and sinks

def load_books(spark, folder):
    return _load_books(books_of(spark, folder))


def register_report_views(spark, folder):
    return dashboard.register_report_views(books_of(spark, folder))


def report_column_widths(spark, folder):
    return exports.report_column_widths(views.sales_summary(books_of(spark, folder)), "Sales")


def export_json(spark, folder):
    docs = documents.sale_detail(books_of(spark, folder))
    return exports.export_json(docs, _out_dir(spark, "sale_documents"))


def export_bundle(spark, folder):
    b = books_of(spark, folder)
    unfiltered = dict(status=None, start=None, end=None)
    reports_ = {
        "Sales": (listings.list_orders(b, SALE, **unfiltered), "Sales"),
        "Purchases": (listings.list_orders(b, PURCHASE, **unfiltered), "Purchases"),
        "Payments": (listings.list_payments(b, direction=None, method=None, start=None,
                                            end=None), "Payments"),
        "Receivables": (reports.outstanding_receivables(b), "Receivables"),
        "Payables": (reports.outstanding_payables(b), "Payables"),
    }
    return exports.export_bundle(reports_, _out_dir(spark, "bundle"))


def export_reports(spark, folder):
    """Write all eleven layouts; returns (report, path, rows) per layout."""
    b = books_of(spark, folder)
    movements = ledger.running_stock_balance(b).join(
        b.stock_movements.dropDuplicates(["id"]).select("id", "movement_type", "reference_no",
                                                         "created_at"), on="id")
    g = b.grains.select(F.col("id").alias("grain_id"), F.col("name").alias("grain"))
    w = b.warehouses.select(F.col("id").alias("warehouse_id"), F.col("name").alias("warehouse"))
    movements = movements.join(g, on="grain_id").join(w, on="warehouse_id")
    ws = reports.warehouse_stock(b).join(
        reports.warehouse_utilization(b).select("id", "utilization_pct"), on="id")
    sources = {
        "Sales": views.sales_summary(b), "Purchases": views.purchases_summary(b),
        "Inventory_Stock": views.inventory_rows(b), "Inventory_Movements": movements,
        "Payments": views.payments_with_party(b),
        "Receivables": reports.outstanding_receivables(b),
        "Payables": reports.outstanding_payables(b), "Warehouses": ws,
        "Suppliers": b.suppliers, "Buyers": b.buyers, "Grains": b.grains,
    }
    out = _out_dir(spark, "reports")
    rows = []
    for layout, df in sources.items():
        rows.append((layout, *exports.export_report(df, layout, out)))
    return spark.createDataFrame(rows, "report string, path string, rows long")


# ---------------------------------------------------------------- accounts and prices

def staff_roster(spark, folder):
    return listings.staff_roster(spark.read.parquet(os.path.join(folder, "users.parquet")))


def fifo_sale_margins(spark, folder):
    return margins.fifo_sale_margins(books_of(spark, folder))


def party_audit_log(spark, folder):
    """Appends the changes to an audit table and returns it."""
    users = spark.read.parquet(os.path.join(folder, "users.parquet"))
    return publish.append_rows(changes.party_audit_log(books_of(spark, folder), users),
                               _out_dir(spark, "party_audit_log"), ["request_id", "field"])


def party_statements(spark, folder):
    return statements.party_statements(books_of(spark, folder))


def duplicate_parties(spark, folder):
    return publish.publish_merged_parties(books_of(spark, folder), _out_dir(spark, "merged_parties"))


def price_history(spark, folder):
    """Writes the price history as a table and returns it."""
    path = _out_dir(spark, "price_history")
    statements.price_history(books_of(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- streams

def _stream_state(spark, name: str) -> str:
    return scratch_path(spark, "streams", f"{name}-{uuid.uuid4().hex[:12]}")


def _source(books: Books, table: str) -> str:
    """A stored table as a stream source.  As a pattern, a single file will do; a plain path must be a folder."""
    folder, name = os.path.split(books.path(table))
    return os.path.join(folder, f"{{{name}}}")


def stream_order_totals(spark, folder):
    b = books_of(spark, folder)
    state = _stream_state(spark, "order_totals")
    sources = {s.name: _source(b, s.lines) for s in (PURCHASE, SALE)}
    return streams.stream_order_totals(spark, sources, state)


def stream_ingest_orders(spark, folder):
    b = books_of(spark, folder)
    state = _stream_state(spark, "ingest")
    return streams.stream_ingest_orders(spark, b, _source(b, "requests"), state)


def stream_settlement(spark, folder):
    b = books_of(spark, folder)
    state = _stream_state(spark, "settlement")
    return streams.stream_settlement(spark, b, _source(b, "requests"), state)


def stream_payment_ledger(spark, folder):
    b = books_of(spark, folder)
    state = _stream_state(spark, "payments")
    return streams.stream_payment_ledger(spark, b, _source(b, "requests"), state)


def stream_stock_ledger(spark, folder):
    b = books_of(spark, folder)
    state = _stream_state(spark, "stock")
    return streams.stream_stock_ledger(spark, b, _source(b, "requests"), state)
