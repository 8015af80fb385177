"""Filtered lists: masters, orders, payments, stock and movements.

Optional filters combine with AND; a missing or empty argument adds none.
Filters are applied to the scanned table before any join, so Catalyst hands
them to the Parquet reader as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.operators.sides import PURCHASE, SALE, Side
from tradeledger.operators.views import inventory_rows, order_summary, payments_with_party
from tradeledger.sources.books import Books


def _given(value) -> bool:
    return value is not None and value != ""


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def active_grains(books: Books) -> DataFrame:
    """Active commodities as stored, by name in binary order, then id."""
    return books.grains.filter(F.col("is_active")).orderBy("name", "id")


def contains_pattern(search: str) -> str:
    """A LIKE pattern for 'contains search', keeping % and _ as wildcards.

    A backslash in the term is doubled so that it matches itself.
    """
    return "%" + search.replace("\\", "\\\\") + "%"


def search_parties(books: Books, table: str, columns: list[str], search: str | None = None,
                   region: str | None = None) -> DataFrame:
    """Active parties whose name, company or phone contains the term, any case."""
    df = books.table(table).filter(F.col("is_active"))
    if _given(search):
        pat = contains_pattern(search)
        hit = (F.col("full_name").ilike(pat) | F.col("company_name").ilike(pat)
               | F.col("phone").ilike(pat))
        df = df.filter(F.coalesce(hit, F.lit(False)))
    if _given(region):
        df = df.filter(F.col("region") == region)
    return df.select(*columns).orderBy("full_name", "id")


def search_suppliers(books: Books, search: str | None = "kwa", region: str | None = None) -> DataFrame:
    return search_parties(books, "suppliers", ["id", "code", "full_name", "company_name",
                                               "phone", "region", "rating"], search, region)


def search_buyers(books: Books, search: str | None = "ko",
                  region: str | None = "Upper Plains") -> DataFrame:
    return search_parties(books, "buyers", ["id", "code", "full_name", "company_name", "phone",
                                            "region", "credit_limit", "credit_balance"],
                          search, region)


def list_orders(books: Books, side: Side, status=None, start=None, end=None) -> DataFrame:
    """Order summaries by status and inclusive date range, newest first."""
    df = order_summary(books, side)
    if _given(status):
        df = df.filter(F.col("status") == status)
    if _given(start):
        df = df.filter(F.col(side.date_col) >= F.lit(_as_date(start)))
    if _given(end):
        df = df.filter(F.col(side.date_col) <= F.lit(_as_date(end)))
    return df.orderBy(F.desc(side.date_col), "id")


def list_purchases(books: Books, status="partial", start="2025-01-01",
                   end="2025-03-31") -> DataFrame:
    return list_orders(books, PURCHASE, status, start, end)


def list_sales(books: Books, status="pending", start="2025-06-01", end="2025-06-30") -> DataFrame:
    return list_orders(books, SALE, status, start, end)


def list_payments(books: Books, direction="inflow", party_type=None, method="mobile_money",
                  start="2025-10-01", end="2025-12-31") -> DataFrame:
    """Payments with party names, filtered, newest payment date first."""
    df = payments_with_party(books)
    for name, value in (("direction", direction), ("party_type", party_type),
                        ("method", method)):
        if _given(value):
            df = df.filter(F.col(name) == value)
    if _given(start):
        df = df.filter(F.col("payment_date") >= F.lit(_as_date(start)))
    if _given(end):
        df = df.filter(F.col("payment_date") <= F.lit(_as_date(end)))
    return (df.select("id", "reference", "direction", "party_type", "party_id", "party_name",
                      "transaction_ref", "amount", "method", "payment_date")
            .orderBy(F.desc("payment_date"), "id"))


def list_inventory(books: Books, warehouse_id=None, low_stock: bool = True) -> DataFrame:
    """Current stock rows, optionally for one site and only low rows."""
    df = inventory_rows(books)
    if _given(warehouse_id):
        df = df.filter(F.col("warehouse_id") == int(warehouse_id))
    if low_stock:
        df = df.filter(F.col("low_stock_alert"))
    return df.orderBy("grain", "id")


def list_movements(books: Books, grain_id=None, warehouse_id=1, movement_type=None,
                   start="2025-01-01", end="2025-06-30", limit: int = 50) -> DataFrame:
    """The newest movements with names, filtered by key, type and recording time.

    ``end`` is a day taken at 00:00 UTC, so later movements on that day are
    out.  Filters run before the de-duplication of repeated rows, which
    therefore only shuffles the selected movements.
    """
    m = books.stock_movements
    if _given(grain_id):
        m = m.filter(F.col("grain_id") == int(grain_id))
    if _given(warehouse_id):
        m = m.filter(F.col("warehouse_id") == int(warehouse_id))
    if _given(movement_type):
        m = m.filter(F.col("movement_type") == movement_type)
    if _given(start):
        m = m.filter(F.col("created_at") >= F.lit(dt.datetime.combine(_as_date(start), dt.time())))
    if _given(end):
        m = m.filter(F.col("created_at") <= F.lit(dt.datetime.combine(_as_date(end), dt.time())))
    m = m.dropDuplicates(["id"])
    g = books.grains.select(F.col("id").alias("gid"), F.col("name").alias("grain"))
    w = books.warehouses.select(F.col("id").alias("wid"), F.col("name").alias("warehouse"))
    return (m.join(g, m.grain_id == g.gid).join(w, m.warehouse_id == w.wid)
            .select("id", "grain_id", "grain", "warehouse_id", "warehouse", "movement_type",
                    "reference_no", "quantity_kg", "created_at")
            .orderBy(F.desc("created_at"), "id").limit(limit))


def lookup_ids(keys: DataFrame, table: DataFrame, key_col: str = "target_id") -> tuple[DataFrame, DataFrame]:
    """Split a table of keys into found rows and missing keys (semi/anti joins)."""
    found = table.join(keys, table.id == keys[key_col], "left_semi")
    missing = keys.join(table, keys[key_col] == table.id, "left_anti")
    return found, missing


SALE_TARGET_KINDS = ["pay_sale", "set_sale_status", "amend_sale", "delete_sale"]


def lookup_by_id(books: Books) -> DataFrame:
    """Sale ids named by sale requests, resolved against the sales."""
    keys = (books.requests.filter(F.col("kind").isin(SALE_TARGET_KINDS)
                                  & F.col("target_id").isNotNull())
            .select("target_id").distinct())
    sales = books.sale_orders.select(F.col("id").alias("sid"), "reference", "status")
    return keys.join(sales, keys.target_id == sales.sid, "left").select(
        "target_id", F.col("sid").isNotNull().alias("found"), "reference", "status")


def staff_roster(users: DataFrame) -> DataFrame:
    """Staff accounts, newest first; the password hash is never selected."""
    cols = ["id", "full_name", "email", "phone", "role", "is_active", "last_login_at"]
    newest = F.desc("created_at") if "created_at" in users.columns else F.desc("id")
    return users.orderBy(newest, "id").select(*[c for c in cols if c in users.columns])
