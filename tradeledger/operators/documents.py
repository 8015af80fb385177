"""Nested documents: orders with lines and payments, sites with stock,
parties with their latest orders.

Child rows are gathered per parent with ``collect_list`` (one shuffle by the
parent key, with the partial lists built map-side) and put in a fixed order
with ``array_sort``, then attached to the parents with a left join; a parent
without children gets an empty array, never null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.functions.money import line_subtotal
from tradeledger.operators.sides import PURCHASE, SALE, Side
from tradeledger.operators.views import at_known_sites, order_summary
from tradeledger.sources.books import Books


def _cmp(a: Column, b: Column) -> Column:
    return F.when(a < b, F.lit(-1)).when(a > b, F.lit(1)).otherwise(F.lit(0))


def ordered(arr: Column, keys: list[tuple[str, bool]]) -> Column:
    """Sort an array of structs by several fields, each ascending or not.

    Nulls sort last.  Keys should end with a unique field so the order is
    total and results are deterministic.
    """
    def comparator(x: Column, y: Column) -> Column:
        expr = None
        for field, asc in reversed(keys):
            a, b = x[field], y[field]
            c = (F.when(a.isNull() & b.isNull(), F.lit(0)).when(a.isNull(), F.lit(1))
                 .when(b.isNull(), F.lit(-1))
                 .otherwise(_cmp(a, b) if asc else _cmp(b, a)))
            expr = c if expr is None else F.when(c != 0, c).otherwise(expr)
        return expr
    return F.array_sort(arr, comparator)


def empty_if_null(c: str, element_type: str) -> Column:
    return F.coalesce(F.col(c), F.expr(f"cast(array() as array<{element_type}>)"))


def _struct_type(df: DataFrame, c: str) -> str:
    return df.schema[c].dataType.elementType.simpleString()


def attach(parents: DataFrame, parent_key: str, children: DataFrame, child_key: str,
           name: str) -> DataFrame:
    """Left-join an array column (already aggregated per key) onto parents."""
    etype = _struct_type(children, name)
    kids = children.withColumnRenamed(child_key, "_k")
    return (parents.join(kids, parents[parent_key] == kids["_k"], "left").drop("_k")
            .withColumn(name, empty_if_null(name, etype)))


def order_detail(books: Books, side: Side) -> DataFrame:
    """Every order summary with its lines and its payments of the side's direction."""
    summary = order_summary(books, side)
    g = books.grains.select(F.col("id").alias("gid"), F.col("name").alias("grain_name"),
                            "variety")
    lines = books.table(side.lines)
    items = (lines.join(g, lines.grain_id == g.gid)
             .groupBy(side.line_fk)
             .agg(F.collect_list(F.struct(
                 "id", "line_no", "grain_id", "grain_name", "variety", "quantity", "unit",
                 "quantity_kg", "price_per_kg", line_subtotal().alias("subtotal"))).alias("items"))
             .withColumn("items", ordered(F.col("items"), [("line_no", True), ("id", True)])))
    pays = (books.payments.filter((F.col("direction") == side.direction)
                                  & F.col("transaction_id").isNotNull())
            .groupBy("transaction_id")
            .agg(F.collect_list(F.struct("id", "reference", "amount", "method",
                                         "payment_date")).alias("payments"))
            .withColumn("payments", ordered(F.col("payments"),
                                            [("payment_date", False), ("id", True)])))
    out = attach(summary, "id", items, side.line_fk, "items")
    return attach(out, "id", pays, "transaction_id", "payments")


def sale_detail(books: Books) -> DataFrame:
    """Every sale as one document: summary, lines, inflow payments newest first."""
    return order_detail(books, SALE)


def purchase_detail(books: Books) -> DataFrame:
    """Every purchase as one document: summary, lines, outflow payments."""
    return order_detail(books, PURCHASE)


def warehouse_detail(books: Books) -> DataFrame:
    """Every warehouse (active or not) with its stock rows by grain name."""
    g = books.grains.select(F.col("id").alias("gid"), F.col("name").alias("grain"), "variety")
    inv = books.inventory
    stock = (inv.join(g, inv.grain_id == g.gid)
             .groupBy("warehouse_id")
             .agg(F.collect_list(F.struct(
                 F.col("grain"), F.col("id").alias("_inv_id"), "variety", "quantity_kg",
                 "reorder_level", "last_updated")).alias("stock"))
             .withColumn("stock", F.transform(
                 ordered(F.col("stock"), [("grain", True), ("_inv_id", True)]),
                 lambda s: F.struct(s["grain"].alias("grain"), s["variety"].alias("variety"),
                                    s["quantity_kg"].alias("quantity_kg"),
                                    s["reorder_level"].alias("reorder_level"),
                                    s["last_updated"].alias("last_updated")))))
    w = books.warehouses.select("id", "name", "location", "region", "capacity_kg", "is_active")
    return attach(w, "id", stock, "warehouse_id", "stock")


def party_profile(books: Books, side: Side, n: int = 10) -> DataFrame:
    """Every party with the n newest orders of any party of the same name.

    Each party's own n newest at existing sites are kept before names are joined to them.

    The filter ``row_number() <= n`` lets Spark keep only the first n rows
    per name inside each task before the shuffle (a window group limit), so
    a name with a large share of the orders sends at most n rows per task.
    """
    newest = Window.partitionBy(side.party_fk).orderBy(F.desc(side.date_col), F.asc("id"))
    orders = (at_known_sites(books, books.table(side.orders)).withColumn("_own", F.row_number().over(newest))
              .filter(F.col("_own") <= n).drop("_own"))
    summary = order_summary(books.with_tables(**{side.orders: orders}), side)
    w = Window.partitionBy(side.party).orderBy(F.desc(side.date_col), F.asc("id"))
    latest = (summary.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
              .groupBy(F.col(side.party).alias("_name"))
              .agg(F.collect_list(F.struct(
                  F.col("_rn"), "id", "reference", "warehouse", side.date_col, "status",
                  "total_amount", "balance_due")).alias("hist")))
    field = "recent_purchases" if side is PURCHASE else "recent_sales"
    latest = latest.select("_name", F.transform(
        F.array_sort(F.col("hist")),
        lambda s: F.struct(*[s[c].alias(c) for c in (
            "id", "reference", "warehouse", side.date_col, "status", "total_amount",
            "balance_due")])).alias(field))
    parties = books.table(side.parties).select("id", "code", "full_name", "phone", "is_active")
    return attach(parties, "full_name", latest, "_name", field)


def supplier_profile(books: Books, n: int = 10) -> DataFrame:
    return party_profile(books, PURCHASE, n)


def buyer_profile(books: Books, n: int = 10) -> DataFrame:
    return party_profile(books, SALE, n)
