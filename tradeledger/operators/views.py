"""The standard joined views of the books.

Master tables (grains, warehouses) are small and joined as they are: with
adaptive execution on, Spark measures them and broadcasts them, so the fact
side is never shuffled for these joins.  Party tables grow with the business
and are left to the planner (sort-merge or broadcast after measuring).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.functions.money import balance_due
from tradeledger.operators.sides import PURCHASE, SALE, Side
from tradeledger.sources.books import Books


def inventory_rows(books: Books) -> DataFrame:
    """Inventory rows of active grains at any existing site, with names.

    ``low_stock_alert`` is true when a non-null reorder level is reached,
    so an empty row with level 0 alerts; a null level never alerts.
    """
    grains = books.grains.filter(F.col("is_active")).select(
        F.col("id").alias("g_id"), F.col("name").alias("grain"), "variety")
    sites = books.warehouses.select(F.col("id").alias("w_id"),
                                    F.col("name").alias("warehouse"), "region")
    inv = books.inventory
    return (inv.join(grains, inv.grain_id == grains.g_id)
            .join(sites, inv.warehouse_id == sites.w_id)
            .select("id", "grain_id", "warehouse_id", "grain", "variety", "warehouse",
                    "region", "quantity_kg", "reorder_level",
                    F.coalesce(F.col("quantity_kg") <= F.col("reorder_level"),
                               F.lit(False)).alias("low_stock_alert"),
                    "last_updated"))


def current_inventory(books: Books) -> DataFrame:
    """Stock of active grains at every warehouse, by grain name then id."""
    return (inventory_rows(books)
            .select("id", "grain", "variety", "warehouse", "region", "quantity_kg",
                    "reorder_level", "low_stock_alert", "last_updated")
            .orderBy("grain", "id"))


def order_summary(books: Books, side: Side) -> DataFrame:
    """Every order of a side with party name and phone, site name and balance.

    Orders whose party or site is missing drop out (inner joins).
    """
    orders = books.table(side.orders)
    parties = books.table(side.parties).select(
        F.col("id").alias("p_id"), F.col("full_name").alias(side.party),
        F.col("phone").alias(f"{side.party}_phone"))
    sites = books.warehouses.select(F.col("id").alias("w_id"),
                                    F.col("name").alias("warehouse"))
    return (orders.join(parties, orders[side.party_fk] == parties.p_id)
            .join(sites, orders.warehouse_id == sites.w_id)
            .select("id", "reference", side.party, f"{side.party}_phone", "warehouse",
                    side.date_col, "status", "total_amount", "amount_paid",
                    balance_due().alias("balance_due")))


def at_known_sites(books: Books, orders: DataFrame) -> DataFrame:
    """The orders whose site exists."""
    sites = books.warehouses.select(F.col("id").alias("w_id"))
    return orders.join(sites, orders.warehouse_id == sites.w_id, "left_semi")


def purchases_summary(books: Books) -> DataFrame:
    return order_summary(books, PURCHASE)


def sales_summary(books: Books) -> DataFrame:
    return order_summary(books, SALE)


PAYMENT_COLUMNS = ["id", "reference", "direction", "party_type", "party_id",
                   "transaction_id", "transaction_ref", "amount", "method",
                   "payment_date", "bank_reference", "notes", "created_at"]


def payments_with_party(books: Books) -> DataFrame:
    """Every payment with its party's name; the party type picks the table.

    Buyers and suppliers are unioned into one (type, id, name) lookup and
    joined once on both columns, so a shared id never mixes the two.
    """
    parties = (books.buyers.select(F.lit("buyer").alias("pt"), F.col("id").alias("pid"),
                                   F.col("full_name").alias("party_name"))
               .unionByName(books.suppliers.select(
                   F.lit("supplier").alias("pt"), F.col("id").alias("pid"),
                   F.col("full_name").alias("party_name"))))
    pay = books.payments.select(*PAYMENT_COLUMNS)
    return (pay.join(parties, (pay.party_type == parties.pt) & (pay.party_id == parties.pid),
                     "left")
            .select(*PAYMENT_COLUMNS, "party_name"))
