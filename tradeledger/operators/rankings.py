"""Top-k rankings and the newest orders for the dashboard.

Every ranking is an ``orderBy(...).limit(k)``, which Spark runs as a
per-task top-k followed by one merge (``TakeOrderedAndProject``): no full
sort of the facts.  Ties are always broken by a key so results are stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.functions.money import balance_due, line_subtotal
from tradeledger.functions.period import DEFAULT_DAYS, in_period, live
from tradeledger.operators.sides import PURCHASE, SALE, Side
from tradeledger.operators.views import at_known_sites, order_summary
from tradeledger.sources.books import Books
from tradeledger.sources.schemas import SUM_MONEY


def top_grains(books: Books, as_of=None, days: int = DEFAULT_DAYS, k: int = 5) -> DataFrame:
    """Grains with the highest revenue from lines of live period sales."""
    sales = (books.sale_orders.filter(live() & in_period("sale_date", as_of, days))
             .select(F.col("id").alias("sid")))
    lines = books.sale_order_items
    per_grain = (lines.join(sales, lines.sale_id == sales.sid, "left_semi")
                 .groupBy("grain_id")
                 .agg(F.sum(line_subtotal(kind=SUM_MONEY)).alias("rev"), F.sum("quantity_kg").alias("kg")))
    g = books.grains.select(F.col("id").alias("gid"), F.col("name").alias("grain"))
    return (per_grain.join(g, per_grain.grain_id == g.gid)
            .groupBy("grain")
            .agg(F.sum("rev").cast(SUM_MONEY).alias("revenue"),
                 F.sum("kg").cast(SUM_MONEY).alias("quantity_kg"))
            .orderBy(F.desc("revenue"), "grain").limit(k))


def top_parties(books: Books, side: Side, k: int = 10, with_outstanding: bool = False) -> DataFrame:
    """Parties grouped by name and phone with the largest live order value.

    Orders are reduced per party id first (map-side), so a party holding a
    large share of the orders never concentrates rows in one task.
    """
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("v"),
            F.sum("amount_paid").alias("p")]
    if with_outstanding:
        aggs.append(F.sum(balance_due()).alias("o"))
    per_party = books.table(side.orders).filter(live()).groupBy(side.party_fk).agg(*aggs)
    parties = books.table(side.parties).select(F.col("id").alias("pid"), "full_name", "phone")
    out_aggs = [F.sum("n").alias("total_orders"),
                F.sum("v").cast(SUM_MONEY).alias("total_value"),
                F.sum("p").cast(SUM_MONEY).alias("total_paid")]
    if with_outstanding:
        out_aggs.append(F.sum("o").cast(SUM_MONEY).alias("total_outstanding"))
    return (per_party.join(parties, per_party[side.party_fk] == parties.pid)
            .groupBy(F.col("full_name").alias(side.party), "phone").agg(*out_aggs)
            .orderBy(F.desc("total_value"), side.party, "phone").limit(k))


def top_suppliers(books: Books, k: int = 10) -> DataFrame:
    return top_parties(books, PURCHASE, k)


def top_buyers(books: Books, k: int = 10) -> DataFrame:
    return top_parties(books, SALE, k, with_outstanding=True)


def recent_orders(books: Books, side: Side, k: int = 5) -> DataFrame:
    """The k newest orders by business date, any status, ties by id.

    Orders whose party or site is missing take no place.  The k are chosen by
    keys and dates alone; only they are joined to names.
    """
    newest = [F.desc(side.date_col), F.asc("id")]
    orders = books.table(side.orders)
    keys = at_known_sites(books, orders.select("id", side.date_col, side.party_fk, "warehouse_id"))
    parties = books.table(side.parties).select(F.col("id").alias("p_id"))
    first = (keys.join(parties, keys[side.party_fk] == parties.p_id, "left_semi")
             .orderBy(*newest).limit(k).select(F.col("id").alias("o_id")))
    chosen = orders.join(first, orders.id == first.o_id, "left_semi")
    return order_summary(books.with_tables(**{side.orders: chosen}), side).orderBy(*newest).limit(k)


def recent_sales(books: Books, k: int = 5) -> DataFrame:
    return recent_orders(books, SALE, k)


def recent_purchases(books: Books, k: int = 5) -> DataFrame:
    return recent_orders(books, PURCHASE, k)
