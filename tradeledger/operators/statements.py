"""Account statements, price history and parties that were registered twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeledger.operators.sequencing import running_sum
from tradeledger.operators.sides import SIDES
from tradeledger.sources.books import Books
from tradeledger.sources.schemas import MONEY, PRICE, SUM_MONEY

PRICE_HISTORY_SQL = """
with lines as (
    select i.grain_id, 'buy' price_type, p.purchase_date effective_date, i.quantity_kg kg, i.price_per_kg price
    from purchase_items i join purchases p on p.id = i.purchase_id where p.status <> 'cancelled'
    union all
    select i.grain_id, 'sell', s.sale_date, i.quantity_kg, i.price_per_kg
    from sale_order_items i join sale_orders s on s.id = i.sale_id where s.status <> 'cancelled')
select grain_id, price_type, effective_date,
    cast((2 * sum(cast(kg * price * 1000000 as hugeint)) + sum(cast(kg * 100 as hugeint)))
         // (2 * sum(cast(kg * 100 as hugeint))) / 10000 as decimal(12, 4)) price_per_kg
from lines group by all having sum(kg) > 0
"""

PARTY_STATEMENTS_SQL = """
with entries as (
    select 'buyer' side, buyer_id party_id, 'order' entry_type, id entry_id, sale_date entry_date, reference,
        total_amount amount, seq from sale_orders where status <> 'cancelled'
    union all
    select 'supplier', supplier_id, 'order', id, purchase_date, reference, total_amount, seq
    from purchases where status <> 'cancelled'
    union all
    select party_type, party_id, 'payment', id, payment_date, reference,
        case when (party_type = 'buyer') = (direction = 'inflow') then -amount else amount end, seq
    from payments)
select e.side, e.party_id, coalesce(b.full_name, s.full_name) party_name, entry_type, entry_id, entry_date, e.reference,
    amount, sum(amount) over (partition by e.side, e.party_id order by entry_date, entry_type, seq, entry_id
                              rows unbounded preceding) balance_after
from entries e left join buyers b on e.side = 'buyer' and b.id = e.party_id
left join suppliers s on e.side = 'supplier' and s.id = e.party_id
"""


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def price_history(books: Books) -> DataFrame:
    """What each grain was bought and sold for per day, averaged over kilograms.

    Lines of cancelled orders and lines without an order are left out, and so
    are days whose kilograms do not add up to more than 0.
    """
    parts = []
    for side, price_type in zip(SIDES, ("buy", "sell")):
        orders = (books.table(side.orders).where("status <> 'cancelled'")
                  .select(F.col("id").alias(side.line_fk), F.col(side.date_col).alias("effective_date")))
        parts.append(books.table(side.lines).join(orders, side.line_fk).select(
            "grain_id", F.lit(price_type).alias("price_type"), "effective_date", "quantity_kg", "price_per_kg"))
    value = F.sum((F.col("quantity_kg") * F.col("price_per_kg")).cast("decimal(28,6)"))
    return (_union(parts).groupBy("grain_id", "price_type", "effective_date")
            .agg(value.alias("value"), F.sum("quantity_kg").alias("kg")).where("kg > 0")
            .select("grain_id", "price_type", "effective_date",  # in whole 1/10000, so that it is rounded once
                    (F.expr("(2 * cast(value * 1000000 as decimal(38,0)) + cast(kg * 100 as decimal(30,0)))"
                            " div (2 * cast(kg * 100 as decimal(30,0)))").cast("decimal(20,0)") / 10000)
                    .cast(PRICE).alias("price_per_kg")))


def party_statements(books: Books) -> DataFrame:
    """Orders and payments of every party in date order, with the balance after each.

    Orders add to what is owed, payments take from it, refunds add again.  Balances
    are summed by ranges of days first, so a party with very many entries is
    not one task's work.
    """
    parts = []
    for side in SIDES:
        owed = F.when(F.col("direction") == side.direction, -F.col("amount")).otherwise(F.col("amount"))
        names = books.table(side.parties).select(F.col("id").alias("party_id"), F.col("full_name").alias("party_name"))
        orders = books.table(side.orders).where("status <> 'cancelled'").select(
            F.col(side.party_fk).alias("party_id"), F.lit("order").alias("entry_type"), F.col("id").alias("entry_id"),
            F.col(side.date_col).alias("entry_date"), "reference", F.col("total_amount").alias("amount"), "seq")
        payments = books.payments.where(F.col("party_type") == side.party_type).select(
            "party_id", F.lit("payment").alias("entry_type"), F.col("id").alias("entry_id"),
            F.col("payment_date").alias("entry_date"), "reference", owed.cast(MONEY).alias("amount"), "seq")
        parts.append(orders.unionByName(payments).join(names, "party_id", "left")
                     .withColumn("side", F.lit(side.party_type)))
    entries = _union(parts).withColumn("day", F.unix_date("entry_date").cast("long"))
    summed = running_sum(entries, ["side", "party_id"], ["day", "entry_type", "seq", "entry_id"], "amount",
                         "balance_after", seq_col="day")
    return summed.select("side", "party_id", "party_name", "entry_type", "entry_id", "entry_date", "reference", "amount",
                         F.col("balance_after").cast(SUM_MONEY).alias("balance_after"))


def clean_name(name: Column) -> Column:
    """Lower case, without outer white space and with single inner spaces."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def clean_phone(phone: Column) -> Column:
    """The digits alone, a leading country code 233 as 0."""
    return F.regexp_replace(F.regexp_replace(phone, "[^0-9]", ""), "^233", "0")


def duplicate_parties(books: Books) -> DataFrame:
    """For every party the record that is kept for it, and how many orders move there.

    Parties of a side are the same if cleaned name and phone agree and neither is
    empty; the smallest id is kept.
    """
    parts = []
    for side in SIDES:
        rows = books.table(side.parties).select("id", clean_name(F.col("full_name")).alias("name"),
                                                clean_phone(F.col("phone")).alias("digits"))
        groups = (rows.where("name <> '' and digits <> ''").groupBy("name", "digits")
                  .agg(F.min("id").alias("kept_id"), F.count("*").alias("group_size")))
        found = rows.join(groups, ["name", "digits"], "left").select(
            "id", F.coalesce("kept_id", "id").alias("kept_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"))
        moved = found.where("id <> kept_id").select("id")
        orders = (books.table(side.orders).select(F.col(side.party_fk).alias("id")).join(moved, "id", "left_semi")
                  .groupBy("id").agg(F.count("*").alias("orders_moved")))
        parts.append(found.join(orders, "id", "left").select(
            F.lit(side.party_type).alias("side"), "id", "kept_id", "group_size",
            F.coalesce("orders_moved", F.lit(0)).cast("long").alias("orders_moved")))
    return _union(parts)


def merged_party_tables(books: Books, duplicates: DataFrame) -> dict[str, DataFrame]:
    """The books with each group of ``duplicate_parties`` merged into its kept record.

    Orders, payments and buyers' credit move there; the other records stay, inactive.
    """
    tables, payments = {}, books.payments
    for side in SIDES:
        moved = duplicates.where((F.col("side") == side.party_type) & (F.col("id") != F.col("kept_id"))).select(
            F.col("id").alias("_from"), F.col("kept_id").alias("_to")).dropDuplicates(["_from"])
        orders, parties = books.table(side.orders), books.table(side.parties)
        tables[side.orders] = orders.join(moved, F.col(side.party_fk) == F.col("_from"), "left").withColumn(
            side.party_fk, F.coalesce("_to", side.party_fk)).select(orders.columns)
        payments = payments.join(moved, (F.col("party_type") == side.party_type) & (F.col("party_id") == F.col("_from")),
                                 "left").withColumn("party_id", F.coalesce("_to", "party_id")).drop("_from", "_to")
        merged = parties.join(moved, F.col("id") == F.col("_from"), "left")
        if "credit_balance" in parties.columns:
            credit = merged.where("_to is not null").groupBy(F.col("_to").alias("id")).agg(
                F.sum("credit_balance").alias("_credit"))
            merged = merged.join(credit, "id", "left").withColumn("credit_balance", F.when(
                F.col("_to").isNotNull(), F.lit(0)).when(F.col("_credit").isNotNull(), F.coalesce(
                    "credit_balance", F.lit(0)) + F.col("_credit")).otherwise(F.col("credit_balance")).cast(MONEY))
        tables[side.parties] = merged.withColumn("is_active", F.col("is_active") & F.col("_to").isNull()).select(parties.columns)
    return {**tables, "payments": payments}
