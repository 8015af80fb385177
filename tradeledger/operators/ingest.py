"""Order requests into headers and lines, with validation and rejects.

A create request is accepted or rejected whole.  Line checks are made on
the exploded lines (the grain master is small and broadcast), then reduced
to one verdict per request with a map-side combined aggregate.  Amounts are
computed as the books store them: kilograms from the unrounded entered
quantity, rounded to 2 places; price to 4 places; subtotal to cents.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeledger.functions.money import (
    is_known_unit, line_subtotal, quantity_kg, stored_price, stored_quantity, to_input_number)
from tradeledger.operators.sequencing import document_number, number_rows, seq_ranges
from tradeledger.operators.sides import PURCHASE, SALE, Side
from tradeledger.sources.books import Books
from tradeledger.sources.requests import as_date, as_id, received_day, requests_of
from tradeledger.sources.schemas import MONEY, SUM_MONEY


@dataclass
class Ingested:
    """Outcome of ingesting one side's create requests."""
    verdicts: DataFrame   # request_id, seq, accepted, reason, line_count, total_kg, total_amount
    headers: DataFrame    # accepted order headers in the books' layout
    lines: DataFrame      # accepted order lines in the books' layout
    rejects: DataFrame    # rejected requests with their reason


def _items(orders: DataFrame, items: str, *columns: str) -> DataFrame:
    """One row per item, with its position from 0.

    For a plain ``posexplode`` Spark first filters out orders without items, which would parse every body again.
    """
    return orders.select(*columns, F.posexplode_outer(items).alias("pos", "it")).where("pos is not null")


def order_lines(requests: DataFrame, kinds: list[str]) -> DataFrame:
    """Every item of the order requests of some kinds, valid or not.

    One row per item: request columns, ``position`` (1-based) and the item's
    fields as given, numbers as ``decimal(21,8)``.
    """
    r = requests_of(requests, kinds)
    return (_items(r, "b.items", "request_id", "seq", "kind")
            .select("request_id", "seq", "kind", (F.col("pos") + 1).cast("int").alias("position"),
                    as_id(F.col("it.grain_id")).alias("grain_id"),
                    F.col("it.grain_id").isNull().alias("_no_grain"),
                    to_input_number(F.col("it.quantity")).alias("quantity"),
                    F.col("it.unit").alias("unit"),
                    to_input_number(F.col("it.price_per_kg")).alias("price_in"),
                    to_input_number(F.col("it.price_per_bag")).alias("price_per_unit"),
                    F.col("it.quality_grade").alias("quality_grade"),
                    F.col("it.notes").alias("notes")))


def normalize_quantities(books: Books) -> DataFrame:
    """Entered quantity and unit of every order-request line, as stored and in kg."""
    lines = order_lines(books.requests, ["create_purchase", "create_sale"])
    return lines.select("request_id", "position", "unit", "quantity",
                        stored_quantity("quantity").alias("quantity_stored"),
                        quantity_kg("quantity", "unit").alias("quantity_kg"))


def normalize_prices(books: Books) -> DataFrame:
    """Quote lines' price per entered unit as price per kilogram (4 places)."""
    from tradeledger.functions.money import price_per_kg
    lines = order_lines(books.requests, ["quote_sale"])
    return lines.select("request_id", "position", "unit", "price_per_unit",
                        price_per_kg("price_per_unit", "unit").alias("price_per_kg"))


def _fee(c: Column) -> Column:
    return F.coalesce(to_input_number(c), F.lit(0).cast("decimal(21,8)"))


def order_quotes(books: Books) -> DataFrame:
    """Estimate of each sale quote: quantity x unit price plus both fees.

    Computed inside each request's item array with ``aggregate``, so no
    line leaves its request and nothing is shuffled.
    """
    r = requests_of(books.requests, ["quote_sale"])
    items = F.coalesce(F.col("b.items"), F.array())
    zero = F.lit(0).cast("decimal(38,8)")
    product = F.aggregate(
        items, zero,
        lambda acc, it: (acc + F.coalesce(to_input_number(it["quantity"])
                                          * to_input_number(it["price_per_bag"]),
                                          F.lit(0))).cast("decimal(38,8)"))
    return r.select("request_id", F.size(items).cast("int").alias("line_count"),
                    F.round(product + _fee(F.col("b.tt_fee")) + _fee(F.col("b.misc_fee")), 2)
                    .cast(SUM_MONEY).alias("estimate"))


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    expr = F.lit(None).cast("string")
    for cond, reason in reversed(checks):
        expr = F.when(cond, F.lit(reason)).otherwise(expr)
    return expr


def ingest_orders(books: Books, side: Side, keep: Callable[[DataFrame, str], DataFrame] = lambda df, name: df) -> Ingested:
    """Validate create requests of one side and build headers and lines.

    A request is rejected whole when its party or site is absent or names
    no row (inactive rows count as present), when it has no items, or when
    any item lacks a known grain, has a quantity or price that is absent or
    not above zero, or names a unit outside kg, tonnes, bags and crates.
    New orders get hashed ids, which stay the same when the job is repeated and do
    not meet the numbers of orders in the books.

    A caller that uses several of the results can ``keep`` the checked lines and orders: it gets
    each table with a name, and returns it as stored.
    """
    kind = side.create_kind
    order_id = F.xxhash64(F.lit(kind), "request_id")
    req = requests_of(books.requests, [kind])
    heads = req.select(
        *[c for c in ("request_id", "seq", "received_at", "recorded_by")],
        as_id(F.col(f"b.{side.party_fk}")).alias("party_id"),
        F.col(f"b.{side.party_fk}").isNull().alias("_no_party"),
        as_id(F.col("b.warehouse_id")).alias("warehouse_id"),
        F.col("b.warehouse_id").isNull().alias("_no_site"),
        as_date(F.col(f"b.{side.date_col}")).alias("_date"),
        as_date(F.col(f"b.{side.second_date}")).alias(side.second_date),
        F.col("b.notes").alias("notes"),
        F.coalesce(F.size(F.col("b.items")), F.lit(0)).cast("int").alias("line_count"),
        F.col("b.items").alias("_items"))
    heads = heads.withColumn("line_count", F.greatest(F.col("line_count"), F.lit(0)))
    heads = heads.withColumn(side.date_col, F.coalesce(F.col("_date"), received_day())).drop("_date")

    parties = books.table(side.parties).select(F.col("id").alias("_pid"))
    sites = books.warehouses.select(F.col("id").alias("_wid"))
    heads = (heads.join(parties, heads.party_id == parties._pid, "left")
             .join(sites, heads.warehouse_id == sites._wid, "left"))

    lines = (_items(heads, "_items", "request_id", "seq", "warehouse_id")
             .select("request_id", "seq", "warehouse_id",
                     (F.col("pos") + 1).cast("int").alias("line_no"),
                     as_id(F.col("it.grain_id")).alias("grain_id"),
                     to_input_number(F.col("it.quantity")).alias("q_in"),
                     F.col("it.unit").alias("unit"),
                     to_input_number(F.col("it.price_per_kg")).alias("p_in"),
                     F.col("it.quality_grade").alias("quality_grade"),
                     F.col("it.notes").alias("notes")))
    grains = books.grains.select(F.col("id").alias("_gid"))
    lines = lines.join(grains, lines.grain_id == grains._gid, "left")
    line_reason = _first_reason([
        (F.col("grain_id").isNull(), "missing grain_id"),
        (F.col("_gid").isNull(), "unknown grain"),
        (F.col("q_in").isNull(), "missing quantity"),
        (F.col("q_in") <= 0, "quantity not above zero"),
        (F.col("p_in").isNull(), "missing price_per_kg"),
        (F.col("p_in") <= 0, "price not above zero"),
        (~is_known_unit("unit"), "unknown unit"),
        (stored_quantity("q_in").isNull() | quantity_kg("q_in", "unit").isNull(),
         "quantity out of range"),
        (stored_price("p_in").isNull(), "price out of range"),
    ])
    lines = (lines.withColumn("_bad", line_reason)
             .withColumn("quantity", stored_quantity("q_in"))
             .withColumn("quantity_kg", quantity_kg("q_in", "unit"))
             .withColumn("price_per_kg", stored_price("p_in"))
             .withColumn("subtotal", line_subtotal("quantity_kg", "price_per_kg", SUM_MONEY))
             .withColumn("unit", F.coalesce(F.col("unit"), F.lit("kg"))))
    lines = keep(lines.drop("_gid", "q_in", "p_in"), f"checked_{side.lines}")
    per_request = lines.groupBy(F.col("request_id").alias("_rid")).agg(
        F.min_by(F.struct("line_no", "_bad"), F.when(F.col("_bad").isNotNull(), F.col("line_no")))
        .alias("_first_bad"),
        F.count(F.col("_bad")).alias("_n_bad"),
        F.sum("quantity_kg").alias("_kg"), F.sum("subtotal").alias("_amount"))

    v = heads.join(per_request, heads.request_id == per_request._rid, "left")
    bad_line = F.when(F.col("_n_bad") > 0, F.format_string(
        "item %d: %s", F.col("_first_bad.line_no"), F.col("_first_bad._bad")))
    head_reasons = F.array(
        F.when(F.col("_no_party") | F.col("party_id").isNull(), F.lit(f"missing {side.party_fk}"))
        .when(F.col("_pid").isNull(), F.lit(f"unknown {side.party}")),
        F.when(F.col("_no_site") | F.col("warehouse_id").isNull(), F.lit("missing warehouse_id"))
        .when(F.col("_wid").isNull(), F.lit("unknown warehouse")),
        F.when(F.col("line_count") == 0, F.lit("no items")),
        bad_line)
    reasons = F.array_compact(head_reasons)
    v = v.withColumn("reason", F.when(F.size(reasons) > 0, F.array_join(reasons, "; ")))
    v = keep(v.withColumn("accepted", F.col("reason").isNull()).drop("_items", "_first_bad"), f"checked_{side.orders}")
    verdicts = v.select(
        "request_id", "seq", "accepted", "reason", "line_count",
        F.when(F.col("accepted"), F.col("_kg")).cast(SUM_MONEY).alias("total_kg"),
        F.when(F.col("accepted"), F.col("_amount")).cast(SUM_MONEY).alias("total_amount"))

    ok = v.filter(F.col("accepted"))
    headers = ok.select(
        order_id.alias("id"), "request_id", "seq", "received_at",
        F.col("party_id").alias(side.party_fk), "warehouse_id", "recorded_by",
        side.date_col, side.second_date,
        F.lit("pending").alias("status"),
        F.col("_amount").cast(SUM_MONEY).alias("total_amount"),
        F.lit(0).cast(MONEY).alias("amount_paid"), "notes",
        F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"))
    ok_ids = ok.select(F.col("request_id").alias("_ok"))
    acc_lines = (lines.join(ok_ids, lines.request_id == ok_ids._ok, "left_semi")
                 .select(F.xxhash64(F.lit(side.name), "request_id", "line_no").alias("id"),
                         order_id.alias(side.line_fk),
                         "request_id", "seq", "warehouse_id", "line_no", "grain_id", "quantity",
                         "unit", "quantity_kg", "price_per_kg", "subtotal",
                         *(["quality_grade"] if side is PURCHASE else []), "notes"))
    rejects = v.filter(~F.col("accepted")).select(
        "request_id", "seq", F.lit(kind).alias("kind"), "reason")
    return Ingested(verdicts, headers, acc_lines, rejects)


def ingest_purchase_requests(books: Books) -> DataFrame:
    return ingest_orders(books, PURCHASE).verdicts


def ingest_sale_requests(books: Books) -> DataFrame:
    return ingest_orders(books, SALE).verdicts


def number_documents(books: Books, side: Side = PURCHASE, accepted: DataFrame | None = None,
                     existing: int | None = None) -> DataFrame:
    """Gap-free references for accepted new orders, continuing the count.

    The i-th accepted request in ``seq`` order gets n = existing rows + i;
    the year is the UTC year the request was received.
    """
    if accepted is None:
        accepted = ingest_orders(books, side).headers
    numbered = number_rows(accepted.select("request_id", "seq", "received_at"),
                           ["seq", "request_id"], "n",
                           ranges=seq_ranges(books.requests.filter(F.col("kind") == side.create_kind)))
    if existing is None:
        count = books.table(side.orders).agg(F.count(F.lit(1)).alias("_existing"))
        numbered = numbered.crossJoin(count).withColumn("n", F.col("n") + F.col("_existing"))
    else:
        numbered = numbered.withColumn("n", F.col("n") + F.lit(existing))
    return numbered.select("request_id", "seq", "n",
                           document_number(side.prefix, F.year("received_at"), F.col("n"))
                           .alias("reference"))


__all__ = ["Ingested", "ingest_orders", "ingest_purchase_requests", "ingest_sale_requests",
           "normalize_quantities", "normalize_prices", "order_quotes", "number_documents",
           "order_lines"]
