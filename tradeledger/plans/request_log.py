"""Applying the whole request log and publishing the books it leaves."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.operators import changes, posting, replay, settlement
from tradeledger.operators.ingest import Ingested, ingest_orders
from tradeledger.operators.sides import SALE, SIDES, Side
from tradeledger.plans.publish import (
    append_new, new_orders, new_rows, shaped, too_large, whole, with_new, with_orders, write_snapshot, written)
from tradeledger.session import exists
from tradeledger.sources.books import Books
from tradeledger.sources.requests import each_once
from tradeledger.sources.schemas import BOOK_TABLES, MONEY, SUM_MONEY

#: What is added up to compare two states of a table.
CONTROL_COLUMNS = {"inventory": "quantity_kg", "purchase_items": "quantity_kg", "sale_order_items": "quantity_kg",
                   "stock_movements": "quantity_kg", "purchases": "amount_paid", "sale_orders": "amount_paid",
                   "payments": "amount"}


def control_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of each table and the sum of its control column, rows that share an id counted once."""
    parts = []
    for name, df in tables.items():
        value = F.col(CONTROL_COLUMNS[name]) if name in CONTROL_COLUMNS else F.lit(None)
        once = df.select(F.col(df.columns[0]).alias("id"), value.cast(MONEY).alias("value")).groupBy("id").agg(F.first("value").alias("value"))
        parts.append(once.agg(F.count("*").alias("row_count"), F.sum("value").cast(SUM_MONEY).alias("control_total"))
                     .select(F.lit(name).alias("table_name"), "row_count", "control_total"))
    return reduce(DataFrame.unionByName, parts)


def _bookable(books: Books, side: Side, folder: str) -> Ingested:
    """New orders of a side; those with figures too large for the tables are refused."""
    done = ingest_orders(books, side, lambda df, name: written(df, folder, name))
    done.lines = written(done.lines, folder, f"log_{side.lines}")
    large = written(too_large(done).select("request_id", F.lit("too large to book").alias("_large")),
                    folder, f"large_{side.orders}")
    verdicts = done.verdicts.join(large, "request_id", "left").withColumn("reason", F.coalesce("reason", "_large"))
    return Ingested(verdicts, done.headers.join(large, "request_id", "left_anti"),
                    done.lines.join(large, "request_id", "left_anti"), done.rejects)


def _ledger_rows(movements: DataFrame, log: DataFrame, named: DataFrame) -> DataFrame:
    """Movements with the columns of the stock ledger, and the balance after each.

    ``named`` has the order or the note that a request's movements name.
    """
    edited = F.col("kind").isin("recount", "remove")
    return movements.join(log.select("request_id", "recorded_by", F.col("received_at").alias("created_at")), "request_id").join(
        named, "request_id", "left").select(
        F.when(edited, F.xxhash64(F.lit("edit"), "request_id")).otherwise(F.xxhash64(F.lit("posting"), "request_id", "line_no")).alias("id"),
        "request_id", "grain_id", "warehouse_id", "movement_type", "reference_id", "reference_no",
        F.col("delta").alias("quantity_kg"), "balance_after",
        F.coalesce("notes", "_note").alias("notes"), "recorded_by", "created_at", "seq", "line_no")


def publish_request_log(books: Books, folder: str) -> DataFrame:
    """Apply every request in arrival order, publish all book tables, and return their counts and control totals.

    Each request is judged against the books as all earlier ones left them (see
    ``operators.replay``).  The snapshot holds the eleven tables and ``applied_requests``, every
    request with the reason for its refusal, if it was refused; the manifest comes last.
    Requests that the given books list as applied are left out, so a rerun changes nothing.
    """
    spark, earlier = books.spark, books.path("applied_requests")
    log = books.requests.dropDuplicates(["request_id"])
    applied = spark.read.parquet(earlier) if exists(spark, earlier) else None
    if applied is not None:
        log = log.join(applied.select("request_id"), "request_id", "left_anti")
    # Sorted by kind, so that a step skips the pages with requests of other kinds.
    log = each_once(written(log.sortWithinPartitions("kind"), folder, "log"))
    now = books.with_tables(requests=log)
    ingested = {s.name: _bookable(now, s, folder) for s in SIDES}
    adjustments = posting.adjustment_requests(now)
    adjustments = written(adjustments.withColumn("reason", F.coalesce("reason", F.when(
        F.col("delta").try_cast(MONEY).isNull(), "too large to book"))), folder, "log_adjustments")
    commands = [posting.order_commands(ingested[s.name].lines, s) for s in SIDES]
    commands = reduce(DataFrame.unionByName, [*commands, posting.adjustment_commands(adjustments)])
    stock = replay.replay_stock(now, commands, adjustments)

    refused = stock.decisions.where("not accepted").select(F.col("cmd_id").alias("request_id"))
    deletions = written(changes.delete_sales(now), folder, "log_deletions")
    gone = deletions.where("accepted").select("target_id")
    tables, verdicts, payments = {}, [stock.verdicts], []
    named = [adjustments.select("request_id", F.col("notes").alias("_note"))]
    for side in SIDES:
        done = ingested[side.name]
        done.headers, done.lines = (df.join(refused, "request_id", "left_anti") for df in (done.headers, done.lines))
        heads = written(new_orders(now, side, done.headers), folder, f"new_{side.orders}")
        named.append(heads.select("request_id", F.col("id").alias("reference_id"), F.col("reference").alias("reference_no")))
        orders = replay.replay_orders(now, side, deletions if side is SALE else None)
        # ``heads`` are orders that the books lack, so they need no second look at the table.
        tables |= with_orders(now, side, done, heads) | {side.orders: orders.orders.unionByName(shaped(orders.orders, heads))}
        payments.append(settlement.payment_rows(orders.payments, side))
        verdicts.append(orders.verdicts)
        tables[side.parties] = replay.replayed_parties(now, side)
    named = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)
    moved = written(_ledger_rows(stock.movements, log, named), folder, "posted_movements")
    tables["sale_order_items"] = whole(tables["sale_order_items"]).join(gone, F.col("sale_id") == F.col("target_id"), "left_anti")
    rows = settlement.number_payments(now, reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), payments)).select(
        "*", F.xxhash64(F.lit("payment"), "request_id").alias("id"), F.col("received_at").alias("created_at"))
    tables["payments"] = append_new(books.payments, rows).join(
        gone, (F.col("transaction_id") == F.col("target_id")) & (F.col("direction") == SALE.direction), "left_anti")

    credit = settlement.buyer_credit_balances(now, payments[SIDES.index(SALE)]).withColumnRenamed("credit_balance", "_credit")
    paying = payments[SIDES.index(SALE)].select(F.col("party_id").alias("id")).distinct()
    tables["buyers"] = tables["buyers"].join(credit.join(paying, "id", "left_semi"), "id", "left").withColumn(
        "credit_balance", F.coalesce("_credit", "credit_balance").cast(MONEY)).select(books.buyers.columns)
    registered = written(changes.register_parties(now), folder, "log_parties")
    for side in SIDES:
        tables[side.parties] = tables[side.parties].unionByName(
            new_rows(books.table(side.parties), changes.new_parties(now, side, registered)))

    retired = written(replay.retired_sites(now, moved), folder, "log_sites")
    closed = retired.where("reason is null").select(F.col("target_id").alias("id"), F.lit(False).alias("_open"))
    ended = log.where("kind = 'deactivate_grain'").select(F.col("target_id").alias("id"), F.lit(False).alias("_open")).distinct()
    for name, off in (("warehouses", closed), ("grains", ended)):
        df = books.table(name)
        tables[name] = df.join(off, "id", "left").withColumn("is_active", F.coalesce("_open", "is_active")).select(df.columns)
    tables["inventory"] = stock.inventory.withColumn("quantity_kg", F.col("quantity_kg").cast(MONEY))
    tables["stock_movements"] = with_new(books, "stock_movements", moved)

    parties = changes.party_requests(now).select("request_id", "seq", "kind", "reason")
    verdicts += [replay.new_order_verdicts(now, stock.decisions, ingested), replay.named_verdicts(now), parties,
                 retired.select("request_id", "seq", F.lit("retire_warehouse").alias("kind"), "reason")]
    refusals = reduce(DataFrame.unionByName, verdicts).where("reason is not null").select("request_id", "reason")
    judged = log.select("request_id", "seq", "kind").join(refusals, "request_id", "left")
    write_snapshot({**{name: tables[name] for name in BOOK_TABLES},
                    "applied_requests": judged if applied is None else judged.unionByName(applied)}, folder, books)
    after = Books(spark, folder)
    return control_totals({name: after.table(name) for name in BOOK_TABLES})
