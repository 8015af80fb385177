"""Publishing results as new snapshots of the books.

A job that changes tables writes them to a new snapshot folder and a manifest
last, so a reader either sees a finished snapshot or none; the folder that
was read is never changed.  New rows of a stored table are written on their own, and
the manifest names them beside the parts that the table had before, so booking
ten orders does not copy the ledger.  ``Books(spark, folder)`` reads a snapshot
as complete books, tables that did not change included; the older folders must
stay for that, until ``write_snapshot`` is given whole tables again.
Appends are idempotent: rows whose key is already in the table are not added
again, so rerunning a job over the same requests adds nothing twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tradeledger.operators import changes, posting, quality, settlement, statements
from tradeledger.operators.ingest import Ingested, ingest_orders, number_documents
from tradeledger.operators.sides import SALE, SIDES, Side
from tradeledger.session import exists
from tradeledger.sources.books import Books
from tradeledger.sources.requests import distinct_requests
from tradeledger.sources.schemas import ALL_TABLES, BOOK_TABLES, MONEY, TABLE_SCHEMAS


#: Tables of a snapshot that are written at the same time.
WRITERS = 4


def shaped(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows with the columns of a table; those they lack are null."""
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in table.schema])


def new_rows(table: DataFrame, rows: DataFrame, key: str = "id") -> DataFrame:
    """Those rows whose key the table does not hold yet, with the table's columns.

    The keys of a stored table compress so well that Spark would take them for small and broadcast them all.
    """
    stored_keys = table.select(F.col(key).alias("_k")).hint("merge")
    return shaped(table, rows.join(stored_keys, F.col(key) == F.col("_k"), "left_anti"))


def append_new(table: DataFrame, rows: DataFrame, key: str = "id") -> DataFrame:
    """The table plus those rows whose key it does not hold yet."""
    return table.unionByName(new_rows(table, rows, key))


@dataclass
class Added:
    """Rows for a stored table whose parts stay where they are."""
    table: DataFrame
    rows: DataFrame
    parts: list[str]


def with_new(books: Books, name: str, rows: DataFrame) -> Added:
    """A book table with those rows added whose id it lacks."""
    table = books.table(name)
    return Added(table, new_rows(table, rows), books.parts(name))


def whole(table: DataFrame | Added) -> DataFrame:
    return table.table.unionByName(table.rows) if isinstance(table, Added) else table


def append_rows(rows: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Add to the table at ``path`` the rows whose key it lacks, and return all of it."""
    spark = rows.sparkSession
    if exists(spark, path):
        rows = rows.join(spark.read.parquet(path).select(*key), key, "left_anti").select(*rows.columns)
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def written(df: DataFrame, folder: str, name: str) -> DataFrame:
    """A table written under ``folder``, as read back, so that what follows does not compute it again."""
    path = os.path.join(folder, f"{name}.parquet")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_snapshot(tables: dict[str, DataFrame | Added], folder: str, books: Books | None = None) -> None:
    """Write changed tables under ``folder`` (one sub-folder each), manifest last.

    The folder must be a new one: tables that exist are an error, never replaced.  The
    manifest has for each table the rows written now and the paths that hold all of
    it, also for the tables of ``books`` that did not change.  A few tables are written at a
    time, so that one with little work does not leave the machines idle.
    """
    paths, counts = {}, []
    files = {name: f"{name}.added" if isinstance(table, Added) and table.parts else name for name, table in tables.items()}
    with ThreadPoolExecutor(WRITERS) as pool:
        waiting = {name: pool.submit(written, table.rows if files[name] != name else whole(table), folder, files[name])
                   for name, table in tables.items()}
    for name, done in waiting.items():
        rows = done.result()
        counts.append(rows.agg(F.count(F.lit(1))).select(F.lit(name), "*"))
        paths[name] = [*(tables[name].parts if files[name] != name else []), os.path.join(folder, f"{files[name]}.parquet")]
    counts = dict(map(tuple, reduce(DataFrame.union, counts).collect()))  # one row a table
    for name in ALL_TABLES if books else []:
        if name not in paths:
            paths[name] = books.parts(name)
    spark = rows.sparkSession
    spark.createDataFrame([(name, counts.get(name, 0), p) for name, p in paths.items()],
                          "table_name string, row_count long, paths array<string>").coalesce(1).write.json(
        os.path.join(folder, "_manifest"))


def publish(books: Books, results: DataFrame, folder: str,
            changed: Callable[[DataFrame], dict[str, DataFrame | Added]]) -> DataFrame:
    """Write a job's results and the tables that ``changed`` derives from them; return the results."""
    results = written(results, folder, "results")
    write_snapshot(changed(results), folder, books)
    return results


def stored(done: Ingested, side: Side, folder: str) -> Ingested:
    """Ingested orders with headers and lines written once, for all that follows."""
    return replace(done, headers=written(done.headers, folder, f"log_{side.orders}"),
                   lines=written(done.lines, folder, f"log_{side.lines}"))


def too_large(done: Ingested) -> DataFrame:
    """Requests of accepted orders with a total or kilograms that the tables cannot hold, and which of them."""
    def over(df: DataFrame, column: str, what: str) -> DataFrame:
        return df.where(F.col(column).try_cast(MONEY).isNull()).select(
            "request_id", "seq", F.lit(f"{what} too large to book").alias("reason"))
    both = over(done.headers, "total_amount", "total").union(over(done.lines, "quantity_kg", "kilograms"))
    return both.groupBy("request_id", "seq").agg(F.max("reason").alias("reason"))


def new_orders(books: Books, side: Side, headers: DataFrame) -> DataFrame:
    """Those orders that the books lack, with references that continue the count."""
    fresh = headers.join(books.table(side.orders).select("id"), "id", "left_anti")
    return fresh.join(number_documents(books, side, accepted=fresh).select("request_id", "reference"), "request_id")


def with_orders(books: Books, side: Side, done: Ingested, heads: DataFrame) -> dict[str, Added]:
    """The side's order and line tables with new orders added."""
    lines = done.lines.join(heads.select(F.col("id").alias(side.line_fk), "created_at"), side.line_fk)
    return {side.orders: with_new(books, side.orders, heads), side.lines: with_new(books, side.lines, lines)}


def publish_ingest(books: Books, side: Side, folder: str) -> DataFrame:
    """Book accepted orders with their lines, quarantine the rest, return every verdict.

    Accepted headers get their PUR-/SAL- references in arrival order,
    continuing the count of existing orders; their date defaults to the day
    the request was received, status pending and nothing paid.  Accepted orders too
    large for the tables are quarantined too.  A rerun over the published books adds nothing.
    """
    def changed(verdicts: DataFrame) -> dict[str, DataFrame | Added]:
        orders = stored(done, side, folder)
        large = written(too_large(orders), folder, f"large_{side.orders}")
        heads = new_orders(books, side, orders.headers.join(large, "request_id", "left_anti"))
        refused = verdicts.where("not accepted").select("request_id", "seq", "reason").unionByName(large)
        return {**with_orders(books, side, orders, written(heads, folder, f"new_{side.orders}")),
                f"{side.orders}_quarantine": refused.select(
                    "request_id", "seq", F.lit(side.create_kind).alias("kind"), "reason")}

    done = ingest_orders(books, side)
    return publish(books, done.verdicts, folder, changed)


@dataclass
class Posted:
    """What ``publish_posting`` wrote."""
    decisions: DataFrame   # cmd_id, seq, kind, accepted, short_grain_id, available_kg, requested_kg
    movements: DataFrame   # the new movements with request_id and balance_after
    stock: DataFrame       # stock per pair with the kilograms added


STOCK_KINDS = ("purchase", "sale", "adjust")


def publish_posting(books: Books, folder: str, kinds: Sequence[str] = STOCK_KINDS) -> Posted:
    """Post order and adjustment requests of some kinds and publish the changed books.

    Writes a snapshot with: the new inventory (changed rows stamped with the
    time of their last movement), the stock ledger with one movement per
    accepted line or adjustment, accepted purchases
    and sales with their lines and references appended, and the rejected
    requests.  Requests whose movements are in the ledger are not posted again; refused
    ones have none, so a rerun judges them by the stock of that time.  Where a movement or the
    new stock is too large for the tables, the stored stock of that grain and site stays
    as it was, and its movements go to ``stock_movements_quarantine`` instead of the ledger.
    """
    adjustments = posting.adjustment_requests(books)
    ingested = {side: stored(ingest_orders(books, side), side, folder) for side in SIDES if side.name in kinds}
    commands = [posting.order_commands(done.lines, side) for side, done in ingested.items()]
    if "adjust" in kinds:
        commands.append(posting.adjustment_commands(adjustments))
    movement_id = F.xxhash64(F.lit("posting"), "cmd_id", "line_no")
    todo = (reduce(DataFrame.unionByName, commands).withColumn("id", movement_id)
            .join(books.stock_movements.select("id"), "id", "left_anti").drop("id"))
    done = posting.post_stock(books, todo, posting.opening_stock(books), guarded=set(kinds) != {"purchase"})
    decisions = written(done.commands.select("cmd_id", "seq", "kind").distinct().join(done.decisions, "cmd_id"),
                        folder, "decisions")
    accepted = decisions.filter("accepted").select(F.col("cmd_id").alias("request_id"))

    # The order or note that a movement names.
    named = adjustments.select("request_id", F.lit(None).cast("long").alias("reference_id"),
                               F.lit(None).cast("string").alias("reference_no"), "notes")
    tables = {}
    for side, orders in ingested.items():
        headers = orders.headers.join(accepted, "request_id", "left_semi")
        heads = written(new_orders(books, side, headers.join(too_large(orders), "request_id", "left_anti")),
                        folder, f"new_{side.orders}")
        tables |= with_orders(books, side, orders, heads)
        booked = append_new(books.table(side.orders), heads).select(F.col("id").alias("reference_id"), "reference")
        named = named.unionByName(headers.select("request_id", F.col("id").alias("reference_id"))
                                  .join(booked, "reference_id", "left")
                                  .select("request_id", "reference_id", F.col("reference").alias("reference_no"),
                                          F.lit(None).cast("string").alias("notes")))
    stamps = distinct_requests(books.requests).select("request_id", "recorded_by", F.col("received_at").alias("created_at"))
    # The stored ledger has no balance column, so the new movements are also kept on their own with it.
    movements = written(
        done.movements.withColumn("id", movement_id).withColumnRenamed("cmd_id", "request_id")
        .join(stamps, "request_id").join(named, "request_id", "left")
        .select("id", "request_id", "grain_id", "warehouse_id", "movement_type", "reference_id", "reference_no",
                F.col("delta").alias("quantity_kg"), "balance_after", "notes", "recorded_by", "created_at", "seq", "line_no"),
        folder, "posted_movements")
    stock = written(done.inventory, folder, "posted_stock")
    over = F.col("quantity_kg").try_cast(MONEY).isNull()
    full = written(movements.where(over).select(*posting.KEY).union(stock.where(over).select(*posting.KEY)).distinct(),
                   folder, "overflowing_stock")
    last_move = movements.groupBy(*posting.KEY).agg(F.max("created_at").alias("_moved"))
    inventory = stock.join(full, posting.KEY, "left_anti").join(last_move, posting.KEY, "left").select(
        F.coalesce("id", F.xxhash64(*posting.KEY)).alias("id"), *reversed(posting.KEY),
        F.col("quantity_kg").cast(MONEY).alias("quantity_kg"), "reorder_level",
        F.coalesce("_moved", "last_updated").alias("last_updated")).unionByName(
        books.inventory.join(full, posting.KEY, "left_semi"))
    rejected = decisions.filter("not accepted").withColumnRenamed("cmd_id", "request_id").withColumn(
        "reason", F.lit("not enough stock"))
    if "adjust" in kinds:
        rejected = rejected.unionByName(adjustments.where("reason is not null").select(
            "request_id", "seq", F.lit("adjust").alias("kind"), F.lit(False).alias("accepted"), "reason"), True)
    write_snapshot({"inventory": inventory, **tables,
                    "stock_movements": with_new(books, "stock_movements", movements.join(full, posting.KEY, "left_anti")),
                    "stock_movements_quarantine": movements.join(full, posting.KEY, "left_semi"),
                    "rejected_stock_requests": rejected}, folder, books)
    return Posted(decisions, movements, stock)


def publish_payments(books: Books, side: Side, folder: str) -> DataFrame:
    """Settle a side's payment requests, publish the changed books, return every outcome.

    The snapshot holds the payments with the new ones, the orders with what is paid and
    their status, for sales the buyers' credit balances, and the rejected attempts
    with a reason.  Requests whose payment is already in the books are left out, so a
    rerun over published books adds nothing.
    """
    payment_id = F.xxhash64(F.lit("payment"), "request_id")
    open_requests = books.requests.filter(F.col("kind") == side.pay_kind).join(
        books.payments.select(F.col("id").alias("_booked")), payment_id == F.col("_booked"), "left_anti")
    path = os.path.join(folder, "payment_outcomes")
    settlement.settle(books.with_tables(requests=open_requests), side).outcomes.write.parquet(path)
    outcomes = books.spark.read.parquet(path)
    accepted = outcomes.filter("accepted")

    rows = settlement.number_payments(books, settlement.payment_rows(accepted, side))
    last = accepted.groupBy(F.col("target_id").alias("id")).agg(F.max_by(
        F.struct("amount_paid_after", "status_after", "received_at"), F.struct("seq", "request_id")).alias("_l"))
    orders = books.table(side.orders)
    new_values = {"amount_paid": "_l.amount_paid_after", "status": "_l.status_after", "updated_at": "_l.received_at"}
    paid = orders.join(last, "id", "left").select(*[
        F.coalesce(new_values[c], c).cast(orders.schema[c].dataType).alias(c) if c in new_values else F.col(c)
        for c in orders.columns])
    tables = {"payments": with_new(books, "payments", rows.withColumn("id", payment_id)
                                   .withColumn("created_at", F.col("received_at"))),
              side.orders: paid, "rejected_payments": outcomes.filter("not accepted").select(
                  "request_id", "seq", "target_id", "amount", "reason")}
    if side is SALE:
        credit = settlement.buyer_credit_balances(books, accepted)
        buyers = books.buyers
        changed = accepted.select(F.col("party_id").alias("id")).distinct()
        credit = credit.join(changed, "id", "left_semi").withColumnRenamed("credit_balance", "_credit")
        tables["buyers"] = buyers.join(credit, "id", "left").withColumn(
            "credit_balance", F.coalesce("_credit", "credit_balance").cast(MONEY)).select(buyers.columns)
    write_snapshot(tables, folder, books)
    return outcomes


def _refused(verdicts: DataFrame, reason: str) -> DataFrame:
    return verdicts.filter("not accepted").select("request_id", "seq", F.lit(reason).alias("reason"))


def publish_recounts(books: Books, folder: str) -> DataFrame:
    """Apply stock recounts, log what they changed, return every verdict."""
    return publish(books, posting.recount_stock(books), folder, lambda done: {
        "inventory": posting.inventory_after_recounts(books, done),
        "stock_movements": with_new(books, "stock_movements", posting.recount_movements(books, done)),
        "rejected_recounts": _refused(done, "unknown stock row or negative quantity")})


def publish_removals(books: Books, folder: str) -> DataFrame:
    """Remove stock rows, log what they still held, return every verdict."""
    return publish(books, posting.remove_stock(books), folder, lambda done: {
        "inventory": posting.inventory_after_removal(books, done),
        "stock_movements": with_new(books, "stock_movements", posting.remove_movements(books, done)),
        "rejected_removals": _refused(done, "no such stock row")})


def publish_deleted_sales(books: Books, folder: str) -> DataFrame:
    """Delete sales with their lines and payments; stock, ledger and credit stay."""
    return publish(books, changes.delete_sales(books), folder, lambda done: changes.deleted_sales_tables(books, done))


def publish_retired_warehouses(books: Books, folder: str) -> DataFrame:
    return publish(books, changes.retire_warehouses(books), folder, lambda done: {
        "warehouses": changes.retired_warehouses_table(books, done)})


def publish_amended_sales(books: Books, folder: str) -> DataFrame:
    """Amend sales, keep the refused amendments with their reasons, return every sale."""
    return publish(books, changes.amend_sales(books), folder, lambda done: {
        "sale_orders": changes.amended_sales_table(books, done),
        "rejected_amendments": changes.amend_requests(books).where("reason is not null").select(
            "request_id", "seq", "target_id", "reason")})


def publish_parties(books: Books, folder: str) -> DataFrame:
    """Add accepted suppliers and buyers to the books, return every verdict."""
    return publish(books, changes.register_parties(books), folder, lambda done: {
        **{s.parties: with_new(books, s.parties, changes.new_parties(books, s, done)) for s in SIDES},
        "rejected_parties": changes.party_requests(books).where("reason is not null").select(
            "request_id", "seq", "kind", "reason")})


def publish_merged_parties(books: Books, folder: str) -> DataFrame:
    """Merge parties that were registered more than once; return the record kept for each."""
    return publish(books, statements.duplicate_parties(books), folder, lambda done: statements.merged_party_tables(books, done))


def publish_checked(books: Books, folder: str, rules: Sequence[str] = quality.RULES) -> None:
    """Write every book table with its valid rows and its faulty rows, with their reasons, apart.

    Each table is written once, in the folders ``state=valid`` and ``state=faulty``.
    """
    for name in BOOK_TABLES:
        (quality.with_faults(books, name, rules).withColumn(
            "state", F.when(F.size("faults") == 0, "valid").otherwise("faulty"))
         .write.partitionBy("state").parquet(os.path.join(folder, f"{name}.parquet")))


def publish_import(spark: SparkSession, name: str, path: str, fmt: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Bring a book table kept as CSV or JSON lines into a snapshot, with unreadable rows apart.

    Returns the table with its declared types, and ``<name>_rejects``: the text of
    each row that is broken or has a value of the wrong type.  Every row is in one of the two.
    The text is parsed once with all its columns, as Spark checks only the columns it reads.
    """
    schema = StructType([*TABLE_SCHEMAS[name].fields, StructField("unreadable", StringType())])
    parsed = written(spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
                     .option("columnNameOfCorruptRecord", "unreadable").format(fmt).load(path), folder, f"parsed_{name}")
    write_snapshot({name: parsed.where("unreadable is null").drop("unreadable"),
                    f"{name}_rejects": parsed.where("unreadable is not null").select("unreadable")}, folder)
    return Books(spark, folder).table(name), spark.read.parquet(os.path.join(folder, f"{name}_rejects.parquet"))
