"""Structured Streaming twins of ingest, posting, settlement and order totals.

Requests (or order lines) arrive as a stream in micro-batches of any size,
may be delivered twice and may arrive after requests with a larger ``seq``.
Every stream here gives the same final result as its batch job, whatever
the batch sizes, and survives a stop and restart:

* Spark's state drops rows that were delivered before; each micro-batch first
  appends the rest to a **log** folder keyed by the batch id (``foreachBatch``; a replayed batch
  overwrites its own folder, so nothing is counted twice);
* it then recomputes, with the batch job itself, the results that the new
  rows can change, and writes them to a **result** folder keyed by the batch
  id; the current answer is, per key, the row of the latest batch.

Order totals are additive, so their batches write per-order deltas and the
current totals are the sums of the deltas.  Settlement only re-runs the
orders named by new payments; posting rewinds only the sites named by new
commands, and only to the earliest new ``seq`` there (a site's decisions
depend only on its own commands and on its stock at that point).  All state
lives in the shared checkpoint folder, never on an executor's disk.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.functions.money import line_subtotal
from tradeledger.operators import ingest, posting, settlement
from tradeledger.operators.sides import PURCHASE, SALE, SIDES
from tradeledger.session import exists
from tradeledger.sources.books import Books
from tradeledger.sources.schemas import SUM_MONEY, TABLE_SCHEMAS


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(folder, f"batch={batch_id}"))


def latest_per_key(results: DataFrame, key: list[str]) -> DataFrame:
    """The row of the latest batch for every key."""
    cols = [c for c in results.columns if c not in key and c != "batch"]
    return (results.groupBy(*key)
            .agg(F.max_by(F.struct(*cols), "batch").alias("_r"))
            .select(*key, *[F.col(f"_r.{c}").alias(c) for c in cols]))


def request_stream(spark: SparkSession, source: str, kinds: list[str],
                   max_files: int | None = None) -> DataFrame:
    """The request log folder (or file) read as a stream of the given kinds."""
    reader = spark.readStream.schema(TABLE_SCHEMAS["requests"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source).filter(F.col("kind").isin(kinds))


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(stream: DataFrame, key: str, handler, checkpoint: str) -> None:
    """Hand every row to ``handler`` once, by its key.

    Keys seen are Spark's state: they have no expiry, so they are kept on disk, not in memory.
    """
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    q = (stream.dropDuplicates([key]).writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


# ---------------------------------------------------------------- order totals

def stream_order_totals(spark: SparkSession, sources: dict[str, str], state: str,
                        max_files: int | None = None) -> DataFrame:
    """Order totals kept current from streams of inserted order lines."""
    results = []
    for side in SIDES:
        delta_dir = os.path.join(state, f"{side.name}_deltas")

        def handle(batch: DataFrame, batch_id: int, delta_dir=delta_dir, side=side) -> None:
            _write_batch(batch.groupBy(F.col(side.line_fk).alias("order_id")).agg(
                F.sum(line_subtotal(kind=SUM_MONEY)).alias("delta"), F.count(F.lit(1)).alias("lines")),
                delta_dir, batch_id)

        reader = spark.readStream.schema(TABLE_SCHEMAS[side.lines])
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        _run(reader.parquet(sources[side.name]), "id", handle,
             os.path.join(state, f"{side.name}_checkpoint"))
        if exists(spark, delta_dir):
            results.append(spark.read.parquet(delta_dir).groupBy("order_id").agg(
                F.sum("delta").cast(SUM_MONEY).alias("total_amount"),
                F.sum("lines").cast("long").alias("line_count"))
                .select(F.lit(side.name).alias("side"), "order_id", "total_amount",
                        "line_count"))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


# ---------------------------------------------------------------- ingest

def stream_ingest_orders(spark: SparkSession, books: Books, source: str, state: str,
                         max_files: int | None = None) -> DataFrame:
    """Order requests validated as they arrive.

    Below ``state``, accepted orders and lines are written in folders named after their
    tables, for posting, and rejected requests with their reasons in ``quarantine``.
    """
    log_dir = os.path.join(state, "log")
    out_dir = os.path.join(state, "verdicts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, log_dir, batch_id)
        logged = spark.read.parquet(os.path.join(log_dir, f"batch={batch_id}")).drop("batch")
        b = books.with_tables(requests=logged)
        parts = []
        for side in SIDES:
            done = ingest.ingest_orders(b, side)
            _write_batch(done.headers, os.path.join(state, side.orders), batch_id)
            _write_batch(done.lines, os.path.join(state, side.lines), batch_id)
            parts.append(done.verdicts.select("request_id", "seq", F.lit(side.create_kind)
                                              .alias("kind"), "accepted", "total_amount",
                                              "reason"))
        verdicts = parts[0].unionByName(parts[1])
        _write_batch(verdicts, out_dir, batch_id)
        _write_batch(spark.read.parquet(os.path.join(out_dir, f"batch={batch_id}")).filter("not accepted"),
                     os.path.join(state, "quarantine"), batch_id)

    kinds = [PURCHASE.create_kind, SALE.create_kind]
    _run(request_stream(spark, source, kinds, max_files), "request_id", handle,
         os.path.join(state, "checkpoint"))
    return latest_per_key(spark.read.parquet(out_dir), ["request_id"]).select(
        "request_id", "seq", "kind", "accepted", "total_amount")


# ---------------------------------------------------------------- settlement

def _settled(spark: SparkSession, books: Books, source: str, state: str, max_files: int | None) -> DataFrame:
    """Runs the payment stream; every batch writes the outcomes of the orders it names."""
    log_dir = os.path.join(state, "log")
    out_dir = os.path.join(state, "outcomes")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, log_dir, batch_id)
        log = spark.read.parquet(log_dir).filter(F.col("batch") <= batch_id).drop("batch")
        new = spark.read.parquet(os.path.join(log_dir, f"batch={batch_id}"))
        parts = []
        for side in SIDES:
            touched = new.filter(F.col("kind") == side.pay_kind).select("target_id").distinct()
            affected = log.join(touched, log.target_id.eqNullSafe(touched.target_id), how="left_semi")
            done = settlement.settle(books.with_tables(requests=affected), side).outcomes
            parts.append(done.withColumn("side", F.lit(side.name)))
        _write_batch(parts[0].unionByName(parts[1]), out_dir, batch_id)

    kinds = [PURCHASE.pay_kind, SALE.pay_kind]
    _run(request_stream(spark, source, kinds, max_files), "request_id", handle,
         os.path.join(state, "checkpoint"))
    return latest_per_key(spark.read.parquet(out_dir), ["request_id"])


def stream_settlement(spark: SparkSession, books: Books, source: str, state: str,
                      max_files: int | None = None) -> DataFrame:
    """Payment attempts settled as they arrive, in seq order per order."""
    return _settled(spark, books, source, state, max_files).select(
        "request_id", "seq", "side", "target_id", "accepted", "amount_paid_after",
        "status_after")


def stream_payment_ledger(spark: SparkSession, books: Books, source: str, state: str,
                          max_files: int | None = None) -> DataFrame:
    """Payments booked as they arrive, with references that continue the stored ones.

    Batches write payments and rejected attempts with their reason.  A late request
    can move the numbers after it, so references are given when the ledger is read.
    """
    done = _settled(spark, books, source, state, max_files).filter("accepted")
    rows = [settlement.payment_rows(done.filter(F.col("side") == s.name), s) for s in SIDES]
    numbered = settlement.number_payments(books, rows[0].unionByName(rows[1]))
    return numbered.select("request_id", "seq", "reference", *settlement.PAYMENT[2:])


# ---------------------------------------------------------------- stock ledger

STOCK_KINDS = ["create_purchase", "create_sale", "adjust_stock"]


def _site_of(requests: DataFrame) -> DataFrame:
    body = F.from_json("body", "warehouse_id string")
    return requests.withColumn(
        "_site", body["warehouse_id"].try_cast("decimal(20,0)").try_cast("bigint"))


def stream_stock_ledger(spark: SparkSession, books: Books, source: str, state: str,
                        max_files: int | None = None) -> DataFrame:
    """Stock posting as order and adjustment requests arrive.

    A micro-batch rewinds each site its new commands name to the earliest
    new ``seq`` there: the stock at that point is the opening stock plus the
    accepted movements before it (kept in the movement log), and only the
    site's commands from that point on are posted again.  Commands that
    arrive in order therefore cost only their own posting; a late command
    re-posts its site from its own ``seq``.  ``stock_movements`` reads the
    movements and refusals that the stream wrote.
    """
    log_dir = os.path.join(state, "log")
    out_dir = os.path.join(state, "verdicts")
    mov_dir = os.path.join(state, "movements")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, log_dir, batch_id)
        log = _site_of(spark.read.parquet(log_dir).filter(F.col("batch") <= batch_id)
                       .drop("batch"))
        new = _site_of(spark.read.parquet(os.path.join(log_dir, f"batch={batch_id}")))
        starts = new.groupBy(F.col("_site").alias("_s")).agg(F.min("seq").alias("_from"))
        affected = (log.join(starts, log._site.eqNullSafe(starts._s))
                    .filter(F.col("seq") >= F.col("_from")).drop("_site", "_s", "_from"))
        opening = posting.opening_stock(books)
        if exists(spark, mov_dir):
            current = latest_per_key(spark.read.parquet(mov_dir).filter(F.col("batch") < batch_id),
                                     ["cmd_id", "line_no"])
            before = (current.join(starts, current.warehouse_id == starts._s)
                      .filter(F.col("accepted") & (F.col("seq") < F.col("_from")))
                      .groupBy(*posting.KEY).agg(F.sum("delta").alias("_before")))
            opening = (opening.join(before, on=posting.KEY, how="full_outer")
                       .select(*posting.KEY, (F.coalesce("opening", F.lit(0))
                                              + F.coalesce("_before", F.lit(0)))
                               .cast(SUM_MONEY).alias("opening")))
        b = books.with_tables(requests=affected)
        cmds, _adj = posting.stock_commands(b)
        p = posting.post_stock(b, cmds, opening)
        decided = p.decisions.select("cmd_id", "accepted")
        balances = p.movements.select("cmd_id", "line_no", "balance_after")
        moves = p.commands.join(p.decisions, on="cmd_id").join(balances, ["cmd_id", "line_no"], "left").select(
            "cmd_id", "line_no", "kind", "movement_type", "warehouse_id", "grain_id", "seq", "accepted",
            "balance_after", "short_grain_id", "available_kg", "requested_kg",
            F.when(F.col("accepted"), F.col("delta")).otherwise(F.lit(0))
            .cast(SUM_MONEY).alias("delta"))
        _write_batch(moves, mov_dir, batch_id)
        judged = ingest_verdicts(b).join(
            decided.withColumnRenamed("cmd_id", "request_id"), on="request_id", how="left")
        _write_batch(judged.select("request_id", "seq", "kind",
                                   (F.col("valid") & F.coalesce(F.col("accepted"), F.lit(False)))
                                   .alias("accepted")), out_dir, batch_id)

    _run(request_stream(spark, source, STOCK_KINDS, max_files), "request_id", handle,
         os.path.join(state, "checkpoint"))
    return latest_per_key(spark.read.parquet(out_dir), ["request_id"]).select(
        "request_id", "seq", "kind", "accepted")


def stock_movements(spark: SparkSession, state: str) -> DataFrame:
    """Every posted line of a stock stream: accepted ones with the balance after them,
    refused ones with the grain that was short and its available and requested kilograms."""
    return latest_per_key(spark.read.parquet(os.path.join(state, "movements")), ["cmd_id", "line_no"])


def ingest_verdicts(books: Books) -> DataFrame:
    """Validation verdict of every stock request: request_id, seq, kind, valid."""
    parts = [ingest.ingest_orders(books, s).verdicts.select(
        "request_id", "seq", F.lit(s.create_kind).alias("kind"),
        F.col("accepted").alias("valid")) for s in SIDES]
    adj = posting.adjustment_requests(books).select(
        "request_id", "seq", F.lit("adjust_stock").alias("kind"),
        F.col("reason").isNull().alias("valid"))
    return parts[0].unionByName(parts[1]).unionByName(adj)


def batch_stock_verdicts(books: Books) -> DataFrame:
    """The batch twin of ``stream_stock_ledger`` over the whole request log."""
    cmds, _adj = posting.stock_commands(books)
    p = posting.post_stock(books, cmds, posting.opening_stock(books))
    decided = p.decisions.select(F.col("cmd_id").alias("request_id"), "accepted")
    judged = ingest_verdicts(books).join(decided, on="request_id", how="left")
    return judged.select("request_id", "seq", "kind",
                         (F.col("valid") & F.coalesce(F.col("accepted"), F.lit(False)))
                         .alias("accepted"))
