"""The whole request log applied to the books, all kinds in arrival order.

Every request is judged against the books as all earlier ones left them.  Done one by
one that is a serial program; here the kinds are untangled first, as only a few of them
touch each other:

* **Stock.**  A recount sets a stock row to a value and a removal ends it, whatever was
  posted before, so both start a new epoch of their (warehouse, grain) pair.  Orders and
  adjustments are numbered with their epoch and judged by ``posting.judge``.  Only the
  first removal of a row counts, and recounts of it only before that.
* **Sales.**  A deletion ends a sale: payments, amendments and status changes of it count
  only if they came earlier.
* **Payments** of a sale belong to the buyer that earlier amendments left it with.
* **Sites** can be retired when none of their rows holds stock at that moment.

New orders, parties and stock rows get hashed ids, which no request names.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeledger.operators import changes, posting, settlement
from tradeledger.operators.ingest import Ingested
from tradeledger.operators.posting import KEY, LEDGER_ORDER, MANUAL_EDIT_NOTE, REMOVED_NOTE, STOCK_KEY
from tradeledger.operators.sequencing import running_last, running_sum, seq_ranges
from tradeledger.operators.sides import SALE, SIDES, Side
from tradeledger.sources.books import Books
from tradeledger.sources.requests import as_id, requests_of
from tradeledger.sources.schemas import MONEY, ORDER_STATUSES, SUM_MONEY


def arrival() -> Column:
    """The place of a request in the log."""
    return F.struct("seq", "request_id")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _verdict(df: DataFrame, kind: Column | str, reason: Column) -> DataFrame:
    return df.select("request_id", "seq", (F.lit(kind) if isinstance(kind, str) else kind).alias("kind"),
                     reason.cast("string").alias("reason"))


# ---------------------------------------------------------------- stock

@dataclass
class StockReplay:
    """What the log does to the stock."""
    decisions: DataFrame   # cmd_id, accepted, short_grain_id, available_kg, requested_kg of orders and adjustments
    movements: DataFrame   # every logged change: request_id, seq, line_no, pair, type, kilograms, balance, notes
    inventory: DataFrame   # the stock rows afterwards
    verdicts: DataFrame    # of adjustments, recounts, removals and reorder levels


def _resets(books: Books, recounts: DataFrame, removals: DataFrame) -> DataFrame:
    """Accepted recounts and removals of stock rows: pair, place in the log, new stock (null: no row), level."""
    rows = books.inventory.select(F.col("id").alias("target_id"), *KEY)
    counted = recounts.where("reason is null").select(
        "request_id", "seq", *KEY, F.col("q").alias("opening"), F.lit("recount").alias("kind")).where("opening is not null")
    removed = removals.where("accepted").join(rows, "target_id").select(
        "request_id", "seq", *KEY, F.lit(None).cast(SUM_MONEY).alias("opening"), F.lit("remove").alias("kind"))
    return counted.unionByName(removed)


def replay_stock(books: Books, commands: DataFrame, adjustments: DataFrame) -> StockReplay:
    """Orders, adjustments, recounts, removals and reorder levels in arrival order.

    ``commands`` are the lines of orders and adjustments that passed their other checks.
    """
    requests = books.requests.select("request_id", "received_at").dropDuplicates(["request_id"])
    removals = posting.remove_stock(books).join(
        requests_of(books.requests, ["remove_stock"]).select("request_id", "target_id"), "request_id")
    ended = removals.where("accepted").select("target_id", arrival().alias("_ended"))
    recounts = posting.recount_requests(books).join(ended, "target_id", "left").withColumn("reason", F.coalesce(
        "reason", F.when(arrival() > F.col("_ended"), "unknown stock row"))).checkpoint()
    resets = _resets(books, recounts, removals).checkpoint()

    # Each pair's epochs: 0 as stored, then one from every reset on.
    marks = resets.select(F.col("request_id").alias("cmd_id"), "seq", *KEY, F.lit(0).alias("line_no"), F.lit(1).alias("_reset"))
    staged = running_sum(_union([commands, marks]), KEY, LEDGER_ORDER, F.coalesce("_reset", F.lit(0)), "epoch",
                         ranges=seq_ranges(books.requests)).checkpoint()
    resets = resets.join(staged.where("_reset = 1").select(F.col("cmd_id").alias("request_id"), "epoch"), "request_id")
    stored = posting.opening_stock(books).withColumn("epoch", F.lit(0).cast("long"))
    opening = stored.unionByName(resets.where("opening is not null").select(*KEY, "opening", "epoch"))
    done = posting.judge(staged.where("_reset is null").drop("_reset"), opening)
    posted = done.movements.checkpoint()

    # What every epoch ends with, and what a reset therefore changes.
    moved = posted.groupBy(*STOCK_KEY).agg(F.sum("delta").alias("_moved"), F.min(F.when(~F.col("guarded"), F.struct(
        "seq", F.col("cmd_id").alias("request_id")))).alias("created"))
    epochs = opening.join(moved, STOCK_KEY, "full_outer").select(
        *STOCK_KEY, (F.coalesce("opening", F.lit(0)) + F.coalesce("_moved", F.lit(0))).cast(SUM_MONEY).alias("closing"),
        F.col("opening").isNotNull().alias("had_row"), "created").checkpoint()
    before = epochs.select(*KEY, (F.col("epoch") + 1).alias("epoch"), F.col("closing").alias("_before"))
    edits = resets.join(before, STOCK_KEY, "left").select(
        F.col("request_id").alias("cmd_id"), "seq", F.lit(1).alias("line_no"), *KEY, F.lit("adjustment").alias("movement_type"),
        "kind", (F.coalesce("opening", F.lit(0)) - F.coalesce("_before", F.lit(0))).cast(SUM_MONEY).alias("delta"),
        F.coalesce("opening", F.lit(0)).cast(SUM_MONEY).alias("balance_after"),
        F.when(F.col("kind") == "remove", REMOVED_NOTE).otherwise(MANUAL_EDIT_NOTE).alias("notes"))
    movements = _union([posted.drop("epoch", "guarded"), edits.where("delta <> 0")]).withColumnRenamed("cmd_id", "request_id")

    # The rows that are left: stored ones but for removed, and pairs that gained stock since.
    last = resets.groupBy(*KEY).agg(F.max("epoch").alias("_last"))
    alive = (epochs.join(last, KEY, "left").where(F.col("epoch") == F.coalesce("_last", F.lit(0)))
             .where("had_row or created is not null"))
    gone = removals.where("accepted").select(F.col("target_id").alias("id"))
    old = books.inventory.join(gone, "id", "left_anti").select(*KEY, "id", F.col("reorder_level").alias("_level"), "last_updated")
    levels = _levels(books, recounts, ended)
    touched = _union([movements.select(*KEY, "request_id"), recounts.where("reason is null").select(*KEY, "request_id")]).join(
        requests, "request_id").groupBy(*KEY).agg(F.max("received_at").alias("_touched"))
    rows = alive.join(old, KEY, "left").join(touched, KEY, "left")
    given = (levels.join(rows.select(*KEY, "id", "created"), KEY)
             .where(F.when(F.col("id").isNotNull(), True).otherwise(F.col("_at") > F.col("created")))
             .groupBy(*KEY).agg(F.max(F.struct("_at", "lvl")).alias("_given")))
    inventory = rows.join(given, KEY, "left").select(
        F.coalesce("id", F.xxhash64(*KEY, F.col("created.request_id"))).alias("id"), "grain_id", "warehouse_id",
        F.col("closing").alias("quantity_kg"),
        F.when(F.col("_given").isNotNull(), F.col("_given.lvl")).when(F.col("id").isNotNull(), F.col("_level"))
        .otherwise(F.lit(0)).cast(MONEY).alias("reorder_level"),
        F.coalesce("_touched", "last_updated").alias("last_updated"))

    refused = done.decisions.where("not accepted").select(F.col("cmd_id").alias("request_id"), F.lit("not enough stock").alias("_short"))
    verdicts = [_verdict(adjustments.join(refused, "request_id", "left"), "adjust_stock", F.coalesce("reason", "_short")),
                _verdict(recounts, "recount_stock", F.col("reason")),
                _verdict(removals, "remove_stock", F.when(~F.col("accepted"), "unknown stock row")),
                _verdict(_level_requests(books).join(_existence(books, epochs, ended), KEY, "left"), "set_reorder_level",
                         F.when(~F.coalesce((arrival() < F.col("_until")) | (arrival() > F.col("_since")), F.lit(False)),
                                "unknown stock row"))]
    return StockReplay(done.decisions, movements, inventory, _union(verdicts))


def _existence(books: Books, epochs: DataFrame, ended: DataFrame) -> DataFrame:
    """Per pair until when its stored row existed and since when it has a new one."""
    rows = books.inventory.select(F.col("id").alias("target_id"), *KEY).join(ended, "target_id", "left")
    forever = F.struct(F.lit(2 ** 63 - 1).alias("seq"), F.lit(0).cast("long").alias("request_id"))
    until = rows.select(*KEY, F.coalesce("_ended", forever).alias("_until"))
    since = epochs.where("not had_row and created is not null").groupBy(*KEY).agg(F.min("created").alias("_since"))
    return until.join(since, KEY, "full_outer")


def _level_requests(books: Books) -> DataFrame:
    return requests_of(books.requests, ["set_reorder_level"]).select(
        "request_id", "seq", as_id(F.col("b.grain_id")).alias("grain_id"), as_id(F.col("b.warehouse_id")).alias("warehouse_id"),
        F.round(posting.to_input_number(F.col("b.reorder_level")), 2).cast(MONEY).alias("lvl"))


def _levels(books: Books, recounts: DataFrame, ended: DataFrame) -> DataFrame:
    """Reorder levels given to pairs, with their place in the log."""
    counted = recounts.where("reason is null and lvl is not null and _ended is null")
    return _union([df.select(*KEY, arrival().alias("_at"), "lvl") for df in (_level_requests(books), counted)])


# ---------------------------------------------------------------- sites

def retired_sites(books: Books, movements: DataFrame) -> DataFrame:
    """Verdicts of requests to retire sites, by the stock that each site holds at that moment."""
    asked = requests_of(books.requests, ["retire_warehouse"]).select("request_id", "seq", F.col("target_id").alias("warehouse_id"))
    rows = books.inventory.where("quantity_kg > 0").groupBy("warehouse_id").agg(F.count("*").alias("_held"))
    after, change = F.col("balance_after"), F.col("quantity_kg")
    steps = movements.select("request_id", "seq", "line_no", "warehouse_id",
                             ((after > 0).cast("int") - (after - change > 0).cast("int")).alias("_step"))
    counted = running_sum(_union([steps, asked.withColumn("_asked", F.lit(True))]).fillna({"line_no": 0}), ["warehouse_id"],
                          ["seq", "request_id", "line_no"], F.coalesce("_step", F.lit(0)), "_change", ranges=seq_ranges(books.requests))
    judged = (counted.where("_asked").join(rows, "warehouse_id", "left")
              .join(books.warehouses.where("is_active").select(F.col("id").alias("warehouse_id"), F.lit(True).alias("_open")),
                    "warehouse_id", "left").withColumn("_stock", F.coalesce("_held", F.lit(0)) + F.col("_change") > 0))
    first = judged.where("not _stock and _open").groupBy("warehouse_id").agg(F.min(arrival())["request_id"].alias("_first"))
    return judged.join(first, "warehouse_id", "left").select(
        "request_id", "seq", F.col("warehouse_id").alias("target_id"), F.when(F.col("_stock"), "holds stock").when(
            ~F.coalesce(F.col("_first") == F.col("request_id"), F.lit(False)), "not found").alias("reason"))


# ---------------------------------------------------------------- orders

@dataclass
class OrderReplay:
    """What the log does to the stored orders of a side."""
    orders: DataFrame      # the stored orders afterwards
    payments: DataFrame    # accepted payments with the party of that time
    verdicts: DataFrame


def replay_orders(books: Books, side: Side, deletions: DataFrame | None = None) -> OrderReplay:
    """Payments, status changes and, for sales, amendments and deletions of stored orders."""
    orders = books.table(side.orders)
    requests = books.requests
    late = requests.select("request_id").limit(0)
    if deletions is not None:
        ends = deletions.where("accepted").select("target_id", arrival().alias("_ended"))
        named = requests.where(F.col("kind").isin("pay_sale", "set_sale_status", "amend_sale"))
        late = named.join(ends, "target_id").where(arrival() > F.col("_ended")).select("request_id").distinct().checkpoint()
        requests = requests.join(late, "request_id", "left_anti")
    live = books.with_tables(requests=requests)
    outcomes = settlement.settle(live, side).outcomes.checkpoint()
    paid = outcomes.where("accepted")

    statuses = requests_of(requests, [side.status_kind]).select(
        "request_id", "seq", "target_id", "received_at", F.col("b.status").alias("status")).join(
        orders.select(F.col("id").alias("target_id"), F.lit(True).alias("_known")), "target_id", "left").withColumn(
        "reason", F.when(F.col("_known").isNull(), "unknown order").when(
            ~F.coalesce(F.col("status").isin(ORDER_STATUSES), F.lit(False)), "unknown status"))
    events = [paid.select("target_id", arrival().alias("_at"), "received_at", F.col("status_after").alias("status"), "amount_paid_after"),
              statuses.where("reason is null").select("target_id", arrival().alias("_at"), "received_at", "status")]
    verdicts = [_verdict(outcomes, side.pay_kind, F.col("reason")), _verdict(statuses, side.status_kind, F.col("reason"))]
    if side is SALE:
        amendments = changes.amend_requests(live).checkpoint()
        verdicts.append(_verdict(amendments, "amend_sale", F.col("reason")))
        table, new = changes.amended(orders, amendments)
        table = table.select(*[new.get(c, F.col(c)).alias(c) for c in orders.columns])
        amendments = amendments.where("reason is null")
        events.append(amendments.select("target_id", arrival().alias("_at"), "received_at"))
        # A payment goes to the buyer that the latest earlier amendment named.
        both = _union([paid.withColumn("_paid", F.lit(True)), amendments.select("target_id", "seq", "request_id", F.col("buyer_id").alias("_buyer"))])
        paid = (running_last(both, ["target_id"], ["seq", "request_id"], "_buyer", "_buyer", ranges=seq_ranges(books.requests))
                .where("_paid").withColumn("party_id", F.coalesce("_buyer", "party_id")).drop("_buyer", "_paid"))
    else:
        table = orders
    last = _union(events).groupBy(F.col("target_id").alias("id")).agg(
        F.max_by("status", F.when(F.col("status").isNotNull(), F.col("_at"))).alias("_status"),
        F.max_by("amount_paid_after", F.when(F.col("amount_paid_after").isNotNull(), F.col("_at"))).alias("_paid"),
        F.max_by("received_at", "_at").alias("_updated"))
    new = {"status": "_status", "amount_paid": "_paid", "updated_at": "_updated"}
    table = table.join(last, "id", "left").select(*[
        F.coalesce(new[c], c).cast(orders.schema[c].dataType).alias(c) if c in new else F.col(c) for c in orders.columns])
    if deletions is not None:
        table = table.join(deletions.where("accepted").select(F.col("target_id").alias("id")), "id", "left_anti")
        deleted = books.requests.join(late, "request_id", "left_semi").dropDuplicates(["request_id"])
        verdicts += [_verdict(deleted, F.col("kind"), F.lit("unknown order")),
                     _verdict(deletions, "delete_sale", F.when(~F.col("accepted"), "unknown sale"))]
    return OrderReplay(table, paid.checkpoint(), _union(verdicts))


def new_order_verdicts(books: Books, decisions: DataFrame, ingested: dict[str, Ingested]) -> DataFrame:
    """Verdicts of order requests: their own checks first, then the stock."""
    short = decisions.where("not accepted").select(F.col("cmd_id").alias("request_id"), F.lit("not enough stock").alias("_short"))
    return _union([_verdict(ingested[s.name].verdicts.join(short, "request_id", "left"), s.create_kind, F.coalesce("reason", "_short"))
                   for s in SIDES])


# ---------------------------------------------------------------- parties and grains

def replayed_parties(books: Books, side: Side) -> DataFrame:
    """Stored parties after patches and deactivations, each field with the last value given to it."""
    table = books.table(side.parties)
    fields = [f for f in changes.PATCHABLE if f in table.columns]
    patches = requests_of(books.requests, [f"patch_{side.party_type}"]).select(
        "target_id", "received_at", arrival().alias("_at"), *[changes.patched(f).alias(f) for f in fields])
    ended = requests_of(books.requests, [f"deactivate_{side.party_type}"]).select(
        "target_id", arrival().alias("_at"), F.lit(False).alias("is_active"))
    last = _union([patches, ended]).groupBy(F.col("target_id").alias("id")).agg(
        F.max("received_at").alias("_stamp"),
        *[F.max_by(f, F.when(F.col(f).isNotNull(), F.col("_at"))).alias(f"_{f}") for f in fields])
    new = {f: f"_{f}" for f in fields} | {"updated_at": "_stamp"}
    return table.join(last, "id", "left").select(*[
        F.coalesce(new[c], c).cast(table.schema[c].dataType).alias(c) if c in new else F.col(c) for c in table.columns])


def named_verdicts(books: Books) -> DataFrame:
    """Verdicts of requests that are refused only for naming no row."""
    parts = []
    for table, kinds in (("suppliers", ["patch_supplier", "deactivate_supplier"]),
                         ("buyers", ["patch_buyer", "deactivate_buyer"]), ("grains", ["deactivate_grain"])):
        known = books.table(table).select(F.col("id").alias("target_id"), F.lit(True).alias("_known"))
        asked = books.requests.where(F.col("kind").isin(kinds)).dropDuplicates(["request_id"])
        parts.append(_verdict(asked.join(known, "target_id", "left"), F.col("kind"),
                              F.when(F.col("_known").isNull(), "unknown row")))
    return _union(parts)
