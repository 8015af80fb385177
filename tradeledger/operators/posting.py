"""Stock posting: purchases add, sales and negative adjustments are guarded.

The books apply commands one at a time in ``seq`` order.  A sale is
accepted only if every line finds enough stock at its warehouse (earlier
lines of the same sale already deducted); a rejected sale changes nothing.
Done row by row this is a serial fold over the whole log.  It is computed
here in three distributed steps:

1. **All-accept balances.**  Pretend every command is accepted and take the
   running balance per (warehouse, grain) with ``running_sum`` (skew-safe).
   Rejections only ever give stock back, so the true balance is never below
   the all-accept balance.  A command whose guarded lines all stay at or
   above zero in the all-accept run is therefore accepted for certain.
   A guarded line also fails while its pair has no stock row: rows exist from
   the start or from the first addition, and additions are never refused.
2. **Settle the rest from both sides.**  The other commands are *open*.  While a site
   has more open lines than one task should fold, repeated passes compare them
   with the highest possible stock too, as if every open command before them
   were refused: what does not fit even then is refused for certain, which
   raises the lowest possible stock of all that follow.
3. **Fold what is left.**  The last open commands need the serial rule.  They are
   hash-partitioned by warehouse (an order has one site, so no decision crosses
   sites), sorted by ``seq`` inside each task and folded by ``mapInPandas``.  The
   fold streams: it keeps one number per stock row of the current site and never
   holds a site's lines in memory.
4. **True balances.**  With every command decided, balances are the running
   sum of accepted deltas (``running_sum`` again) plus the opening stock.

Stock that is counted anew or removed in between starts a new *epoch* of its
(warehouse, grain) pair: commands carry the number of their epoch, and each epoch has
an opening stock of its own.

All amounts are exact: the fold works in whole cents of any size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeledger.functions.money import to_input_number
from tradeledger.operators.ingest import ingest_orders
from tradeledger.operators.sequencing import running_last, running_sum, seq_ranges
from tradeledger.operators.sides import PURCHASE, SALE, Side
from tradeledger.session import checkpoint_dir
from tradeledger.sources.books import Books
from tradeledger.sources.requests import as_id, distinct_requests, requests_of
from tradeledger.sources.schemas import MONEY, MOVEMENT_TYPES, SUM_MONEY

KEY = ["warehouse_id", "grain_id"]
STOCK_KEY = [*KEY, "epoch"]
LEDGER_ORDER = ["seq", "cmd_id", "line_no"]

COMMAND_COLUMNS = ["cmd_id", "seq", "line_no", "kind", "movement_type", "warehouse_id",
                   "grain_id", "delta", "guarded"]

#: Most open lines of one site that are left to a single task.
FOLD_LINES = 500_000

FOLD_OUT = "cmd_id bigint, accepted boolean"


@dataclass
class Posting:
    """Outcome of posting stock commands."""
    decisions: DataFrame   # cmd_id, accepted, short_grain_id, available_kg, requested_kg
    movements: DataFrame   # accepted lines with balance_after
    inventory: DataFrame   # grain_id, warehouse_id, quantity_kg, reorder_level, added_kg, ...
    commands: DataFrame    # the posted commands as written to the checkpoint folder


# ---------------------------------------------------------------- commands

def order_commands(lines: DataFrame, side: Side) -> DataFrame:
    """Lines of new orders as stock commands: purchases add, sales deduct what must be there."""
    kg = F.col("quantity_kg") if side is PURCHASE else -F.col("quantity_kg")
    return lines.select(F.col("request_id").alias("cmd_id"), "seq", "line_no", F.lit(side.name).alias("kind"),
                        F.lit(side.name).alias("movement_type"), "warehouse_id", "grain_id",
                        kg.cast(SUM_MONEY).alias("delta"), F.lit(side is SALE).alias("guarded"))


def purchase_commands(books: Books) -> DataFrame:
    """Lines of accepted purchase requests."""
    return order_commands(ingest_orders(books, PURCHASE).lines, PURCHASE)


def sale_commands(books: Books) -> DataFrame:
    """Lines of accepted sale requests."""
    return order_commands(ingest_orders(books, SALE).lines, SALE)


def adjustment_requests(books: Books) -> DataFrame:
    """adjust_stock requests with their validation verdict.

    Rejected when grain or site is absent or unknown, when quantity_kg is
    absent or null, or when a given movement type is not a book type.
    """
    r = requests_of(books.requests, ["adjust_stock"])
    g = books.grains.select(F.col("id").alias("_gid"))
    w = books.warehouses.select(F.col("id").alias("_wid"))
    df = r.select("request_id", "seq", "received_at", "recorded_by",
                  as_id(F.col("b.grain_id")).alias("grain_id"),
                  as_id(F.col("b.warehouse_id")).alias("warehouse_id"),
                  F.round(to_input_number(F.col("b.quantity_kg")), 2)
                  .cast(SUM_MONEY).alias("delta"),
                  F.coalesce(F.col("b.movement_type"), F.lit("adjustment")).alias("movement_type"),
                  F.col("b.notes").alias("notes"))
    df = df.join(g, df.grain_id == g._gid, "left").join(w, df.warehouse_id == w._wid, "left")
    reason = (F.when(df.grain_id.isNull(), "missing grain_id")
              .when(F.col("_gid").isNull(), "unknown grain")
              .when(df.warehouse_id.isNull(), "missing warehouse_id")
              .when(F.col("_wid").isNull(), "unknown warehouse")
              .when(F.col("delta").isNull(), "missing quantity_kg")
              .when(~F.col("movement_type").isin(MOVEMENT_TYPES), "unknown movement_type"))
    return df.withColumn("reason", reason).drop("_gid", "_wid")


def adjustment_commands(adjustments: DataFrame) -> DataFrame:
    ok = adjustments.filter(F.col("reason").isNull())
    return ok.select(F.col("request_id").alias("cmd_id"), "seq", F.lit(1).alias("line_no"),
                     F.lit("adjust").alias("kind"), "movement_type", "warehouse_id", "grain_id",
                     "delta", (F.col("delta") < 0).alias("guarded"))


def opening_stock(books: Books) -> DataFrame:
    return books.inventory.select(*KEY, F.col("quantity_kg").cast(SUM_MONEY).alias("opening"))


# ---------------------------------------------------------------- the fold

def _fold_site(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Serial acceptance of open commands, sorted by site then seq.

    State: stock given back per stock row of the current site by earlier
    refusals.  A command is judged once all its lines have been read, so
    a command split across Arrow batches is handled.
    """
    site = command = None
    returned: dict = {}
    lines: list = []

    def decide():
        ok = all(low + returned.get(key, 0) >= 0 and not no_row for key, _, low, no_row in lines)
        if not ok:
            for key, delta, *_ in lines:
                returned[key] = returned.get(key, 0) - delta
        return command, ok

    for pdf in batches:
        out = []
        for w, g, e, cmd, delta, low, no_row in zip(*(pdf[c] for c in (
                "warehouse_id", "grain_id", "epoch", "cmd_id", "delta_c", "low_c", "no_row"))):
            if cmd != command:
                if lines:
                    out.append(decide())
                command, lines = cmd, []
                if w != site:
                    site, returned = w, {}
            lines.append(((g, e), int(delta), int(low), no_row))
        yield pd.DataFrame(out, columns=["cmd_id", "accepted"])
    if lines:
        yield pd.DataFrame([decide()], columns=["cmd_id", "accepted"])


def _judged(lines: DataFrame, fails: Column) -> DataFrame:
    """The commands of which some line fails."""
    return lines.groupBy("cmd_id").agg(F.max(fails).alias("_f")).where("_f").select("cmd_id")


def _narrowed(open_: DataFrame, ranges: list[float]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One pass over the open lines: (accepted, refused, still open).

    ``low`` is the stock after a line if every open command is accepted.
    """
    given = running_sum(open_, STOCK_KEY, LEDGER_ORDER, -F.col("delta"), "_given", ranges=ranges)
    own = F.sum("delta").over(Window.partitionBy("cmd_id", *STOCK_KEY).orderBy("line_no"))
    high = F.col("low") + F.col("_given") + own
    refused = _judged(given.withColumn("_high", high), F.col("no_row") | (F.col("_high") < 0)).checkpoint()
    marked = open_.join(refused.withColumn("_refused", F.lit(True)), "cmd_id", "left")
    back = F.when(F.col("_refused"), -F.col("delta")).otherwise(0)
    raised = (running_sum(marked, STOCK_KEY, LEDGER_ORDER, back, "_back", ranges=ranges).where("_refused is null")
              .withColumn("low", (F.col("low") + F.col("_back")).cast(SUM_MONEY)).select(open_.columns).checkpoint())
    doubtful = _judged(raised, F.col("low") < 0)
    return (raised.select("cmd_id").distinct().join(doubtful, "cmd_id", "left_anti"), refused,
            raised.join(doubtful, "cmd_id", "left_semi").checkpoint())


def _decide(commands: DataFrame, opening: DataFrame, ranges: list[float], partitions: int,
            fold_lines: int) -> DataFrame:
    """(cmd_id, accepted): most commands by bounds on the stock, the rest by the fold."""
    low = running_sum(commands, STOCK_KEY, LEDGER_ORDER, "delta", "cum", ranges=ranges)
    added_first = (commands.filter(~F.col("guarded")).groupBy(*STOCK_KEY)
                   .agg(F.min(F.struct("seq", "cmd_id")).alias("_added")))
    before_row = F.coalesce(F.struct("seq", "cmd_id") < F.col("_added"), F.lit(True))
    low = (low.join(opening, STOCK_KEY, "left").join(added_first, STOCK_KEY, "left").where("guarded")
           .select(*STOCK_KEY, *LEDGER_ORDER, "delta",
                   (F.coalesce("opening", F.lit(0)) + F.col("cum")).cast(SUM_MONEY).alias("low"),
                   (F.col("opening").isNull() & before_row).alias("no_row")))
    open_ = low.join(_judged(low, F.col("no_row") | (F.col("low") < 0)), "cmd_id", "left_semi").checkpoint()
    decided = []
    while True:
        most = open_.groupBy("warehouse_id").count().agg(F.max("count")).first()[0] or 0
        if most <= fold_lines:
            break
        accepted, refused, rest = _narrowed(open_, ranges)
        decided += [accepted.withColumn("accepted", F.lit(True)), refused.withColumn("accepted", F.lit(False))]
        before, open_ = open_.count(), rest
        if open_.count() > 0.9 * before:  # the bounds lie too far apart to settle much more
            break
    folded = (open_.select(*STOCK_KEY, *LEDGER_ORDER, "no_row", *[
        (F.col(c) * 100).cast("decimal(38,0)").alias(f"{c}_c") for c in ("delta", "low")])
              .repartition(partitions, "warehouse_id")
              .sortWithinPartitions("warehouse_id", *LEDGER_ORDER).mapInPandas(_fold_site, FOLD_OUT))
    known = reduce(DataFrame.unionByName, [folded, *decided])
    return commands.select("cmd_id").distinct().join(known, "cmd_id", "left").withColumn(
        "accepted", F.coalesce("accepted", F.lit(True)))


@dataclass
class Judged:
    """Decided commands, before the stock they leave is written down."""
    decisions: DataFrame   # cmd_id, accepted, short_grain_id, available_kg, requested_kg
    movements: DataFrame   # accepted lines with balance_after
    commands: DataFrame    # all commands as written to the checkpoint folder


def judge(commands: DataFrame, opening: DataFrame, guarded: bool = True, fold_lines: int = FOLD_LINES) -> Judged:
    """Accept or refuse stock commands in ``seq`` order against opening stock.

    ``opening`` has (warehouse_id, grain_id, opening) for each stock row, and both may have
    an ``epoch``.  With ``guarded=False`` the commands only add stock and are all accepted.
    """
    spark = commands.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if "epoch" not in commands.columns:
        commands, opening = (df.withColumn("epoch", F.lit(0).cast("long")) for df in (commands, opening))
    # The commands feed several steps; write them once to the shared
    # checkpoint folder so upstream parsing runs once and lineage is cut.
    checkpoint_dir(spark)
    commands = commands.checkpoint(eager=True)
    ranges = seq_ranges(commands)
    verdicts = (_decide(commands, opening, ranges, partitions, fold_lines) if guarded else
                commands.select("cmd_id", F.lit(True).alias("accepted")).distinct()).checkpoint()
    moved = running_sum(commands.join(verdicts, "cmd_id"), STOCK_KEY, LEDGER_ORDER,
                        F.when(F.col("accepted"), F.col("delta")).otherwise(0), "cum", ranges=ranges)
    moved = moved.join(opening, STOCK_KEY, "left").withColumn(
        "balance_after", (F.coalesce("opening", F.lit(0)) + F.col("cum")).cast(SUM_MONEY)).drop("cum")
    movements = moved.where("accepted").drop("opening", "accepted")
    if not guarded:
        missing = [F.lit(None).cast(t).alias(c) for c, t in (
            ("short_grain_id", "long"), ("available_kg", SUM_MONEY), ("requested_kg", SUM_MONEY))]
        return Judged(verdicts.select("*", *missing), movements, commands)
    # The first line that a refused command's stock did not cover, its own earlier lines deducted.
    earlier = F.sum("delta").over(Window.partitionBy("cmd_id", *STOCK_KEY).orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, -1))
    added = (commands.where("not guarded").groupBy(*STOCK_KEY).agg(F.min(F.struct("seq", "cmd_id")).alias("_added")))
    short = (moved.where("not accepted").withColumn("available", F.col("balance_after") + F.coalesce(earlier, F.lit(0)))
             .join(added, STOCK_KEY, "left")
             .where((F.col("available") + F.col("delta") < 0) | (F.col("opening").isNull() & F.coalesce(
                 F.struct("seq", "cmd_id") < F.col("_added"), F.lit(True))))
             .groupBy("cmd_id").agg(F.min(F.struct("line_no", "grain_id", "available", "delta")).alias("_s")))
    decisions = verdicts.join(short, "cmd_id", "left").select(
        "cmd_id", "accepted", F.col("_s.grain_id").alias("short_grain_id"),
        F.col("_s.available").cast(SUM_MONEY).alias("available_kg"), (-F.col("_s.delta")).cast(SUM_MONEY).alias("requested_kg"))
    return Judged(decisions.checkpoint(), movements, commands)


def post_stock(spark_books: Books, commands: DataFrame, opening: DataFrame, guarded: bool = True,
               fold_lines: int = FOLD_LINES) -> Posting:
    """Post mixed stock commands in ``seq`` order against opening stock; see ``judge``."""
    done = judge(commands, opening, guarded, fold_lines)
    movements = done.movements.drop("epoch")
    added = movements.groupBy(*KEY).agg(F.sum("delta").alias("added_kg"))
    inv = spark_books.inventory
    new_inv = (inv.join(added, on=KEY, how="full_outer")
               .select(*KEY, "id",
                       (F.coalesce(inv.quantity_kg, F.lit(0)) + F.coalesce("added_kg", F.lit(0)))
                       .cast(SUM_MONEY).alias("quantity_kg"),
                       F.when(inv.id.isNull(), F.lit(0).cast(MONEY))
                       .otherwise(inv.reorder_level).alias("reorder_level"),
                       F.coalesce("added_kg", F.lit(0)).cast(SUM_MONEY).alias("added_kg"),
                       "last_updated"))
    return Posting(done.decisions, movements, new_inv, done.commands.drop("epoch"))


# ---------------------------------------------------------------- jobs

def post_sales_posting(books: Books) -> Posting:
    cmds = purchase_commands(books).unionByName(sale_commands(books))
    return post_stock(books, cmds, opening_stock(books))


def post_sales(books: Books) -> DataFrame:
    """Verdict of every accepted sale request after posting in arrival order."""
    p = post_sales_posting(books)
    sales = p.commands.filter(F.col("kind") == "sale").select(
        F.col("cmd_id").alias("request_id"), "seq").distinct()
    d = p.decisions
    return (sales.join(d, sales.request_id == d.cmd_id)
            .select("request_id", "seq", "accepted", "short_grain_id", "available_kg",
                    "requested_kg"))


def adjust_stock(books: Books) -> DataFrame:
    """Manual adjustments in arrival order with a zero floor."""
    adj = adjustment_requests(books)
    p = post_stock(books, adjustment_commands(adj), opening_stock(books))
    bal = p.movements.select(F.col("cmd_id").alias("_cid"), "balance_after")
    return (adj.join(bal, adj.request_id == bal._cid, "left")
            .select("request_id", "seq", F.col("_cid").isNotNull().alias("accepted"),
                    "balance_after"))


def stock_commands(books: Books) -> tuple[DataFrame, DataFrame]:
    """Every stock command of the log (purchases, sales, adjustments)."""
    adj = adjustment_requests(books)
    cmds = (purchase_commands(books).unionByName(sale_commands(books))
            .unionByName(adjustment_commands(adj)))
    return cmds, adj


# ---------------------------------------------------------------- row edits

def recount_requests(books: Books) -> DataFrame:
    """recount_stock requests with the stored row they name, the values they give and a reason to refuse them."""
    given = to_input_number(F.col("b.quantity_kg"))
    inv = books.inventory.select(F.col("id").alias("inv_id"), *KEY, F.col("quantity_kg").alias("q0"),
                                 F.col("reorder_level").alias("r0"))
    df = requests_of(books.requests, ["recount_stock"]).select(
        "request_id", "seq", "target_id", given.alias("given"), F.round(given, 2).cast(SUM_MONEY).alias("q"),
        F.round(to_input_number(F.col("b.reorder_level")), 2).cast(MONEY).alias("lvl"))
    return df.join(inv, df.target_id == inv.inv_id, "left").withColumn("reason", F.when(
        F.col("inv_id").isNull(), "unknown stock row").when(F.col("given") < 0, "negative quantity"))


def recount_stock(books: Books) -> DataFrame:
    """Absolute recounts of stock and reorder level, in arrival order.

    A recount is rejected for an unknown inventory row or a negative
    quantity; otherwise given fields overwrite and absent ones keep the
    value left by earlier recounts of the row (a skew-safe running 'last
    value' per row, see ``running_last``).
    """
    df = recount_requests(books).withColumn("accepted", F.col("reason").isNull())
    ok = df.filter("accepted")
    ranges = seq_ranges(ok)
    order = ["seq", "request_id"]
    ok = running_last(ok, ["target_id"], order, "q", "_prev_q", ranges=ranges, inclusive=False)
    ok = running_last(ok, ["target_id"], order, "lvl", "_prev_lvl", ranges=ranges, inclusive=False)
    old_q = F.coalesce(F.col("_prev_q"), F.col("q0"))
    ok = ok.select("request_id",
                   F.coalesce(F.col("q"), old_q).cast(SUM_MONEY).alias("quantity_kg"),
                   F.coalesce(F.col("lvl"), F.col("_prev_lvl"), F.col("r0")).alias("reorder_level"),
                   F.when(F.col("q").isNotNull(), F.col("q") - old_q)
                   .otherwise(F.lit(0)).cast(SUM_MONEY).alias("difference_kg"))
    return (df.select("request_id", "seq", "accepted")
            .join(ok, on="request_id", how="left")
            .select("request_id", "seq", "accepted", "quantity_kg", "reorder_level",
                    "difference_kg"))


def remove_stock(books: Books) -> DataFrame:
    """Removal of inventory rows; only the first request for a row succeeds."""
    r = requests_of(books.requests, ["remove_stock"]).select("request_id", "seq", "target_id")
    inv = books.inventory.select(F.col("id").alias("inv_id"), "quantity_kg")
    first = (r.join(inv, r.target_id == inv.inv_id, "left_semi")
             .groupBy("target_id").agg(F.min(F.struct("seq", "request_id")).alias("_first"))
             .select(F.col("_first.request_id").alias("_rid")))
    return (r.join(first, r.request_id == first._rid, "left")
            .join(inv, r.target_id == inv.inv_id, "left")
            .select("request_id", "seq", F.col("_rid").isNotNull().alias("accepted"),
                    F.when(F.col("_rid").isNotNull(), F.col("quantity_kg")).alias("removed_kg")))


def set_reorder_levels(books: Books) -> DataFrame:
    """Reorder levels overwritten by the latest request per (grain, site)."""
    r = requests_of(books.requests, ["set_reorder_level"])
    df = r.select("seq", "request_id", as_id(F.col("b.grain_id")).alias("g"),
                  as_id(F.col("b.warehouse_id")).alias("w"),
                  F.round(to_input_number(F.col("b.reorder_level")), 2)
                  .cast(MONEY).alias("lvl"))
    latest = (df.filter(F.col("g").isNotNull() & F.col("w").isNotNull())
              .groupBy("g", "w")
              .agg(F.max_by("lvl", F.struct("seq", "request_id")).alias("lvl")))
    inv = books.inventory
    j = inv.join(latest, (inv.grain_id == latest.g) & (inv.warehouse_id == latest.w), "left")
    return j.select("id", "grain_id", "warehouse_id", "quantity_kg",
                    F.when(F.col("g").isNotNull(), F.col("lvl"))
                    .otherwise(F.col("reorder_level")).alias("reorder_level"),
                    "last_updated", F.col("g").isNotNull().alias("changed"))


# ---------------------------------------------------------------- logged movements

MANUAL_EDIT_NOTE = "Manual inventory edit"
REMOVED_NOTE = "Inventory record deleted"


def _edited_rows(books: Books, verdicts: DataFrame) -> DataFrame:
    """Accepted edits of inventory rows, with the row's pair and who asked when."""
    asked = distinct_requests(books.requests, ["recount_stock", "remove_stock"]).select(
        "request_id", F.col("target_id").alias("row_id"), "recorded_by", F.col("received_at").alias("created_at"))
    pairs = books.inventory.select(F.col("id").alias("row_id"), "grain_id", "warehouse_id")
    return verdicts.filter("accepted").join(asked, "request_id").join(pairs, "row_id")


def edit_movements(books: Books, verdicts: DataFrame, change: Column, balance: Column, notes: str) -> DataFrame:
    """The adjustments logged for edits of inventory rows that changed their stock."""
    return _edited_rows(books, verdicts).select(
        F.xxhash64(F.lit("edit"), "request_id").alias("id"), "grain_id", "warehouse_id",
        F.lit("adjustment").alias("movement_type"), change.alias("quantity_kg"), balance.alias("balance_after"),
        F.lit(notes).alias("notes"), "recorded_by", "created_at", "seq", F.lit(1).alias("line_no")).filter("quantity_kg <> 0")


def recount_movements(books: Books, recounts: DataFrame) -> DataFrame:
    return edit_movements(books, recounts, F.col("difference_kg"), F.col("quantity_kg"), MANUAL_EDIT_NOTE)


def remove_movements(books: Books, removals: DataFrame) -> DataFrame:
    return edit_movements(books, removals, -F.col("removed_kg"), F.lit(0).cast(MONEY), REMOVED_NOTE)


def inventory_after_recounts(books: Books, recounts: DataFrame) -> DataFrame:
    """The inventory with each recounted row as its last recount left it."""
    last = _edited_rows(books, recounts).groupBy(F.col("row_id").alias("id")).agg(F.max_by(
        F.struct("quantity_kg", "reorder_level", F.col("created_at").alias("last_updated")),
        F.struct("seq", "request_id")).alias("_l"))
    inv = books.inventory
    return inv.join(last, "id", "left").select("id", "grain_id", "warehouse_id", *[
        F.when(F.col("_l").isNotNull(), F.col(f"_l.{c}")).otherwise(inv[c]).cast(inv.schema[c].dataType).alias(c)
        for c in ("quantity_kg", "reorder_level", "last_updated")])


def inventory_after_removal(books: Books, removals: DataFrame) -> DataFrame:
    """The inventory table without the rows removed by requests."""
    return books.inventory.join(_edited_rows(books, removals).select(F.col("row_id").alias("id")), "id", "left_anti")
