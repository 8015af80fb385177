"""The stock ledger: movements, running balances and the stock they imply.

The movement table is the largest table of the books and one
(grain, warehouse) pair holds a large share of it, so balances use the
skew-safe ``running_sum`` and snapshots use plain aggregates (map-side
combined).  Repeated rows (same id) count once; they are exact copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.operators.sequencing import running_sum
from tradeledger.operators.sides import SIDES
from tradeledger.sources.books import Books
from tradeledger.sources.schemas import SUM_MONEY


def distinct_movements(books: Books) -> DataFrame:
    return books.stock_movements.dropDuplicates(["id"])


def running_stock_balance(books: Books) -> DataFrame:
    """Balance after every movement per (grain, warehouse), from zero."""
    m = books.stock_movements.select("id", "grain_id", "warehouse_id", "seq", "line_no", "quantity_kg")
    run = running_sum(m, ["grain_id", "warehouse_id"], ["seq", "line_no", "id"],
                      "quantity_kg", "balance_after", copies_of="id")
    return run.select("id", "grain_id", "warehouse_id", "seq", "line_no", "quantity_kg",
                      F.col("balance_after").cast(SUM_MONEY).alias("balance_after"))


def inventory_snapshot(books: Books) -> DataFrame:
    """Stock per (grain, warehouse) rebuilt from the ledger."""
    m = distinct_movements(books)
    return m.groupBy("grain_id", "warehouse_id").agg(
        F.sum("quantity_kg").cast(SUM_MONEY).alias("quantity_kg"),
        F.max("created_at").alias("last_movement_at"),
        F.count(F.lit(1)).alias("movements"))


def stock_reconciliation(books: Books) -> DataFrame:
    """Stored inventory against stock rebuilt from the ledger, per pair."""
    snap = inventory_snapshot(books).select("grain_id", "warehouse_id",
                                            F.col("quantity_kg").alias("ledger_kg"))
    inv = books.inventory.select("grain_id", "warehouse_id", F.col("quantity_kg").alias("stored_kg"))
    j = inv.join(snap, on=["grain_id", "warehouse_id"], how="full_outer")
    return j.select("grain_id", "warehouse_id", "stored_kg", "ledger_kg",
                    (F.coalesce("stored_kg", F.lit(0)) - F.coalesce("ledger_kg", F.lit(0)))
                    .cast("decimal(26,2)").alias("difference_kg"),
                    (F.col("stored_kg").isNotNull() & F.col("ledger_kg").isNotNull())
                    .alias("in_both"))


def stock_ledger(books: Books) -> DataFrame:
    """One signed movement per purchase and sale line at its order's site."""
    parts = []
    for s in SIDES:
        heads = books.table(s.orders).select(F.col("id").alias("_oid"), "warehouse_id",
                                             "reference", "seq")
        lines = books.table(s.lines)
        sign = 1 if s.name == "purchase" else -1
        parts.append(lines.join(heads, lines[s.line_fk] == heads._oid).select(
            F.lit(s.name).alias("movement_type"), F.col("id").alias("line_id"), "grain_id",
            "warehouse_id", F.col("_oid").alias("reference_id"),
            F.col("reference").alias("reference_no"),
            (F.col("quantity_kg") * sign).cast("decimal(15,2)").alias("quantity_kg"),
            "seq", "line_no"))
    return parts[0].unionByName(parts[1])


# Plain SQL restatements, used by the tests to check the Spark jobs.
RUNNING_STOCK_BALANCE_SQL = """
WITH m AS (SELECT DISTINCT ON (id) * FROM stock_movements ORDER BY id)
SELECT id, grain_id, warehouse_id, seq, line_no, quantity_kg,
       sum(quantity_kg) OVER (PARTITION BY grain_id, warehouse_id ORDER BY seq, line_no, id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance_after
FROM m
"""

INVENTORY_SNAPSHOT_SQL = """
WITH m AS (SELECT DISTINCT ON (id) * FROM stock_movements ORDER BY id)
SELECT grain_id, warehouse_id, sum(quantity_kg) AS quantity_kg,
       max(created_at) AS last_movement_at, count(*) AS movements
FROM m GROUP BY grain_id, warehouse_id
"""

STOCK_LEDGER_SQL = """
SELECT 'purchase' AS movement_type, l.id AS line_id, l.grain_id, o.warehouse_id,
       o.id AS reference_id, o.reference AS reference_no, l.quantity_kg, o.seq, l.line_no
FROM purchase_items l JOIN purchases o ON l.purchase_id = o.id
UNION ALL
SELECT 'sale', l.id, l.grain_id, o.warehouse_id, o.id, o.reference, -l.quantity_kg, o.seq, l.line_no
FROM sale_order_items l JOIN sale_orders o ON l.sale_id = o.id
"""
