"""Dashboard figures, debts, stock levels and profit.

Aggregations are written so that Spark can combine them map-side: facts are
reduced by their own keys (order, grain, party id) before they meet any
other table, and one-row results are combined with ``crossJoin`` of one-row
frames, which is free.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeledger.functions.money import balance_due, line_subtotal, sum_money
from tradeledger.functions.period import DEFAULT_DAYS, in_period, live
from tradeledger.operators.sides import PURCHASE, SALE, SIDES, Side
from tradeledger.operators.views import inventory_rows
from tradeledger.sources.books import Books
from tradeledger.sources.schemas import MONEY, SUM_MONEY


def _sum_if(cond: Column, value: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, value)), F.lit(0).cast(SUM_MONEY)).cast(SUM_MONEY)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


# ---------------------------------------------------------------- period KPIs

def sales_kpis(books: Books, as_of=None, days: int = DEFAULT_DAYS) -> DataFrame:
    """Revenue, collected, uncollected and count of live period sales."""
    s = books.sale_orders.filter(live() & in_period("sale_date", as_of, days))
    return s.agg(sum_money("total_amount").alias("total_revenue"),
                 sum_money("amount_paid").alias("total_collected"),
                 sum_money(balance_due()).cast(SUM_MONEY).alias("total_uncollected"),
                 F.count(F.lit(1)).alias("total_sales"))


def purchase_kpis(books: Books, as_of=None, days: int = DEFAULT_DAYS) -> DataFrame:
    """Cost, paid out, still owed and count of live period purchases."""
    p = books.purchases.filter(live() & in_period("purchase_date", as_of, days))
    return p.agg(sum_money("total_amount").alias("total_purchase_cost"),
                 sum_money("amount_paid").alias("total_paid_out"),
                 sum_money(balance_due()).cast(SUM_MONEY).alias("total_owed_to_suppliers"),
                 F.count(F.lit(1)).alias("total_purchases"))


def inventory_kpis(books: Books) -> DataFrame:
    """Distinct grains, total kilograms and rows at or below a positive level."""
    inv = books.inventory
    return inv.agg(
        F.count_distinct("grain_id").alias("grain_types"),
        sum_money("quantity_kg").alias("total_stock_kg"),
        _count_if((F.col("reorder_level") > 0)
                  & (F.col("quantity_kg") <= F.col("reorder_level"))).alias("low_stock_alerts"))


def outstanding_totals(books: Books) -> DataFrame:
    """All-time positive balances of live sales and of live purchases."""
    def side_total(df: DataFrame, name: str) -> DataFrame:
        bal = balance_due()
        return df.agg(_sum_if(live() & (bal > 0), bal).alias(name))
    return side_total(books.sale_orders, "receivables").crossJoin(
        side_total(books.purchases, "payables"))


def overview(books: Books, as_of=None, days: int = DEFAULT_DAYS) -> DataFrame:
    """The dashboard's one-row summary.

    Each of the three tables is scanned once: a single conditional
    aggregate yields both the period figures and the all-time debts.
    """
    def side_figures(df: DataFrame, side: Side, prefix: str) -> DataFrame:
        period = live() & in_period(side.date_col, as_of, days)
        bal = balance_due()
        return df.agg(
            _sum_if(period, F.col("total_amount")).alias(f"{prefix}_total"),
            _sum_if(period, F.col("amount_paid")).alias(f"{prefix}_paid"),
            _count_if(period).alias(f"{prefix}_count"),
            _sum_if(live() & (bal > 0), bal).alias(f"{prefix}_outstanding"))

    s = side_figures(books.sale_orders, SALE, "s")
    p = side_figures(books.purchases, PURCHASE, "p")
    inv = inventory_kpis(books)
    revenue, cost = F.col("s_total"), F.col("p_total")
    profit = (revenue - cost).cast(SUM_MONEY)
    margin = F.when(revenue > 0, F.round(profit * 100 / revenue, 2)).otherwise(F.lit(0))
    return s.crossJoin(p).crossJoin(inv).select(
        revenue.alias("total_revenue"),
        F.col("s_paid").alias("total_collected"),
        cost.alias("total_purchase_cost"),
        profit.alias("gross_profit"),
        margin.cast("double").alias("profit_margin_pct"),
        F.col("s_count").alias("total_sales"),
        F.col("p_count").alias("total_purchases"),
        F.col("s_outstanding").alias("outstanding_receivables"),
        F.col("p_outstanding").alias("outstanding_payables"),
        F.col("total_stock_kg"),
        F.col("grain_types").alias("grain_types_in_stock"),
        F.col("low_stock_alerts"))


# ---------------------------------------------------------------- trends

def order_trend(books: Books, side: Side, value_name: str, as_of=None,
                days: int = DEFAULT_DAYS) -> DataFrame:
    df = books.table(side.orders).filter(live() & in_period(side.date_col, as_of, days))
    return (df.groupBy(F.col(side.date_col).alias("date"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 sum_money("total_amount").alias(value_name))
            .orderBy("date"))


def sales_trend(books: Books, as_of=None, days: int = DEFAULT_DAYS) -> DataFrame:
    """Sales count and revenue per day of the trailing period."""
    return order_trend(books, SALE, "revenue", as_of, days)


def purchase_trend(books: Books, as_of=None, days: int = DEFAULT_DAYS) -> DataFrame:
    """Purchase count and cost per day of the trailing period."""
    return order_trend(books, PURCHASE, "cost", as_of, days)


def orders_in_period(books: Books, as_of=None, days: int = DEFAULT_DAYS) -> DataFrame:
    """Live purchases and sales of the trailing period, future dates included."""
    parts = [books.table(s.orders).filter(live() & in_period(s.date_col, as_of, days))
             .select(F.lit(s.name).alias("side"), "id",
                     F.col(s.date_col).alias("business_date"), "status", "total_amount")
             for s in SIDES]
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- debts

def outstanding_by_party(books: Books, side: Side) -> DataFrame:
    """Open live orders grouped by the party's name and phone as stored.

    Orders are first reduced per party id (a map-side partial aggregate,
    so a party with a large share of the orders costs one row per task),
    then joined to the parties and regrouped by name and phone, which
    merges namesakes.
    """
    bal = balance_due()
    per_party = (books.table(side.orders).filter(live() & (bal > 0))
                 .groupBy(side.party_fk)
                 .agg(F.count(F.lit(1)).alias("n"), F.sum(bal).alias("owed")))
    parties = books.table(side.parties).select(F.col("id").alias("p_id"), "full_name", "phone")
    return (per_party.join(parties, per_party[side.party_fk] == parties.p_id)
            .groupBy(F.col("full_name").alias(side.party), "phone")
            .agg(F.sum("n").alias("open_orders"),
                 F.sum("owed").cast(SUM_MONEY).alias("total_outstanding"))
            .orderBy(F.desc("total_outstanding"), side.party, "phone"))


def outstanding_receivables(books: Books) -> DataFrame:
    return outstanding_by_party(books, SALE)


def outstanding_payables(books: Books) -> DataFrame:
    return outstanding_by_party(books, PURCHASE)


def cash_position(books: Books) -> DataFrame:
    """All-time money in and out, and the receivable and payable totals."""
    pay = books.payments.agg(
        _sum_if(F.col("direction") == "inflow", F.col("amount")).alias("total_inflow"),
        _sum_if(F.col("direction") == "outflow", F.col("amount")).alias("total_outflow"))
    rec = outstanding_receivables(books).agg(
        sum_money("total_outstanding").alias("receivables_total"),
        F.count(F.lit(1)).alias("receivable_groups"))
    pya = outstanding_payables(books).agg(
        sum_money("total_outstanding").alias("payables_total"),
        F.count(F.lit(1)).alias("payable_groups"))
    return pay.crossJoin(rec).crossJoin(pya)


# ---------------------------------------------------------------- stock

def warehouse_stock(books: Books) -> DataFrame:
    """Active warehouses with total kilograms and distinct grains held."""
    per_site = books.inventory.groupBy("warehouse_id").agg(
        F.sum("quantity_kg").alias("stock"), F.count_distinct("grain_id").alias("kinds"))
    w = books.warehouses.filter(F.col("is_active"))
    return (w.join(per_site, w.id == per_site.warehouse_id, "left")
            .select("id", "name", "location", "region", "capacity_kg", "manager_name", "phone",
                    F.coalesce("stock", F.lit(0)).cast(SUM_MONEY).alias("total_stock_kg"),
                    F.coalesce("kinds", F.lit(0)).cast("long").alias("grain_types"))
            .orderBy("name", "id"))


def warehouse_utilization(books: Books) -> DataFrame:
    """Stock as a share of capacity in kg, capped at 100, with a band."""
    ws = warehouse_stock(books)
    cap = F.col("capacity_kg")
    pct = F.when(cap.isNotNull() & (cap > 0),
                 F.round(F.least(F.col("total_stock_kg") * 100 / cap, F.lit(100)), 1)
                 ).otherwise(F.lit(0)).cast("decimal(4,1)")
    return (ws.select("id", "name", "capacity_kg", "total_stock_kg", pct.alias("utilization_pct"))
            .withColumn("band", F.when(F.col("utilization_pct") > 80, "high")
                        .when(F.col("utilization_pct") > 60, "medium").otherwise("low")))


def low_stock_count(books: Books) -> DataFrame:
    """Inventory-list rows flagged low (zero levels included)."""
    return inventory_rows(books).agg(
        F.count(F.when(F.col("low_stock_alert"), F.lit(1))).alias("low_stock_count"))


# ---------------------------------------------------------------- lines and orders

def line_values(books: Books, side: Side, kind=MONEY) -> DataFrame:
    """Lines of one side with their rounded subtotal."""
    return books.table(side.lines).withColumn("subtotal", line_subtotal(kind=kind))


def line_subtotals(books: Books) -> DataFrame:
    """Subtotal of every stored purchase and sale line."""
    parts = [line_values(books, s).select(F.lit(s.name).alias("side"), "id",
                                          F.col(s.line_fk).alias("order_id"), "subtotal")
             for s in SIDES]
    return parts[0].unionByName(parts[1])


def _line_totals(books: Books, side: Side) -> DataFrame:
    return (line_values(books, side, SUM_MONEY).groupBy(F.col(side.line_fk).alias("order_id"))
            .agg(F.sum("subtotal").alias("line_sum"), F.count(F.lit(1)).alias("line_count")))


def order_totals(books: Books) -> DataFrame:
    """Every order's total recomputed from its rounded line subtotals."""
    parts = []
    for s in SIDES:
        lines = _line_totals(books, s)
        heads = books.table(s.orders).select("id")
        parts.append(heads.join(lines, heads.id == lines.order_id, "left").select(
            F.lit(s.name).alias("side"), "id",
            F.coalesce("line_sum", F.lit(0)).cast(SUM_MONEY).alias("total_amount"),
            F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count")))
    return parts[0].unionByName(parts[1])


def order_balances(books: Books) -> DataFrame:
    """Stored total minus stored paid of every order, not clamped."""
    parts = [books.table(s.orders).select(F.lit(s.name).alias("side"), "id",
                                          balance_due().alias("balance_due"))
             for s in SIDES]
    return parts[0].unionByName(parts[1])


def order_total_drift(books: Books) -> DataFrame:
    """Orders whose stored total or paid amount disagrees with lines or payments."""
    parts = []
    for s in SIDES:
        lines = _line_totals(books, s)
        paid = (books.payments.filter((F.col("direction") == s.direction)
                                      & F.col("transaction_id").isNotNull())
                .groupBy(F.col("transaction_id").alias("tid"))
                .agg(F.sum("amount").alias("pay_sum")))
        heads = books.table(s.orders).select("id", "total_amount", "amount_paid")
        joined = (heads.join(lines, heads.id == lines.order_id, "left")
                  .join(paid, heads.id == paid.tid, "left")
                  .select(F.lit(s.name).alias("side"), "id",
                          F.col("total_amount").alias("stored_total"),
                          F.coalesce("line_sum", F.lit(0)).cast(SUM_MONEY).alias("line_total"),
                          F.col("amount_paid").alias("stored_paid"),
                          F.coalesce("pay_sum", F.lit(0)).cast(SUM_MONEY).alias("payments_total")))
        parts.append(joined.filter((F.col("stored_total") != F.col("line_total"))
                                   | (F.col("stored_paid") != F.col("payments_total"))))
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- profit

def profit_by_grain(books: Books, fan_out: bool = True) -> DataFrame:
    """All-time buy cost, sell revenue and profit per grain.

    With ``fan_out`` the figures reproduce the classic view that joins
    purchase lines to sale lines on grain before summing: the buy cost is
    multiplied by max(sale lines, 1) and the revenue by max(purchase lines,
    1).  The multipliers are applied to per-grain sums, so no line is ever
    joined to another line.  ``fan_out=False`` gives the true sums.
    """
    def per_grain(side: Side, prefix: str) -> DataFrame:
        return (line_values(books, side, SUM_MONEY).groupBy(F.col("grain_id").alias(f"{prefix}_g"))
                .agg(F.sum("subtotal").alias(f"{prefix}_sum"),
                     F.count(F.lit(1)).alias(f"{prefix}_n")))

    buy, sell = per_grain(PURCHASE, "b"), per_grain(SALE, "s")
    g = books.grains.select(F.col("id").alias("grain_id"), F.col("name").alias("grain"))
    j = (g.join(buy, g.grain_id == buy.b_g, "left").join(sell, g.grain_id == sell.s_g, "left"))
    cost = F.coalesce("b_sum", F.lit(0))
    revenue = F.coalesce("s_sum", F.lit(0))
    if fan_out:
        out_type = "decimal(38,2)"
        cost = cost * F.greatest(F.coalesce("s_n", F.lit(0)), F.lit(1))
        revenue = revenue * F.greatest(F.coalesce("b_n", F.lit(0)), F.lit(1))
    else:
        out_type = "decimal(25,2)"
    return (j.select("grain_id", "grain", cost.cast(out_type).alias("total_buy_cost"),
                     revenue.cast(out_type).alias("total_sell_revenue"))
            .withColumn("gross_profit",
                        (F.col("total_sell_revenue") - F.col("total_buy_cost")).cast(out_type))
            .orderBy(F.desc("gross_profit"), "grain_id"))


# ---------------------------------------------------------------- reference SQL
# Plain SQL restatements of the reports with their default parameters
# (as of 2025-12-31 12:00 UTC, 30 days: the first period day is 2025-12-02),
# used by the tests to check the Spark jobs in another engine.

SALES_KPIS_SQL = """
SELECT coalesce(sum(total_amount), 0) AS total_revenue,
       coalesce(sum(amount_paid), 0) AS total_collected,
       coalesce(sum(total_amount - amount_paid), 0) AS total_uncollected,
       count(*) AS total_sales
FROM sale_orders WHERE status <> 'cancelled' AND sale_date >= DATE '2025-12-02'
"""

PURCHASE_KPIS_SQL = """
SELECT coalesce(sum(total_amount), 0) AS total_purchase_cost,
       coalesce(sum(amount_paid), 0) AS total_paid_out,
       coalesce(sum(total_amount - amount_paid), 0) AS total_owed_to_suppliers,
       count(*) AS total_purchases
FROM purchases WHERE status <> 'cancelled' AND purchase_date >= DATE '2025-12-02'
"""

INVENTORY_KPIS_SQL = """
SELECT count(DISTINCT grain_id) AS grain_types,
       coalesce(sum(quantity_kg), 0) AS total_stock_kg,
       count(*) FILTER (WHERE reorder_level > 0 AND quantity_kg <= reorder_level) AS low_stock_alerts
FROM inventory
"""

OUTSTANDING_TOTALS_SQL = """
SELECT (SELECT coalesce(sum(total_amount - amount_paid), 0) FROM sale_orders
        WHERE status <> 'cancelled' AND total_amount - amount_paid > 0) AS receivables,
       (SELECT coalesce(sum(total_amount - amount_paid), 0) FROM purchases
        WHERE status <> 'cancelled' AND total_amount - amount_paid > 0) AS payables
"""

OVERVIEW_SQL = """
WITH s AS (SELECT coalesce(sum(total_amount), 0) AS rev, coalesce(sum(amount_paid), 0) AS col,
                  count(*) AS n
           FROM sale_orders WHERE status <> 'cancelled' AND sale_date >= DATE '2025-12-02'),
     p AS (SELECT coalesce(sum(total_amount), 0) AS cost, count(*) AS n
           FROM purchases WHERE status <> 'cancelled' AND purchase_date >= DATE '2025-12-02'),
     r AS (SELECT coalesce(sum(total_amount - amount_paid), 0) AS v FROM sale_orders
           WHERE status <> 'cancelled' AND total_amount - amount_paid > 0),
     q AS (SELECT coalesce(sum(total_amount - amount_paid), 0) AS v FROM purchases
           WHERE status <> 'cancelled' AND total_amount - amount_paid > 0),
     i AS (SELECT coalesce(sum(quantity_kg), 0) AS kg, count(DISTINCT grain_id) AS kinds,
                  count(*) FILTER (WHERE reorder_level > 0 AND quantity_kg <= reorder_level) AS low
           FROM inventory)
SELECT s.rev AS total_revenue, s.col AS total_collected, p.cost AS total_purchase_cost,
       s.rev - p.cost AS gross_profit,
       CASE WHEN s.rev > 0 THEN round(CAST((s.rev - p.cost) * 100 AS DECIMAL(38,10)) / s.rev, 2)
            ELSE 0 END::DOUBLE AS profit_margin_pct,
       s.n AS total_sales, p.n AS total_purchases, r.v AS outstanding_receivables,
       q.v AS outstanding_payables, i.kg AS total_stock_kg, i.kinds AS grain_types_in_stock,
       i.low AS low_stock_alerts
FROM s, p, r, q, i
"""

SALES_TREND_SQL = """
SELECT sale_date AS date, count(*) AS orders, sum(total_amount) AS revenue
FROM sale_orders WHERE status <> 'cancelled' AND sale_date >= DATE '2025-12-02'
GROUP BY sale_date ORDER BY sale_date
"""

PURCHASE_TREND_SQL = """
SELECT purchase_date AS date, count(*) AS orders, sum(total_amount) AS cost
FROM purchases WHERE status <> 'cancelled' AND purchase_date >= DATE '2025-12-02'
GROUP BY purchase_date ORDER BY purchase_date
"""

OUTSTANDING_RECEIVABLES_SQL = """
SELECT b.full_name AS buyer, b.phone, count(*) AS open_orders,
       sum(s.total_amount - s.amount_paid) AS total_outstanding
FROM sale_orders s JOIN buyers b ON s.buyer_id = b.id
WHERE s.status <> 'cancelled' AND s.total_amount - s.amount_paid > 0
GROUP BY b.full_name, b.phone
ORDER BY total_outstanding DESC, buyer, phone
"""

OUTSTANDING_PAYABLES_SQL = """
SELECT x.full_name AS supplier, x.phone, count(*) AS open_orders,
       sum(p.total_amount - p.amount_paid) AS total_outstanding
FROM purchases p JOIN suppliers x ON p.supplier_id = x.id
WHERE p.status <> 'cancelled' AND p.total_amount - p.amount_paid > 0
GROUP BY x.full_name, x.phone
ORDER BY total_outstanding DESC, supplier, phone
"""

WAREHOUSE_STOCK_SQL = """
SELECT w.id, w.name, w.location, w.region, w.capacity_kg, w.manager_name, w.phone,
       coalesce(sum(i.quantity_kg), 0) AS total_stock_kg,
       count(DISTINCT i.grain_id) AS grain_types
FROM warehouses w LEFT JOIN inventory i ON i.warehouse_id = w.id
WHERE w.is_active
GROUP BY ALL ORDER BY w.name, w.id
"""

WAREHOUSE_UTILIZATION_SQL = """
WITH ws AS (
  SELECT w.id, w.name, w.capacity_kg, coalesce(sum(i.quantity_kg), 0) AS total_stock_kg
  FROM warehouses w LEFT JOIN inventory i ON i.warehouse_id = w.id
  WHERE w.is_active GROUP BY ALL),
u AS (
  SELECT *, CASE WHEN capacity_kg > 0
                 THEN round(least(CAST(total_stock_kg * 100 AS DECIMAL(38,10)) / capacity_kg, 100), 1)
                 ELSE 0 END::DECIMAL(4,1) AS utilization_pct FROM ws)
SELECT *, CASE WHEN utilization_pct > 80 THEN 'high' WHEN utilization_pct > 60 THEN 'medium'
               ELSE 'low' END AS band FROM u
"""

LOW_STOCK_COUNT_SQL = """
SELECT count(*) AS low_stock_count
FROM inventory i JOIN grains g ON i.grain_id = g.id AND g.is_active
JOIN warehouses w ON i.warehouse_id = w.id
WHERE i.reorder_level IS NOT NULL AND i.quantity_kg <= i.reorder_level
"""

LINE_SUBTOTALS_SQL = """
SELECT 'purchase' AS side, id, purchase_id AS order_id,
       round(CAST(quantity_kg AS DECIMAL(28,6)) * price_per_kg, 2)::DECIMAL(15,2) AS subtotal
FROM purchase_items
UNION ALL
SELECT 'sale', id, sale_id,
       round(CAST(quantity_kg AS DECIMAL(28,6)) * price_per_kg, 2)::DECIMAL(15,2)
FROM sale_order_items
"""

ORDER_TOTALS_SQL = """
WITH l AS (""" + LINE_SUBTOTALS_SQL + """)
SELECT 'purchase' AS side, p.id, coalesce(sum(l.subtotal), 0) AS total_amount,
       count(l.id) AS line_count
FROM purchases p LEFT JOIN l ON l.side = 'purchase' AND l.order_id = p.id GROUP BY p.id
UNION ALL
SELECT 'sale', s.id, coalesce(sum(l.subtotal), 0), count(l.id)
FROM sale_orders s LEFT JOIN l ON l.side = 'sale' AND l.order_id = s.id GROUP BY s.id
"""

ORDER_BALANCES_SQL = """
SELECT 'purchase' AS side, id, total_amount - amount_paid AS balance_due FROM purchases
UNION ALL SELECT 'sale', id, total_amount - amount_paid FROM sale_orders
"""

ORDERS_IN_PERIOD_SQL = """
SELECT 'purchase' AS side, id, purchase_date AS business_date, status, total_amount
FROM purchases WHERE status <> 'cancelled' AND purchase_date >= DATE '2025-12-02'
UNION ALL
SELECT 'sale', id, sale_date, status, total_amount
FROM sale_orders WHERE status <> 'cancelled' AND sale_date >= DATE '2025-12-02'
"""

PROFIT_BY_GRAIN_UNFANNED_SQL = """
WITH b AS (SELECT grain_id, sum(round(CAST(quantity_kg AS DECIMAL(28,6)) * price_per_kg, 2)) AS c
           FROM purchase_items GROUP BY grain_id),
     s AS (SELECT grain_id, sum(round(CAST(quantity_kg AS DECIMAL(28,6)) * price_per_kg, 2)) AS r
           FROM sale_order_items GROUP BY grain_id)
SELECT g.id AS grain_id, g.name AS grain, coalesce(b.c, 0) AS total_buy_cost,
       coalesce(s.r, 0) AS total_sell_revenue, coalesce(s.r, 0) - coalesce(b.c, 0) AS gross_profit
FROM grains g LEFT JOIN b ON b.grain_id = g.id LEFT JOIN s ON s.grain_id = g.id
ORDER BY gross_profit DESC, grain_id
"""

PROFIT_BY_GRAIN_SQL = """
WITH b AS (SELECT grain_id, sum(round(CAST(quantity_kg AS DECIMAL(28,6)) * price_per_kg, 2)) AS c,
                  count(*) AS n FROM purchase_items GROUP BY grain_id),
     s AS (SELECT grain_id, sum(round(CAST(quantity_kg AS DECIMAL(28,6)) * price_per_kg, 2)) AS r,
                  count(*) AS n FROM sale_order_items GROUP BY grain_id),
     t AS (SELECT g.id AS grain_id, g.name AS grain,
                  coalesce(b.c, 0) * greatest(coalesce(s.n, 0), 1) AS total_buy_cost,
                  coalesce(s.r, 0) * greatest(coalesce(b.n, 0), 1) AS total_sell_revenue
           FROM grains g LEFT JOIN b ON b.grain_id = g.id LEFT JOIN s ON s.grain_id = g.id)
SELECT *, total_sell_revenue - total_buy_cost AS gross_profit FROM t
ORDER BY gross_profit DESC, grain_id
"""

CASH_POSITION_SQL = """
WITH r AS (SELECT b.full_name, b.phone, sum(s.total_amount - s.amount_paid) AS v
           FROM sale_orders s JOIN buyers b ON s.buyer_id = b.id
           WHERE s.status <> 'cancelled' AND s.total_amount - s.amount_paid > 0 GROUP BY ALL),
     q AS (SELECT x.full_name, x.phone, sum(p.total_amount - p.amount_paid) AS v
           FROM purchases p JOIN suppliers x ON p.supplier_id = x.id
           WHERE p.status <> 'cancelled' AND p.total_amount - p.amount_paid > 0 GROUP BY ALL)
SELECT (SELECT coalesce(sum(amount) FILTER (WHERE direction = 'inflow'), 0) FROM payments) AS total_inflow,
       (SELECT coalesce(sum(amount) FILTER (WHERE direction = 'outflow'), 0) FROM payments) AS total_outflow,
       (SELECT coalesce(sum(v), 0) FROM r) AS receivables_total,
       (SELECT count(*) FROM r) AS receivable_groups,
       (SELECT coalesce(sum(v), 0) FROM q) AS payables_total,
       (SELECT count(*) FROM q) AS payable_groups
"""
