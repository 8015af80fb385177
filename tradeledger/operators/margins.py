"""What sold kilograms really cost: first bought, first sold at each site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.functions.money import line_subtotal
from tradeledger.operators.sequencing import running_last, running_sum
from tradeledger.operators.sides import PURCHASE, SALE, Side
from tradeledger.sources.books import Books
from tradeledger.sources.schemas import SUM_MONEY

PAIR = ["grain_id", "warehouse_id"]

FIFO_SALE_MARGINS_SQL = """
with bought as (
    select grain_id, warehouse_id, price_per_kg, quantity_kg kg, sum(quantity_kg) over w upto
    from purchase_items i join purchases p on p.id = i.purchase_id where quantity_kg > 0
    window w as (partition by grain_id, warehouse_id order by seq, line_no, i.id rows unbounded preceding)),
sold as (
    select i.id, sale_id, grain_id, warehouse_id, quantity_kg, price_per_kg, greatest(quantity_kg, 0) kg,
        sum(greatest(quantity_kg, 0)) over w upto
    from sale_order_items i join sale_orders s on s.id = i.sale_id
    window w as (partition by grain_id, warehouse_id order by seq, line_no, i.id rows unbounded preceding)),
shared as (
    select s.id, least(s.upto, b.upto) - greatest(s.upto - s.kg, b.upto - b.kg) kg, b.price_per_kg
    from sold s join bought b on b.grain_id = s.grain_id and b.warehouse_id = s.warehouse_id
        and b.upto > s.upto - s.kg and b.upto - b.kg < s.upto),
costs as (select id, sum(kg) kg, round(sum(cast(kg as decimal(18, 2)) * price_per_kg), 2) cost from shared group by id)
select s.id, sale_id, grain_id, warehouse_id, quantity_kg, coalesce(c.kg, 0) costed_kg, coalesce(cost, 0) as "cost",
    round(quantity_kg * price_per_kg, 2) revenue,
    case when coalesce(c.kg, 0) = quantity_kg then round(quantity_kg * price_per_kg, 2) - coalesce(cost, 0) end margin
from sold s left join costs c on c.id = s.id
"""


def _queued(books: Books, side: Side) -> DataFrame:
    """Lines of a side with the kilograms of their pair before and up to them, in whole 1/100 kg."""
    orders = books.table(side.orders).select(F.col("id").alias(side.line_fk), "warehouse_id", "seq")
    lines = (books.table(side.lines).join(orders, side.line_fk)
             .withColumn("moved", F.greatest(F.col("quantity_kg") * 100, F.lit(0)).cast("long")))
    return (running_sum(lines, PAIR, ["seq", "line_no", "id"], "moved", "upto")
            .withColumn("before", F.col("upto") - F.col("moved")))


def fifo_sale_margins(books: Books) -> DataFrame:
    """Revenue of every sale line minus the cost of the very kilograms it sold.

    The n-th kilogram sold of a grain at a site costs what the n-th one bought
    there cost.  Bought lines give the total cost of a pair's first x kilograms
    for every x; a sale line's cost is the difference between its end and its
    start.  Both ends look up the bought line they fall into by a running last value,
    so no line is joined with all lines of its pair.
    """
    bought = _queued(books, PURCHASE).where("moved > 0")
    price = F.col("price_per_kg") * 10000
    worth = (F.col("moved").cast("decimal(17,0)") * price).cast("decimal(38,0)")  # in 1/1000000
    bought = running_sum(bought, PAIR, ["seq", "line_no", "id"], worth, "worth_upto").select(
        *PAIR, F.col("before").alias("at"), F.struct(
            F.col("before").alias("start"), F.col("upto").alias("end"), price.cast("decimal(12,0)").alias("price"),
            (F.col("worth_upto") - worth).cast("decimal(38,0)").alias("worth")).alias("line"))
    sold = _queued(books, SALE)
    ends = F.explode(F.array(F.struct(F.lit(-1).alias("sign"), F.col("before").alias("at")),
                             F.struct(F.lit(1).alias("sign"), F.col("upto").alias("at"))))
    points = sold.where("moved > 0").select("id", *PAIR, ends.alias("end")).select("id", *PAIR, "end.*")
    found = running_last(bought.unionByName(points, allowMissingColumns=True), PAIR, ["at", F.col("id").isNotNull(), "id"],
                         "line", "line", seq_col="at").where("id is not null and line is not null")
    reached = F.least("at", "line.end")
    cost = F.col("line.worth") + (reached - F.col("line.start")).cast("decimal(17,0)") * F.col("line.price")
    costs = found.groupBy("id").agg(
        (F.sum(F.col("sign") * reached).cast("decimal(25,0)") / 100).cast(SUM_MONEY).alias("kg"),
        F.round(F.sum(F.col("sign") * cost).cast("decimal(30,0)") / 1000000, 2).cast(SUM_MONEY).alias("value"))
    none = F.lit(0).cast(SUM_MONEY)
    return (sold.join(costs, "id", "left")
            .select("id", "sale_id", *PAIR, "quantity_kg", F.coalesce("kg", none).alias("costed_kg"),
                    F.coalesce("value", none).alias("cost"), line_subtotal(kind=SUM_MONEY).alias("revenue"))
            .withColumn("margin", F.when(F.col("costed_kg") == F.col("quantity_kg"),
                                         F.col("revenue") - F.col("cost")).cast(SUM_MONEY)))
