"""Figures as the dashboard and the lists print them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeledger.functions.formatting import bag_text, currency, iso_day
from tradeledger.operators.reports import order_trend, overview
from tradeledger.operators.sides import SALE
from tradeledger.sources.books import Books


def sign_of(value: Column, plus: str = "") -> Column:
    """'-' below 0, also for values that round to 0; ``plus`` otherwise."""
    return F.when(value < 0, "-").otherwise(plus)


def format_figures(books: Books) -> DataFrame:
    """Signed bags per movement, signed payments, revenue in thousands per day, and the margin."""
    kg, revenue = F.col("quantity_kg"), F.col("revenue")
    margin = F.col("profit_margin_pct").cast("decimal(30,2)")

    def labelled(rows: DataFrame, figure: str, item: Column, label: Column) -> DataFrame:
        return rows.select(F.lit(figure).alias("figure"), item.cast("string").alias("item"), label.alias("label"))

    movements = books.stock_movements.select("id", "quantity_kg").dropDuplicates(["id"])
    return (labelled(movements, "movement", F.col("id"), F.concat(sign_of(kg, "+"), bag_text(F.abs(kg))))
            .unionByName(labelled(books.payments, "payment", F.col("id"), F.concat(
                F.when(F.col("direction") == "inflow", "+").otherwise("-"), currency("amount"))))
            .unionByName(labelled(order_trend(books, SALE, "revenue"), "revenue", iso_day("date"), F.concat(
                F.lit("₵"), sign_of(revenue), F.round(F.abs(revenue) / 1000, 0).cast("decimal(25,0)").cast("string"),
                F.lit("k"))))
            .unionByName(labelled(overview(books), "margin", F.lit("all"), F.concat(
                sign_of(margin), F.round(F.abs(margin), 1).cast("decimal(30,1)").cast("string"), F.lit("%")))))
