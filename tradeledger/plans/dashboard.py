"""The dashboard answer and the SQL surface of the books."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.functions.period import DEFAULT_DAYS
from tradeledger.operators import rankings, reports, views
from tradeledger.operators.documents import empty_if_null, ordered
from tradeledger.operators.sides import PURCHASE, SALE
from tradeledger.sources.books import Books
from tradeledger.sources.schemas import BOOK_TABLES


def _as_array(df: DataFrame, name: str, fields: list[str], keys: list[tuple[str, bool]]) -> DataFrame:
    """A (small, already limited) result as one row holding an ordered array."""
    sort_fields = [k for k, _ in keys if k not in fields]
    arr = F.collect_list(F.struct(*(fields + sort_fields)))
    out = df.agg(ordered(arr, keys).alias("_a"))
    return out.select(F.transform("_a", lambda s: F.struct(*[s[c].alias(c) for c in fields]))
                      .alias(name))


def overview_nested(books: Books, as_of=None, days: int = DEFAULT_DAYS, k: int = 5) -> DataFrame:
    """The overview row plus top grains and the newest sales and purchases."""
    top = _as_array(rankings.top_grains(books, as_of, days, k), "top_grains",
                    ["grain", "revenue", "quantity_kg"], [("revenue", False), ("grain", True)])
    rs = _as_array(rankings.recent_sales(books, k), "recent_sales",
                   ["id", "reference", "buyer", "warehouse", "sale_date", "status",
                    "total_amount", "balance_due"], [("sale_date", False), ("id", True)])
    rp = _as_array(rankings.recent_purchases(books, k), "recent_purchases",
                   ["id", "reference", "supplier", "warehouse", "purchase_date", "status",
                    "total_amount", "balance_due"], [("purchase_date", False), ("id", True)])
    out = reports.overview(books, as_of, days).crossJoin(top).crossJoin(rs).crossJoin(rp)
    for name, df in (("top_grains", top), ("recent_sales", rs), ("recent_purchases", rp)):
        out = out.withColumn(name, empty_if_null(name, df.schema[name].dataType
                                                 .elementType.simpleString()))
    return out


REPORT_VIEWS = {
    "current_inventory": lambda b: views.current_inventory(b),
    "purchases_summary": lambda b: views.order_summary(b, PURCHASE),
    "sales_summary": lambda b: views.order_summary(b, SALE),
    "profit_by_grain": lambda b: reports.profit_by_grain(b, fan_out=True),
    "outstanding_receivables": lambda b: reports.outstanding_receivables(b),
    "outstanding_payables": lambda b: reports.outstanding_payables(b),
}


def register_views(books: Books) -> list[str]:
    """Register the book tables and the six report views for SQL."""
    books.register(BOOK_TABLES)
    for name, build in REPORT_VIEWS.items():
        build(books).createOrReplaceTempView(name)
    return list(REPORT_VIEWS)


def register_report_views(books: Books) -> DataFrame:
    """Register everything, then count each view through SQL."""
    spark = books.spark
    names = register_views(books)
    parts = [spark.sql(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}")
             for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
