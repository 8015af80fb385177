"""Report formatting: amounts, dates, labels and bag counts as text columns.

All formatting is built from Spark's own string and date functions, so it
runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeledger.functions.money import bags, col_

# Display strings of the reports.
CURRENCY = "GHS"
MISSING_DATE = "—"          # em dash shown for a missing date
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
          "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def grouped_number(c: str | Column, places: int = 2) -> Column:
    """A number with ',' between thousands and exactly ``places`` decimals.

    Rounded half away from zero first; ``format_number`` alone would round
    half to even.
    """
    return F.format_number(F.round(F.coalesce(col_(c), F.lit(0)), places), places)


def currency(c: str | Column) -> Column:
    """'GHS 1,234.50'; null counts as 0."""
    return F.concat(F.lit(CURRENCY + " "), grouped_number(c, 2))


def short_date(c: str | Column, with_year: bool = True) -> Column:
    """'05 Mar 2024' (or '05 Mar'); a null date gives an em dash."""
    d = col_(c)
    month = F.element_at(F.array(*[F.lit(m) for m in MONTHS]), F.month(d))
    parts = [F.lpad(F.dayofmonth(d).cast("string"), 2, "0"), F.lit(" "), month]
    if with_year:
        parts += [F.lit(" "), F.lpad(F.year(d).cast("string"), 4, "0")]
    return F.coalesce(F.concat(*parts), F.lit(MISSING_DATE))


def iso_day(c: str | Column) -> Column:
    return F.date_format(col_(c), "yyyy-MM-dd")


def direction_label(c: str | Column) -> Column:
    d = col_(c)
    return F.when(d == "inflow", "Inflow").when(d == "outflow", "Outflow").otherwise(d)


def method_label(c: str | Column) -> Column:
    """First '_' of a payment method becomes a space: 'bank transfer'."""
    m = col_(c)
    return F.regexp_replace(m, "^([^_]*)_", "$1 ")


def status_label(c: str | Column) -> Column:
    """Known statuses capitalised, anything else passed through."""
    s = col_(c)
    return F.when(s.isin("pending", "partial", "completed", "cancelled"),
                  F.concat(F.upper(F.substring(s, 1, 1)), F.substring(s, 2, 1 << 20))).otherwise(s)


def yes_no(c: str | Column) -> Column:
    return F.when(col_(c), "Yes").otherwise("No")


def active_label(c: str | Column) -> Column:
    return F.when(col_(c), "Active").otherwise("Inactive")


def name_with_variety(name: str | Column, variety: str | Column) -> Column:
    v = col_(variety)
    return F.when(v.isNotNull() & (v != ""), F.concat(col_(name), F.lit(" ("), v, F.lit(")"))) \
        .otherwise(col_(name))


def stars(rating: str | Column) -> Column:
    return F.repeat(F.lit("★"), F.coalesce(col_(rating).cast("int"), F.lit(0)))


def bag_text(kg: str | Column) -> Column:
    """'24.7 bags' (one decimal when not whole)."""
    b = F.round(bags(kg), 1)
    return F.concat(F.when(b == F.floor(b), F.format_number(b, 0))
                    .otherwise(F.format_number(b, 1)), F.lit(" bags"))


def convert_bags(df, cols: list[str]):
    """Kilogram columns expressed in 50 kg bags (null counts as 0)."""
    return df.select(*[bags(c).alias(c) if c in cols else F.col(c) for c in df.columns])
