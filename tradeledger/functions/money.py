"""Exact decimal arithmetic for money, kilograms and prices.

Spark's ``round`` on decimals rounds half away from zero, which is the rule
of the books; all arithmetic stays in decimals so that 0.70 + 0.10 equals
0.80 exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeledger.sources.schemas import INPUT_NUMBER, MONEY, PRICE, SUM_MONEY

# Kilograms per entered unit.
UNIT_FACTORS = {"kg": 1, "tonnes": 1000, "bags": 50, "crates": 25}
KNOWN_UNITS = list(UNIT_FACTORS)
BAG_KG = 50


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_money() -> Column:
    return F.lit(0).cast(SUM_MONEY)


def sum_money(c: str | Column) -> Column:
    """Sum of a money column that is 0, not null, over no rows."""
    return F.coalesce(F.sum(col_(c)), zero_money())


def to_input_number(c: str | Column) -> Column:
    """Text from a request body as a decimal; bad text gives null."""
    return col_(c).try_cast(INPUT_NUMBER)


def unit_factor(unit: str | Column) -> Column:
    """Kilograms per unit: exact, case-sensitive; null means kg, unknown text 1."""
    u = col_(unit)
    expr = F.when(u.isNull(), F.lit(1))
    for name, factor in UNIT_FACTORS.items():
        expr = expr.when(u == name, F.lit(factor))
    return expr.otherwise(F.lit(1))


def is_known_unit(unit: str | Column) -> Column:
    """A unit is valid when absent (kg) or exactly one of the enum values."""
    u = col_(unit)
    return u.isNull() | u.isin(KNOWN_UNITS)


def stored_quantity(quantity: str | Column) -> Column:
    """An entered quantity as stored, to 2 places (null if it cannot be stored)."""
    return F.round(col_(quantity), 2).try_cast(MONEY)


def quantity_kg(quantity: str | Column, unit: str | Column) -> Column:
    """Kilograms from the unrounded entered quantity, then rounded to 2 places."""
    return F.round(col_(quantity) * unit_factor(unit), 2).try_cast(SUM_MONEY)


def stored_price(price: str | Column) -> Column:
    """A price per kilogram as stored, to 4 places (null if it cannot be stored)."""
    return F.round(col_(price), 4).try_cast(PRICE)


def price_per_kg(price_per_unit: str | Column, unit: str | Column) -> Column:
    """Price per entered unit as price per kilogram, stored to 4 places."""
    return F.round(col_(price_per_unit) / unit_factor(unit), 4).try_cast(PRICE)


def line_subtotal(kg: str | Column = "quantity_kg", price: str | Column = "price_per_kg",
                  kind=MONEY) -> Column:
    """Stored kilograms times stored price, exact, rounded to cents."""
    return F.round(col_(kg) * col_(price), 2).cast(kind)


def balance_due(total: str | Column = "total_amount", paid: str | Column = "amount_paid") -> Column:
    """Total minus paid, not clamped: negative when overpaid."""
    return col_(total) - col_(paid)


def bags(kg: str | Column) -> Column:
    """Kilograms in 50 kg bags, exact to 4 places; null counts as 0."""
    return (F.coalesce(col_(kg), F.lit(0).cast(MONEY)) / BAG_KG).cast("decimal(19,4)")
