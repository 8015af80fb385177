"""The trailing reporting period of the dashboard.

An order is in the period when it is live (not cancelled) and its business
date, taken at 00:00 UTC, is at or after ``as_of - days x 24 h``.  There is
no upper bound, so orders dated after ``as_of`` count.  The cutoff is turned
into a first calendar day on the driver, so the filter is a plain date
comparison that reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.datetime(2025, 12, 31, 12, 0, 0)
DEFAULT_DAYS = 30


def as_datetime(as_of: str | dt.datetime | dt.date | None) -> dt.datetime:
    """A UTC time from text ('2025-12-31 12:00:00'), a date or a datetime."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, dt.datetime):
        return as_of.replace(tzinfo=None) if as_of.tzinfo is None else \
            as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(as_of, dt.date):
        return dt.datetime(as_of.year, as_of.month, as_of.day)
    return dt.datetime.fromisoformat(str(as_of).replace("Z", "").replace("T", " "))


def first_period_day(as_of=None, days: int = DEFAULT_DAYS) -> dt.date:
    """The earliest business date whose midnight is not before the cutoff."""
    cutoff = as_datetime(as_of) - dt.timedelta(days=days)
    first = cutoff.date()
    if cutoff != dt.datetime(first.year, first.month, first.day):
        first += dt.timedelta(days=1)
    return first


def in_period(date_col: str | Column, as_of=None, days: int = DEFAULT_DAYS) -> Column:
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return c >= F.lit(first_period_day(as_of, days))


def live(status_col: str = "status") -> Column:
    """Not cancelled.  A null status is not an order the books count."""
    return F.col(status_col) != F.lit("cancelled")


def period_orders(df, date_col: str, as_of=None, days: int = DEFAULT_DAYS):
    """Live orders of the trailing period (``trailing_period``)."""
    return df.filter(live() & in_period(date_col, as_of, days))
