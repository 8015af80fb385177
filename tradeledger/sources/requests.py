"""The request log: raw API requests applied to the books in ``seq`` order.

A request delivered twice is one request (copies share ``request_id`` and
are identical), so every job reads the log through ``distinct_requests``.
Bodies are JSON text parsed with an explicit schema per kind; every leaf is
kept as text and cast where it is used, so a malformed number becomes a
reject instead of a failed job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeledger.sources.schemas import (
    AMEND_BODY, ORDER_BODY, PARTY_BODY, PAYMENT_BODY, STATUS_BODY, STOCK_BODY)

BODY_SCHEMAS: dict[str, T.StructType] = {
    "create_purchase": ORDER_BODY, "create_sale": ORDER_BODY, "quote_sale": ORDER_BODY,
    "pay_purchase": PAYMENT_BODY, "pay_sale": PAYMENT_BODY,
    "set_purchase_status": STATUS_BODY, "set_sale_status": STATUS_BODY,
    "amend_sale": AMEND_BODY,
    "adjust_stock": STOCK_BODY, "recount_stock": STOCK_BODY, "set_reorder_level": STOCK_BODY,
    "remove_stock": STOCK_BODY,
    "create_supplier": PARTY_BODY, "create_buyer": PARTY_BODY,
    "patch_supplier": PARTY_BODY, "patch_buyer": PARTY_BODY,
}

REQUEST_COLUMNS = ["request_id", "seq", "received_at", "kind", "target_id", "recorded_by"]


#: Says in the metadata of ``request_id`` that no request occurs twice.
EACH_ONCE = "each_once"


def each_once(requests: DataFrame) -> DataFrame:
    """Marks a log without copies, so that jobs reading it do not look for them again.

    Filters and semi joins keep the mark.  It must not be given to parts that are put together later.
    """
    return requests.withMetadata("request_id", {EACH_ONCE: True})


def distinct_requests(requests: DataFrame, kinds: list[str] | str | None = None) -> DataFrame:
    """Requests of the given kinds, each request once.

    The kind filter runs first (it reaches the Parquet scan), so the
    de-duplication only shuffles the requests a job needs.
    """
    df = requests
    if kinds is not None:
        kinds = [kinds] if isinstance(kinds, str) else list(kinds)
        df = df.filter(F.col("kind").isin(kinds))
    return df if requests.schema["request_id"].metadata.get(EACH_ONCE) else df.dropDuplicates(["request_id"])


def parse_body(requests: DataFrame, schema: T.StructType) -> DataFrame:
    """Request columns plus ``b``, the parsed body (null fields when malformed)."""
    return requests.select(*REQUEST_COLUMNS, F.from_json("body", schema).alias("b"),
                           F.col("body"))


def requests_of(requests: DataFrame, kinds: list[str] | str) -> DataFrame:
    """Distinct requests of some kinds with parsed bodies."""
    kinds_l = [kinds] if isinstance(kinds, str) else list(kinds)
    schema = BODY_SCHEMAS.get(kinds_l[0], T.StructType([]))
    return parse_body(distinct_requests(requests, kinds_l), schema)


def as_id(c: Column) -> Column:
    """An id given in a body, as bigint; text that is not a whole number gives null."""
    return F.when(c.rlike(r"^\s*[+-]?[0-9]+(\.0*)?\s*$"), c).try_cast("decimal(20,0)").try_cast("bigint")


def empty_to_null(c: Column) -> Column:
    """Empty text as null; text of spaces is a value."""
    return F.when(c != "", c)


def as_date(c: Column) -> Column:
    """A 'yyyy-mm-dd' date from a body; empty or bad text gives null."""
    return F.try_to_date(empty_to_null(c), "yyyy-MM-dd")


def received_day() -> Column:
    """The UTC day a request was received (the session runs in UTC)."""
    return F.to_date("received_at")
