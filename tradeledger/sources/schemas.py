"""Declared schemas of the book tables and of the request bodies.

Money and kilograms are ``decimal(15,2)``, price per kilogram is
``decimal(12,4)``; ids are ``bigint``; timestamps are UTC instants.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
PRICE = T.DecimalType(12, 4)
# Request bodies carry numbers with more places than are stored; they are
# read at this precision and rounded only after unit conversion.
INPUT_NUMBER = T.DecimalType(21, 8)
SUM_MONEY = T.DecimalType(25, 2)

ID = T.LongType()
TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_PARTY_HEAD = [
    ("id", ID), ("code", T.StringType()), ("full_name", T.StringType()),
    ("company_name", T.StringType()), ("phone", T.StringType()),
    ("alt_phone", T.StringType()), ("email", T.StringType()),
    ("region", T.StringType()), ("address", T.StringType()),
    ("id_type", T.StringType()), ("id_number", T.StringType()),
    ("bank_name", T.StringType()), ("bank_account", T.StringType()),
    ("momo_number", T.StringType()),
]
_PARTY_TAIL = [
    ("rating", T.ShortType()), ("notes", T.StringType()),
    ("is_active", T.BooleanType()), ("created_at", TS), ("updated_at", TS),
]

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "grains": _schema(
        ("id", ID), ("name", T.StringType()), ("variety", T.StringType()),
        ("default_unit", T.StringType()), ("description", T.StringType()),
        ("is_active", T.BooleanType()), ("created_at", TS), ("updated_at", TS)),
    "warehouses": _schema(
        ("id", ID), ("name", T.StringType()), ("location", T.StringType()),
        ("region", T.StringType()), ("capacity_kg", MONEY),
        ("manager_name", T.StringType()), ("phone", T.StringType()),
        ("is_active", T.BooleanType()), ("created_at", TS), ("updated_at", TS)),
    "inventory": _schema(
        ("id", ID), ("grain_id", ID), ("warehouse_id", ID),
        ("quantity_kg", MONEY), ("reorder_level", MONEY), ("last_updated", TS)),
    "suppliers": _schema(*_PARTY_HEAD, *_PARTY_TAIL),
    "buyers": _schema(*_PARTY_HEAD, ("credit_limit", MONEY),
                      ("credit_balance", MONEY), *_PARTY_TAIL),
    "purchases": _schema(
        ("id", ID), ("reference", T.StringType()), ("supplier_id", ID),
        ("warehouse_id", ID), ("recorded_by", ID), ("purchase_date", T.DateType()),
        ("expected_date", T.DateType()), ("status", T.StringType()),
        ("total_amount", MONEY), ("amount_paid", MONEY), ("notes", T.StringType()),
        ("created_at", TS), ("updated_at", TS), ("seq", ID)),
    "purchase_items": _schema(
        ("id", ID), ("purchase_id", ID), ("line_no", T.IntegerType()),
        ("grain_id", ID), ("quantity", MONEY), ("unit", T.StringType()),
        ("quantity_kg", MONEY), ("price_per_kg", PRICE),
        ("quality_grade", T.StringType()), ("notes", T.StringType()),
        ("created_at", TS)),
    "sale_orders": _schema(
        ("id", ID), ("reference", T.StringType()), ("buyer_id", ID),
        ("warehouse_id", ID), ("recorded_by", ID), ("sale_date", T.DateType()),
        ("delivery_date", T.DateType()), ("status", T.StringType()),
        ("total_amount", MONEY), ("amount_paid", MONEY), ("notes", T.StringType()),
        ("created_at", TS), ("updated_at", TS), ("seq", ID)),
    "sale_order_items": _schema(
        ("id", ID), ("sale_id", ID), ("line_no", T.IntegerType()),
        ("grain_id", ID), ("quantity", MONEY), ("unit", T.StringType()),
        ("quantity_kg", MONEY), ("price_per_kg", PRICE), ("notes", T.StringType()),
        ("created_at", TS)),
    "stock_movements": _schema(
        ("id", ID), ("grain_id", ID), ("warehouse_id", ID),
        ("movement_type", T.StringType()), ("reference_id", ID),
        ("reference_no", T.StringType()), ("quantity_kg", MONEY),
        ("notes", T.StringType()), ("recorded_by", ID), ("created_at", TS),
        ("seq", ID), ("line_no", T.IntegerType())),
    "payments": _schema(
        ("id", ID), ("reference", T.StringType()), ("direction", T.StringType()),
        ("party_type", T.StringType()), ("party_id", ID), ("transaction_id", ID),
        ("transaction_ref", T.StringType()), ("amount", MONEY),
        ("method", T.StringType()), ("payment_date", T.DateType()),
        ("bank_reference", T.StringType()), ("recorded_by", ID),
        ("notes", T.StringType()), ("created_at", TS), ("seq", ID)),
    "requests": _schema(
        ("request_id", ID), ("seq", ID), ("received_at", TS),
        ("kind", T.StringType()), ("target_id", ID), ("recorded_by", ID),
        ("body", T.StringType())),
}

BOOK_TABLES = [
    "grains", "warehouses", "inventory", "suppliers", "buyers", "purchases",
    "purchase_items", "sale_orders", "sale_order_items", "stock_movements",
    "payments",
]
ALL_TABLES = BOOK_TABLES + ["requests"]

# Columns that may never be null, per table.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "grains": ["created_at", "default_unit", "id", "is_active", "name", "updated_at"],
    "warehouses": ["created_at", "id", "is_active", "name", "updated_at"],
    "inventory": ["grain_id", "id", "last_updated", "quantity_kg", "warehouse_id"],
    "suppliers": ["created_at", "full_name", "id", "is_active", "phone", "updated_at"],
    "buyers": ["created_at", "full_name", "id", "is_active", "phone", "updated_at"],
    "purchases": ["amount_paid", "created_at", "id", "purchase_date", "reference", "seq",
                  "status", "supplier_id", "total_amount", "updated_at", "warehouse_id"],
    "sale_orders": ["amount_paid", "buyer_id", "created_at", "id", "reference", "sale_date",
                    "seq", "status", "total_amount", "updated_at", "warehouse_id"],
    "purchase_items": ["created_at", "grain_id", "id", "line_no", "price_per_kg",
                       "purchase_id", "quantity", "quantity_kg", "unit"],
    "sale_order_items": ["created_at", "grain_id", "id", "line_no", "price_per_kg",
                         "quantity", "quantity_kg", "sale_id", "unit"],
    "stock_movements": ["created_at", "grain_id", "id", "line_no", "movement_type",
                        "quantity_kg", "seq", "warehouse_id"],
    "payments": ["amount", "created_at", "direction", "id", "method", "party_id",
                 "party_type", "payment_date", "reference", "seq"],
    "requests": ["body", "kind", "received_at", "request_id", "seq"],
}

# Enumerations of the books.
ORDER_STATUSES = ["pending", "partial", "completed", "cancelled"]
PAYMENT_METHODS = ["cash", "bank_transfer", "mobile_money", "cheque"]
PAYMENT_DIRECTIONS = ["inflow", "outflow"]
MOVEMENT_TYPES = ["purchase", "sale", "adjustment", "transfer", "loss"]
UNITS = ["kg", "tonnes", "bags", "crates"]
PARTY_TYPES = ["buyer", "supplier"]
STAFF_ROLES = ["admin", "manager", "sales_officer", "warehouse_officer", "accountant"]

# Request bodies.  Every leaf is read as text: a JSON number keeps its exact
# digits, a number sent as "" becomes text that later fails a cast, and a JSON
# null stays null.  Numbers are cast with ``try_cast`` where they are used.
_S = T.StringType()
ORDER_ITEM = T.StructType([T.StructField(n, _S) for n in (
    "grain_id", "quantity", "unit", "price_per_kg", "quality_grade", "notes",
    "price_per_bag")])
ORDER_BODY = T.StructType(
    [T.StructField(n, _S) for n in (
        "supplier_id", "buyer_id", "warehouse_id", "purchase_date", "sale_date",
        "expected_date", "delivery_date", "notes", "tt_fee", "misc_fee")]
    + [T.StructField("items", T.ArrayType(ORDER_ITEM))])
PAYMENT_BODY = T.StructType([T.StructField(n, _S) for n in (
    "amount", "method", "payment_date", "bank_reference", "notes")])
STATUS_BODY = T.StructType([T.StructField("status", _S)])
STOCK_BODY = T.StructType([T.StructField(n, _S) for n in (
    "grain_id", "warehouse_id", "quantity_kg", "movement_type", "notes",
    "reorder_level")])
AMEND_BODY = T.StructType([T.StructField(n, _S) for n in (
    "buyer_id", "warehouse_id", "sale_date", "delivery_date", "notes",
    "tt_fee", "misc_fee")])
PARTY_FIELDS = [
    "full_name", "company_name", "phone", "alt_phone", "email", "region",
    "address", "id_type", "id_number", "bank_name", "bank_account",
    "momo_number", "credit_limit", "credit_balance", "rating", "notes",
    "is_active", "code",
]
PARTY_BODY = T.StructType([T.StructField(n, _S) for n in PARTY_FIELDS])
