"""Small hand-made books for tests (all rows are made up for the tests)."""

import datetime as dt
import json
from decimal import Decimal

from tradeledger.sources.books import Books
from tradeledger.sources.schemas import TABLE_SCHEMAS

T0 = dt.datetime(2026, 1, 5, 9, 0, 0)


def frame(spark, name, rows):
    schema = TABLE_SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def dec(x):
    return None if x is None else Decimal(str(x))


def request(rid, seq, kind, body=None, target=None):
    return {"request_id": rid, "seq": seq, "received_at": T0 + dt.timedelta(minutes=seq),
            "kind": kind, "target_id": target, "body": json.dumps(body or {})}


def make_books(spark, inventory=(), requests=(), sales=(), purchases=(), grains=(1, 2, 3),
               sites=(1, 2), buyers=(10, 11), suppliers=(20,), **more):
    tables = {
        "grains": frame(spark, "grains", [
            {"id": g, "name": f"G{g}", "default_unit": "kg", "is_active": True,
             "created_at": T0, "updated_at": T0} for g in grains]),
        "warehouses": frame(spark, "warehouses", [
            {"id": w, "name": f"W{w}", "is_active": True, "created_at": T0, "updated_at": T0}
            for w in sites]),
        "buyers": frame(spark, "buyers", [
            {"id": b, "full_name": f"B{b}", "phone": "0", "is_active": True,
             "created_at": T0, "updated_at": T0} for b in buyers]),
        "suppliers": frame(spark, "suppliers", [
            {"id": s, "full_name": f"S{s}", "phone": "0", "is_active": True,
             "created_at": T0, "updated_at": T0} for s in suppliers]),
        "inventory": frame(spark, "inventory", [
            {"id": i + 1, "grain_id": g, "warehouse_id": w, "quantity_kg": dec(q),
             "reorder_level": dec(0), "last_updated": T0}
            for i, (g, w, q) in enumerate(inventory)]),
        "requests": frame(spark, "requests", list(requests)),
        "sale_orders": frame(spark, "sale_orders", list(sales)),
        "purchases": frame(spark, "purchases", list(purchases)),
        **{name: frame(spark, name, list(more.get(name, ()))) for name in (
            "purchase_items", "sale_order_items", "stock_movements", "payments")},
    }
    return Books(spark, "/nonexistent", overrides=tables)
