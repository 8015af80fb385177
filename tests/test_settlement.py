"""Payment admission and change sets on small made-up books."""

import datetime as dt
from decimal import Decimal

from books_fixture import T0, make_books, request

from tradeledger.operators import changes, reports


def order(oid, total, paid="0", status="pending", buyer=10):
    return {"id": oid, "reference": f"SAL-2026-{oid:04d}", "buyer_id": buyer, "warehouse_id": 1,
            "sale_date": dt.date(2026, 1, 1), "status": status,
            "total_amount": Decimal(total), "amount_paid": Decimal(paid),
            "created_at": T0, "updated_at": T0, "seq": oid}


def test_status_changes_latest_valid_wins(spark):
    books = make_books(spark, sales=[order(1, "10.00"), order(2, "10.00")], requests=[
        request(1, 1, "set_sale_status", {"status": "cancelled"}, target=1),
        request(2, 2, "set_sale_status", {"status": "Completed"}, target=1),
        request(3, 3, "set_sale_status", {"status": "void"}, target=2),
    ])
    books = books.with_tables(purchases=books.purchases)
    rows = {(r["side"], r["id"]): r["status"] for r in changes.set_order_status(books).collect()}
    assert rows[("sale", 1)] == "cancelled"
    assert rows[("sale", 2)] == "pending"


def test_lines_of_any_value_are_summed(spark):
    line = {"sale_id": 1, "grain_id": 1, "quantity": Decimal(1), "unit": "kg", "quantity_kg": Decimal("9999999999999.99"),
            "price_per_kg": Decimal("99999999.9999"), "created_at": T0}
    books = make_books(spark, sales=[order(1, "0.00")], sale_order_items=[{**line, "id": i, "line_no": i} for i in (1, 2)])
    value = (line["quantity_kg"] * line["price_per_kg"]).quantize(Decimal("0.01"))
    assert {r.total_amount for r in reports.order_totals(books).collect()} == {2 * value}
