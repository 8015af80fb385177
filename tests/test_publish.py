"""Published snapshots hold exactly what the requests changed, and a rerun adds nothing."""

from decimal import Decimal as D

import pytest
from books_fixture import frame, make_books, request

from tradeledger.operators.sides import PURCHASE
from tradeledger.plans import publish
from tradeledger.sources.books import Books
from tradeledger.sources.schemas import TABLE_SCHEMAS


def order(party, **item):
    return {"buyer_id": party, "supplier_id": party, "warehouse_id": 1,
            "items": [{"grain_id": 1, "quantity": 10, "unit": "kg", "price_per_kg": 2, **item}]}


@pytest.fixture(scope="module")
def make(spark):
    def books(requests, **tables):
        made = make_books(spark, requests=[request(i, i, kind, body, target) for i, (kind, target, body) in enumerate(requests, 1)],
                          **tables)
        empty = {n: made.spark.createDataFrame([], s) for n, s in TABLE_SCHEMAS.items() if n not in made._cache}
        return made.with_tables(**empty)
    return books


def reread(books, folder, *names):
    snapshot = Books(books.spark, str(folder))
    return books.with_tables(**{n: snapshot.table(n) for n in names})


def values(df, *columns):
    return [tuple(r) for r in df.orderBy(columns[0]).select(*columns).collect()]


def test_orders_are_booked_once_and_the_rest_quarantined(make, tmp_path):
    books = make([("create_purchase", None, order(20)), ("create_purchase", None, order(99)),
                  ("create_purchase", None, order(20, quantity=10_000_000, unit="tonnes", price_per_kg=5000)),
                  ("create_purchase", None, order(20, quantity=1))],
                 purchases=[dict(id=1, reference="PUR-2026-0001", seq=0)])
    for run in "ab":
        verdicts = publish.publish_ingest(books, PURCHASE, str(tmp_path / run))
        assert values(verdicts, "request_id", "accepted") == [(1, True), (2, False), (3, True), (4, True)]
        refused = books.spark.read.parquet(str(tmp_path / run / "purchases_quarantine.parquet"))
        assert values(refused, "request_id", "reason") == [(2, "unknown supplier"), (3, "total too large to book")]
        books = reread(books, tmp_path / run, "purchases", "purchase_items")
        assert values(books.purchases, "reference", "total_amount", "status") == [
            ("PUR-2026-0001", None, None), ("PUR-2026-0002", 20, "pending"), ("PUR-2026-0003", 2, "pending")]
        lines = books.purchase_items.join(books.purchases.selectExpr("id purchase_id", "reference"), "purchase_id")
        assert values(lines, "reference", "quantity_kg") == [("PUR-2026-0002", 10), ("PUR-2026-0003", 1)]


def test_posted_stock_is_logged_with_references_and_notes(make, tmp_path):
    books = make([("create_purchase", None, order(20)), ("create_sale", None, order(10, quantity=12)),
                  ("create_sale", None, order(10, quantity=4)),
                  ("adjust_stock", None, {"grain_id": 1, "warehouse_id": 1, "quantity_kg": -7, "notes": "mice"}),
                  ("adjust_stock", None, {"grain_id": 2, "warehouse_id": 2, "quantity_kg": 3, "notes": "found"})],
                 inventory=[(1, 1, 1)])
    posted = publish.publish_posting(books, str(tmp_path / "a"))
    assert values(posted.movements, "seq", "quantity_kg", "balance_after", "reference_no", "notes") == [
        (1, 10, 11, "PUR-2026-0001", None), (3, -4, 7, "SAL-2026-0001", None), (4, -7, 0, None, "mice"), (5, 3, 3, None, "found")]
    refused = books.spark.read.parquet(str(tmp_path / "a" / "rejected_stock_requests.parquet"))
    assert values(refused, "request_id", "available_kg", "requested_kg", "reason") == [(2, 11, 12, "not enough stock")]
    changed = ["inventory", "stock_movements", "purchases", "purchase_items", "sale_orders", "sale_order_items"]
    books = reread(books, tmp_path / "a", *changed)
    assert values(books.inventory, "grain_id", "quantity_kg") == [(1, 0), (2, 3)]
    sold = books.sale_orders.first()
    assert books.stock_movements.where("movement_type = 'sale'").first().reference_id == sold.id
    publish.publish_posting(books, str(tmp_path / "b"))
    again = reread(books, tmp_path / "b", *changed)
    assert [again.table(n).count() for n in changed] == [2, 4, 1, 1, 1, 1]
    assert values(again.inventory, "grain_id", "quantity_kg") == [(1, 0), (2, 3)]


def test_orders_too_large_for_the_tables_fail_alone(make, tmp_path):
    huge = dict(quantity=9_999_999_999_999, unit="tonnes", price_per_kg=0.001)
    books = make([("create_purchase", None, order(20, **huge)), ("create_purchase", None, order(20, grain_id=2)),
                  ("create_sale", None, order(10, grain_id=2, quantity=4))], inventory=[(1, 1, 5), (2, 1, 1)])
    verdicts = publish.publish_ingest(books, PURCHASE, str(tmp_path / "a"))
    assert values(verdicts, "request_id", "accepted") == [(1, True), (2, True)]
    assert reread(books, tmp_path / "a", "purchases").purchases.count() == 1
    posted = publish.publish_posting(books, str(tmp_path / "b"))
    assert values(posted.stock, "grain_id", "quantity_kg") == [(1, 9_999_999_999_999_005), (2, 7)]
    after = reread(books, tmp_path / "b", "inventory", "stock_movements", "purchases")
    assert values(after.inventory, "grain_id", "quantity_kg") == [(1, 5), (2, 7)]
    assert values(after.stock_movements, "seq", "grain_id", "quantity_kg") == [(2, 2, 10), (3, 2, -4)]
    assert after.purchases.count() == 1
    aside = books.spark.read.parquet(str(tmp_path / "b" / "stock_movements_quarantine.parquet"))
    assert values(aside, "request_id", "quantity_kg") == [(1, 9_999_999_999_999_000)]


def test_stored_tables_grow_by_parts(make, spark, tmp_path):
    first = make([("create_purchase", None, order(20))], inventory=[(1, 1, 1)],
                 stock_movements=[dict(id=7, grain_id=1, warehouse_id=1, quantity_kg=D(1), seq=0)])
    publish.write_snapshot({n: first.table(n) for n in TABLE_SCHEMAS}, str(tmp_path / "0"))
    for old, new in ("01", "12"):  # the second run finds nothing to add
        publish.publish_posting(Books(spark, str(tmp_path / old)), str(tmp_path / new), ["purchase"])
        assert not (tmp_path / new / "stock_movements.parquet").exists()
        after = Books(spark, str(tmp_path / new))
        assert values(after.stock_movements, "seq", "quantity_kg") == [(0, 1), (1, 10)]
        assert values(after.purchases, "reference", "total_amount") == [("PUR-2026-0001", 20)]
        assert values(after.inventory, "grain_id", "quantity_kg") == [(1, 11)]
        assert after.buyers.count() == 2 and after.requests.count() == 1  # unchanged tables are part of a snapshot
    assert spark.read.parquet(str(tmp_path / "2" / "stock_movements.added.parquet")).count() == 0


def test_edited_stock_rows(make, tmp_path):
    books = make([("recount_stock", 1, {"quantity_kg": 7}), ("recount_stock", 1, {"quantity_kg": 4, "reorder_level": 2}),
                  ("recount_stock", 9, {"quantity_kg": 7}), ("recount_stock", 2, {"reorder_level": 1}),
                  ("remove_stock", 1, {}), ("remove_stock", 3, {})], inventory=[(1, 1, 5), (2, 1, 6), (3, 1, 0)])
    publish.publish_recounts(books, str(tmp_path / "a"))
    after = reread(books, tmp_path / "a", "inventory", "stock_movements")
    assert values(after.inventory, "id", "quantity_kg", "reorder_level") == [(1, 4, 2), (2, 6, 1), (3, 0, 0)]
    assert values(after.stock_movements, "seq", "quantity_kg", "notes") == [
        (1, 2, "Manual inventory edit"), (2, -3, "Manual inventory edit")]
    publish.publish_removals(books, str(tmp_path / "b"))
    after = reread(books, tmp_path / "b", "inventory", "stock_movements")
    assert values(after.inventory, "id") == [(2,)]
    assert values(after.stock_movements, "seq", "quantity_kg", "notes") == [(5, -5, "Inventory record deleted")]


def test_changed_sales_and_parties(make, tmp_path):
    sales = [dict(id=i, reference=f"S{i}", buyer_id=10, warehouse_id=1, notes="old", total_amount=D(5), seq=i) for i in (1, 2)]
    books = make([("amend_sale", 1, {"buyer_id": 11}), ("amend_sale", 2, {"buyer_id": 12}), ("delete_sale", 2, {}),
                  ("create_buyer", None, {"full_name": "Esi", "phone": "5", "rating": 3}), ("create_buyer", None, {"phone": "5"}),
                  ("create_supplier", None, {"full_name": "Yaw", "phone": "6"}), ("retire_warehouse", 2, {})], sales=sales)
    publish.publish_amended_sales(books, str(tmp_path / "a"))
    amended = reread(books, tmp_path / "a", "sale_orders").sale_orders
    assert values(amended, "id", "buyer_id", "notes", "reference", "total_amount") == [(1, 11, None, "S1", 5), (2, 10, "old", "S2", 5)]
    refused = books.spark.read.parquet(str(tmp_path / "a" / "rejected_amendments.parquet"))
    assert values(refused, "request_id", "reason") == [(2, "unknown buyer")]
    publish.publish_deleted_sales(books, str(tmp_path / "b"))
    assert values(reread(books, tmp_path / "b", "sale_orders").sale_orders, "id") == [(1,)]
    publish.publish_parties(books, str(tmp_path / "c"))
    after = reread(books, tmp_path / "c", "buyers", "suppliers")
    assert values(after.buyers.where("code is not null"), "code", "full_name", "rating", "is_active", "credit_limit", "credit_balance") == [
        ("BUY-0003", "Esi", 3, True, 0, 0)]
    assert values(after.suppliers.where("code is not null"), "code", "full_name") == [("SUP-0002", "Yaw")]
    assert (after.buyers.count(), after.suppliers.count()) == (3, 2)
    publish.publish_retired_warehouses(books, str(tmp_path / "d"))
    assert values(reread(books, tmp_path / "d", "warehouses").warehouses, "id", "is_active") == [(1, True), (2, False)]


def test_faulty_rows_are_set_apart(make, tmp_path):
    sales = [dict(id=i, reference=r, buyer_id=b, seq=s) for i, r, b, s in (
        (1, "A", 10, 2), (2, "A", 10, 1), (3, None, 10, 3), (4, None, 10, 4), (5, "B", 99, 5), (6, "C", 10, 6), (6, "C", 10, 6))]
    books = make([], sales=sales)
    publish.publish_checked(books, str(tmp_path / "a"), ["unique", "reference"])
    rows = books.spark.read.parquet(str(tmp_path / "a" / "sale_orders.parquet"))
    assert values(rows.where("state = 'valid'"), "id") == [(2,), (3,), (4,), (6,)]
    assert values(rows.where("state = 'faulty'"), "id", "faults") == [
        (1, ["unique: reference"]), (5, ["reference: buyer_id"]), (6, ["unique: id", "unique: reference"])]


def test_merged_parties_hand_over_orders_payments_and_credit(make, tmp_path):
    books = make([], sales=[dict(id=i, buyer_id=b, seq=i) for i, b in ((1, 1), (2, 2), (3, 3), (4, None))],
                 purchases=[dict(id=1, supplier_id=20, seq=1)])
    buyers = [dict(id=i, full_name=n, phone=p, is_active=True, credit_balance=c) for i, n, p, c in (
        (1, "Ama  Osei", "024 1", None), (2, "ama osei", "+23324-1", D(5)), (3, "Esi", "9", D(7)))]
    pays = [dict(id=i, party_type=t, party_id=2, amount=D(1)) for i, t in ((1, "buyer"), (2, "supplier"))]
    books = books.with_tables(buyers=frame(books.spark, "buyers", buyers), payments=frame(books.spark, "payments", pays))
    for run in "ab":
        publish.publish_merged_parties(books, str(tmp_path / run))
        books = reread(books, tmp_path / run, "buyers", "suppliers", "sale_orders", "purchases", "payments")
        assert values(books.sale_orders, "id", "buyer_id") == [(1, 1), (2, 1), (3, 3), (4, None)]
        assert values(books.payments, "id", "party_id") == [(1, 1), (2, 2)]
        assert values(books.buyers, "id", "is_active", "credit_balance") == [(1, True, 5), (2, False, 0), (3, True, 7)]
        assert values(books.purchases, "id", "supplier_id") == [(1, 20)]
