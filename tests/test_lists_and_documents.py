"""Lists, views, documents, rankings and quality checks on books with answers worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest
from books_fixture import T0, frame, request

from tradeledger.operators import changes, documents, ingest, ledger, listings, posting, quality, rankings, views
from tradeledger.operators.sides import PURCHASE, SALE
from tradeledger.plans import dashboard
from tradeledger.sources.books import Books, load_books
from tradeledger.sources.schemas import TABLE_SCHEMAS


def day(text):
    return dt.date.fromisoformat(text)


def rows(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


# Everything in these books is made up for the tests.
STAMPS = {"created_at": T0, "updated_at": T0}
BOOKS = {
    "grains": [dict(id=1, name="Maize", variety="white", default_unit="kg", is_active=True, **STAMPS),
               dict(id=2, name="Barley", default_unit="kg", is_active=True, **STAMPS),
               dict(id=3, name="Acha", default_unit="kg", is_active=False, **STAMPS)],
    "warehouses": [dict(id=1, name="North", region="Hills", is_active=True, **STAMPS),
                   dict(id=2, name="South", region="Coast", is_active=False, **STAMPS)],
    "inventory": [dict(id=1, grain_id=1, warehouse_id=1, quantity_kg=D(500), reorder_level=D(500), last_updated=T0),
                  dict(id=2, grain_id=2, warehouse_id=1, quantity_kg=D(10), last_updated=T0),
                  dict(id=3, grain_id=3, warehouse_id=1, quantity_kg=D(5), reorder_level=D(9), last_updated=T0),
                  dict(id=4, grain_id=1, warehouse_id=2, quantity_kg=D(0), reorder_level=D(0), last_updated=T0)],
    "buyers": [dict(id=1, code="BUY-0001", full_name="Ama", phone="024", company_name="Kofi Foods", region="Hills",
                    is_active=True, **STAMPS),
               dict(id=2, full_name="Ama", phone="055", region="Hills", is_active=False, **STAMPS),
               dict(id=3, full_name="KOJO", phone="020", region="Coast", is_active=True, **STAMPS)],
    "suppliers": [dict(id=1, full_name="Yaw", phone="1", region="Hills", rating=4, is_active=True, **STAMPS),
                  dict(id=2, full_name="a_b", phone="0241", region="Coast", is_active=True, **STAMPS)],
    "sale_orders": [
        dict(id=i, reference=f"S{i}", buyer_id=b, warehouse_id=w, sale_date=day(d), status=s, total_amount=D(t),
             amount_paid=D(p), seq=i, **STAMPS)
        for i, b, w, d, s, t, p in [(11, 1, 1, "2025-06-01", "pending", 100, 30), (12, 2, 2, "2025-06-30", "partial", 50, 20),
                                    (13, 3, 1, "2025-07-01", "pending", 70, 0), (14, 1, 1, "2025-06-30", "pending", 40, 40),
                                    (15, 99, 1, "2025-06-10", "pending", 5, 0), (16, 1, 1, "2025-06-15", "cancelled", 999, 0)]],
    "sale_order_items": [
        dict(id=i, sale_id=s, line_no=n, grain_id=g, quantity=D(q), unit="kg", quantity_kg=D(q), price_per_kg=D(p), created_at=T0)
        for i, s, n, g, q, p in [(2, 11, 1, 1, 50, "1.5"), (1, 11, 2, 2, 25, 1), (3, 12, 1, 2, 50, 1), (4, 16, 1, 1, 999, 1)]],
    "purchases": [dict(id=21, reference="P21", supplier_id=1, warehouse_id=1, purchase_date=day("2025-02-01"), status="partial",
                       total_amount=D(80), amount_paid=D(30), seq=1, **STAMPS),
                  dict(id=22, reference="P22", supplier_id=2, warehouse_id=1, purchase_date=day("2025-04-01"), status="partial",
                       total_amount=D(90), amount_paid=D(0), seq=2, **STAMPS)],
    "purchase_items": [dict(id=1, purchase_id=21, line_no=1, grain_id=1, quantity=D(2), unit="bags", quantity_kg=D(100),
                            price_per_kg=D("0.8"), created_at=T0)],
    "payments": [
        dict(id=i, reference=f"Y{i}", direction=d, party_type=t, party_id=p, transaction_id=o, amount=D(a), method=m,
             payment_date=day(when), seq=i, created_at=T0)
        for i, d, t, p, o, a, m, when in [
            (31, "inflow", "buyer", 1, 11, 10, "cash", "2025-10-01"), (32, "inflow", "buyer", 1, 11, 20, "mobile_money", "2025-12-31"),
            (33, "outflow", "supplier", 1, 21, 30, "cash", "2025-02-02"), (34, "outflow", "supplier", 1, 11, 1, "cash", "2025-02-02"),
            (35, "inflow", "buyer", 7, None, 5, "mobile_money", "2026-01-01")]],
    "stock_movements": [
        dict(id=i, grain_id=1, warehouse_id=w, movement_type=t, quantity_kg=D(5), created_at=dt.datetime.fromisoformat(at), seq=i,
             line_no=1)
        for i, w, t, at in [(1, 1, "purchase", "2025-01-01"), (2, 1, "sale", "2025-06-30"), (2, 1, "sale", "2025-06-30"),
                            (3, 1, "sale", "2025-06-30T00:00:01"), (4, 2, "sale", "2025-03-01")]],
}


@pytest.fixture(scope="module")
def make(spark):
    def books(requests=(), **changed):
        tables = {**BOOKS, "requests": requests, **changed}
        return Books(spark, "").with_tables(**{n: frame(spark, n, tables.get(n, [])) for n in TABLE_SCHEMAS})
    return books


@pytest.fixture(scope="module")
def books(make):
    return make()


def test_stock_lists(books):
    assert rows(views.current_inventory(books), "id", "grain", "warehouse", "low_stock_alert") == [
        (2, "Barley", "North", False), (1, "Maize", "North", True), (4, "Maize", "South", True)]
    assert rows(listings.list_inventory(books), "id") == [(1,), (4,)]
    assert rows(listings.list_inventory(books, warehouse_id=1, low_stock=False), "id") == [(2,), (1,)]
    assert rows(listings.active_grains(books), "name") == [("Barley",), ("Maize",)]
    sites = {r.id: [(s.grain, s.quantity_kg) for s in r.stock] for r in documents.warehouse_detail(books).collect()}
    assert sites == {1: [("Acha", 5), ("Barley", 10), ("Maize", 500)], 2: [("Maize", 0)]}


def test_party_searches_ignore_case_and_inactive_rows(books):
    assert rows(listings.search_buyers(books, "ko", None), "id") == [(1,), (3,)]
    assert rows(listings.search_buyers(books, "ko", "Hills"), "id") == [(1,)]
    assert rows(listings.search_buyers(books, "055", None), "id") == []
    assert rows(listings.search_suppliers(books, "024"), "id") == [(2,)]
    assert rows(listings.search_suppliers(books, "", "Hills"), "id") == [(1,)]


def test_order_lists(books):
    assert sorted(rows(views.sales_summary(books), "id", "buyer", "buyer_phone", "warehouse", "balance_due")) == [
        (11, "Ama", "024", "North", 70), (12, "Ama", "055", "South", 30), (13, "KOJO", "020", "North", 70),
        (14, "Ama", "024", "North", 0), (16, "Ama", "024", "North", 999)]
    assert sorted(rows(views.purchases_summary(books), "id", "supplier", "balance_due")) == [(21, "Yaw", 50), (22, "a_b", 90)]
    assert rows(listings.list_sales(books), "id") == [(14,), (11,)]
    assert rows(listings.list_orders(books, SALE), "id") == [(13,), (12,), (14,), (16,), (11,)]
    assert rows(listings.list_purchases(books), "id") == [(21,)]
    assert rows(rankings.recent_purchases(books, 1), "id") == [(22,)]


def test_movements_end_at_midnight_and_count_once(books):
    assert rows(listings.list_movements(books), "id") == [(2,), (1,)]
    assert rows(listings.list_movements(books, movement_type="sale", limit=1), "id") == [(2,)]
    assert rows(ledger.inventory_snapshot(books).orderBy("warehouse_id"), "quantity_kg", "movements") == [(15, 3), (5, 1)]


def test_order_documents(books):
    sales = {r.id: r for r in documents.sale_detail(books).collect()}
    assert [(i.line_no, i.grain_name, i.subtotal) for i in sales[11]["items"]] == [(1, "Maize", 75), (2, "Barley", 25)]
    assert [p.id for p in sales[11].payments] == [32, 31]
    assert (sales[13]["items"], sales[13].payments) == ([], [])
    bought = {r.id: r for r in documents.purchase_detail(books).collect()}
    assert [i.subtotal for i in bought[21]["items"]] == [80] and [p.id for p in bought[21].payments] == [33]


def test_profiles_share_the_orders_of_namesakes(books):
    buyers = {r.id: [s.id for s in r.recent_sales] for r in documents.buyer_profile(books, 3).collect()}
    assert buyers == {1: [12, 14, 16], 2: [12, 14, 16], 3: [13]}
    suppliers = {r.id: [s.id for s in r.recent_purchases] for r in documents.supplier_profile(books).collect()}
    assert suppliers == {1: [21], 2: [22]}


def test_orders_without_party_or_site_take_no_place(make):
    later = [dict(id=i, buyer_id=b, warehouse_id=w, sale_date=day("2025-08-01"), status="pending", total_amount=D(1),
                  amount_paid=D(0), seq=i, **STAMPS) for i, b, w in [(17, 99, 1), (18, 3, 99)]]
    books = make(sale_orders=BOOKS["sale_orders"] + later)
    assert rows(rankings.recent_sales(books, 2), "id") == [(13,), (12,)]
    assert {r.id: [s.id for s in r.recent_sales] for r in documents.buyer_profile(books, 1).collect()} == {1: [12], 2: [12], 3: [13]}


def test_rankings_leave_out_cancelled_orders(books):
    assert rows(rankings.top_grains(books, dt.datetime(2025, 7, 2), 60)) == [("Barley", 75, 75), ("Maize", 75, 50)]
    assert rows(rankings.top_grains(books, dt.datetime(2025, 7, 2), 10)) == [("Barley", 50, 50)]
    assert rows(rankings.top_buyers(books)) == [("Ama", "024", 2, 140, 70, 70), ("KOJO", "020", 1, 70, 0, 70),
                                                ("Ama", "055", 1, 50, 20, 30)]
    assert rows(rankings.top_suppliers(books, 1)) == [("a_b", "0241", 1, 90, 0)]


def test_entered_units_become_kilograms(make):
    items = [dict(grain_id=1, quantity=q, unit=u, price_per_bag=p) for q, u, p in (
        (2, "tonnes", 500), ("1.005", "kg", 2), (3, "bags", 10), (1, "sacks", ""))]
    books = make([request(1, 1, "create_sale", {"items": items}), request(2, 2, "quote_sale", {"items": items, "tt_fee": 5}),
                  request(3, 3, "quote_sale", {"misc_fee": ""})])
    assert rows(ingest.normalize_quantities(books).orderBy("position"), "quantity_kg") == [
        (2000,), (D("1.01"),), (150,), (1,)]
    assert rows(ingest.normalize_prices(books).orderBy("position"), "price_per_kg") == [(D("0.5"),), (2,), (D("0.2"),), (None,)]
    assert rows(ingest.order_quotes(books).orderBy("request_id")) == [(2, 4, D("1037.01")), (3, 0, 0)]


def test_requests_on_missing_and_repeated_targets(make):
    books = make([request(i, i, kind, body, target) for i, (kind, target, body) in enumerate([
        ("delete_sale", 11, None), ("delete_sale", 11, None), ("delete_sale", 77, None), ("remove_stock", 2, None),
        ("remove_stock", 2, None), ("retire_warehouse", 1, None), ("retire_warehouse", 2, None), ("deactivate_buyer", 1, None),
        ("set_reorder_level", None, {"grain_id": 1, "warehouse_id": 1, "reorder_level": 7}),
        ("set_reorder_level", None, {"grain_id": 1, "warehouse_id": 2}), ("patch_buyer", 1, {"email": "", "code": "X", "rating": 3}),
        ("patch_buyer", 1, {"phone": "9", "rating": None})], 1)])
    assert rows(changes.delete_sales(books).orderBy("seq")) == [
        (1, 1, 11, True, 2, 2), (2, 2, 11, False, 0, 0), (3, 3, 77, False, 0, 0)]
    assert rows(posting.remove_stock(books).orderBy("seq")) == [(4, 4, True, 10), (5, 5, False, None)]
    assert rows(changes.retire_warehouses(books).orderBy("seq"), "accepted", "reason") == [
        (False, "holds stock"), (False, "not found")]
    inactive = changes.deactivate_masters(books).where("not is_active")
    assert sorted(rows(inactive, "kind", "id")) == [("buyer", 1), ("buyer", 2), ("grain", 3)]
    assert rows(posting.set_reorder_levels(books).orderBy("id"), "reorder_level", "changed") == [
        (7, True), (None, False), (9, False), (None, True)]
    patched = changes.patch_parties(books).where("side = 'buyer' and id = 1").first()
    assert (patched.code, patched.phone, patched.email, patched.rating) == ("BUY-0001", "9", "", 3)
    assert patched.updated_at == books.requests.where("seq = 12").first().received_at
    assert sorted(rows(listings.lookup_by_id(books))) == [(11, True, "S11", "pending"), (77, False, None, None)]


def test_quality_checks_find_each_kind_of_fault(make):
    books = make(grains=[*BOOKS["grains"], dict(id=4, name="Maize", default_unit="sack", is_active=True, created_at=T0)],
                 buyers=[dict(BOOKS["buyers"][0], phone="", rating=6)], suppliers=BOOKS["suppliers"],
                 inventory=[*BOOKS["inventory"], dict(BOOKS["inventory"][0], id=9, quantity_kg=D(-1))])
    assert sorted(rows(quality.check_required(books))) == [
        ("buyers", 1, "phone"), ("grains", 4, "updated_at")]
    assert sorted(rows(quality.check_domains(books))) == [
        ("buyers", 1, "rating"), ("grains", 4, "default_unit"), ("inventory", 9, "quantity_kg")]
    assert sorted(rows(quality.check_unique(books))) == [
        ("grains", "name", "Maize", 2), ("inventory", "grain_id,warehouse_id", "1,1", 2), ("stock_movements", "id", "2", 2)]
    assert sorted(rows(quality.check_references(books))) == [
        ("sale_orders", 12, "buyer_id", 2), ("sale_orders", 13, "buyer_id", 3), ("sale_orders", 15, "buyer_id", 99)]
    assert sorted(rows(quality.validate_books(books))) == [
        ("buyers", "domain", 1), ("buyers", "required", 1), ("grains", "domain", 1), ("grains", "required", 1),
        ("grains", "unique", 1), ("inventory", "domain", 1), ("inventory", "unique", 1), ("sale_orders", "reference", 3),
        ("stock_movements", "unique", 1)]


def test_tables_and_views_are_counted(books):
    loaded = {r.table_name: (r.row_count, r.distinct_ids) for r in load_books(books).collect()}
    assert loaded["stock_movements"] == (5, 4) and loaded["sale_orders"] == (6, 6) and loaded["requests"] == (0, 0)
    counted = dict(rows(dashboard.register_report_views(books)))
    assert (counted["current_inventory"], counted["sales_summary"], counted["purchases_summary"]) == (3, 5, 2)
    nested = dashboard.overview_nested(books, dt.datetime(2025, 7, 2), 10, 2).first()
    assert [g.grain for g in nested.top_grains] == ["Barley"]
    assert ([s.id for s in nested.recent_sales], [p.id for p in nested.recent_purchases]) == ([13, 12], [22, 21])
    assert rows(listings.list_orders(books, PURCHASE, "partial", "2025-04-01"), "id") == [(22,)]
