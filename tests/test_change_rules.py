"""Rules of the request log on odd input, on small books made for the tests."""

import datetime as dt
import decimal
import json
import random

import pytest
from pyspark.sql import functions as F

from tradeledger.operators import changes, figures, ingest, margins, masters, posting, rankings, statements
from tradeledger.operators.listings import staff_roster
from tradeledger.operators.sides import SALE
from tradeledger.plans import publish
from tradeledger.sources.books import Books
from tradeledger.sources.schemas import TABLE_SCHEMAS
from tradeledger.streaming import streams

D = decimal.Decimal
NOW = dt.datetime(2026, 1, 5, 12)


@pytest.fixture(scope="module")
def make(spark):
    def books(requests=(), **tables):
        rows = {"requests": [dict(request_id=i, seq=i, received_at=NOW, kind=k, target_id=t, body=json.dumps(b))
                             for i, (k, t, b) in enumerate(requests, 1)],
                "buyers": [dict(id=1, full_name="Ama", phone="1")], "suppliers": [dict(id=2, full_name="Kofi", phone="2")],
                "warehouses": [dict(id=1, name="North")], "grains": [dict(id=1, name="Maize"), dict(id=2, name="Rice")],
                "sale_orders": [dict(id=9, reference="SAL-1", buyer_id=1, warehouse_id=1, sale_date=NOW.date(), seq=1,
                                     status="pending", total_amount=D(100), amount_paid=D(0), notes="old")], **tables}
        frames = {n: spark.createDataFrame([tuple(r.get(f) for f in s.names) for r in rows.get(n, [])], s)
                  for n, s in TABLE_SCHEMAS.items()}
        return Books(spark, "").with_tables(**frames)
    return books


def sale(**item):
    return "create_sale", None, {"buyer_id": 1, "warehouse_id": 1, "items": [
        {"grain_id": 1, "quantity": 2, "unit": "kg", "price_per_kg": 3, **item}]}


def test_a_huge_order_and_a_fractional_id_leave_others_alone(make):
    books = make([sale(quantity=10_000_000, unit="tonnes", price_per_kg=5000), sale(), sale(grain_id=1.6), sale(grain_id="2.0")])
    got = {r.request_id: (r.accepted, r.total_amount) for r in ingest.ingest_sale_requests(books).collect()}
    assert got == {1: (True, D("50000000000000.00")), 2: (True, D(6)), 3: (False, None), 4: (True, D(6))}


def test_payments_are_published_once(make, tmp_path):
    pays = [("pay_sale", 9, {"amount": a}) for a in (30, 80, 70)]
    books = make(pays, payments=[dict(id=1, amount=D(1))])
    for run in range(2):
        got = publish.publish_payments(books, SALE, str(tmp_path / str(run))).orderBy("seq").collect()
        assert [r.accepted for r in got] == ([True, False, True] if run == 0 else [False])
        books = Books(books.spark, str(tmp_path / str(run))).with_tables(requests=books.requests)
        assert [tuple(r) for r in books.payments.orderBy("reference").select("reference", "amount", "party_id").collect()] == [
            (None, 1, None), ("PAY-2026-0002", 30, 1), ("PAY-2026-0003", 70, 1)]
        order = books.sale_orders.first()
        assert (order.amount_paid, order.status, order.notes) == (100, "completed", "old")
        assert books.buyers.first().credit_balance == -100


def test_streamed_payments_are_numbered_in_order(make, spark, tmp_path):
    books = make([("pay_sale", 9, {"amount": 60}), ("pay_sale", 9, {"amount": 50}), ("pay_purchase", 5, {"amount": 7}),
                  ("pay_sale", 9, {"amount": 40}), ("pay_sale", None, {"amount": 1})],
                 purchases=[dict(id=5, supplier_id=2, total_amount=D(9), amount_paid=D(0))], payments=[dict(id=1)])
    for seq in (4, 2, 3, 5, 1, 4):  # late ones and a copy, one file each
        books.requests.where(F.col("seq") == seq).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    got = streams.stream_payment_ledger(spark, books, str(tmp_path / "in"), str(tmp_path / "state"), max_files=2)
    assert [(r.request_id, r.reference, r.direction, r.amount) for r in got.orderBy("seq").collect()] == [
        (1, "PAY-2026-0002", "inflow", 60), (3, "PAY-2026-0003", "outflow", 7), (4, "PAY-2026-0004", "inflow", 40)]


def test_master_changes_equal_one_after_the_other(make, spark):
    rng = random.Random(5)
    kinds = ["create_grain", "patch_grain", "patch_grain", "create_warehouse", "patch_warehouse"]
    rows = [(100 + i, i, NOW, rng.choice(kinds), rng.choice([1, 2, 3]), rng.choice([1, 2]),
             rng.choice(["Maize", "Rice", "Rye", "Oats", "", None]), rng.choice([None, None, "", "bags", "sack"]))
            for i in range(60)]
    names, units, sites, expected = {1: "Maize", 2: "Rice"}, {1: None, 2: None}, {1: "North"}, {}
    for change, _, _, kind, grain, site, name, unit in rows:
        table, row = (names, grain) if "grain" in kind else (sites, site)
        if kind.startswith("create"):
            row, ok, unit = change, bool(name), unit or None
        else:
            ok = row in table
        if table is names:
            ok = ok and unit in (None, "bags") and not any(n == name and g != row for g, n in names.items())
            if ok:
                units[row] = unit or units.get(row, "kg")
        if ok and name is not None:
            table[row] = name
        expected[change] = (ok, table[row] if ok else None, units[row] if ok and table is names else None)
    changes_ = spark.createDataFrame(rows + rows[:9], "change_id long, seq long, received_at timestamp, kind string, grain_id long,"
                                     " warehouse_id long, name string, default_unit string")
    for c in ("variety", "description", "location", "region", "manager_name", "phone"):
        changes_ = changes_.withColumn(c, F.lit(None).cast("string"))
    changes_ = changes_.withColumns({"capacity_kg": F.lit(None).cast("decimal(15,2)"), "is_active": F.lit(None).cast("boolean")})
    done = masters.apply_master_changes(make(), changes_)
    assert {r.change_id: (r.accepted, r.name, r.default_unit) for r in done.verdicts.collect()} == expected
    assert {r.id: (r.name, r.default_unit) for r in done.tables["grains"].collect()} == {g: (n, units[g]) for g, n in names.items()}
    assert {r.id: r.name for r in done.tables["warehouses"].collect()} == sites


def test_amendments_tell_absent_from_unreadable(make):
    books = make([("amend_sale", 9, {"buyer_id": "abc", "notes": "lost"})])
    assert changes.amend_sales(books).first().notes == "old"
    amended = changes.amend_sales(make([("amend_sale", 9, {"buyer_id": "", "notes": "  "})])).first()
    assert (amended.buyer_id, amended.notes, amended.tt_fee) == (1, "  ", D(0))


def test_only_empty_names_and_ratings_outside_the_scale_are_rejected(make):
    bodies = [{"full_name": " ", "phone": "3", "rating": 4.5}, {"full_name": "", "phone": "3"}, {"full_name": "Eve"},
              {"full_name": "Eve", "phone": "4", "rating": 6}]
    got = changes.register_parties(make([("create_buyer", None, b) for b in bodies])).orderBy("seq").collect()
    assert [(r.accepted, r.code) for r in got] == [(True, "BUY-0002"), (False, None), (False, None), (False, None)]


def test_newest_orders_and_duplicate_parties(make):
    day = dt.date(2025, 1, 1)
    orders = [dict(id=i, reference=f"SAL-{i}", buyer_id=1 + i % 4, warehouse_id=1, sale_date=day + dt.timedelta(i // 2), seq=i,
                   status="pending", total_amount=D(1), amount_paid=D(0)) for i in range(10)]
    names = [("Ama  Boat", "233 20-1"), (" ama boat", "020 1"), ("Ama Boat", ""), ("Ama Boat", "021")]
    books = make(sale_orders=orders, buyers=[dict(id=i, full_name=n, phone=p) for i, (n, p) in enumerate(names, 1)])
    assert [r.id for r in rankings.recent_orders(books, SALE, 3).collect()] == [8, 9, 6]
    got = statements.duplicate_parties(books).where("side = 'buyer'").orderBy("id").collect()
    assert [tuple(r)[1:] for r in got] == [(1, 1, 2, 0), (2, 1, 2, 3), (3, 3, 1, 0), (4, 4, 1, 0)]


def test_a_sale_of_nothing_needs_a_stock_row(make):
    books = make([sale(quantity=0.001), ("create_purchase", None, {"supplier_id": 2, "warehouse_id": 1, "items": [
        {"grain_id": 1, "quantity": 1, "unit": "kg", "price_per_kg": 3}]}), sale(quantity=0.001), sale(grain_id=2, quantity=0.001)])
    got = posting.post_sales(books).orderBy("seq").collect()
    assert [tuple(r)[2:] for r in got] == [(False, 1, 0, 0), (True, None, None, None), (False, 2, 0, 0)]


def test_the_audit_log_holds_real_changes_once(make, spark, tmp_path):
    books = make([("patch_buyer", 1, {"phone": "1", "email": "", "credit_limit": 5}), ("deactivate_buyer", 1, {}),
                  ("deactivate_buyer", 1, {}), ("patch_buyer", 1, {"is_active": True, "code": "X", "credit_limit": "5.00"}),
                  ("patch_buyer", 7, {"email": "x"}), ("patch_supplier", 2, {"rating": 4})],
                 buyers=[dict(id=1, full_name="Ama", phone="1", is_active=True)])
    log = changes.party_audit_log(books, spark.createDataFrame([(1, "Esi")], "id long, full_name string"))
    expected = [(1, "credit_limit", None, "5.00"), (1, "email", None, ""), (2, "is_active", "true", "false"),
                (4, "is_active", "false", "true"), (6, "rating", None, "4")]
    for _ in range(2):
        table = publish.append_rows(log, str(tmp_path / "log"), ["request_id", "field"])
        got = table.orderBy("request_id", "field").select("request_id", "field", "old_value", "new_value").collect()
        assert [tuple(r) for r in got] == expected


def test_sold_kilograms_cost_what_the_first_bought_ones_did(make):
    def lines(fk, rows):
        return [dict(id=i, line_no=i, grain_id=g, quantity_kg=D(kg), price_per_kg=D(p), **{fk: order})
                for i, (order, g, kg, p) in enumerate(rows, 1)]
    books = make(purchases=[dict(id=5, warehouse_id=1, seq=8), dict(id=6, warehouse_id=1, seq=3)],
                 purchase_items=lines("purchase_id", [(5, 1, 10, 2), (6, 1, 4, 1), (6, 1, 0, 9), (77, 1, 50, 1)]),
                 sale_order_items=lines("sale_id", [(9, 1, 6, 3), (9, 1, 0, 3), (9, 1, 10, 3), (9, 2, 1, 3), (78, 1, 1, 1)]))
    got = margins.fifo_sale_margins(books).orderBy("id").select("id", "costed_kg", "cost", "revenue", "margin").collect()
    assert [tuple(r) for r in got] == [(1, 6, 8, 18, 10), (2, 0, 0, 0, 0), (3, 8, 16, 30, None), (4, 0, 0, 3, None)]


def test_figures_keep_their_sign(make):
    moved = [dict(id=i, quantity_kg=D(kg)) for i, kg in enumerate(("51235", "-150", "-0.5", "0"), 1)]
    paid = [dict(id=1, direction="inflow", amount=D("1234.5")), dict(id=2, direction="outflow", amount=D("0.1"))]
    today = dt.datetime.now(dt.timezone.utc).date()
    sold = [dict(id=1, sale_date=today, status="pending", total_amount=D(12500), amount_paid=D(0))]
    bought = [dict(id=1, purchase_date=today, status="pending", total_amount=D(11000), amount_paid=D(0))]
    got = figures.format_figures(make(stock_movements=moved + moved, payments=paid, sale_orders=sold, purchases=bought))
    assert {tuple(r) for r in got.collect()} == {
        ("movement", "1", "+1,024.7 bags"), ("movement", "2", "-3 bags"), ("movement", "3", "-0 bags"),
        ("movement", "4", "+0 bags"), ("payment", "1", "+GHS 1,234.50"), ("payment", "2", "-GHS 0.10"),
        ("revenue", today.isoformat(), "₵13k"), ("margin", "all", "12.0%")}


def test_the_roster_hides_password_hashes(spark):
    users = spark.createDataFrame([(1, "old", "hash", NOW), (2, "new", "hash", NOW + dt.timedelta(1))],
                                  "id long, full_name string, password_hash string, created_at timestamp")
    out = staff_roster(users)
    assert out.columns == ["id", "full_name"] and [r.id for r in out.collect()] == [2, 1]
    assert not out.where(F.col("full_name") == "hash").count()
