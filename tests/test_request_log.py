"""The whole request log against a plain serial program, on made-up logs."""

import datetime as dt
import random
from decimal import Decimal

from books_fixture import T0, dec, make_books, request

from tradeledger.operators.ingest import ingest_orders, order_lines
from tradeledger.operators.sides import SALE
from tradeledger.plans.request_log import publish_request_log
from tradeledger.sources.books import Books
from tradeledger.sources.requests import distinct_requests, each_once

SITES, GRAINS, SALES, PURCHASES = (1, 2, 3), (1, 2, 3), range(100, 112), range(200, 206)


def made_up_log(rng, n):
    """Requests of every kind with targets that others change or delete."""
    def order(party):
        return {**party, "warehouse_id": rng.choice([1, 1, 1, 2, 9]), "items": [
            {"grain_id": rng.choice(GRAINS), "quantity": rng.choice([5, 20, 60.5]), "unit": "kg", "price_per_kg": 2}
            for _ in range(rng.choice([1, 2, 3]))]}

    def one(i):
        kind = rng.choice(["create_purchase"] * 3 + ["create_sale"] * 6 + ["adjust_stock"] * 3 + ["recount_stock"] * 3 + ["pay_sale"] * 5 + [
            "pay_purchase", "pay_purchase", "delete_sale", "amend_sale", "amend_sale", "remove_stock", "set_reorder_level",
            "retire_warehouse", "create_buyer", "set_sale_status", "set_purchase_status", "patch_buyer", "deactivate_buyer", "quote_sale"])
        pair = {"grain_id": rng.choice(GRAINS), "warehouse_id": rng.choice(SITES)}
        if kind == "create_purchase":
            return kind, order({"supplier_id": 20}), None
        if kind == "create_sale":
            return kind, order({"buyer_id": rng.choice([10, 11, 99])}), None
        if kind == "adjust_stock":
            return kind, {**pair, "quantity_kg": rng.choice([-40, -10, 0, 15])}, None
        if kind == "recount_stock":
            return kind, rng.choice([{"quantity_kg": 70}, {"quantity_kg": 0}, {"reorder_level": 5}, {"quantity_kg": -1}]), rng.randrange(1, 8)
        if kind == "remove_stock":
            return kind, {}, rng.randrange(1, 8)
        if kind == "set_reorder_level":
            return kind, {**pair, "reorder_level": rng.choice([None, 3, 8])}, None
        if kind in ("pay_sale", "set_sale_status", "amend_sale", "delete_sale"):
            return kind, {"amount": rng.choice([30, 45.5, 80]), "status": rng.choice(["cancelled", "void"]),
                          "buyer_id": rng.choice([None, 10, 11])}, rng.choice([*SALES, 999])
        if kind in ("pay_purchase", "set_purchase_status"):
            return kind, {"amount": rng.choice([30, 80]), "status": "completed"}, rng.choice(PURCHASES)
        if kind == "retire_warehouse":
            return kind, {}, rng.choice(SITES)
        return kind, {"full_name": "New", "phone": rng.choice(["1", ""]), "is_active": True}, rng.choice([10, 11, 99])

    return [(i, *one(i)) for i in range(1, n + 1)]


def serial(log, inventory):
    """Applies one request after the other."""
    rows = {i + 1: [g, w, Decimal(q), Decimal(0)] for i, (g, w, q) in enumerate(inventory)}
    pair = {(g, w): i for i, (g, w, _, _) in rows.items()}
    sales = {i: {"paid": Decimal(0), "status": "pending", "buyer": 10} for i in SALES}
    purchases = {i: {"paid": Decimal(0), "status": "pending"} for i in PURCHASES}
    moves, payments, lines, refused = [], {}, {"purchase": [], "sale": []}, set()
    new = {"purchase": 0, "sale": 0, "buyer": 0}
    open_, active = set(SITES), {10: True, 11: True}

    def add(key, kg):
        if key not in pair:
            pair[key] = ("new", key, len(moves))
            rows[pair[key]] = [*key, Decimal(0), Decimal(0)]
        rows[pair[key]][2] += kg
        moves.append(kg)

    for i, kind, b, target in log:
        ok = True
        if kind in ("create_purchase", "create_sale"):
            items = [((x["grain_id"], b["warehouse_id"]), dec(x["quantity"])) for x in b["items"]]
            ok = b["warehouse_id"] in SITES and b.get("buyer_id") != 99
            side = kind[7:]
            if side == "sale" and ok:
                left = {k: rows[pair[k]][2] for k, _ in items if k in pair}
                for k, kg in items:
                    ok = ok and k in left and left[k] >= kg
                    left[k] = left.get(k, 0) - kg
            if ok:
                for k, kg in items:
                    add(k, kg if side == "purchase" else -kg)
                lines[side] += [kg for _, kg in items]
                new[side] += 1
        elif kind == "adjust_stock":
            key, kg = (b["grain_id"], b["warehouse_id"]), Decimal(b["quantity_kg"])
            ok = kg >= 0 or (key in pair and rows[pair[key]][2] + kg >= 0)
            if ok:
                add(key, kg)
        elif kind == "recount_stock":
            ok = target in rows and b.get("quantity_kg", 0) >= 0
            if ok and "quantity_kg" in b:
                if b["quantity_kg"] != rows[target][2]:
                    moves.append(b["quantity_kg"] - rows[target][2])
                rows[target][2] = Decimal(b["quantity_kg"])
            if ok and "reorder_level" in b:
                rows[target][3] = Decimal(b["reorder_level"])
        elif kind == "remove_stock":
            ok = target in rows
            if ok:
                g, w, kg, _ = rows.pop(target)
                del pair[g, w]
                if kg:
                    moves.append(-kg)
        elif kind == "set_reorder_level":
            key = b["grain_id"], b["warehouse_id"]
            ok = key in pair
            if ok:
                rows[pair[key]][3] = None if b["reorder_level"] is None else Decimal(b["reorder_level"])
        elif kind in ("pay_sale", "pay_purchase"):
            orders = sales if kind == "pay_sale" else purchases
            ok = target in orders and orders[target]["paid"] + dec(b["amount"]) <= 100
            if ok:
                order = orders[target]
                order["paid"] += dec(b["amount"])
                order["status"] = "completed" if order["paid"] >= 100 else "partial"
                payments[i] = (target, dec(b["amount"]), order.get("buyer", 20))
        elif kind in ("set_sale_status", "set_purchase_status"):
            orders = sales if kind == "set_sale_status" else purchases
            ok = target in orders and b["status"] != "void"
            if ok:
                orders[target]["status"] = b["status"]
        elif kind == "amend_sale":
            ok = target in sales
            if ok and b["buyer_id"]:
                sales[target]["buyer"] = b["buyer_id"]
        elif kind == "delete_sale":
            ok = sales.pop(target, None) is not None
            payments = {k: v for k, v in payments.items() if v[0] != target}
        elif kind == "retire_warehouse":
            ok = target in open_ and not any(w == target and kg > 0 for _, w, kg, _ in rows.values())
            if ok:
                open_.discard(target)
        elif kind == "create_buyer":
            ok = b["phone"] != ""
            new["buyer"] += ok
        elif kind in ("patch_buyer", "deactivate_buyer"):
            ok = target in active
            if ok:
                active[target] = kind == "patch_buyer"
        if not ok:
            refused.add(i)
    return dict(rows=rows, sales=sales, purchases=purchases, moves=moves, payments=payments, lines=lines, new=new,
                refused=refused, open=open_, active=active)


def orders(ids, side, party):
    return [{"id": i, "reference": f"R{i}", f"{side}_date": dt.date(2025, 1, 1), party: 10 if side == "sale" else 20, "warehouse_id": 1,
             "status": "pending", "total_amount": dec(100), "amount_paid": dec(0), "created_at": T0, "updated_at": T0, "seq": 0}
            for i in ids]


def test_equals_a_serial_program_and_a_rerun_changes_nothing(spark, tmp_path):
    rng = random.Random(5)
    inventory = [(g, w, rng.choice([0, 40, 150])) for g, w in [(1, 1), (2, 1), (3, 1), (1, 2), (2, 2)]]
    log = made_up_log(rng, 500)
    requests = [request(i, i, kind, body, target) for i, kind, body, target in log]
    late = requests[:400] + requests[450:] + requests[400:450] + requests[:20]  # out of order, and some twice
    books = make_books(spark, inventory, late, orders(SALES, "sale", "buyer_id"), orders(PURCHASES, "purchase", "supplier_id"), sites=SITES)
    expected = serial(log, inventory)
    found = {r.table_name: (r.row_count, r.control_total) for r in publish_request_log(books, str(tmp_path / "one")).collect()}
    after = Books(spark, str(tmp_path / "one"))
    verdicts = {r.request_id: r.reason for r in spark.read.parquet(after.path("applied_requests")).collect()}
    assert {i for i, reason in verdicts.items() if reason} == expected["refused"] and len(verdicts) == len(log)
    rows = sorted((g, w, kg, level) for g, w, kg, level in expected["rows"].values())
    assert sorted(map(tuple, after.inventory.select("grain_id", "warehouse_id", "quantity_kg", "reorder_level").collect()),
                  key=lambda r: r[:2]) == rows
    sales = {r.id: {"paid": r.amount_paid, "status": r.status, "buyer": r.buyer_id} for r in after.sale_orders.where("id < 1000 and id > 0").collect()}
    assert sales == expected["sales"]
    assert {r.id: {"paid": r.amount_paid, "status": r.status} for r in after.purchases.where("id < 1000 and id > 0").collect()} == expected["purchases"]
    assert sorted((r.transaction_id, r.amount, r.party_id) for r in after.payments.collect()) == sorted(expected["payments"].values())
    assert {r.id for r in after.warehouses.where("is_active").collect()} == expected["open"]
    assert {r.id: r.is_active for r in after.buyers.where("id in (10, 11)").collect()} == expected["active"]
    new, lines, moves = expected["new"], expected["lines"], expected["moves"]
    assert found == {
        "grains": (3, None), "warehouses": (3, None), "suppliers": (1, None), "buyers": (2 + new["buyer"], None),
        "inventory": (len(rows), sum(r[2] for r in rows)), "stock_movements": (len(moves), sum(moves)),
        "purchases": (len(PURCHASES) + new["purchase"], sum(p["paid"] for p in expected["purchases"].values())),
        "sale_orders": (len(sales) + new["sale"], sum(s["paid"] for s in sales.values())),
        "purchase_items": (len(lines["purchase"]), sum(lines["purchase"])), "sale_order_items": (len(lines["sale"]), sum(lines["sale"])),
        "payments": (len(expected["payments"]), sum(a for _, a, _ in expected["payments"].values()))}
    again = publish_request_log(after.with_tables(requests=books.requests), str(tmp_path / "two"))
    assert {r.table_name: (r.row_count, r.control_total) for r in again.collect()} == found


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain("extended")
    return capsys.readouterr().out.split("== Optimized Logical Plan ==")[1]


def test_bodies_of_orders_are_parsed_once(spark, tmp_path, capsys):
    path, kept = str(tmp_path / "requests"), {}
    items = [{"grain_id": 1, "quantity": 5, "price_per_kg": 2}]
    log = [request(1, 1, "create_sale", {"buyer_id": 10, "warehouse_id": 1, "items": items}), request(2, 2, "create_sale", {"items": []}),
           request(3, 3, "create_sale")]
    books = make_books(spark, requests=log)
    books.requests.write.parquet(path)
    books = books.with_tables(requests=spark.read.parquet(path))
    done = ingest_orders(books, SALE, lambda df, name: kept.setdefault(name, df))
    for lines in (order_lines(books.requests, ["create_sale"]), kept["checked_sale_order_items"]):
        assert plan_of(lines, capsys).split("== Physical Plan ==")[0].count("from_json(") == 1
        assert [r.request_id for r in lines.collect()] == [1]
    assert {r.request_id: r.accepted for r in done.verdicts.collect()} == {1: True, 2: False, 3: False}


def test_a_log_without_copies_is_not_searched_for_them(spark, tmp_path, capsys):
    path = str(tmp_path / "requests")
    make_books(spark, requests=[request(i, i, "quote_sale") for i in range(5)]).requests.write.parquet(path)
    log = spark.read.parquet(path)
    assert "Exchange" in plan_of(distinct_requests(log, "quote_sale"), capsys)
    marked = each_once(log).where("seq > 1")
    assert "Exchange" not in plan_of(distinct_requests(marked, "quote_sale"), capsys)
    assert distinct_requests(marked, "quote_sale").count() == 3
