"""Stock posting: worked cases and a brute-force comparison."""

import random
from decimal import Decimal

from books_fixture import dec, make_books, request

from tradeledger.operators import posting


def sale(rid, seq, site, lines, buyer=10):
    return request(rid, seq, "create_sale", {
        "buyer_id": buyer, "warehouse_id": site,
        "items": [{"grain_id": g, "quantity": q, "unit": "kg", "price_per_kg": 1.5}
                  for g, q in lines]})


def purchase(rid, seq, site, lines):
    return request(rid, seq, "create_purchase", {
        "supplier_id": 20, "warehouse_id": site,
        "items": [{"grain_id": g, "quantity": q, "unit": "kg", "price_per_kg": 1.0}
                  for g, q in lines]})


def verdicts(df):
    return {r["request_id"]: r.asDict() for r in df.collect()}


def test_whole_sale_rejected_when_one_line_is_short(spark):
    books = make_books(spark, inventory=[(1, 1, 100)], requests=[
        sale(1, 1, 1, [(1, 60), (1, 60)]),
        sale(2, 2, 1, [(1, 100)]),
    ])
    v = verdicts(posting.post_sales(books))
    assert v[1]["accepted"] is False
    assert v[1]["short_grain_id"] == 1
    assert v[1]["available_kg"] == Decimal("40.00")
    assert v[1]["requested_kg"] == Decimal("60.00")
    assert v[2]["accepted"] is True


def test_sale_before_covering_purchase_is_rejected(spark):
    books = make_books(spark, requests=[
        sale(1, 1, 1, [(2, 10)]),
        purchase(2, 2, 1, [(2, 10)]),
        sale(3, 3, 1, [(2, 10)]),
    ])
    v = verdicts(posting.post_sales(books))
    assert v[1]["accepted"] is False and v[1]["available_kg"] == Decimal("0.00")
    assert v[3]["accepted"] is True


def test_adjustments_respect_zero_floor(spark):
    books = make_books(spark, inventory=[(1, 1, 100)], requests=[
        request(1, 1, "adjust_stock", {"grain_id": 1, "warehouse_id": 1, "quantity_kg": -30}),
        request(2, 2, "adjust_stock", {"grain_id": 1, "warehouse_id": 1, "quantity_kg": -80}),
        request(3, 3, "adjust_stock", {"grain_id": 1, "warehouse_id": 1, "quantity_kg": -70}),
        request(4, 4, "adjust_stock", {"grain_id": 9, "warehouse_id": 1, "quantity_kg": 5}),
        request(5, 5, "adjust_stock", {"grain_id": 2, "warehouse_id": 1, "quantity_kg": 0}),
    ])
    v = verdicts(posting.adjust_stock(books))
    assert [v[i]["accepted"] for i in (1, 2, 3, 4, 5)] == [True, False, True, False, True]
    assert v[1]["balance_after"] == Decimal("70.00")
    assert v[3]["balance_after"] == Decimal("0.00")
    assert v[5]["balance_after"] == Decimal("0.00")


def serial_model(opening, commands):
    """A plain serial model of the posting rule (commands in seq order)."""
    stock = dict(opening)
    accepted = {}
    for rid, kind, site, lines in commands:
        if kind == "purchase":
            for g, q in lines:
                stock[(site, g)] = stock.get((site, g), 0) + q
            accepted[rid] = True
            continue
        trial = dict(stock)
        ok = True
        for g, q in lines:
            have = trial.get((site, g), 0)
            if have < q:
                ok = False
                break
            trial[(site, g)] = have - q
        if ok:
            stock = trial
        accepted[rid] = ok
    return accepted, stock


def test_matches_serial_model_on_random_logs(spark):
    rng = random.Random(7)
    opening = {(w, g): rng.choice([0, 50, 200]) for w in (1, 2) for g in (1, 2, 3)}
    inventory = [(g, w, q) for (w, g), q in opening.items()]
    commands, requests = [], []
    for rid in range(1, 121):
        site = rng.choice([1, 1, 1, 2])      # one site takes most of the orders
        kind = rng.choice(["sale", "sale", "purchase"])
        lines = [(rng.choice([1, 1, 2, 3]), rng.choice([10, 25, 40, 75]))
                 for _ in range(rng.choice([1, 2, 3]))]
        commands.append((rid, kind, site, lines))
        requests.append(sale(rid, rid, site, lines) if kind == "sale"
                        else purchase(rid, rid, site, lines))
    expected, stock = serial_model(opening, commands)
    books = make_books(spark, inventory=inventory, requests=requests)
    p = posting.post_sales_posting(books)
    found = {r["cmd_id"]: r for r in p.decisions.collect()}
    assert {k: r["accepted"] for k, r in found.items()} == expected
    # Bounds on the stock settle the same commands as the fold.
    narrowed = posting.post_stock(books, p.commands, posting.opening_stock(books), fold_lines=3)
    assert {r["cmd_id"]: r for r in narrowed.decisions.collect()} == found
    final = {(r["warehouse_id"], r["grain_id"]): r["quantity_kg"] for r in p.inventory.collect()}
    for key, q in stock.items():
        assert final.get(key, Decimal(0)) == Decimal(q)
    # Balances after every accepted line never go below zero.
    assert all(r["balance_after"] >= 0 for r in p.movements.filter("guarded").collect())


def test_recount_keeps_unset_fields_and_logs_difference(spark):
    books = make_books(spark, inventory=[(1, 1, 100)], requests=[
        request(1, 1, "recount_stock", {"quantity_kg": 100}, target=1),
        request(2, 2, "recount_stock", {"reorder_level": 30}, target=1),
        request(3, 3, "recount_stock", {"quantity_kg": 80.5}, target=1),
        request(4, 4, "recount_stock", {"quantity_kg": -1}, target=1),
        request(5, 5, "recount_stock", {"quantity_kg": 5}, target=99),
        request(6, 6, "recount_stock", {"quantity_kg": -0.001}, target=1),
    ])
    v = verdicts(posting.recount_stock(books))
    assert v[1]["difference_kg"] == Decimal("0.00")
    assert v[2]["reorder_level"] == Decimal("30.00") and v[2]["quantity_kg"] == Decimal("100.00")
    assert v[3]["difference_kg"] == Decimal("-19.50") and v[3]["reorder_level"] == Decimal("30.00")
    assert not any(v[i]["accepted"] for i in (4, 5, 6))
    assert v[4]["quantity_kg"] is None


def test_a_sale_of_any_size_is_judged(spark):
    huge = sale(1, 1, 1, [(1, 1)] * 12)
    huge["body"] = huge["body"].replace('"quantity": 1, "unit": "kg"', '"quantity": 9999999999999, "unit": "tonnes"')
    v = verdicts(posting.post_sales(make_books(spark, inventory=[(1, 1, 100)], requests=[huge, sale(2, 2, 1, [(1, 100)])])))
    assert (v[1]["accepted"], v[1]["available_kg"], v[1]["requested_kg"]) == (False, 100, Decimal("9999999999999000.00"))
    assert v[2]["accepted"]


def test_dec_helper():
    assert dec(1.5) == Decimal("1.5")
