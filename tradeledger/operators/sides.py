"""Purchases and sales mirror each other; a ``Side`` names the differences.

Operators are written once and take a side, so the buying and the selling
books are always computed by the same code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Side:
    name: str            # 'purchase' or 'sale'
    orders: str          # header table
    lines: str           # line table
    line_fk: str         # line column naming the header
    party_fk: str        # header column naming the party
    parties: str         # party table
    party: str           # label of the party column in reports
    date_col: str        # business date
    second_date: str     # expected or delivery date
    direction: str       # payment direction of this side
    party_type: str      # payment party type of this side
    prefix: str          # document number prefix
    create_kind: str     # request kind that creates an order
    pay_kind: str        # request kind that pays an order
    status_kind: str     # request kind that sets an order's status


PURCHASE = Side("purchase", "purchases", "purchase_items", "purchase_id", "supplier_id",
                "suppliers", "supplier", "purchase_date", "expected_date", "outflow",
                "supplier", "PUR", "create_purchase", "pay_purchase", "set_purchase_status")
SALE = Side("sale", "sale_orders", "sale_order_items", "sale_id", "buyer_id",
            "buyers", "buyer", "sale_date", "delivery_date", "inflow",
            "buyer", "SAL", "create_sale", "pay_sale", "set_sale_status")
SIDES = (PURCHASE, SALE)
