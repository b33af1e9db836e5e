"""The legacy import on documents made up for the tests: values, secrets and a second run."""

import json
from decimal import Decimal

from souq.plans import legacy
from tests import golden

# One known phone, one new one, and one document without a phone.
DOCUMENTS = [
    {"phone": "964555 001", "name": "Renamed", "country": "Iraq", "balance": 70, "a": {"y": 2}, "c": None, "password": "made-up",
     "orders": [{"id": "#7", "status": "delivered", "price": "$5", "temporary_password": "made-up"}, {"id": "8"}]},
    {"mobile": "555", "full_name": "New", "balance": "12.5", "orders": [{"orderId": "8", "status": "new"}]},
    {"name": "Nobody", "orders": [{"id": "9"}]},
]


def tables(spark):
    stored = {"id": "c1", "phone": "964555001", "name": "Old", "email": "old@example.org", "address": "Old street", "status": "blocked",
              "balance": Decimal("3.00"), "payload": '{"b": 2, "z": 1, "a": {"x": 1}}', "created_at": golden.ts(1), "updated_at": golden.ts(1)}
    log = golden.change_log(spark, [(1, "doc_write", None, {"key": "adminCustomersList", "value": DOCUMENTS})])
    order = {"id": "o1", "legacy_id": "7", "customer_phone": "", "status": "new", "payload": '{"price": "$4", "color": "red"}', "created_at": golden.ts(1), "updated_at": golden.ts(1)}
    return log, golden.frame(spark, "customers", [stored]), golden.frame(spark, "shop_orders", [order])


def test_merged_customers(spark):
    log, customers, _ = tables(spark)
    merged = legacy.merge_legacy_customers(customers, legacy.flatten_customers(legacy.customer_docs(log)))
    got = {r.phone: tuple(r)[1:8] for r in merged["result"].collect()}
    assert got == {
        "964555001": ("updated", "Renamed", "old@example.org", "Iraq", None, "active", Decimal("3.00")),
        "555": ("inserted", "New", None, None, None, "active", Decimal("12.50")),
    }
    payload = {r.phone: r.payload for r in merged["result"].collect()}["964555001"]
    assert payload == '{"a":{"y":2},"b":2,"balance":70,"c":null,"country":"Iraq","name":"Renamed","phone":"964555 001","z":1}'


def test_import_twice(spark):
    log, customers, orders = tables(spark)
    first = legacy.legacy_import(log, customers, orders)
    assert {tuple(r) for r in first["result"].collect()} == {("customers", 1, 1, 1), ("shop_orders", 2, 1, 0)}
    loaded = {r.legacy_id: (r.customer_phone, r.status, json.loads(r.payload).get("color")) for r in first["shop_orders"].collect()}
    assert loaded == {"7": ("964555001", "delivered", "red"), "8-964555001": ("964555001", "new", None), "8-555": ("555", "new", None)}
    again = legacy.legacy_import(log, first["customers"], first["shop_orders"])
    assert {tuple(r) for r in again["result"].collect()} == {("customers", 0, 2, 1), ("shop_orders", 0, 3, 0)}
    for name in ("customers", "shop_orders"):
        rows = sorted(map(tuple, first[name].collect()), key=repr)
        assert "made-up" not in repr(rows)
        assert sorted(map(tuple, again[name].collect()), key=repr) == rows
