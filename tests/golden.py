"""Small hand-built tables with one row per tricky case.

All values are made up for the tests: four customers (two share phone digits
written differently, one has no digits), eight orders covering the amount,
truthiness and phone rules, three branches (one idle), two couriers and three
settlement reports.
"""

from __future__ import annotations

import datetime as dt
import json

from souq.sources.schemas import SCHEMAS


def ts(day: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day) + dt.timedelta(minutes=minute)


def frame(spark, name: str, rows: list[dict]):
    cols = [f.name for f in SCHEMAS[name].fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SCHEMAS[name])


def customers(spark):
    base = {"status": "active", "balance": None, "payload": "{}", "updated_at": ts(1)}
    import decimal
    rows = [
        {"id": "c1", "phone": "964555001", "name": "First", "created_at": ts(1)},
        {"id": "c2", "phone": "+964555001", "name": "Second", "created_at": ts(2)},
        {"id": "c3", "phone": "90555003", "name": "Third", "created_at": ts(3)},
        {"id": "c4", "phone": "n/a", "name": "Fourth", "created_at": ts(4)},
    ]
    return frame(spark, "customers", [{**base, "balance": decimal.Decimal("0.00"), **r} for r in rows])


ORDERS = [
    ("o1", "c1", "964555001", "تم التسليم",
     {"numericPrice": 100.50, "price": "$999", "assignedBranch": "North", "assignedDelivery": "Rider A", "isSettled": True}),
    ("o2", "c1", "964555001", "تم التوصيل",
     {"price": "$1,200.00", "assignedBranch": " North ", "assignedDelivery": "Rider A",
      "branchFinancialStatus": "تم التوريد للخزينة"}),
    ("o3", None, "964 555 001", "delivered", {"price": "1.2.3", "assignedBranch": "North", "assignedDelivery": "Rider A"}),
    ("o4", "c3", "964555001", "ملغي",
     {"price": "-$40", "assignedBranch": "South", "assignedDelivery": "Rider B", "isSettled": False}),
    ("o5", "c3", "90555003", "بانتظار التسليم",
     {"numericPrice": 0, "price": "$70", "assignedBranch": "South", "assignedDelivery": "Rider B", "isSettled": "false"}),
    ("o6", None, "", "new", {"price": "$5", "assignedBranch": "Closed"}),
    ("o7", None, "000", "تم التسليم جزئياً", {}),
    ("o8", None, "", "new", {"customerPhone": "+90 555 003"}),
]


def orders(spark):
    rows = [
        {"id": oid, "customer_id": cid, "customer_phone": phone, "status": status, "payload": json.dumps(p),
         "created_at": ts(1, i), "updated_at": ts(1, i)}
        for i, (oid, cid, phone, status, p) in enumerate(ORDERS)
    ]
    return frame(spark, "shop_orders", rows)


def branches(spark):
    return frame(spark, "branches", [
        {"id": f"b{i}", "name": n, "phone": None, "status": "active", "payload": "{}", "created_at": ts(1), "updated_at": ts(1)}
        for i, n in enumerate(["North", "South", "Idle"])
    ])


def staff(spark):
    return frame(spark, "staff", [
        {"id": "s1", "role": "delivery", "phone": "1", "name": "Rider A", "status": "active", "payload": "{}",
         "created_at": ts(1), "updated_at": ts(1)},
        {"id": "s2", "role": "delivery", "phone": "2", "name": "Rider B", "status": "inactive", "payload": "{}",
         "created_at": ts(1), "updated_at": ts(1)},
    ])


def settlements(spark):
    return frame(spark, "settlement_reports", [
        {"id": "r1", "report_type": "delivery", "payload": json.dumps({"deliveryName": "Rider A", "amount": 60}),
         "created_at": ts(1), "updated_at": ts(1)},
        {"id": "r2", "report_type": "branch", "payload": json.dumps({"deliveryName": "Rider A", "amount": "40.5"}),
         "created_at": ts(1), "updated_at": ts(1)},
        {"id": "r3", "report_type": "delivery", "payload": json.dumps({"deliveryName": " Rider B", "amount": 9}),
         "created_at": ts(1), "updated_at": ts(1)},
    ])


def change_log(spark, calls: list[tuple]):
    """Rows (seq, kind, token_hash, args dict) with ts = day 5 plus seq minutes."""
    return frame(spark, "change_log", [
        {"seq": seq, "ts": ts(5, seq), "kind": kind, "token_hash": token, "actor_id": None, "args": json.dumps(args)}
        for seq, kind, token, args in calls
    ])


def sessions(spark, rows: list[tuple]):
    return frame(spark, "portal_sessions", [
        {"token_hash": t, "customer_id": c, "expires_at": e, "created_at": ts(1)} for t, c, e in rows
    ])
