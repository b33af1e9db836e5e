"""Worked cases for the shop's rules on hand-built rows."""

import datetime as dt
import decimal
import json

from pyspark.sql import functions as F

from souq.plans import changes, identity, legacy, orders
from tests import golden

D = decimal.Decimal


def by_key(df, key, *cols):
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


def test_amount_rules(spark):
    facts = by_key(orders.order_facts(golden.orders(spark)), "order_id", "amount", "statement_amount")
    ledger = {k: v[0] for k, v in facts.items()}
    statement = {k: v[1] for k, v in facts.items()}
    assert ledger == {"o1": D("100.50"), "o2": D("1200.00"), "o3": D("0.00"), "o4": D("40.00"), "o5": D("0.00"),
                      "o6": D("5.00"), "o7": D("0.00"), "o8": D("0.00")}
    assert statement == {"o1": D("999.00"), "o2": D("1200.00"), "o3": D("1.20"), "o4": D("40.00"), "o5": D("70.00"),
                         "o6": D("5.00"), "o7": D("0.00"), "o8": D("0.00")}


def test_amount_bad_flags_unreadable_values(spark):
    bad = by_key(orders.order_facts(golden.orders(spark)), "order_id", "amount_bad")
    assert bad["o3"] == (True,)
    assert bad["o1"] == (False,) and bad["o7"] == (False,)


def test_truthiness_of_settled(spark):
    facts = by_key(orders.order_facts(golden.orders(spark)), "order_id", "settled", "collected")
    assert facts["o1"] == (True, True)
    assert facts["o2"] == (False, True)
    assert facts["o4"] == (False, False)
    assert facts["o5"] == (True, True)  # the string "false" is a true value


def test_branch_ledger(spark):
    got = by_key(orders.branch_ledger(golden.orders(spark), golden.branches(spark)), "branch",
                 "shipments", "total", "collected", "remaining")
    assert got == {
        "Idle": (0, D("0.00"), D("0.00"), D("0.00")),
        "North": (3, D("1300.50"), D("1300.50"), D("0.00")),
        "South": (2, D("40.00"), D("0.00"), D("40.00")),
    }


def test_courier_ledger(spark):
    got = by_key(orders.courier_ledger(golden.orders(spark), golden.staff(spark), golden.settlements(spark)),
                 "courier", "open_shipments", "total", "settled", "remaining")
    assert got == {
        "Rider A": (2, D("1200.00"), D("100.50"), D("1200.00")),
        "Rider B": (1, D("40.00"), D("0.00"), D("40.00")),
    }


def test_detail_lines_sum_to_ledgers(spark):
    o, b = golden.orders(spark), golden.branches(spark)
    detail = orders.branch_order_detail(o, golden.customers(spark), b)
    sums = by_key(detail.groupBy("branch").agg(F.count("*").alias("n"), F.sum("amount").alias("t")), "branch", "n", "t")
    ledger = by_key(orders.branch_ledger(o, b), "branch", "shipments", "total")
    for branch, (n, total) in sums.items():
        assert ledger[branch] == (n, total)


OWNERS = {
    "portal": {"o1": "c1 c2", "o2": "c1 c2", "o3": "c1 c2", "o4": "c1 c2 c3", "o5": "c3", "o6": "c4", "o8": "c4"},
    "payload": {"o1": "c1 c2", "o2": "c1 c2", "o3": "c1 c2", "o4": "c1 c2 c3", "o5": "c3", "o6": "c4", "o8": "c3"},
    "guarded": {"o1": "c1 c2", "o2": "c1 c2", "o3": "c1 c2", "o4": "c1 c2 c3", "o5": "c3", "o8": "c3"},
    "raw": {"o1": "c1", "o2": "c1", "o4": "c1 c3", "o5": "c3"},
}


def test_ownership_modes(spark):
    for mode, want in OWNERS.items():
        pairs = identity.attribute_orders(golden.orders(spark), golden.customers(spark), mode).collect()
        got = {}
        for r in pairs:
            got.setdefault(r["order_id"], []).append(r["customer_id"])
        assert {k: " ".join(sorted(v)) for k, v in got.items()} == want, mode


def test_best_owner(spark):
    got = by_key(identity.attribute_orders_best(golden.orders(spark), golden.customers(spark)), "order_id", "customer_id")
    assert {k: v[0] for k, v in got.items()} == {
        "o1": "c1", "o2": "c1", "o3": "c2", "o4": "c3", "o5": "c3", "o6": "c4", "o7": None, "o8": "c4"}


def test_completion_rules(spark):
    got = by_key(orders.classify_statuses(golden.orders(spark)), "status", "portal", "admin", "arabic_exact",
                 "arabic_contains")
    status = {oid: s for oid, _, _, s, _ in golden.ORDERS}

    def which(i):
        return sorted(o for o, s in status.items() if got[s][i])

    assert which(0) == ["o1", "o3", "o5", "o7"]
    assert which(1) == ["o1", "o3"]
    assert which(2) == ["o1", "o2"]
    assert which(3) == ["o1", "o2", "o7"]


def test_shallow_merge_keeps_nested_values(spark):
    from souq.operators.jsonmerge import as_map, shallow_merge, to_sorted_json
    row = spark.range(1).select(to_sorted_json(shallow_merge(
        as_map(F.lit('{"a":{"x":1},"b":2}')), as_map(F.lit('{"a":{"y":2},"c":null}')))).alias("j")).first()
    assert json.loads(row["j"]) == {"a": {"y": 2}, "b": 2, "c": None}
    assert row["j"].index('"a"') < row["j"].index('"b"') < row["j"].index('"c"')


def test_cancellation_guard(spark):
    sess = golden.sessions(spark, [("t1", "c1", dt.datetime(2030, 1, 1))])
    log = golden.change_log(spark, [
        (1, "cancel_order", "t1", {"order_id": "o1"}),
        (2, "cancel_order", "t1", {"order_id": "o1"}),
        (3, "cancel_order", "t1", {"order_id": "o4"}),
    ])
    r = changes.apply_cancellations(golden.orders(spark), log, sess)
    got = {x["seq"]: x["accepted"] for x in r["result"].collect()}
    assert got == {1: True, 2: False, 3: False}


def test_status_update_reopens_cancellation(spark):
    sess = golden.sessions(spark, [("t1", "c1", dt.datetime(2030, 1, 1))])
    log = golden.change_log(spark, [
        (1, "cancel_order", "t1", {"order_id": "o1"}),
        (2, "status_update", None, {"order_id": "o1", "status": "  processing "}),
        (3, "cancel_order", "t1", {"order_id": "o1"}),
        (4, "status_update", None, {"order_id": "o1", "status": "delivered"}),
        (5, "cancel_order", "t1", {"order_id": "o1"}),
        (6, "collection", None, {"order_id": "o1", "collected": False}),
    ])
    r = changes.order_change_batch(golden.orders(spark), log, sess)
    row = r["result"].collect()
    assert [(x["order_id"], x["status"], x["settled"]) for x in row] == [("o1", "delivered", False)]
    rejected = {x["seq"]: x["reason"] for x in r["rejects"].collect()}
    assert rejected == {5: "status"}


def test_cascade_delete(spark):
    tables = {
        "customers": golden.customers(spark), "shop_orders": golden.orders(spark),
        "messages": golden.frame(spark, "messages", [{"id": "m1", "customer_id": "c3", "order_id": "o1", "sender": "staff",
                                                      "body": "x", "created_at": golden.ts(1)}]),
        "rewards": golden.frame(spark, "rewards", []), "portal_sessions": golden.sessions(spark, []),
        "carts": golden.frame(spark, "carts", []), "cart_items": golden.frame(spark, "cart_items", []),
    }
    doomed = tables["customers"].where("id = 'c1'").select("id")
    r = changes.cascade_delete_customers(tables, doomed)
    gone = sorted((x["table_name"], x["id"]) for x in r["deleted"].collect())
    assert gone == [("customers", "c1"), ("messages", "m1"), ("shop_orders", "o1"), ("shop_orders", "o2")]


def test_rekey_suffixes_every_shared_id(spark):
    docs = [{"phone": "111", "orders": [{"legacyId": "#X-1"}, {"id": "#X-2"}]},
            {"phone": "222", "orders": [{"legacyId": "#X-1"}]}]
    log = golden.change_log(spark, [(1, "doc_write", None, {"key": "adminCustomersList", "value": docs})])
    got = {(r["original"], r["phone"]): r["new_legacy_id"] for r in legacy.rekey_legacy_orders(log).collect()}
    assert got == {("#X-1", "111"): "X-1-111", ("#X-1", "222"): "X-1-222", ("#X-2", "111"): "X-2"}


def _small_tables(spark):
    return {
        "customers": golden.frame(spark, "customers", [
            {"id": "c1", "auth_user_id": "u1", "phone": "1", "name": "a", "status": "active", "balance": D("0"),
             "payload": "{}", "created_at": golden.ts(1), "updated_at": golden.ts(1)}]),
        "shop_orders": golden.orders(spark),
        "messages": golden.frame(spark, "messages", [
            {"id": "m1", "customer_id": "c3", "order_id": "o4", "sender": "staff", "body": "x", "created_at": golden.ts(1)},
            {"id": "m2", "customer_id": "c3", "order_id": None, "sender": "staff", "body": "y", "created_at": golden.ts(1)}]),
        "rewards": golden.frame(spark, "rewards", [
            {"id": "r1", "customer_id": "c1", "amount": D("1"), "granted_by": "u1", "created_at": golden.ts(1)}]),
        "portal_sessions": golden.sessions(spark, []),
        "carts": golden.frame(spark, "carts", [
            {"id": "k1", "user_id": "u1", "customer_id": None, "status": "active", "created_at": golden.ts(1),
             "updated_at": golden.ts(1)}]),
        "cart_items": golden.frame(spark, "cart_items", [
            {"id": "i1", "cart_id": "k1", "product_id": "p1", "quantity": 1, "unit_price": D("1"),
             "created_at": golden.ts(1), "updated_at": golden.ts(1)}]),
        "products": golden.frame(spark, "products", [
            {"id": p, "code": p, "name": p, "price": D("1"), "price_label": "$1", "currency": "$", "stock_quantity": 1,
             "is_active": True, "created_at": golden.ts(1), "updated_at": golden.ts(1)} for p in ("p1", "p2")]),
    }


def test_cascade_order_takes_its_messages(spark):
    t = _small_tables(spark)
    r = changes.cascade_delete(t, "shop_orders", spark.createDataFrame([("o4",)], "id string"))
    assert sorted((x["table_name"], x["id"]) for x in r["deleted"].collect()) == [("messages", "m1"), ("shop_orders", "o4")]


def test_cascade_product_in_cart_is_refused(spark):
    t = _small_tables(spark)
    r = changes.cascade_delete(t, "products", spark.createDataFrame([("p1",), ("p2",)], "id string"))
    assert [(x["id"], x["reason"]) for x in r["refused"].collect()] == [("p1", "in_cart")]
    assert sorted(x["id"] for x in r["products"].collect()) == ["p1"]


def test_cascade_account_clears_links(spark):
    t = _small_tables(spark)
    r = changes.cascade_delete(t, "accounts", spark.createDataFrame([("u1",)], "id string"))
    assert sorted((x["table_name"], x["id"]) for x in r["deleted"].collect()) == [("cart_items", "i1"), ("carts", "k1")]
    assert r["customers"].first()["auth_user_id"] is None
    assert r["rewards"].first()["granted_by"] is None


def test_audit_finds_each_kind_of_violation(spark):
    from souq.plans import quality
    t = _small_tables(spark)
    bad_items = golden.frame(spark, "cart_items", [
        {"id": "i1", "cart_id": "k1", "product_id": "p1", "quantity": 0, "unit_price": D("1"),
         "created_at": golden.ts(1), "updated_at": golden.ts(1)},
        {"id": "i2", "cart_id": "k1", "product_id": "p1", "quantity": 2, "unit_price": D("1"),
         "created_at": golden.ts(1), "updated_at": golden.ts(1)},
        {"id": "i3", "cart_id": "zz", "product_id": "p2", "quantity": 1, "unit_price": None,
         "created_at": golden.ts(1), "updated_at": golden.ts(1)},
    ])
    found = {(r["table_name"], r["rule"], r["key"]) for r in
             quality.audit_constraints({"cart_items": bad_items, "carts": t["carts"], "products": t["products"]}).collect()}
    assert ("cart_items", "check:quantity_positive", "i1") in found
    assert ("cart_items", "unique:cart_line", "k1|p1|\u0000|\u0000|\u0000") in found
    assert ("cart_items", "not_null:unit_price", "i3") in found
    assert ("cart_items", "foreign_key:cart_id", "i3") in found
    assert len(found) == 4
