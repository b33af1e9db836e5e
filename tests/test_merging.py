"""Merging duplicate customers: the reference SQL, a made-up family of records, and
that nothing is lost."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from souq.plans import merging, merging_sql
from souq.sources.schemas import SCHEMAS
from souq.sources.snapshot import Snapshot
from tests.compare import assert_same_rows

NAMES = ("customers", *merging.OWNED, "cart_items")
DAY = [dt.datetime(2024, 1, d) for d in range(1, 9)]


def totals(tables):
    """What must stay the same: rows, balance and units in active carts."""
    active = tables["carts"].where("status = 'active'").select(F.col("id").alias("cart_id"))
    units = tables["cart_items"].join(active, "cart_id", "left_semi").agg(F.sum("quantity")).first()[0]
    return [tables[n].count() for n in ("shop_orders", "messages", "rewards", "portal_sessions")] + [tables["customers"].agg(F.sum("balance")).first()[0], units]


def test_stored_customers(spark, sf001):
    s = Snapshot(spark, sf001)
    tables = {name: s[name] for name in NAMES}
    r = merging.merge_duplicate_customers(tables)
    assert_same_rows(r["result"], sf001, merging_sql.MERGED_CUSTOMERS_SQL)
    assert totals(r) == totals(tables) and r["merged_ids"].count() > 0
    assert r["customers"].count() + r["merged_ids"].count() == tables["customers"].count()
    dangling = r["shop_orders"].join(r["merged_ids"].select("removed_id"), F.col("customer_id") == F.col("removed_id")).count()
    assert dangling == 0
    assert merging.merge_duplicate_customers({n: r[n] for n in NAMES})["merged_ids"].isEmpty()


def test_made_up_family(spark):
    def table(name, rows):
        return spark.createDataFrame([tuple(r.get(f) for f in SCHEMAS[name].names) for r in rows], SCHEMAS[name])

    def person(i, phone, day, **more):
        return {"id": i, "phone": phone, "created_at": DAY[day], "updated_at": DAY[day], "status": "active", "balance": Decimal(1), "payload": "{}", "name": "", **more}

    tables = {
        "customers": table("customers", [
            person("new", "964 55", 3, name="New", email="n@example.com", payload='{"state":"x","n":null}'),
            person("old", "96455", 0, name=" ", address="", payload='{"state":"y","list":[1]}'),
            person("mid", "(964)55", 1, address=" Street ", country="Iraq", balance=Decimal(-3), payload="no object"),
            person("a", "-", 0), person("b", "n/a", 1), person("alone", "1", 2)]),
        "carts": table("carts", [{"id": f"k{i}", "customer_id": c, "status": s, "created_at": DAY[i], "updated_at": DAY[i]}
                                 for i, (c, s) in enumerate([("new", "active"), ("mid", "active"), ("mid", "ordered"), ("alone", "active")])]),
        "cart_items": table("cart_items", [{"id": f"i{i}", "cart_id": k, "product_id": p, "quantity": q, "unit_price": Decimal(i), "size": z, "created_at": DAY[i], "updated_at": DAY[i]}
                                           for i, (k, p, q, z) in enumerate([("k0", "p", 1, None), ("k1", "p", 2, None), ("k1", "p", 4, "L"), ("k2", "p", 8, None), ("k3", "p", 16, None)])]),
        "shop_orders": table("shop_orders", [{"id": c or "none", "customer_id": c} for c in ("new", "mid", "old", None, "alone")]),
        **{n: table(n, []) for n in ("messages", "rewards", "portal_sessions")},
    }
    r = merging.merge_duplicate_customers(tables)
    assert [tuple(x) for x in r["result"].collect()] == [("old", 2, "New", "n@example.com", "Iraq", " Street ", -1, 3, 0, 0, 7)]
    survivor = r["customers"].where("id = 'old'").first()
    assert survivor.phone == "96455" and json.loads(survivor.payload) == {"state": "y", "list": [1], "n": None}
    assert {x.id for x in r["customers"].collect()} == {"old", "a", "b", "alone"}
    lines = {(x.cart_id, x["size"], x.quantity, int(x.unit_price)) for x in r["cart_items"].collect()}
    assert lines == {("k0", None, 3, 1), ("k0", "L", 4, 2), ("k2", None, 8, 3), ("k3", None, 16, 4)}
    assert {(x.id, x.customer_id) for x in r["carts"].collect()} == {("k0", "old"), ("k2", "old"), ("k3", "alone")}
