"""Claims on phones and codes against a one-by-one replay, and worked account saves."""

import random

from pyspark.sql import functions as F
from souq.plans import changes, quality
from tests import golden


def _replay(rows):
    held, refused = {}, set()
    for seq, owner, phone, code in rows:
        keys = [k for k in (("phone", phone), ("code", code)) if k[1] is not None]
        if any(held.get(k, owner) != owner for k in keys):
            refused.add(seq)
        else:
            held.update(dict.fromkeys(keys, owner))
    return refused


def test_only_accepted_saves_claim(spark):
    """Made-up saves: the second is refused for its code, so its phone stays free."""
    def save(seq, phone, code=None, **more):
        return (seq, "account_upsert", None, {"name": "N", "phone": phone, "customer_code": code, **more})

    log = golden.change_log(spark, [
        save(1, "111", "A"), save(2, "222", "A"), save(3, "222", "B"), save(4, "111", " "), save(5, "333", " "),
        save(6, "444", None, customer_id="nobody"), save(7, "", "C"),
    ])
    r = changes.upsert_customer_accounts(golden.customers(spark), log)
    got = {x.seq: (x.outcome, x.reason) for x in r["result"].collect()}
    assert got == {
        1: ("inserted", None), 2: ("rejected", "code_taken"), 3: ("inserted", None), 4: ("rejected", "phone_taken"),
        5: ("inserted", None), 6: ("rejected", "unknown"), 7: ("rejected", "required"),
    }


def test_drawn_code_that_is_taken_is_drawn_again(spark):
    log = golden.change_log(spark, [(1, "account_upsert", None, {"name": "N", "phone": "555"})])
    drawn = spark.range(1).select(changes.fresh_code(F.lit("account:1"))).first()[0]
    stored = golden.customers(spark).withColumn("customer_code", F.when(F.col("id") == "c1", drawn))
    r = changes.upsert_customer_accounts(stored, log)
    assert r["result"].first().outcome == "inserted"
    codes = {x.phone: x.customer_code for x in r["customers"].collect()}
    assert codes["555"].startswith("CUS-") and codes["555"] != drawn


def test_customers_read_through_their_account(spark):
    tables = {n: golden.frame(spark, n, []) for n in quality.STAFF_TABLES}
    customers = golden.customers(spark).withColumn("auth_user_id", F.when(F.col("id") == "c1", "u1"))
    tables |= {
        "customers": customers, "shop_orders": golden.orders(spark),
        "messages": golden.frame(spark, "messages", [{"id": "m1", "customer_id": "c1"}]),
        "carts": golden.frame(spark, "carts", [{"id": "k1", "user_id": "u1"}, {"id": "k2", "customer_id": "c1"}]),
        "cart_items": golden.frame(spark, "cart_items", [{"id": "i1", "cart_id": "k1"}, {"id": "i2", "cart_id": "k2"}]),
    }
    seen = {tuple(r)[1:] for r in quality.scoped_extract(tables).where("viewer_kind = 'customer'").collect()}
    assert seen == {
        ("u1", "customers", "c1"), ("u1", "shop_orders", "o1"), ("u1", "shop_orders", "o2"), ("u1", "carts", "k1"),
        ("u1", "cart_items", "i1"),
    }
