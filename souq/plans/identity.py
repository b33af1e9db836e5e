"""Which customer an order, signup, contact or call belongs to.

Phones are stored raw (``+964 550 …``, ``00964…``, Arabic-Indic digits, words)
and are unique only as written, so ownership is decided by several rules that
the application uses side by side: by customer id, by ASCII phone digits, by
identical raw text, with or without payload fallbacks.  Every rule that reads
"id OR phone" is computed as two equi-joins whose pair sets are unioned and
de-duplicated on (customer, order) — an OR condition inside one join would
plan as a nested loop.  The busiest customer holds about a tenth of all orders
(by id and by phone), so both joins salt hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souq.functions.text import digits, first_truthy, js_trim, strip_whitespace
from souq.operators.components import connected_components
from souq.operators.joins import pairs_join, salted_join
from souq.operators.keys import newest_first, oldest_first
from souq.plans.orders import order_view
from souq.sources.changes import call_args, calls, with_session_customer

MODES = ("portal", "payload", "guarded", "raw")


def order_phone_key(view: DataFrame, mode: str):
    contact = first_truthy(view["customer_phone"], view["p_customer_phone"], view["p_phone"])
    if mode == "portal":
        return digits("customer_phone")
    if mode == "payload":
        return digits(contact)
    if mode == "guarded":
        return digits(js_trim(contact))
    if mode == "raw":
        return F.col("customer_phone")
    raise ValueError(f"unknown ownership mode {mode!r}")


def customer_phone_key(customers: DataFrame, mode: str):
    return F.col("phone") if mode == "raw" else digits("phone")


def owner_pairs(orders: DataFrame, customers: DataFrame, mode: str = "guarded", extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (customer_id, order_id, matched_by) pairs under an ownership rule.

    "Same id OR same phone key" is one equi-join on a tagged key: every order
    and every customer contributes an ``i:<id>`` key and a ``p:<phone key>``
    key.  A customer matching one order both ways would appear twice; the
    phone match is dropped when the id rule holds for the same customer, so
    each pair appears once without a de-duplicating shuffle.  ``extra``
    carries order-view columns (status, created_at, …) along.
    """
    view = order_view(orders)
    cols = ["order_id", "customer_id", *[c for c in extra if c != "customer_id"]]
    phone = order_phone_key(view, mode)
    phone_ok = (phone != "") if mode == "guarded" else phone.isNotNull()
    o_keys = view.select(
        *cols,
        F.explode(F.array(
            F.when(F.col("customer_id").isNotNull(), F.concat(F.lit("i:"), F.col("customer_id"))),
            F.when(phone_ok, F.concat(F.lit("p:"), phone)),
        )).alias("o_key"),
    ).where(F.col("o_key").isNotNull()).withColumn("matched_by", F.when(F.col("o_key").startswith("i:"), "id").otherwise("phone"))
    c_phone = customer_phone_key(customers, mode)
    c_phone_ok = (c_phone != "") if mode == "guarded" else c_phone.isNotNull()
    c_keys = customers.select(
        F.col("id").alias("c_id"),
        F.explode(F.array(
            F.concat(F.lit("i:"), F.col("id")),
            F.when(c_phone_ok, F.concat(F.lit("p:"), c_phone)),
        )).alias("c_key"),
    ).where(F.col("c_key").isNotNull())
    j = pairs_join(o_keys, c_keys, "o_key", "c_key", "order_id", "c_id")
    same_customer = F.coalesce(F.col("customer_id") == F.col("c_id"), F.lit(False))
    kept = j.where((F.col("matched_by") == "id") | ~same_customer)
    return kept.select(
        F.col("c_id").alias("customer_id"),
        "order_id",
        "matched_by",
        *[c for c in extra],
    )


def owner_counts(orders: DataFrame, customers: DataFrame, mode: str, flags: dict | None = None,
                 sums: dict | None = None, by: dict | None = None) -> DataFrame:
    """Per customer: owned orders (``orders``) and owned orders meeting each flag,
    without listing (customer, order) pairs.

    An order is owned by customer c when its customer_id is c or its phone key
    equals c's key.  By inclusion-exclusion, owned(c) = byId(c) + byKey(key(c))
    - both(c, key(c)), where both counts orders with that customer_id and that
    key.  One pass over the orders emits the three tagged keys ``i:<id>``,
    ``p:<key>`` and ``x:<id>|<key>`` per order and aggregates them (partial per
    task), so a phone key shared by millions of orders and customers costs one
    row.  Each customer then looks up its own three keys.  ``flags`` maps
    output names to boolean expressions over the order view and ``sums`` maps
    output names to numeric expressions summed over owned orders; every
    customer gets a row, zeros included.  ``by`` maps output names to
    expressions that split a customer's orders further; a customer without
    orders then has one row with nulls there.
    """
    flags = flags or {}
    sums = sums or {}
    by = by or {}
    view = order_view(orders)
    key = order_phone_key(view, mode)
    key_ok = (key != "") if mode == "guarded" else key.isNotNull()
    has_id = F.col("customer_id").isNotNull()
    sep = F.lit("\u0001")
    tagged = view.select(
        F.explode(F.array(
            F.when(has_id, F.concat(F.lit("i:"), F.col("customer_id"))),
            F.when(key_ok, F.concat(F.lit("p:"), key)),
            F.when(has_id & key_ok, F.concat(F.lit("x:"), F.col("customer_id"), sep, key)),
        )).alias("k"),
        *[c.alias(n) for n, c in flags.items()],
        *[c.alias(n) for n, c in sums.items()],
        *[c.alias(n) for n, c in by.items()],
    ).where(F.col("k").isNotNull())
    agg = tagged.groupBy("k", *by).agg(F.count(F.lit(1)).alias("orders"), *[F.count_if(F.col(n)).alias(n) for n in flags],
                                  *[F.sum(n).alias(n) for n in sums])
    c_key = customer_phone_key(customers, mode)
    c_ok = (c_key != "") if mode == "guarded" else c_key.isNotNull()
    lookups = customers.select(
        F.col("id").alias("customer_id"),
        F.explode(F.array(
            F.concat(F.lit("i:"), F.col("id")),
            F.when(c_ok, F.concat(F.lit("p:"), c_key)),
            F.when(c_ok, F.concat(F.lit("x:"), F.col("id"), sep, c_key)),
        )).alias("ck"),
    ).where(F.col("ck").isNotNull())
    # Both sides are small per key (one aggregate row per key and ``by`` value, at
    # most three keys per customer), so this join has no hot key; AQE picks broadcast or
    # shuffle from the runtime sizes.
    j = lookups.join(agg, F.col("ck") == F.col("k"), "left")
    sign = F.when(F.col("ck").startswith("x:"), F.lit(-1)).otherwise(F.lit(1))
    names = ["orders", *flags]
    return j.groupBy("customer_id", *by).agg(
        *[F.sum(sign * F.coalesce(F.col(n), F.lit(0))).cast("bigint").alias(n) for n in names],
        *[F.sum(sign * F.coalesce(F.col(n), F.lit(0))).cast("decimal(18,2)").alias(n) for n in sums],
    )


def attribute_orders(orders: DataFrame, customers: DataFrame, mode: str) -> DataFrame:
    return owner_pairs(orders, customers, mode).select("customer_id", "order_id", "matched_by")


def newest_by_digits(customers: DataFrame) -> DataFrame:
    """One customer per phone-digits key: the newest (created_at, then smallest id)."""
    return (
        customers.select("id", "created_at", digits("phone").alias("d"))
        .groupBy("d")
        .agg(F.min_by("id", newest_first()).alias("d_customer_id"))
    )


def oldest_by_digits(customers: DataFrame, key: str = "d") -> DataFrame:
    """One customer per phone-digits key: the oldest (created_at, then id)."""
    return (
        customers.select("id", "created_at", digits("phone").alias(key))
        .groupBy(key)
        .agg(F.min_by("id", oldest_first()).alias(key + "_customer_id"))
    )


def attribute_orders_best(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """At most one owner per order: by id, else the newest customer with equal digits."""
    view = order_view(orders).select("order_id", "customer_id", digits("customer_phone").alias("o_d"))
    ids = customers.select(F.col("id").alias("id_match"))
    by_id = salted_join(view, ids, "customer_id", "id_match", "order_id", how="left")
    by_phone = salted_join(by_id, newest_by_digits(customers), "o_d", "d", "order_id", how="left")
    return by_phone.select(
        "order_id",
        F.coalesce("id_match", "d_customer_id").alias("customer_id"),
        F.when(F.col("id_match").isNotNull(), "id").when(F.col("d_customer_id").isNotNull(), "phone").alias("matched_by"),
    )


def orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders matching no customer by id nor by whitespace-free raw phone."""
    o = orders.select(
        F.col("id").alias("order_id"),
        "customer_id",
        "customer_phone",
        "status",
        "created_at",
        strip_whitespace("customer_phone").alias("o_phone"),
    )
    no_id = salted_join(o, customers.select(F.col("id").alias("c_id")), "customer_id", "c_id", "order_id", how="left_anti")
    c_phones = customers.select(strip_whitespace("phone").alias("c_phone")).where(F.col("c_phone").isNotNull())
    orphans = salted_join(no_id, c_phones, "o_phone", "c_phone", "order_id", how="left_anti")
    return orphans.select("order_id", "customer_id", "customer_phone", "status", "created_at")


def latest_signups(change_log: DataFrame) -> tuple[DataFrame, object]:
    """Signup calls, each seq once, with their args extracted."""
    return call_args(change_log, ["signup"], ["id", "phone", "email", "raw_user_meta_data"])


def resolve_accounts(change_log: DataFrame, customers: DataFrame) -> DataFrame:
    """Each signed-up account's customer: by account id, else signup phone digits,
    else metadata phone digits (oldest customer at each step)."""
    sig, a = latest_signups(change_log)
    sig = sig.select(
        "seq",
        a.text("id").alias("account_id"),
        digits(a.text("phone")).alias("d_phone"),
        digits(F.try_variant_get(a.node("raw_user_meta_data"), "$.phone", "string")).alias("d_meta"),
    ).where(F.col("account_id").isNotNull())
    latest = sig.groupBy("account_id").agg(F.max_by(F.struct("d_phone", "d_meta"), "seq").alias("s")).select(
        "account_id", "s.d_phone", "s.d_meta"
    )
    by_account = (
        customers.where(F.col("auth_user_id").isNotNull())
        .groupBy("auth_user_id")
        .agg(F.min_by("id", oldest_first()).alias("acct_customer"))
    )
    by_digits = oldest_by_digits(customers).where(F.col("d") != "")
    j = latest.join(by_account, F.col("account_id") == F.col("auth_user_id"), "left")
    j = j.join(by_digits.select(F.col("d").alias("d1"), F.col("d_customer_id").alias("phone_customer")),
               F.col("d_phone") == F.col("d1"), "left")
    j = j.join(by_digits.select(F.col("d").alias("d2"), F.col("d_customer_id").alias("meta_customer")),
               F.col("d_meta") == F.col("d2"), "left")
    return j.select(
        "account_id",
        F.coalesce("acct_customer", "phone_customer", "meta_customer").alias("customer_id"),
        F.when(F.col("acct_customer").isNotNull(), "account")
        .when(F.col("phone_customer").isNotNull(), "phone")
        .when(F.col("meta_customer").isNotNull(), "meta_phone")
        .alias("matched_by"),
    )


def match_contact_list(change_log: DataFrame, customers: DataFrame) -> DataFrame:
    """Order-request phones matched to active customers as login does."""
    req, a = call_args(change_log, ["order_request"], ["phone"])
    contacts = req.select(a.string("phone").alias("contact")).where(
        F.col("contact").isNotNull() & (F.col("contact") != "")
    ).distinct()
    stripped = F.regexp_replace("contact", "^0+", "")
    cands = contacts.select(
        "contact",
        digits("contact").alias("d1"),
        F.when((stripped != F.col("contact")) & (stripped != ""), digits(stripped)).alias("d2"),
    )
    active = oldest_by_digits(customers.where(F.col("status") == "active"))
    m1 = active.select(F.col("d").alias("k1"), F.col("d_customer_id").alias("c1"))
    m2 = active.select(F.col("d").alias("k2"), F.col("d_customer_id").alias("c2"))
    j = cands.join(m1, F.col("d1") == F.col("k1"), "left").join(m2, F.col("d2") == F.col("k2"), "left")
    return j.select(
        "contact",
        F.coalesce("c1", "c2").alias("customer_id"),
        F.when(F.col("c1").isNotNull(), "as_written").when(F.col("c2").isNotNull(), "zeros_stripped").alias("matched_on"),
    )


def screen_duplicate_phones(change_log: DataFrame, customers: DataFrame) -> DataFrame:
    """New-account saves split by whether their phone digits already belong to a customer."""
    ch, a = call_args(change_log, ["account_upsert"], ["customer_id", "name", "phone"])
    cand = ch.where(~a.present("customer_id")).select(
        "seq",
        digits(js_trim(a.text("phone"))).alias("digits"),
        js_trim(F.coalesce(a.text("name"), F.lit(""))).alias("name"),
    ).where((F.col("name") != "") & (F.col("digits") != ""))
    holders = newest_by_digits(customers)
    j = cand.join(holders, F.col("digits") == F.col("d"), "left")
    return j.select(
        "seq",
        "digits",
        F.col("d_customer_id").isNotNull().alias("duplicate"),
        F.col("d_customer_id").alias("existing_customer_id"),
    )


def attribute_requests(change_log: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each tokened customer call tagged with the customer of a session valid at call time."""
    c = calls(change_log.where(F.col("token_hash").isNotNull()), "cart_add", "address_change", "send_message", "cancel_order")
    tagged = with_session_customer(c, sessions, "customer_id")
    return tagged.select("seq", "kind", "customer_id", F.col("customer_id").isNotNull().alias("valid"))


def customer_identity_groups(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers that are probably one person: connected by equal non-empty phone
    digits, or by an order that pairs with both under the admin ownership rule.

    The graph is bipartite (customer, phone-digits key): every customer joins
    its own digits key, and the id-owner of an order joins the order's digits
    key when some customer holds those digits.  That connects exactly the
    customers an order pairs with, without listing customer pairs.
    """
    cust = customers.select(F.col("id").alias("member"), digits("phone").alias("hub"))
    own = cust.where(F.col("hub") != "")
    view = order_view(orders)
    order_keys = view.where(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").alias("member"),
        digits(js_trim(first_truthy(view["customer_phone"], view["p_customer_phone"], view["p_phone"]))).alias("hub"),
    ).where(F.col("hub") != "")
    held = own.select(F.col("hub").alias("_held")).distinct()
    known = cust.select(F.col("member").alias("_m"))
    order_edges = salted_join(order_keys, held, "hub", "_held", "member", how="left_semi", check_small=False)
    order_edges = salted_join(order_edges, known, "member", "_m", "hub", how="left_semi")
    comps = connected_components(cust.select("member"), own.unionByName(order_edges))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").select(
        F.col("member").alias("customer_id"), F.col("component").alias("group_id"), "group_size"
    )
