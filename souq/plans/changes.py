"""Applying the change feed to table snapshots.

Each job takes the current tables and the change log, and returns the next
tables plus per-call outcomes.  The result equals applying the calls one at a
time in ``seq`` order, but it is computed as set operations:

* "last write wins" is a ``max_by(…, seq)`` aggregate per key;
* a guard that depends on earlier calls (a cancellation is refused once the
  order is cancelled) is resolved per order with ordered windows: the calls
  between two status updates form a segment whose starting status is known,
  and within a segment only the first eligible cancellation can succeed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souq.functions import json as J
from souq.functions import status as st
from souq.functions.text import digits, js_trim, space_trim
from souq.operators.claims import refused_claims
from souq.operators.joins import salted_join, shuffled
from souq.operators.jsonmerge import as_map, merged_text, shallow_merge
from souq.operators.keys import latest_by
from souq.session import stored
from souq.sources.changes import call_args, with_session_customer

# Statuses that block a customer's cancellation (English only, exact).
CANCEL_BLOCKING = ("delivered", "cancelled", "cancelled_by_customer")
CANCELLED_BY_CUSTOMER = "cancelled_by_customer"


def iso_utc(ts: Column) -> Column:
    """A timestamp as JavaScript's toISOString renders it (UTC, milliseconds, 'Z')."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


# --- order changes ----------------------------------------------------------


def status_changes(change_log: DataFrame) -> DataFrame:
    ch, a = call_args(change_log, ["status_update"], ["order_id", "status"])
    return ch.select(
        "seq", "ts", a.text("order_id").alias("order_id"), js_trim(a.text("status")).alias("new_status")
    ).where(F.col("order_id").isNotNull() & F.col("new_status").isNotNull())


def collection_changes(change_log: DataFrame) -> DataFrame:
    ch, a = call_args(change_log, ["collection"], ["order_id", "collected"])
    collected = F.when(a.schema("collected") == "BOOLEAN", F.try_variant_get(a.node("collected"), "$", "boolean"))
    return ch.select("seq", "ts", a.text("order_id").alias("order_id"), collected.alias("collected")).where(
        F.col("order_id").isNotNull()
    )


def cancel_requests(change_log: DataFrame, sessions: DataFrame) -> DataFrame:
    ch, a = call_args(change_log, ["cancel_order"], ["order_id"])
    ch = with_session_customer(ch, sessions, "requester")
    return ch.select("seq", "ts", a.text("order_id").alias("order_id"), "requester")


def _known(changes: DataFrame, orders: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Changes joined to the order they name (inner: unknown orders drop out)."""
    o = orders.select(F.col("id").alias("_oid"), *[F.col(c).alias("o_" + c) for c in extra])
    return salted_join(changes, o, "order_id", "_oid", "seq", how="inner").drop("_oid")


def collection_patch(collected: Column, ts: Column) -> Column:
    """The payload keys a collection call sets, as a map of JSON values."""
    patch = F.to_json(
        F.struct(
            collected.alias("isSettled"),
            F.when(collected, F.lit(st.REMITTED)).otherwise(F.lit(st.PENDING)).alias("branchFinancialStatus"),
            F.when(collected, iso_utc(ts)).alias("branchCollectDate"),
        ),
        {"ignoreNullFields": "false"},
    )
    return as_map(patch)


def patched_payload(payload: Column, collected: Column, ts: Column) -> Column:
    return merged_text(payload, collection_patch(collected, ts))


def apply_status_updates(orders: DataFrame, change_log: DataFrame) -> dict[str, DataFrame]:
    """Latest status change per known order; returns ``result`` and ``shop_orders``."""
    latest = latest_by(_known(status_changes(change_log), orders), ["order_id"], "seq", ["ts", "new_status"])
    j = orders.join(latest.withColumnRenamed("order_id", "_cid"), F.col("id") == F.col("_cid"), "left")
    nxt = j.select(
        *[c for c in orders.columns if c not in ("status", "updated_at")],
        F.coalesce("new_status", "status").alias("status"),
        F.coalesce("ts", "updated_at").alias("updated_at"),
    ).select(*orders.columns)
    return {"result": nxt.select(F.col("id").alias("order_id"), "status", "updated_at"), "shop_orders": nxt}


def apply_collection_state(orders: DataFrame, latest: DataFrame) -> DataFrame:
    """Orders with the latest collection call per order (order_id, ts, collected)
    patched into their payloads; other orders unchanged."""
    patch = latest.select(F.col("order_id").alias("_cid"), F.col("ts").alias("_cts"), F.col("collected").alias("_col"))
    j = orders.join(patch, F.col("id") == F.col("_cid"), "left")
    touched = F.col("_cid").isNotNull()
    return j.select(
        *[c for c in orders.columns if c not in ("payload", "updated_at")],
        F.when(touched, patched_payload(F.col("payload"), F.col("_col"), F.col("_cts"))).otherwise(
            F.col("payload")
        ).alias("payload"),
        F.when(touched, F.col("_cts")).otherwise(F.col("updated_at")).alias("updated_at"),
    ).select(*orders.columns)


def apply_collections(orders: DataFrame, change_log: DataFrame) -> dict[str, DataFrame]:
    """Latest collection call per known order patched into the payload."""
    latest = latest_by(_known(collection_changes(change_log), orders), ["order_id"], "seq", ["ts", "collected"])
    result = latest.select(
        "order_id", F.col("collected").alias("is_settled"),
        F.when(F.col("collected"), F.lit(st.REMITTED)).otherwise(F.lit(st.PENDING)).alias("financial_status"),
        F.when(F.col("collected"), iso_utc(F.col("ts"))).alias("collect_date"),
        F.col("ts").alias("updated_at"),
    )
    return {"result": result, "shop_orders": apply_collection_state(orders, latest)}


def _cancel_outcomes(requests: DataFrame, orders: DataFrame, updates: DataFrame | None) -> DataFrame:
    """Outcome of every cancellation request, in the light of earlier calls.

    Without ``updates`` each order's status is its stored one until a request
    succeeds; with them, a status update starts a new segment whose status is
    the update's.
    """
    o = orders.select(F.col("id").alias("_oid"), F.col("customer_id").alias("o_owner"), F.col("status").alias("o_status"))
    req = salted_join(requests, o, "order_id", "_oid", "seq", how="left")
    req = req.withColumn("known", F.col("_oid").isNotNull()).drop("_oid")
    owner_ok = F.col("requester").isNotNull() & F.col("known") & (F.col("o_owner") == F.col("requester"))
    req = req.withColumn("owner_ok", F.coalesce(owner_ok, F.lit(False)))

    if updates is None:
        req = req.withColumn("segment", F.lit(-1).cast("bigint")).withColumn("seg_status", F.col("o_status"))
    else:
        # Interleave requests with the status updates of the same order and carry
        # the latest update (segment start) forward in seq order.
        ev = req.select("seq", "order_id", F.lit(None).cast("string").alias("u_status"), F.lit(False).alias("is_u")).unionByName(
            updates.select("seq", "order_id", F.col("new_status").alias("u_status"), F.lit(True).alias("is_u"))
        )
        w = Window.partitionBy("order_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ev = ev.select(
            "seq", "order_id", "is_u",
            F.max(F.when(F.col("is_u"), F.col("seq"))).over(w).alias("segment"),
            F.last("u_status", ignorenulls=True).over(w).alias("u_seg_status"),
        ).where(~F.col("is_u"))
        req = req.join(ev.select("seq", "segment", "u_seg_status"), "seq", "left").withColumn(
            "segment", F.coalesce("segment", F.lit(-1).cast("bigint"))
        ).withColumn("seg_status", F.when(F.col("segment") >= 0, F.col("u_seg_status")).otherwise(F.col("o_status")))

    open_seg = ~F.coalesce(F.col("seg_status").isin(*CANCEL_BLOCKING), F.lit(False))
    req = req.withColumn("eligible", F.col("owner_ok") & open_seg)
    first = req.where("eligible").groupBy("order_id", "segment").agg(F.min("seq").alias("first_seq"))
    req = req.join(first, ["order_id", "segment"], "left")
    accepted = F.col("eligible") & (F.col("seq") == F.col("first_seq"))
    reason = (
        F.when(accepted, F.lit(None).cast("string"))
        .when(F.col("requester").isNull(), "session")
        .when(~F.col("owner_ok"), "order")
        .otherwise("status")
    )
    return req.select(
        "seq", "ts", "order_id", F.col("requester").alias("customer_id"),
        F.coalesce(accepted, F.lit(False)).alias("accepted"), reason.alias("reason"),
    )


def apply_cancellations(orders: DataFrame, change_log: DataFrame, sessions: DataFrame) -> dict[str, DataFrame]:
    """Customer cancellations with the English-only guard; per-request outcome."""
    out = _cancel_outcomes(cancel_requests(change_log, sessions), orders, None)
    done = out.where("accepted").select(F.col("order_id").alias("_cid"), F.col("ts").alias("_cts"))
    j = orders.join(done, F.col("id") == F.col("_cid"), "left")
    nxt = j.select(
        *[c for c in orders.columns if c not in ("status", "updated_at")],
        F.when(F.col("_cid").isNotNull(), F.lit(CANCELLED_BY_CUSTOMER)).otherwise(F.col("status")).alias("status"),
        F.coalesce("_cts", "updated_at").alias("updated_at"),
    ).select(*orders.columns)
    return {"result": out.select("seq", "order_id", "customer_id", "accepted"), "shop_orders": nxt,
            "rejects": out.where(~F.col("accepted")).select("seq", "reason")}


def order_change_batch(orders: DataFrame, change_log: DataFrame, sessions: DataFrame) -> dict[str, DataFrame]:
    """Status updates, cancellations and collections folded per order in seq order."""
    updates_all = status_changes(change_log)
    colls_all = collection_changes(change_log)
    known_ids = orders.select(F.col("id").alias("_oid"))
    updates = salted_join(updates_all, known_ids, "order_id", "_oid", "seq", how="left_semi")
    colls = salted_join(colls_all, known_ids, "order_id", "_oid", "seq", how="left_semi")
    cancels = _cancel_outcomes(cancel_requests(change_log, sessions), orders, updates)

    accepted = (
        updates.select("seq", "ts", "order_id", F.col("new_status").alias("set_status"),
                       F.lit(None).cast("boolean").alias("set_collected"), F.lit(False).alias("is_coll"))
        .unionByName(cancels.where("accepted").select(
            "seq", "ts", "order_id", F.lit(CANCELLED_BY_CUSTOMER).alias("set_status"),
            F.lit(None).cast("boolean").alias("set_collected"), F.lit(False).alias("is_coll")))
        .unionByName(colls.select("seq", "ts", "order_id", F.lit(None).cast("string").alias("set_status"),
                                  F.col("collected").alias("set_collected"), F.lit(True).alias("is_coll")))
    )
    final = accepted.groupBy("order_id").agg(
        F.max_by("set_status", F.when(F.col("set_status").isNotNull(), F.col("seq"))).alias("f_status"),
        F.max(F.when(F.col("set_status").isNotNull(), F.col("seq"))).alias("status_seq"),
        F.max_by(F.struct("set_collected", "ts"), F.when(F.col("is_coll"), F.col("seq"))).alias("f_coll"),
        F.max(F.when(F.col("is_coll"), F.col("seq"))).alias("coll_seq"),
        F.max_by("ts", "seq").alias("f_ts"),
    )
    j = orders.join(final.withColumnRenamed("order_id", "_cid"), F.col("id") == F.col("_cid"), "left")
    touched = F.col("_cid").isNotNull()
    has_coll = F.col("coll_seq").isNotNull()
    d = J.Doc("_b_")
    j = d.attach(j, "payload", ["isSettled"])
    nxt = j.select(
        *[c for c in orders.columns if c not in ("status", "payload", "updated_at")],
        F.when(F.col("status_seq").isNotNull(), F.col("f_status")).otherwise(F.col("status")).alias("status"),
        F.when(has_coll, patched_payload(F.col("payload"), F.col("f_coll.set_collected"), F.col("f_coll.ts")))
        .otherwise(F.col("payload")).alias("payload"),
        F.when(touched, F.col("f_ts")).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(has_coll, F.coalesce(F.col("f_coll.set_collected"), F.lit(False))).otherwise(d.is_true("isSettled")).alias(
            "_settled"
        ),
        touched.alias("_touched"),
    )
    result = nxt.where("_touched").select(F.col("id").alias("order_id"), "status", F.col("_settled").alias("settled"),
                                          "updated_at")
    unknown = updates_all.join(updates, "seq", "left_anti").select("seq", F.lit("unknown_order").alias("reason")).unionByName(
        colls_all.join(colls, "seq", "left_anti").select("seq", F.lit("unknown_order").alias("reason"))
    )
    rejects = cancels.where(~F.col("accepted")).select("seq", "reason").unionByName(unknown)
    return {"result": result, "shop_orders": nxt.select(*orders.columns), "rejects": rejects}


# --- customer changes -------------------------------------------------------


def apply_address_changes(customers: DataFrame, change_log: DataFrame, sessions: DataFrame) -> dict[str, DataFrame]:
    """Portal address changes: space-trimmed, blank stays '', last per customer wins."""
    ch, a = call_args(change_log, ["address_change"], ["address"])
    ch = with_session_customer(ch, sessions, "customer_id")
    typed = ch.select("seq", "ts", "customer_id", space_trim(F.coalesce(a.text("address"), F.lit(""))).alias("address"))
    ok = typed.where(F.col("customer_id").isNotNull())
    latest = latest_by(ok, ["customer_id"], "seq", ["ts", "address"])
    result = latest.select("customer_id", "address", F.col("ts").alias("updated_at"))
    j = customers.join(result.select(F.col("customer_id").alias("_cid"), F.col("address").alias("_addr"),
                                     F.col("updated_at").alias("_ts")), F.col("id") == F.col("_cid"), "left")
    nxt = j.select(
        *[c for c in customers.columns if c not in ("address", "updated_at")],
        F.when(F.col("_cid").isNotNull(), F.col("_addr")).otherwise(F.col("address")).alias("address"),
        F.coalesce("_ts", "updated_at").alias("updated_at"),
    ).select(*customers.columns)
    rejects = typed.where(F.col("customer_id").isNull()).select("seq", F.lit("session").alias("reason"))
    return {"result": result, "customers": nxt, "rejects": rejects}


def append_messages(messages: DataFrame, change_log: DataFrame, sessions: DataFrame, orders: DataFrame) -> dict[str, DataFrame]:
    """Customer portal messages: session, order ownership and non-blank body checks."""
    ch, a = call_args(change_log, ["send_message"], ["body", "order_id"])
    ch = with_session_customer(ch, sessions, "customer_id")
    typed = ch.select(
        "seq", "ts", "customer_id",
        F.when(a.present("order_id"), a.text("order_id")).alias("order_id"),
        space_trim(F.coalesce(a.text("body"), F.lit(""))).alias("body"),
    )
    owned = orders.where(F.col("customer_id").isNotNull()).select(
        F.col("id").alias("_oid"), F.col("customer_id").alias("_owner")
    )
    cited = typed.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())
    ok_cites = cited.join(
        shuffled(owned), (F.col("order_id") == F.col("_oid")) & (F.col("customer_id") == F.col("_owner")), "left_semi"
    ).select("seq", F.lit(True).alias("_owns"))
    j = typed.join(ok_cites, "seq", "left")
    reason = (
        F.when(F.col("customer_id").isNull(), "session")
        .when(F.col("order_id").isNotNull() & F.col("_owns").isNull(), "order")
        .when(F.col("body") == "", "blank")
    )
    out = j.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    result = out.select(
        "seq", "customer_id", "order_id", "accepted", "reason", F.when(F.col("accepted"), F.col("body")).alias("body")
    )
    new_rows = out.where("accepted").select(
        F.concat(F.lit("message-"), F.col("seq").cast("string")).alias("id"), "customer_id", "order_id",
        F.lit("customer").alias("sender"), "body", F.col("ts").alias("created_at"),
    )
    return {"result": result, "messages": messages.unionByName(new_rows),
            "rejects": out.where(~F.col("accepted")).select("seq", "reason")}


def append_rewards(rewards: DataFrame, change_log: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
    """Back-office reward grants for known customers; eligibility is not checked."""
    ch, a = call_args(change_log, ["reward_grant"], ["customer_id", "amount", "note"])
    typed = ch.select(
        "seq", "ts", "actor_id",
        a.text("customer_id").alias("customer_id"),
        F.when(a.present("amount"), F.round(a.number("amount"), 2)).otherwise(F.lit(0)).try_cast("decimal(12,2)").alias(
            "amount"
        ),
        F.when(js_trim(a.text("note")) != "", a.text("note")).alias("note"),
    )
    known = customers.select(F.col("id").alias("_cid"))
    j = typed.join(shuffled(known), F.col("customer_id") == F.col("_cid"), "left").withColumn(
        "accepted", F.col("_cid").isNotNull()
    )
    result = j.select(
        "seq", "customer_id", "accepted",
        F.when(F.col("accepted"), F.col("amount")).alias("amount"),
        F.when(F.col("accepted"), F.col("note")).alias("note"),
    )
    new_rows = j.where("accepted").select(
        F.concat(F.lit("reward-"), F.col("seq").cast("string")).alias("id"), "customer_id", "amount", "note",
        F.col("actor_id").alias("granted_by"), F.col("ts").alias("created_at"),
    )
    return {"result": result, "rewards": rewards.unionByName(new_rows)}


ACCOUNT_KEYS = ("customer_id", "name", "phone", "customer_code", "email", "country", "address", "state")


def fresh_code(seed: Column, width: int = 8) -> Column:
    """Repeatable 'CUS-' code from a seed: the first hex digits of its MD5, upper-cased."""
    return F.concat(F.lit("CUS-"), F.upper(F.substring(F.md5(seed), 1, width)))


def free_codes(saves: DataFrame, used: DataFrame) -> DataFrame:
    """(seq, fresh): a code for every ``seq`` of ``saves`` that neither ``used`` (one
    column ``fresh``) nor another seq has; where two draw the same, one draws again."""
    found, draw = [], 0
    while True:
        seed = F.concat(F.lit("account:"), F.col("seq").cast("string"), F.lit(f":{draw}" if draw else ""))
        drawn = saves.select("seq", fresh_code(seed).alias("fresh")).groupBy("fresh").agg(F.min("seq").alias("seq"))
        found.append(stored(drawn.join(shuffled(used), "fresh", "left_anti").select("seq", "fresh")))
        saves = stored(saves.select("seq").join(found[-1], "seq", "left_anti"))
        if saves.isEmpty():
            return reduce(DataFrame.unionByName, found)
        used, draw = used.unionByName(found[-1].select("fresh")), draw + 1


def upsert_customer_accounts(customers: DataFrame, change_log: DataFrame) -> dict[str, DataFrame]:
    """Back-office account saves: insert or update, normalise, reject clashes.

    Clashes are checked against the stored snapshot and against the phones and
    codes of earlier accepted saves in the same batch; a refused save claims
    nothing.  A save without a code gets one that is free.  A phone freed by an
    update becomes usable from the next batch.
    """
    ch, a = call_args(change_log, ["account_upsert"], ACCOUNT_KEYS)

    def blank_null(key):
        t = space_trim(a.text(key))
        return F.when(t != "", t)

    typed = ch.select(
        "seq", "ts", "actor_id",
        F.when(a.present("customer_id"), a.text("customer_id")).alias("given_id"),
        digits(a.text("phone")).alias("phone"),
        space_trim(F.coalesce(a.text("name"), F.lit(""))).alias("name"),
        blank_null("email").alias("email"),
        blank_null("country").alias("country"),
        blank_null("address").alias("address"),
        blank_null("customer_code").alias("given_code"),
        blank_null("state").alias("state"),
    )
    known = customers.select(F.col("id").alias("_kid"))
    typed = typed.join(known, F.col("given_id") == F.col("_kid"), "left").withColumn(
        "target", F.when(F.col("given_id").isNull(), F.concat(F.lit("customer-"), F.md5(F.col("seq").cast("string"))))
        .otherwise(F.col("given_id"))
    )

    stored_phone = customers.select(F.col("phone").alias("_sp"), F.col("id").alias("_sp_id"))
    phone_clash = typed.join(stored_phone, (F.col("phone") == F.col("_sp")) & (F.col("_sp_id") != F.col("target")),
                             "left_semi").select("seq", F.lit(True).alias("_pc"))
    stored_code = customers.where(F.col("customer_code").isNotNull()).select(
        F.col("customer_code").alias("_sc"), F.col("id").alias("_sc_id")
    )
    code_clash = typed.join(stored_code, (F.col("given_code") == F.col("_sc")) & (F.col("_sc_id") != F.col("target")),
                            "left_semi").select("seq", F.lit(True).alias("_cc"))
    t = typed.join(phone_clash, "seq", "left").join(code_clash, "seq", "left")
    pre = (
        F.when((F.col("phone") == "") | (F.col("name") == ""), "required")
        .when(F.col("given_id").isNotNull() & F.col("_kid").isNull(), "unknown")
        .when(F.col("_pc").isNotNull(), "phone_taken")
        .when(F.col("_cc").isNotNull(), "code_taken")
    )
    t = stored(t.withColumn("reason", pre))
    cand = t.where(F.col("reason").isNull())
    refused = refused_claims(cand.select("seq", F.col("target").alias("owner"), "phone", "given_code"), ["phone", "given_code"])
    holder = F.min_by(F.struct(F.col("seq").alias("since"), "target"), "seq").alias("holder")
    holders = cand.join(refused, "seq", "left_anti").groupBy("phone").agg(holder)
    by_phone = (F.col("holder.target") != F.col("target")) & (F.col("holder.since") < F.col("seq"))
    lost = cand.join(refused, "seq", "left_semi").join(holders, "phone", "left").select(
        "seq", F.when(by_phone, "phone_taken").otherwise("code_taken").alias("_lost"))
    # A code given in the batch is never drawn, whether or not its save goes through.
    used = stored_code.select(F.col("_sc").alias("fresh")).unionByName(
        typed.where("given_code is not null").select(F.col("given_code").alias("fresh")))
    codes = free_codes(cand.where("given_code is null").select("seq"), used)
    t = t.join(lost, "seq", "left").join(codes, "seq", "left")
    t = t.withColumns({"reason": F.coalesce("reason", "_lost"), "code": F.coalesce("given_code", "fresh")})
    outcome = F.when(F.col("reason").isNotNull(), "rejected").when(F.col("given_id").isNull(), "inserted").otherwise(
        "updated")
    t = t.withColumn("outcome", outcome)
    result = t.select(
        "seq", "outcome", "reason", F.col("target").alias("customer_id"), "phone", "name", "email", "country", "address"
    )

    ok = t.where(F.col("outcome") != "rejected")
    w = Window.partitionBy("target").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    final = ok.select(
        "target", "seq", "ts", "phone", "name", "email", "country", "address", "code", "outcome",
        F.last("state", ignorenulls=True).over(w).alias("last_state"),
    )
    final = latest_by(final, ["target"], "seq")
    c = customers.alias("c")
    f = final.alias("f")
    j = c.join(f, F.col("c.id") == F.col("f.target"), "full_outer")
    has = F.col("f.target").isNotNull()
    add = F.map_concat(
        F.create_map(F.lit("code"), F.col("f.code").cast("variant")),
        F.when(F.col("f.last_state").isNotNull(),
               F.create_map(F.lit("state"), F.col("f.last_state").cast("variant"))).otherwise(
            F.create_map().cast("map<string,variant>")),
    )

    def pick(col):
        return F.when(has, F.col("f." + col)).otherwise(F.col("c." + col))

    nxt = j.select(
        F.coalesce(F.col("c.id"), F.col("f.target")).alias("id"),
        F.col("c.auth_user_id").alias("auth_user_id"),
        pick("phone").alias("phone"), pick("name").alias("name"), pick("email").alias("email"),
        pick("country").alias("country"), pick("address").alias("address"),
        F.coalesce(F.col("c.status"), F.lit("active")).alias("status"),
        F.coalesce(F.col("c.balance"), F.lit(0).cast("decimal(14,2)")).alias("balance"),
        F.when(has, F.col("f.code")).otherwise(F.col("c.customer_code")).alias("customer_code"),
        F.col("c.password_hash").alias("password_hash"),
        F.when(has, merged_text(F.col("c.payload"), add)).otherwise(F.col("c.payload")).alias("payload"),
        F.coalesce(F.col("c.created_at"), F.col("f.ts")).alias("created_at"),
        F.when(has, F.col("f.ts")).otherwise(F.col("c.updated_at")).alias("updated_at"),
    )
    return {"result": result, "customers": nxt, "rejects": t.where(F.col("reason").isNotNull()).select("seq", "reason")}


# --- cascading delete ---------------------------------------------------------

DELETE_ORDER = ("customers", "shop_orders", "messages", "rewards", "portal_sessions", "carts", "cart_items")


def _drop(df: DataFrame, key: str, gone: DataFrame) -> DataFrame:
    return df.join(gone.select(F.col("id").alias("_del")), F.col(key) == F.col("_del"), "left_anti")


def cascade_delete(tables: dict[str, DataFrame], table: str, ids: DataFrame) -> dict[str, DataFrame]:
    """Delete rows of ``table`` (``ids``: one column ``id``) with the database's
    cascade rules, returning ``deleted`` (table_name, id), ``refused``
    (table_name, id, reason) and the next version of every affected table.

    * customers take their orders (linked by id), messages, rewards, portal
      sessions, carts and cart items; messages citing a deleted order go too;
    * shop_orders take the messages that cite them;
    * accounts (ids of signed-up users) take their profile and carts, and the
      links to them elsewhere (customers.auth_user_id, rewards.granted_by) are
      set to NULL;
    * products are refused while any cart item holds them;
    * staff, branches and settlement reports simply go.
    """
    ids = ids.select("id").distinct()
    gone: dict[str, DataFrame] = {}
    refused = None
    out: dict[str, DataFrame] = {}
    if table == "customers":
        gone["customers"] = ids
        c = ids.select(F.col("id").alias("_gc"))
        gone["shop_orders"] = salted_join(tables["shop_orders"], c, "customer_id", "_gc", "id", how="left_semi").select("id")
        o = gone["shop_orders"].select(F.col("id").alias("_go"))
        msgs = tables["messages"]
        by_c = salted_join(msgs, c, "customer_id", "_gc", "id", how="left_semi").select("id")
        by_o = msgs.join(o, F.col("order_id") == F.col("_go"), "left_semi").select("id")
        gone["messages"] = by_c.unionByName(by_o).distinct()
        gone["rewards"] = tables["rewards"].join(c, F.col("customer_id") == F.col("_gc"), "left_semi").select("id")
        gone["portal_sessions"] = tables["portal_sessions"].join(c, F.col("customer_id") == F.col("_gc"), "left_semi").select(
            F.col("token_hash").alias("id"))
        gone["carts"] = tables["carts"].join(c, F.col("customer_id") == F.col("_gc"), "left_semi").select("id")
    elif table == "shop_orders":
        gone["shop_orders"] = ids
        gone["messages"] = tables["messages"].join(ids.select(F.col("id").alias("_go")), F.col("order_id") == F.col("_go"),
                                                   "left_semi").select("id")
    elif table == "accounts":
        a = ids.select(F.col("id").alias("_ga"))
        if "profiles" in tables:
            gone["profiles"] = tables["profiles"].join(a, F.col("id") == F.col("_ga"), "left_semi").select("id")
        gone["carts"] = tables["carts"].join(a, F.col("user_id") == F.col("_ga"), "left_semi").select("id")
        cust = tables["customers"].join(a, F.col("auth_user_id") == F.col("_ga"), "left")
        out["customers"] = cust.withColumn("auth_user_id", F.when(F.col("_ga").isNull(), F.col("auth_user_id"))).drop("_ga")
        rew = tables["rewards"].join(a, F.col("granted_by") == F.col("_ga"), "left")
        out["rewards"] = rew.withColumn("granted_by", F.when(F.col("_ga").isNull(), F.col("granted_by"))).drop("_ga")
    elif table == "products":
        held = tables["cart_items"].select(F.col("product_id").alias("_pid")).distinct()
        blocked = ids.join(held, F.col("id") == F.col("_pid"), "left_semi")
        refused = blocked.select(F.lit("products").alias("table_name"), "id", F.lit("in_cart").alias("reason"))
        gone["products"] = ids.join(blocked, "id", "left_anti")
    else:
        gone[table] = ids
    if "carts" in gone:
        gone["cart_items"] = tables["cart_items"].join(gone["carts"].select(F.col("id").alias("_gk")),
                                                       F.col("cart_id") == F.col("_gk"), "left_semi").select("id")
    deleted = None
    for name, rows in gone.items():
        part = rows.select(F.lit(name).alias("table_name"), "id")
        deleted = part if deleted is None else deleted.unionByName(part)
    for name, rows in gone.items():
        key = "token_hash" if name == "portal_sessions" else "id"
        out[name] = _drop(out.get(name, tables[name]), key, rows)
    spark = ids.sparkSession
    empty = spark.createDataFrame([], "table_name string, id string, reason string")
    return {"deleted": deleted, "refused": refused if refused is not None else empty, **out}


def cascade_delete_customers(tables: dict[str, DataFrame], doomed: DataFrame | None = None) -> dict[str, DataFrame]:
    """Delete customers (by default those whose trimmed, lower-cased status is
    'blocked') and every row that depends on them."""
    if doomed is None:
        doomed = tables["customers"].where(F.lower(js_trim("status")) == "blocked").select("id")
    return cascade_delete(tables, "customers", doomed)
