"""Streaming forms of the change jobs.

Each stream reads the change log continuously and ends, after the whole log
is consumed, in the same result as its batch job, whatever the arrival order,
repeated deliveries or batch boundaries.  ``source`` may name a folder that
receives change-log files over time; by default the snapshot's own change log
is read.  ``out`` holds the checkpoint, the applied-call store and the result
versions; a stopped stream restarted on the same ``out`` resumes from its
checkpoint and applies no call twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souq.plans import catalog, changes, legacy, orders, signups
from souq.session import stored
from souq.sources.snapshot import Snapshot
from souq.streaming.state import EventStore, VersionedTable, change_stream, run_available, stream_home

LINE_KEY = catalog.LINE_KEY


def _null_safe(left: DataFrame, right: DataFrame, cols) -> F.Column:
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def stream_cart_state(spark: SparkSession, snapshot: str, out: str | None = None, source: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Running quantity and latest price per customer and variant from accepted adds.

    Each batch's accepted adds are folded into the previous state: quantities
    add up and the price of the add with the highest seq wins, so the state
    is exact whatever order the adds arrive in.
    """
    home = stream_home(spark, "stream_cart_state", out)
    snap = Snapshot(spark, snapshot)
    state = VersionedTable(spark, f"{home}/cart_state")

    def process(batch: DataFrame, batch_id: int) -> None:
        checked = catalog.cart_add_checks(batch, snap.portal_sessions, snap.products)
        checked.where(F.col("reason").isNotNull()).select("seq", "reason").write.mode("overwrite").parquet(
            f"{home}/rejects/batch={batch_id}")
        delta = checked.where(F.col("reason").isNull()).groupBy(*LINE_KEY).agg(
            F.sum("quantity").cast("bigint").alias("quantity"),
            F.max_by("unit_price", "seq").alias("unit_price"),
            F.max("seq").alias("price_seq"),
        )
        prev = state.previous(batch_id)
        if prev is None:
            merged = delta
        else:
            p, d = prev.alias("p"), delta.alias("d")
            j = p.join(d, _null_safe(p, d, LINE_KEY), "full_outer")
            newer = F.coalesce(F.col("d.price_seq") > F.col("p.price_seq"), F.col("p.price_seq").isNull())
            merged = j.select(
                *[F.coalesce(F.col("p." + c), F.col("d." + c)).alias(c) for c in LINE_KEY],
                (F.coalesce(F.col("p.quantity"), F.lit(0)) + F.coalesce(F.col("d.quantity"), F.lit(0))).alias("quantity"),
                F.when(newer, F.col("d.unit_price")).otherwise(F.col("p.unit_price")).alias("unit_price"),
                F.greatest("p.price_seq", "d.price_seq").alias("price_seq"),
            )
        state.write(merged, batch_id)

    run_available(change_stream(spark, source or snapshot, ("cart_add",), max_files_per_trigger), home, process)
    final = state.read()
    if final is None:
        return catalog.cart_state(catalog.cart_add_checks(snap.change_log.limit(0), snap.portal_sessions, snap.products))
    return final.select(*LINE_KEY, "quantity", F.col("unit_price").cast("decimal(12,2)"))


ORDER_CHANGE_KINDS = ("status_update", "cancel_order", "collection")


def _with_order_id(df: DataFrame) -> DataFrame:
    return df.withColumn("order_id", F.get_json_object("args", "$.order_id"))


def stream_order_changes(spark: SparkSession, snapshot: str, out: str | None = None, source: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Status, cancellation and collection calls applied per order in seq order.

    Each batch stores its calls, then recomputes only the orders it touched
    from all their stored calls and the starting snapshot; the result keeps
    the last applied seq per order.
    """
    home = stream_home(spark, "stream_order_changes", out)
    snap = Snapshot(spark, snapshot)
    # Of the payload only one key counts here; the rest would be most of what is shuffled.
    settled = F.to_json(F.from_json("payload", "isSettled variant"))
    slim = snap.shop_orders.select("id", "customer_id", "status", settled.alias("payload"), "updated_at")
    store = EventStore(spark, f"{home}/calls")
    result = VersionedTable(spark, f"{home}/result")

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = store.add(_with_order_id(batch), batch_id)
        touched = fresh.where(F.col("order_id").isNotNull()).select("order_id").distinct()
        calls = store.read().join(touched, "order_id", "left_semi")
        their_orders = stored(slim.join(touched.withColumnRenamed("order_id", "id"), "id", "left_semi"))
        redone = changes.order_change_batch(their_orders, calls.drop("order_id"), snap.portal_sessions)["result"]
        last = calls.groupBy("order_id").agg(F.max("seq").alias("last_seq"))
        redone = redone.join(last, "order_id", "left")
        prev = result.previous(batch_id)
        merged = redone if prev is None else prev.join(touched, "order_id", "left_anti").unionByName(redone)
        result.write(merged, batch_id)

    run_available(change_stream(spark, source or snapshot, ORDER_CHANGE_KINDS, max_files_per_trigger), home, process)
    final = result.read()
    if final is None:
        return changes.order_change_batch(snap.shop_orders.limit(0), snap.change_log.limit(0), snap.portal_sessions)["result"]
    return final.select("order_id", "status", "settled", "updated_at")


def stream_ledgers(spark: SparkSession, snapshot: str, out: str | None = None, source: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Collection calls applied as they arrive; branch and courier ledgers refreshed per batch.

    The state is the latest collection call per order (highest seq wins, so
    an early-arriving later call is never overwritten by an older one).  The
    first batch writes the starting facts and ledgers; every batch then adds,
    for the orders it touches only, the change between their previous and new
    collected (branch) and open (courier) status, so a batch costs in
    proportion to the orders it touches, not to all orders.
    """
    home = stream_home(spark, "stream_ledgers", out)
    snap = Snapshot(spark, snapshot)
    latest = VersionedTable(spark, f"{home}/latest_collection")
    branch = VersionedTable(spark, f"{home}/branch_ledger")
    courier = VersionedTable(spark, f"{home}/courier_ledger")
    facts_path = f"{home}/facts"

    def start_tables(batch_id: int) -> DataFrame:
        facts = orders.order_facts(snap.shop_orders).select(
            "order_id", "branch", "courier", "amount", F.col("settled").alias("settled_fact"),
            F.col("collected").alias("collected_fact"))
        facts.write.mode("overwrite").parquet(facts_path)
        return spark.read.parquet(facts_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        prev_state = latest.previous(batch_id)
        if prev_state is None:
            facts = start_tables(batch_id)
            prev_branch = orders.branch_ledger(snap.shop_orders, snap.branches)
            prev_courier = orders.courier_ledger(snap.shop_orders, snap.staff, snap.settlement_reports)
        else:
            facts = spark.read.parquet(facts_path)
            prev_branch = branch.previous(batch_id)
            prev_courier = courier.previous(batch_id)
        calls = changes.collection_changes(batch).join(facts.select(F.col("order_id")), "order_id", "left_semi")
        mine = calls.groupBy("order_id").agg(F.max_by(F.struct("seq", "ts", "collected"), "seq").alias("c")).select(
            "order_id", "c.seq", "c.ts", "c.collected")
        if prev_state is not None:
            old = prev_state.join(mine.select("order_id"), "order_id", "left_semi")
            both = old.select("order_id", "seq", "ts", "collected", F.lit(True).alias("was")).unionByName(
                mine.select("order_id", "seq", "ts", "collected", F.lit(False).alias("was")))
            winner = both.groupBy("order_id").agg(
                F.max_by(F.struct("seq", "ts", "collected", "was"), "seq").alias("w"),
                F.max_by(F.struct("seq", "collected"), F.when(F.col("was"), F.col("seq"))).alias("o"))
            changed = winner.where(~F.col("w.was")).select(
                "order_id", F.col("w.seq").alias("seq"), F.col("w.ts").alias("ts"), F.col("w.collected").alias("collected"),
                F.col("o.collected").alias("old_collected"), F.col("o.seq").isNotNull().alias("had_state"))
            state = prev_state.join(changed.select("order_id"), "order_id", "left_anti").unionByName(
                changed.select("order_id", "seq", "ts", "collected"))
        else:
            changed = mine.select("order_id", "seq", "ts", "collected", F.lit(None).cast("boolean").alias("old_collected"),
                                  F.lit(False).alias("had_state"))
            state = mine
        latest.write(state, batch_id)
        # Previous and new flags of the orders this batch changed.
        f = changed.join(facts, "order_id")
        was_true = F.coalesce(F.col("old_collected"), F.lit(False))
        prev_collected = F.when(F.col("had_state"), was_true).otherwise(F.col("collected_fact"))
        prev_settled = F.when(F.col("had_state"), was_true).otherwise(F.col("settled_fact"))
        now = F.coalesce(F.col("collected"), F.lit(False))
        d = f.select(
            "branch", "courier", "amount",
            (F.when(now, 1).otherwise(0) - F.when(prev_collected, 1).otherwise(0)).alias("d_collected"),
            (F.when(~now, 1).otherwise(0) - F.when(~prev_settled, 1).otherwise(0)).alias("d_open"),
        )
        db = d.groupBy("branch").agg(F.sum(F.col("amount") * F.col("d_collected")).alias("dc"))
        b = prev_branch.join(db, "branch", "left").select(
            "branch", "phone", "shipments", "total",
            (F.col("collected") + F.coalesce("dc", F.lit(0))).cast("decimal(18,2)").alias("collected"),
        ).withColumn("remaining", (F.col("total") - F.col("collected")).cast("decimal(18,2)"))
        branch.write(b, batch_id)
        dcou = d.groupBy("courier").agg(F.sum("d_open").alias("dn"), F.sum(F.col("amount") * F.col("d_open")).alias("dt"))
        c = prev_courier.join(dcou.withColumnRenamed("courier", "_dc"), F.col("courier") == F.col("_dc"), "left")
        total = (F.col("total") + F.coalesce("dt", F.lit(0))).cast("decimal(18,2)")
        c = c.select("staff_id", "courier", "phone",
                     (F.col("open_shipments") + F.coalesce("dn", F.lit(0))).cast("bigint").alias("open_shipments"),
                     total.alias("total"), "settled", total.alias("remaining"))
        courier.write(c, batch_id)

    run_available(change_stream(spark, source or snapshot, ("collection",), max_files_per_trigger), home, process)
    final = branch.read()
    return orders.branch_ledger(snap.shop_orders, snap.branches) if final is None else final


def stream_signups(spark: SparkSession, snapshot: str, out: str | None = None, source: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Signups linked as they arrive; outcomes follow seq order, not arrival order.

    Each batch stores its signups and recomputes the outcomes of all stored
    signups (a signup's outcome can change when an earlier-seq signup of the
    same phone arrives later), then refreshes profiles (preserve mode) and
    customers.
    """
    home = stream_home(spark, "stream_signups", out)
    snap = Snapshot(spark, snapshot)
    store = EventStore(spark, f"{home}/signups")
    result = VersionedTable(spark, f"{home}/result")
    profiles = VersionedTable(spark, f"{home}/profiles")
    customers = VersionedTable(spark, f"{home}/customers")

    def process(batch: DataFrame, batch_id: int) -> None:
        store.add(batch, batch_id)
        stored = store.read()
        sig = signups.signups(stored)
        linked = signups.link_signups(stored, snap.customers, snap.shop_orders, sig=sig)
        result.write(linked["result"], batch_id)
        profiles.write(signups.provision_profiles(sig, "preserve")["profiles"], batch_id)
        customers.write(linked["customers"], batch_id)

    run_available(change_stream(spark, source or snapshot, ("signup",), max_files_per_trigger), home, process)
    final = result.read()
    if final is None:
        return signups.link_signups(snap.change_log.limit(0), snap.customers, snap.shop_orders)["result"]
    return final


def document_route(doc_key: F.Column) -> F.Column:
    return (
        F.when(doc_key == legacy.CUSTOMER_LIST, "customers")
        .when(doc_key.isin(*legacy.DIRECTORY_LISTS), "directory")
        .when(doc_key.isin(*legacy.UI_KEYS), "ignored")
        .otherwise("setting")
    )


def document_routes(writes: DataFrame) -> DataFrame:
    """(seq, doc_key, route, items) per document write."""
    w = legacy.doc_writes(writes)
    route = document_route(F.col("doc_key"))
    items = F.when(route.isin("customers", "directory"),
                   F.coalesce(F.size(F.try_variant_get("value", "$", "array<variant>")), F.lit(0))).otherwise(F.lit(0))
    return w.select("seq", "doc_key", route.alias("route"), items.cast("int").alias("items"))


def stream_document_sync(spark: SparkSession, snapshot: str, out: str | None = None, source: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Ordered write-behind of client documents routed to customers, directories or settings.

    Each batch stores its writes and rebuilds the loaded tables from all
    stored writes in seq order, so they equal the batch loaders' tables.
    """
    home = stream_home(spark, "stream_document_sync", out)
    store = EventStore(spark, f"{home}/writes")
    routes = VersionedTable(spark, f"{home}/routes")
    customers_t = VersionedTable(spark, f"{home}/customers")
    snap = Snapshot(spark, snapshot)
    loaded = {name: VersionedTable(spark, f"{home}/{name}") for name in ("orders", "staff", "branches", "settlement_reports")}
    settings_t = VersionedTable(spark, f"{home}/settings")

    def process(batch: DataFrame, batch_id: int) -> None:
        store.add(batch, batch_id)
        stored = store.read()
        routes.write(document_routes(stored), batch_id)
        documents = legacy.flatten_customer_documents(stored)
        customers_t.write(documents["customers"], batch_id)
        directory = legacy.load_directory(legacy.directory_rows(stored), snap.staff, snap.branches, snap.settlement_reports)
        for name, table in {"orders": documents["orders"], **directory}.items():
            loaded[name].write(table, batch_id)
        kv = legacy.doc_writes(stored).where(document_route(F.col("doc_key")) == "setting").select(
            "seq", "doc_key", F.to_json("value").alias("value"))
        settings_t.write(kv.groupBy("doc_key").agg(F.max_by("value", "seq").alias("value")), batch_id)

    run_available(change_stream(spark, source or snapshot, ("doc_write",), max_files_per_trigger), home, process)
    final = routes.read()
    if final is None:
        return document_routes(Snapshot(spark, snapshot).change_log.limit(0))
    return final
