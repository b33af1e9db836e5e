"""Snapshots and data quality: typed loads with quarantine, partitioned writes,
diffs, change-feed delivery audit, constraint audits and row-policy extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souq.functions.text import js_trim
from souq.operators.joins import salted_join
from souq.operators.keys import latest_by
from souq.operators.ordering import global_positions, range_partitioned
from souq.plans.changes import status_changes
from souq.sources.schemas import JSON_COLUMN, KEYS, OPTIONAL, REQUIRED
from souq.sources.snapshot import publish, read_table, table_path, with_month, write_table


def row_problems(df: DataFrame, name: str) -> DataFrame:
    """Each row with ``reason``: the first broken promise, NULL for a good row."""
    reason = F.lit(None).cast("string")
    checks = [(F.col(c).isNull(), f"null:{c}") for c in REQUIRED.get(name, ())]
    if name in JSON_COLUMN:
        c = JSON_COLUMN[name]
        parsed = F.try_parse_json(F.col(c))
        checks.append((F.col(c).isNotNull() & ~F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False)),
                       f"json:{c}"))
    for cond, label in reversed(checks):
        reason = F.when(cond, F.lit(label)).otherwise(reason)
    return df.withColumn("reason", reason)


def snapshot_load(spark: SparkSession, root: str, tables=None) -> dict[str, DataFrame]:
    """Typed load of every table: (table_name, row_count, bad) plus loaded and quarantined rows."""
    names = list(tables or REQUIRED)
    summary = None
    loaded, quarantine = {}, {}
    for name in names:
        checked = row_problems(read_table(spark, root, name, optional=name in OPTIONAL), name)
        loaded[name] = checked.where(F.col("reason").isNull()).drop("reason")
        quarantine[name] = checked.where(F.col("reason").isNotNull()).select(
            F.lit(name).alias("table_name"), F.col(KEYS[name]).cast("string").alias("key"), "reason")
        counts = checked.agg(
            F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("reason").isNotNull()).alias("bad")
        ).select(F.lit(name).alias("table_name"), "row_count", "bad")
        summary = counts if summary is None else summary.unionByName(counts)
    return {"result": summary, "loaded": loaded, "quarantine": quarantine}


def snapshot_write(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Write every table to a new snapshot (orders partitioned by month), then publish it."""
    for name, df in tables.items():
        if name == "shop_orders":
            write_table(with_month(df), out, name, ["month"])
        else:
            write_table(df, out, name)
    publish(spark, out, list(tables))
    written = {}
    for name in tables:
        df = spark.read.parquet(table_path(out, name))
        written[name] = df.withColumnRenamed("month", "_month") if name == "shop_orders" else df
    result = None
    for name, df in written.items():
        if name == "shop_orders":
            part = df.groupBy(F.col("_month").cast("string").alias("part")).agg(F.count(F.lit(1)).alias("row_count"))
        else:
            part = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("").alias("part"), "row_count")
        part = part.select(F.lit(name).alias("table_name"), "part", "row_count")
        result = part if result is None else result.unionByName(part)
    return result


def snapshot_diff(orders: DataFrame, change_log: DataFrame) -> DataFrame:
    """Orders whose display signature changes when logged status updates are applied.

    Of what an order shows, these updates change the status alone, and they add
    and remove no orders.  So only updated orders are looked at.
    """
    latest = latest_by(status_changes(change_log), ["order_id"], "seq", ["new_status"])
    updated = orders.select("id", F.col("status").alias("status_before")).join(latest, F.col("id") == F.col("order_id"))
    return updated.where(~F.col("status_before").eqNullSafe(F.col("new_status"))).select(
        "order_id", F.lit("changed").alias("change"), "status_before", F.col("new_status").alias("status_after"))


def change_feed_audit(change_log: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per seq: deliveries, and whether it arrived with a ts earlier than any smaller seq.

    The running maximum of ts over seq order is computed per range partition
    and offset by the maxima of all earlier partitions (a bounded, broadcast
    table of one row per partition), so no single task sees the whole feed.
    """
    calls = change_log.groupBy("seq").agg(
        F.first("kind").alias("kind"), F.first("ts").alias("ts"), F.count(F.lit(1)).alias("deliveries"))
    ranged, _ = range_partitioned(calls, [F.col("seq")], partitions)
    w = Window.partitionBy("_pid").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_prev_local", F.max("ts").over(w))
    part_max = ranged.groupBy("_pid").agg(F.max("ts").alias("_pmax"))
    offsets = part_max.select(
        "_pid", F.max("_pmax").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_parts"))
    j = local.join(F.broadcast(offsets), "_pid")
    prev = F.greatest("_prev_local", "_prev_parts")
    late = F.coalesce(F.col("ts") < prev, F.lit(False))
    seconds = F.floor((F.unix_micros(prev) - F.unix_micros("ts")) / F.lit(1_000_000))
    return j.select(
        "seq", "kind", "ts", "deliveries", late.alias("late"),
        F.when(late, seconds).otherwise(F.lit(0)).cast("bigint").alias("lateness_seconds"),
    )


LISTED_TABLES = ("customers", "shop_orders", "staff", "branches", "settlement_reports")


def ordered_listing(tables: dict[str, DataFrame]) -> DataFrame:
    """Position of every row in its table's newest-first listing (ties by id)."""
    out = None
    for name in LISTED_TABLES:
        df = tables[name].select("id", "created_at")
        pos = global_positions(df, [-F.unix_micros("created_at"), F.col("id")]).select(
            F.lit(name).alias("table_name"), "id", F.col("position").cast("bigint"), "created_at")
        out = pos if out is None else out.unionByName(pos)
    return out


# --- constraint audit -------------------------------------------------------

def checks() -> dict:
    """CHECK rules per table as (name, violating-row condition)."""
    return {
    "customers": [("status_default", F.col("status").isNull())],
    "staff": [("role_valid", ~F.col("role").isin("admin", "employee", "delivery", "branch"))],
    "products": [("price_non_negative", F.col("price") < 0), ("old_price_non_negative", F.col("old_price") < 0),
                 ("stock_non_negative", F.col("stock_quantity") < 0)],
    "carts": [("status_valid", ~F.col("status").isin("active", "ordered", "abandoned"))],
    "cart_items": [("quantity_positive", F.col("quantity") <= 0), ("unit_price_non_negative", F.col("unit_price") < 0)],
    "messages": [("sender_valid", ~F.col("sender").isin("customer", "staff", "admin")),
                 ("body_not_blank", js_trim("body") == "")],
    }

UNIQUE = {
    "customers": [("id",), ("phone",), ("auth_user_id",), ("customer_code",)],
    "shop_orders": [("id",), ("legacy_id",)],
    "staff": [("id",), ("role", "phone")],
    "branches": [("id",), ("name",)],
    "settlement_reports": [("id",), ("legacy_id",)],
    "products": [("id",), ("code",)],
    "carts": [("id",)],
    "cart_items": [("id",)],
    "messages": [("id",)],
    "rewards": [("id",)],
    "portal_sessions": [("token_hash",)],
}

FOREIGN = [
    ("shop_orders", "customer_id", "customers"),
    ("messages", "customer_id", "customers"),
    ("messages", "order_id", "shop_orders"),
    ("rewards", "customer_id", "customers"),
    ("portal_sessions", "customer_id", "customers"),
    ("carts", "customer_id", "customers"),
    ("cart_items", "cart_id", "carts"),
    ("cart_items", "product_id", "products"),
]


def audit_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Every violated NOT NULL, CHECK, unique, partial-unique and foreign-key rule:
    (table_name, rule, key).

    Per table, all row rules are evaluated in one pass (each row emits the
    names of the rules it breaks) and all uniqueness rules in one
    aggregation (each row emits one (rule, key) entry per unique key it
    carries); each foreign key is one anti-join.
    """
    parts = []

    def emit(df: DataFrame) -> None:
        parts.append(df.select("table_name", "rule", F.col("key").cast("string").alias("key")))

    for name, df in tables.items():
        key = F.col(KEYS[name]).cast("string")
        rules = [(f"not_null:{c}", F.col(c).isNull()) for c in REQUIRED.get(name, ())]
        rules += [(f"check:{r}", F.coalesce(bad, F.lit(False))) for r, bad in checks().get(name, [])]
        if rules:
            failed = F.filter(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules]), lambda x: x.isNotNull())
            emit(df.select(F.lit(name).alias("table_name"), F.explode(failed).alias("rule"), key.alias("key")))
        entries = []
        for cols in UNIQUE.get(name, []):
            present = None
            for c in cols:
                e = F.col(c).isNotNull()
                present = e if present is None else present & e
            entries.append(F.when(present, F.struct(
                F.lit("unique:" + "+".join(cols)).alias("rule"),
                F.concat_ws("|", *[F.col(c).cast("string") for c in cols]).alias("key"))))
        if name == "carts":
            for c in ("customer_id", "user_id"):
                entries.append(F.when((F.col("status") == "active") & F.col(c).isNotNull(), F.struct(
                    F.lit(f"unique_active:{c}").alias("rule"), F.col(c).alias("key"))))
        if name == "cart_items":
            line = [F.col("cart_id"), F.col("product_id")] + [F.coalesce(F.col(c), F.lit("\u0000"))
                                                               for c in ("color", "size", "weight")]
            entries.append(F.struct(F.lit("unique:cart_line").alias("rule"), F.concat_ws("|", *line).alias("key")))
        if entries:
            e = df.select(F.explode(F.array(*entries)).alias("e")).where(F.col("e").isNotNull())
            dup = e.groupBy(F.col("e.rule").alias("rule"), F.col("e.key").alias("key")).agg(F.count(F.lit(1)).alias("n"))
            emit(dup.where(F.col("n") > 1).select(F.lit(name).alias("table_name"), "rule", "key"))
    for child, col, parent in FOREIGN:
        if child in tables and parent in tables:
            ref = tables[parent].select(F.col(KEYS[parent]).alias("_ref"))
            # Each key is looked up once, however many rows carry it; the few unknown ones then find their rows.
            used = tables[child].where(F.col(col).isNotNull()).select(F.col(col).alias("_used")).distinct()
            unknown = used.join(ref, F.col("_used") == F.col("_ref"), "left_anti")
            orphans = tables[child].join(unknown, F.col(col) == F.col("_used"), "left_semi")
            emit(orphans.select(F.lit(child).alias("table_name"), F.lit(f"foreign_key:{col}").alias("rule"),
                                F.col(KEYS[child]).alias("key")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- row-policy extracts ----------------------------------------------------

STAFF_TABLES = ("customers", "shop_orders", "staff", "branches", "settlement_reports", "messages", "rewards")


def scoped_extract(tables: dict[str, DataFrame]) -> DataFrame:
    """Which rows each viewer may read: (viewer_kind, viewer_id, table_name, row_id).

    Staff share one scope (viewer_id NULL) holding every back-office row, as
    every staff member sees the same rows; listing it once per staff member
    would repeat the whole database per person.  Customers see rows only through
    their account, which is the viewer: their own row, the orders linked to it
    by id, and the account's carts and cart items.
    """
    staff_scope = None
    for name in STAFF_TABLES:
        part = tables[name].select(F.lit("staff").alias("viewer_kind"), F.lit(None).cast("string").alias("viewer_id"),
                                   F.lit(name).alias("table_name"), F.col("id").alias("row_id"))
        staff_scope = part if staff_scope is None else staff_scope.unionByName(part)

    def seen(rows: DataFrame, name: str, account: str) -> DataFrame:
        return rows.where(F.col(account).isNotNull()).select(
            F.lit("customer").alias("viewer_kind"), F.col(account).alias("viewer_id"), F.lit(name).alias("table_name"),
            F.col("id").alias("row_id"))

    accounts = tables["customers"].where(F.col("auth_user_id").isNotNull()).select(F.col("id").alias("_owner"), "auth_user_id")
    orders = salted_join(tables["shop_orders"].select("id", "customer_id"), accounts, "customer_id", "_owner", "id")
    carts = tables["carts"].select(F.col("id").alias("cart_id"), "user_id")
    return (
        staff_scope.unionByName(seen(tables["customers"], "customers", "auth_user_id"))
        .unionByName(seen(orders, "shop_orders", "auth_user_id"))
        .unionByName(seen(tables["carts"], "carts", "user_id"))
        .unionByName(seen(tables["cart_items"].select("id", "cart_id").join(carts, "cart_id"), "cart_items", "user_id"))
    )


def staff_viewers(staff: DataFrame) -> DataFrame:
    """Staff members holding the shared staff scope."""
    return staff.select(F.col("id").alias("viewer_id"), "role", F.lit("staff").alias("scope"))
