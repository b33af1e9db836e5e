"""Legacy document migration.

Before the shop kept rows in tables it kept whole documents: a customer list
whose entries nest their orders, and staff, courier, branch and settlement
lists.  The documents arrive through the change log as ``doc_write`` calls.
These jobs flatten them into rows, give legacy order ids unique keys, merge
them into the customer and order tables (upserts that are safe to repeat),
check what the load left out, and export tables back into documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souq.functions import json as J
from souq.functions.text import digits, js_trim, strip_whitespace
from souq.operators.jsonmerge import OBJ, as_map, drop_keys, merged_text, shallow_merge, to_sorted_json, without_keys
from souq.operators.keys import latest_by, oldest_first
from souq.operators.upsert import upsert_by_key
from souq.plans.identity import attribute_orders_best
from souq.session import stored
from souq.sources.changes import call_args

CUSTOMER_LIST = "adminCustomersList"
DIRECTORY_LISTS = {"employeesList": "employee", "deliveryList": "delivery", "branchList": None,
                   "branchSettlementReports": None}
# Keys of client state that carry no data.
UI_KEYS = ("loggedInUser", "selectedCustomerPhone", "selectedCustomerName", "isEmployeeViewing", "isAdminViewing",
           "viewingCustomerIndex", "viewedBy", "loggedBranchName", "loggedDeliveryName")
SECRET_KEYS = ("password", "temporary_password")


def doc_writes(change_log: DataFrame) -> DataFrame:
    """doc_write calls (each seq once) with key and value."""
    ch, a = call_args(change_log, ["doc_write"], ["key", "value"])
    return ch.select("seq", "ts", a.text("key").alias("doc_key"), a.node("value").alias("value"))


def list_items(writes: DataFrame, key: str) -> DataFrame:
    """Elements of array-valued writes under ``key``: (seq, pos, item)."""
    return writes.where(F.col("doc_key") == key).select(
        "seq", "ts", F.posexplode(F.try_variant_get("value", "$", "array<variant>")).alias("pos", "item")
    )


def _phone(item: Column) -> Column:
    """First truthy of phone, mobile, with every whitespace character removed."""
    return F.coalesce(strip_whitespace(F.coalesce(J.truthy_text(item, "phone"), J.truthy_text(item, "mobile"))), F.lit(""))


def customer_docs(change_log: DataFrame) -> DataFrame:
    """Customer documents in (seq, position) order with their phone; blank phones kept."""
    return list_items(doc_writes(change_log), CUSTOMER_LIST).withColumn("phone", _phone(F.col("item")))


def flatten_customers(docs: DataFrame) -> DataFrame:
    """One customer row per phone, the last document winning."""
    item = F.col("item")
    rows = docs.where(F.col("phone") != "").select(
        "seq", "pos", "ts", "phone",
        F.coalesce(J.truthy_text(item, "name"), J.truthy_text(item, "full_name"), F.lit("")).alias("name"),
        J.truthy_text(item, "email").alias("email"),
        J.truthy_text(item, "country").alias("country"),
        J.truthy_text(item, "address").alias("address"),
        F.coalesce(J.truthy_text(item, "status"), F.lit("active")).alias("status"),
        F.coalesce(F.when(J.truthy(item, "balance"), J.number(item, "balance", "decimal(14,2)")),
                   F.lit(0).cast("decimal(14,2)")).alias("balance"),
        to_sorted_json(drop_keys(F.try_variant_get(item, "$", OBJ), "orders", "dbId", *SECRET_KEYS)).alias("payload"),
    )
    return latest_by(rows, ["phone"], F.struct("seq", "pos"))


def flatten_orders(docs: DataFrame) -> DataFrame:
    """Nested orders of documents with a phone; the last duplicate legacy id wins."""
    nested = docs.where(F.col("phone") != "").select(
        "seq", "ts", F.col("pos").alias("doc_pos"), "phone",
        F.posexplode(F.try_variant_get("item", "$.orders", "array<variant>")).alias("order_pos", "o"),
    )
    o = F.col("o")
    original = F.coalesce(J.truthy_text(o, "legacyId"), J.truthy_text(o, "id"), J.truthy_text(o, "orderId"))
    rows = nested.select(
        "seq", "ts", "doc_pos", "order_pos", "phone",
        original.alias("original"),
        F.coalesce(original, F.concat(F.col("phone"), F.lit("-"), F.col("order_pos").cast("string"))).alias("legacy_id"),
        F.coalesce(J.truthy_text(o, "status"), F.lit("new")).alias("status"),
        F.to_json(drop_keys(F.try_variant_get(o, "$", OBJ), *SECRET_KEYS)).alias("payload"),
    )
    return rows


def last_orders(rows: DataFrame, key: str = "legacy_id") -> DataFrame:
    return latest_by(rows, [key], F.struct("seq", "doc_pos", "order_pos"))


def flatten_customer_documents(change_log: DataFrame) -> dict[str, DataFrame]:
    docs = customer_docs(change_log)
    orders = last_orders(flatten_orders(docs)).select("legacy_id", "phone", "status", "payload")
    return {"customers": flatten_customers(docs), "orders": orders,
            "skipped": docs.where(F.col("phone") == "").select("seq", "pos")}


def rekey(rows: DataFrame) -> DataFrame:
    """(original, phone, new_legacy_id): a base id used under several phones gets the phone appended."""
    keyed = rows.where(F.col("original").isNotNull()).select(
        "original", "phone", F.regexp_replace("original", "^#", "").alias("base")
    ).distinct()
    shared = keyed.groupBy("base").agg(F.countDistinct("phone").alias("phones"))
    return keyed.join(shared, "base").select(
        "original", "phone",
        F.when(F.col("phones") > 1, F.concat_ws("-", "base", "phone")).otherwise(F.col("base")).alias("new_legacy_id"),
    )


def rekey_legacy_orders(change_log: DataFrame) -> DataFrame:
    return rekey(flatten_orders(customer_docs(change_log)))


def consolidate_legacy_records(change_log: DataFrame) -> DataFrame:
    """Duplicate customer documents collapsed per phone: first non-empty values and all variants."""
    docs = customer_docs(change_log).where(F.col("phone") != "")
    item = F.col("item")
    d = docs.select(
        "phone", F.struct("seq", "pos").alias("at"),
        js_trim(F.coalesce(J.truthy_text(item, "name"), J.truthy_text(item, "full_name"), F.lit(""))).alias("n"),
        js_trim(F.coalesce(J.truthy_text(item, "address"), F.lit(""))).alias("a"),
        F.coalesce(F.size(F.try_variant_get(item, "$.orders", "array<variant>")), F.lit(0)).alias("k"),
    )
    return d.groupBy("phone").agg(
        F.count(F.lit(1)).alias("documents"),
        F.coalesce(F.min_by(F.when(F.col("n") != "", F.col("n")), F.when(F.col("n") != "", F.col("at"))), F.lit("")).alias("name"),
        F.coalesce(F.min_by(F.when(F.col("a") != "", F.col("a")), F.when(F.col("a") != "", F.col("at"))), F.lit("")).alias("address"),
        F.sort_array(F.collect_set(F.when(F.col("n") != "", F.col("n")))).alias("legacy_names"),
        F.sort_array(F.collect_set(F.when(F.col("a") != "", F.col("a")))).alias("legacy_addresses"),
        F.sum("k").cast("bigint").alias("orders"),
    )


def merge_legacy_customers(customers: DataFrame, incoming: DataFrame) -> dict[str, DataFrame]:
    """Upsert on raw phone with the import's per-column rules and a shallow payload merge."""
    c, i = customers.alias("c"), incoming.alias("i")
    j = i.join(c, F.col("i.phone") == F.col("c.phone"), "left")
    matched = F.col("c.id").isNotNull()
    merged = merged_text(F.col("c.payload"), as_map(F.col("i.payload")))
    merged_payload = F.when(matched, F.coalesce(to_sorted_json(as_map(merged)), merged)).otherwise(F.col("i.payload"))
    result = j.select(
        F.col("i.phone").alias("phone"),
        F.when(matched, "updated").otherwise("inserted").alias("outcome"),
        F.col("i.name").alias("name"),
        F.when(matched, F.coalesce("i.email", "c.email")).otherwise(F.col("i.email")).alias("email"),
        F.col("i.country").alias("country"), F.col("i.address").alias("address"), F.col("i.status").alias("status"),
        F.when(matched, F.col("c.balance")).otherwise(F.col("i.balance")).cast("decimal(14,2)").alias("balance"),
        merged_payload.alias("payload"),
        F.col("c.id").alias("_id"), F.col("i.seq").alias("_seq"), F.col("i.ts").alias("_ts"),
    )
    updates = result.where(F.col("outcome") == "updated")
    cj = customers.join(updates.select(*[F.col(x).alias("u_" + x) for x in
                                         ("_id", "name", "email", "country", "address", "status", "payload")]),
                        F.col("id") == F.col("u__id"), "left")
    upd = F.col("u__id").isNotNull()
    kept = cj.select(*[
        (F.when(upd, F.col("u_" + col)).otherwise(F.col(col)).alias(col) if col in ("name", "email", "country", "address",
                                                                                  "status", "payload") else F.col(col))
        for col in customers.columns
    ])
    inserted = result.where(F.col("outcome") == "inserted").select(
        F.concat(F.lit("customer-"), F.md5(F.concat(F.lit("legacy:"), F.col("phone")))).alias("id"),
        F.lit(None).cast("string").alias("auth_user_id"), "phone", "name", "email", "country", "address", "status",
        "balance", F.lit(None).cast("string").alias("customer_code"), F.lit(None).cast("string").alias("password_hash"),
        "payload", F.col("_ts").alias("created_at"), F.col("_ts").alias("updated_at"),
    )
    return {"result": result.drop("_id", "_seq", "_ts"), "customers": kept.unionByName(inserted)}


def incoming_orders(docs: DataFrame) -> DataFrame:
    """Flattened legacy orders with re-keyed ids; the last duplicate wins."""
    rows = flatten_orders(docs)
    keys = rekey(rows)
    rows = rows.join(keys, ["original", "phone"], "left").withColumn(
        "legacy_id", F.coalesce("new_legacy_id", "legacy_id"))
    return last_orders(rows).select("legacy_id", "phone", "status", "payload", "ts")


def merge_legacy_orders(orders: DataFrame, customers: DataFrame, incoming: DataFrame) -> dict[str, DataFrame]:
    """Upsert orders on legacy_id for owners found by exact phone; others are dropped."""
    owners = customers.groupBy("phone").agg(F.min_by("id", oldest_first()).alias("owner"))
    inc = incoming.join(owners, "phone", "left")
    dropped = inc.where(F.col("owner").isNull()).select("legacy_id", "phone")
    load = inc.where(F.col("owner").isNotNull())
    existing = orders.where(F.col("legacy_id").isNotNull()).select(
        F.col("legacy_id").alias("_lid"), F.col("id").alias("_oid"), F.col("payload").alias("_old_payload"))
    j = load.join(existing, F.col("legacy_id") == F.col("_lid"), "left")
    matched = F.col("_oid").isNotNull()
    result = j.select(
        "legacy_id", F.when(matched, "updated").otherwise("inserted").alias("outcome"),
        F.col("owner").alias("customer_id"), "status",
    )
    merged = j.select(
        "_oid", F.col("legacy_id").alias("n_legacy_id"), F.col("owner").alias("n_customer_id"), F.col("phone").alias("n_phone"),
        F.col("status").alias("n_status"),
        F.when(matched, merged_text(F.col("_old_payload"), as_map(F.col("payload")))).otherwise(
            F.col("payload")).alias("n_payload"),
        F.col("ts").alias("n_ts"),
    )
    oj = orders.join(merged.where(F.col("_oid").isNotNull()), F.col("id") == F.col("_oid"), "left")
    upd = F.col("_oid").isNotNull()
    swap = {"customer_id": "n_customer_id", "customer_phone": "n_phone", "status": "n_status", "payload": "n_payload"}
    kept = oj.select(*[F.when(upd, F.col(swap[c])).otherwise(F.col(c)).alias(c) if c in swap else F.col(c)
                       for c in orders.columns])
    inserted = merged.where(F.col("_oid").isNull()).select(
        F.concat(F.lit("order-"), F.md5(F.concat(F.lit("legacy:"), F.col("n_legacy_id")))).alias("id"),
        F.col("n_legacy_id").alias("legacy_id"), F.col("n_customer_id").alias("customer_id"), F.col("n_phone").alias("customer_phone"),
        F.col("n_status").alias("status"), F.col("n_payload").alias("payload"),
        F.col("n_ts").alias("created_at"), F.col("n_ts").alias("updated_at"),
    )
    return {"result": result, "shop_orders": kept.unionByName(inserted), "dropped": dropped}


def reconcile_load(change_log: DataFrame, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Legacy keys missing after a load, and phones present only in another format."""
    docs = customer_docs(change_log)
    phones = flatten_customers(docs).select("phone")
    exact = customers.select(F.col("phone").alias("_p")).distinct()
    by_digits = customers.select("id", "created_at", digits("phone").alias("_d")).groupBy("_d").agg(
        F.min_by("id", oldest_first()).alias("digit_customer"))
    p = phones.join(exact, F.col("phone") == F.col("_p"), "left_anti").withColumn("d", digits("phone"))
    p = p.join(by_digits, F.col("d") == F.col("_d"), "left")
    customer_checks = p.select(
        F.when(F.col("digit_customer").isNull(), "customer_missing").otherwise("phone_differs").alias("check_name"),
        F.col("phone").alias("expected_key"),
        F.col("digit_customer").alias("customer_id"),
    )
    ids = incoming_orders(docs).select("legacy_id")
    have = orders.where(F.col("legacy_id").isNotNull()).select(F.col("legacy_id").alias("_l"))
    order_checks = ids.join(have, F.col("legacy_id") == F.col("_l"), "left_anti").select(
        F.lit("order_missing").alias("check_name"), F.col("legacy_id").alias("expected_key"),
        F.lit(None).cast("string").alias("customer_id"),
    )
    return customer_checks.unionByName(order_checks)


def legacy_import(change_log: DataFrame, customers: DataFrame, orders: DataFrame) -> dict[str, DataFrame]:
    """Flatten, re-key, merge customers then orders, and count the outcomes."""
    docs = stored(customer_docs(change_log))
    c = merge_legacy_customers(customers, stored(flatten_customers(docs)))
    o = merge_legacy_orders(orders, c["customers"], stored(incoming_orders(docs)))

    def counts(result: DataFrame, name: str, skipped: DataFrame) -> DataFrame:
        tagged = result.select("outcome").unionByName(skipped.select(F.lit("skipped").alias("outcome")))
        return tagged.agg(
            F.count_if(F.col("outcome") == "inserted").alias("inserted"),
            F.count_if(F.col("outcome") == "updated").alias("updated"),
            F.count_if(F.col("outcome") == "skipped").alias("skipped"),
        ).select(F.lit(name).alias("table_name"), "inserted", "updated", "skipped")

    summary = counts(c["result"], "customers", docs.where(F.col("phone") == "")).unionByName(
        counts(o["result"], "shop_orders", o["dropped"]))
    return {"result": summary, "customers": c["customers"], "shop_orders": o["shop_orders"]}


def directory_rows(change_log: DataFrame) -> DataFrame:
    """Staff, courier, branch and settlement lists, the last item per natural key."""
    writes = doc_writes(change_log).where(F.col("doc_key").isin(*DIRECTORY_LISTS))
    items = writes.select("seq", "ts", "doc_key", F.posexplode(F.try_variant_get("value", "$", "array<variant>")).alias("pos", "item"))
    item = F.col("item")
    kind = F.when(F.col("doc_key").isin("employeesList", "deliveryList"), "staff").when(
        F.col("doc_key") == "branchList", "branch").otherwise("settlement")
    role = F.when(F.col("doc_key") == "employeesList", "employee").when(F.col("doc_key") == "deliveryList", "delivery")
    settlement_id = F.coalesce(J.truthy_text(item, "id"), J.truthy_text(item, "reportId"))
    items = items.select("seq", "ts", "pos", kind.alias("kind"), role.alias("role"), "item",
                         settlement_id.alias("sid"))
    # N counts the id-less settlement items of the same write, from 0.
    w = Window.partitionBy("seq").orderBy("pos")
    items = items.withColumn("n_idless", F.sum(F.when((F.col("kind") == "settlement") & F.col("sid").isNull(), 1)
                                                .otherwise(0)).over(w) - 1)
    branch_name = js_trim(F.coalesce(J.truthy_text(item, "name"), J.truthy_text(item, "branchName")))
    key = (
        F.when(F.col("kind") == "staff",
               F.when(_phone(item) != "", F.concat(F.col("role"), F.lit(":"), _phone(item))))
        .when(F.col("kind") == "branch", F.when(branch_name != "", branch_name))
        .otherwise(F.coalesce("sid", F.concat(F.lit("report-"), F.col("n_idless").cast("string"))))
    )
    rows = items.select(
        "seq", "pos", "kind", key.alias("natural_key"),
        F.when(F.col("kind") == "branch", branch_name).otherwise(F.coalesce(J.text(item, "name"), F.lit(""))).alias("name"),
        F.coalesce(J.truthy_text(item, "status"), F.lit("active")).alias("status"),
        F.when(F.col("kind") == "settlement", F.coalesce(J.truthy_text(item, "type"), F.lit("branch"))).alias("report_type"),
        "role", F.when(F.col("kind") == "staff", _phone(item)).otherwise(J.truthy_text(item, "phone")).alias("phone"), "ts",
        to_sorted_json(drop_keys(F.try_variant_get(item, "$", OBJ), *SECRET_KEYS)).alias("payload"),
    ).where(F.col("natural_key").isNotNull())
    return latest_by(rows, ["kind", "natural_key"], F.struct("seq", "pos"))


def import_directory_documents(change_log: DataFrame) -> DataFrame:
    """What the directory lists hold per natural key."""
    return directory_rows(change_log).select("kind", "natural_key", "name", "status", "report_type")


def load_directory(rows: DataFrame, staff: DataFrame, branches: DataFrame, settlements: DataFrame) -> dict[str, DataFrame]:
    """The next staff, branches and settlement_reports: ``directory_rows`` upserted by
    role and phone, by name and by legacy id.  No payload keeps a plain-text password."""

    def load(table: DataFrame, kind: str, keys: list[str], columns: list[str], saved: DataFrame) -> DataFrame:
        new_id = F.concat(F.lit(f"{kind}-"), F.md5(F.to_json(F.array(*[F.col(f"c.{k}") for k in keys]))))
        nxt = upsert_by_key(table, saved.where(F.col("kind") == kind), keys, columns, new_id=new_id)
        return nxt.withColumn("payload", without_keys(F.col("payload"), *SECRET_KEYS)).select(*table.columns)

    return {
        "staff": load(staff, "staff", ["role", "phone"], ["name", "status", "payload"], rows),
        "branches": load(branches, "branch", ["name"], ["phone", "status", "payload"], rows),
        "settlement_reports": load(settlements, "settlement", ["legacy_id"], ["report_type", "payload"],
                                   rows.withColumnRenamed("natural_key", "legacy_id")),
    }


def export_directory_documents(staff: DataFrame, branches: DataFrame, settlements: DataFrame) -> DataFrame:
    """Directory documents: payload without secrets, overlaid with the row's typed columns."""

    def doc(df: DataFrame, kind: Column, cols: list[str]) -> DataFrame:
        overlay = F.map_filter(
            F.create_map(*[x for c in cols for x in (F.lit(c), F.col(c).cast("variant"))]),
            lambda k, v: v.isNotNull(),
        )
        m = shallow_merge(drop_keys(as_map(F.col("payload")), *SECRET_KEYS), overlay)
        return df.select(kind.alias("kind"), "id", m.alias("m"))

    s = doc(staff.where(F.col("role").isin("employee", "delivery")), F.col("role"), ["name", "phone", "status", "role"])
    b = doc(branches, F.lit("branch"), ["name", "phone", "status"])
    r = doc(settlements, F.lit("settlement"), ["report_type", "legacy_id"])
    docs = s.unionByName(b).unionByName(r)
    return docs.select(
        "kind", "id",
        J.text_of(F.col("m")["name"]).alias("name"),
        J.text_of(F.col("m")["phone"]).alias("phone"),
        F.array_sort(F.map_keys("m")).alias("keys"),
    )


def export_documents_json(staff: DataFrame, branches: DataFrame, settlements: DataFrame) -> DataFrame:
    """The full directory documents, one per row, for writing as JSON objects."""

    def doc(df: DataFrame, kind: Column, cols: list[str]) -> DataFrame:
        overlay = F.map_filter(
            F.create_map(*[x for c in cols for x in (F.lit(c), F.col(c).cast("variant"))]),
            lambda k, v: v.isNotNull(),
        )
        m = shallow_merge(drop_keys(as_map(F.col("payload")), *SECRET_KEYS), overlay)
        return df.select(kind.alias("kind"), "id", F.parse_json(to_sorted_json(m)).alias("document"))

    return doc(staff.where(F.col("role").isin("employee", "delivery")), F.col("role"), ["name", "phone", "status", "role"]) \
        .unionByName(doc(branches, F.lit("branch"), ["name", "phone", "status"])) \
        .unionByName(doc(settlements, F.lit("settlement"), ["report_type", "legacy_id"]))


def nest_customer_documents(customers: DataFrame, orders: DataFrame) -> dict[str, DataFrame]:
    """One document per customer with its orders oldest first (best-match owners)."""
    owners = attribute_orders_best(orders, customers).where(F.col("customer_id").isNotNull())
    o = orders.select(F.col("id").alias("order_id"), "created_at", "legacy_id", "status", "payload")
    owned = owners.join(o, "order_id")
    status = F.when(js_trim(F.coalesce("status", F.lit(""))) != "", F.col("status")).otherwise(F.lit("new"))
    base = as_map(F.col("payload"))
    defaults = as_map(F.lit('{"price": "$0.00", "currency": "$"}'))
    overrides = F.map_filter(
        F.create_map(F.lit("status"), status.cast("variant"), F.lit("legacyId"), F.col("legacy_id").cast("variant"),
                     F.lit("dbId"), F.col("order_id").cast("variant")),
        lambda k, v: v.isNotNull(),
    )
    doc_orders = owned.select(
        "customer_id", "created_at", "order_id",
        to_sorted_json(shallow_merge(shallow_merge(defaults, base), overrides)).alias("order_doc"),
    )
    lists = doc_orders.groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("created_at", "order_id", "order_doc"))).alias("l"))
    # The ids are listed without the documents, which only a written export needs.
    ids = owners.join(o.select("order_id", "created_at"), "order_id").groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("created_at", "order_id"))).alias("l"))
    who = customers.select(F.col("id").alias("customer_id"), "phone", "name")
    empty = F.array().cast("array<string>")
    result = who.join(ids, "customer_id", "left").select(
        "customer_id", "phone", "name",
        F.coalesce(F.transform("l", lambda s: s["order_id"]), empty).alias("order_ids"),
        F.coalesce(F.size("l"), F.lit(0)).cast("bigint").alias("order_count"),
    )
    documents = who.join(lists, "customer_id", "left").select(
        "customer_id", "phone", "name",
        F.transform(F.coalesce(F.transform("l", lambda s: s["order_doc"]), empty), F.parse_json).alias("orders"),
    )
    return {"result": result, "documents": documents}
