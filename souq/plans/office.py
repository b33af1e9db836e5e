"""The admins' saves and deletions of branches, staff, currencies and stores.

Names (for staff, role and phone) are taken, changed and freed again in log order.
Calls that share a row or a name, directly or through others, form a group.  Each
group is replayed in log order in one sweep, however long its calls wait for each
other, and the groups are spread over the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souq.functions.text import js_trim
from souq.operators.components import component_labels
from souq.operators.joins import shuffled
from souq.operators.jsonmerge import as_map, merged_text, without_keys
from souq.plans.legacy import SECRET_KEYS
from souq.session import stored
from souq.sources.changes import call_args

TABLES = {"branches": "branch", "staff": "staff", "currencies": "currency", "stores": "store"}
KINDS = ("branch_save", "staff_add", "currency_save", "store_add", *(f"{one}_delete" for one in TABLES.values()))
ARGS = ("id", "name", "phone", "address", "role", "rate", "url", "image", "category")


def _unique(table: Column, role: Column, phone: Column, name: Column) -> Column:
    """What no two rows of a table may share; null for stores, whose names may repeat."""
    return F.when(table == "staff", F.to_json(F.array(role, phone))).when(table != "stores", name)


def _calls(office_log: DataFrame) -> DataFrame:
    """Every call with its trimmed values, its table and what is wrong with it by itself."""
    ch, a = call_args(office_log, KINDS, ARGS)
    kind = F.col("kind")
    table = F.coalesce(*[F.when(kind.startswith(one), name) for name, one in TABLES.items()])
    values = {k: js_trim(a.text(k)) for k in ("name", "phone", "address", "role", "url", "image", "category")}
    rows = ch.select("seq", "ts", "kind", table.alias("table"), F.when(a.present("id"), a.text("id")).alias("given_id"),
                     a.number("rate", "decimal(18,6)").alias("rate"), *[v.alias(k) for k, v in values.items()])

    def empty(*columns: str) -> Column:
        return F.greatest(*[F.coalesce(F.col(c) == "", F.lit(True)) for c in columns])

    required = {"branch_save": empty("name", "phone", "address"), "staff_add": empty("name", "phone"), "store_add": empty("name", "url"), "currency_save": empty("name", "name")}
    fault = F.coalesce(*[F.when((kind == k) & missing, "required") for k, missing in required.items()],
                       F.when((kind == "currency_save") & F.coalesce(F.col("rate") < 0, F.lit(True)), "rate"))
    deletes = kind.endswith("_delete")
    return rows.withColumns({"deletes": deletes, "fault": F.when(~deletes, fault), "wants": F.when(~deletes, _unique(F.col("table"), F.col("role"), F.col("phone"), F.col("name")))})


def _key(kind: str, value: Column | str) -> Column:
    return F.concat(F.lit(f"{kind}:"), F.col("table"), F.lit(":"), value)


def _replayed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decide the calls of one group after the other.  Rows come by group and seq, the
    stored ones first; only what the group's rows are called is kept in memory."""
    group, names, holders = None, {}, {}
    for batch in batches:
        decided = []
        for r in batch.to_pylist():
            if r["group"] != group:
                group, names, holders = r["group"], {}, {}
            given, wants, reason = r["given_id"], r["wants"], None
            others = holders.get(wants, set()) - {given}
            if r["seq"] is None:
                target, outcome = given, "stored"
            elif given not in names if given is not None else r["deletes"]:
                target, outcome = given, "ignored"
            elif r["deletes"]:
                target, outcome = given, "deleted"
            else:
                reason = r["fault"] or ("taken" if others and not r["shares"] else None)
                target = given or (min(others) if others else r["fresh"])
                outcome = "rejected" if reason else "updated" if target in names else "inserted"
            if outcome not in ("ignored", "rejected"):
                holders.get(names.pop(target, None), set()).discard(target)
            if outcome in ("stored", "inserted", "updated"):
                names[target] = wants
                if wants is not None:
                    holders.setdefault(wants, set()).add(target)
            if outcome != "stored":
                decided.append({"seq": r["seq"], "id": target, "outcome": outcome, "reason": reason})
        yield pa.RecordBatch.from_pylist(decided, pa.schema([("seq", pa.int64()), *[(c, pa.string()) for c in ("id", "outcome", "reason")]]))


def _settled(calls: DataFrame, rows: DataFrame) -> DataFrame:
    """(seq, id, outcome, reason) of all ``calls``.  ``rows``: table, id, unique of the stored ones."""
    fresh = F.concat("table", F.lit("-"), F.md5(F.col("seq").cast("string")))
    asked = calls.select("table", "seq", "given_id", F.when(F.col("fault").isNull(), F.col("wants")).alias("wants"), "deletes", "fault",
                         (F.col("kind") == "currency_save").alias("shares"), fresh.alias("fresh"))
    every = asked.unionByName(rows.select("table", F.col("id").alias("given_id"), F.col("unique").alias("wants")), allowMissingColumns=True)
    keyed = stored(every.withColumns({"u": _key("id", F.coalesce("given_id", "fresh")), "v": _key("unique", F.col("wants"))}))
    groups = component_labels(keyed.select("u", F.coalesce("v", "u").alias("v")))
    grouped = keyed.drop("v").join(shuffled(groups), F.col("u") == F.col("node")).withColumnRenamed("component", "group").drop("u", "node")
    in_order = grouped.repartition("group").sortWithinPartitions("group", F.col("seq").asc_nulls_first())
    return in_order.mapInArrow(_replayed, "seq long, id string, outcome string, reason string")


def apply_office_saves(office_log: DataFrame, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Apply the office log to ``tables`` (branches, staff, currencies, stores).

    Returns ``result`` (seq, kind, outcome, reason), as if the calls came one by one,
    and the next version of each table.  No output holds a plain-text password.
    """
    calls = stored(_calls(office_log))
    rows = None
    for name, table in tables.items():
        role, phone = (F.col("role"), F.col("phone")) if name == "staff" else (F.lit(""), F.lit(""))
        part = table.select(F.lit(name).alias("table"), "id", _unique(F.lit(name), role, phone, F.col("name")).alias("unique"))
        rows = part if rows is None else rows.unionByName(part)
    decided = _settled(calls, stored(rows))
    done = stored(calls.join(decided, "seq"))
    saved = done.where("outcome in ('inserted', 'updated')").groupBy("table", "id").agg(
        F.max_by(F.struct("ts", "name", "phone", "address", "role", "rate", "url", "image", "category"), "seq").alias("new"), F.min_by("ts", "seq").alias("first_ts"))
    deleted = done.where("outcome = 'deleted'").select("table", "id")
    nxt = {}
    for name, table in tables.items():
        new = saved.where(F.col("table") == name).select(F.col("id").alias("new_id"), "new", "first_ts")
        gone = deleted.where(F.col("table") == name).select(F.col("id").alias("gone_id"))
        j = table.join(new, F.col("id") == F.col("new_id"), "full_outer").withColumn("id", F.coalesce("id", "new_id"))
        j = j.join(gone, F.col("id") == F.col("gone_id"), "left_anti")
        saves = F.col("new").isNotNull()
        columns = {"created_at": F.coalesce("created_at", "first_ts"), "updated_at": F.coalesce("new.ts", "updated_at")}
        given = {"branches": ("name", "phone"), "staff": ("name", "phone", "role"), "currencies": ("name", "rate"), "stores": ("name", "url", "category")}[name]
        columns |= {c: F.when(saves, F.col(f"new.{c}")).otherwise(F.col(c)) for c in given}
        if name in ("branches", "staff"):
            columns["status"] = F.when(saves, "active").otherwise(F.col("status"))
            clean = without_keys(F.coalesce("payload", F.lit("{}")), *SECRET_KEYS)
            address = as_map(F.to_json(F.struct("new.address")))
            columns["payload"] = F.when(saves & F.lit(name == "branches"), merged_text(clean, address)).otherwise(clean)
        if name == "stores":
            columns |= {"image_path": F.when(saves, F.col("new.image")).otherwise(F.col("image_path")), "is_active": F.coalesce("is_active", F.lit(True))}
        nxt[name] = j.withColumns(columns).select(*table.columns)
    return {"result": done.select("seq", "kind", "outcome", "reason"), **nxt}
