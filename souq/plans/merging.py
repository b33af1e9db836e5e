"""Merging customer records that share a phone number.

The oldest record of each phone survives.  A map from removed to surviving ids is
all that the other tables need: rows that name a removed customer pass to the
survivor, in one join per table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souq.functions.text import digits, js_trim
from souq.operators.joins import salted_join
from souq.operators.jsonmerge import OBJ, as_map
from souq.session import stored

#: Tables whose rows belong to a customer, and a column that tells their rows apart.
OWNED = {"shop_orders": "id", "messages": "id", "rewards": "id", "portal_sessions": "token_hash", "carts": "id"}
#: Where the survivor has none of its own, it takes the next oldest record's value.
FILLED = ("name", "email", "country", "address", "customer_code", "auth_user_id", "password_hash")
LINE = ("cart_id", "product_id", "color", "size", "weight")


def merged_ids(customers: DataFrame) -> DataFrame:
    """(removed_id, customer_id): every duplicate and the record that it is merged into."""
    keyed = customers.select("id", "created_at", digits("phone").alias("digits")).where("digits != ''")
    oldest = keyed.groupBy("digits").agg(F.min_by("id", F.struct("created_at", "id")).alias("customer_id"), F.count("*").alias("n")).where("n > 1")
    return keyed.join(oldest, "digits").where("id != customer_id").select(F.col("id").alias("removed_id"), "customer_id")


def _merged_customers(customers: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per survivor: its own values, completed from the records merged into it."""
    members = ids.select(F.col("removed_id").alias("id"), "customer_id").unionByName(ids.select(F.col("customer_id").alias("id"), "customer_id").distinct())
    age = F.struct("created_at", "id")

    def first_filled(c: str) -> Column:
        return F.coalesce(F.min_by(c, F.when(js_trim(c) != "", age)), F.min_by(c, age)).alias(c)

    rows = customers.join(members, "id")
    # Of each payload key, the oldest record that has it counts.
    entries = rows.select("customer_id", age.alias("age"), F.explode(F.map_entries(as_map(F.col("payload")))).alias("e"))
    entries = entries.groupBy("customer_id", F.col("e.key").alias("key")).agg(F.min(F.struct("age", F.to_json("e.value").alias("json")))["json"].alias("json"))
    pairs = F.transform(F.array_sort(F.collect_list(F.struct("key", "json"))), lambda x: F.struct(x["key"], F.parse_json(x["json"])))
    payloads = entries.groupBy("customer_id").agg(F.to_json(F.map_from_entries(pairs).cast(OBJ)).alias("all_keys"))
    own = [c for c in customers.columns if c not in (*FILLED, "id", "balance", "payload")]
    merged = rows.groupBy("customer_id").agg(
        *[first_filled(c) for c in FILLED], *[F.min_by(c, age).alias(c) for c in (*own, "payload")], F.sum("balance").cast("decimal(18,2)").alias("balance"))
    # A payload that is no JSON object stays as it is.
    kept = as_map(F.col("payload")).isNotNull()
    return merged.join(payloads, "customer_id", "left").withColumn("payload", F.when(kept, F.coalesce("all_keys", "payload")).otherwise(F.col("payload"))).withColumnRenamed("customer_id", "id")


def _merged_carts(carts: DataFrame, items: DataFrame, survivors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One active cart per survivor, the oldest, with the lines of all of them.

    Equal lines add their quantities and keep the price of the one changed last.
    """
    active = carts.where("status = 'active'").join(survivors, "customer_id", "left_semi")
    age = F.struct("created_at", "id")
    kept = active.groupBy("customer_id").agg(F.min_by("id", age).alias("kept_id"), F.count("*").alias("n")).where("n > 1")
    moves = stored(active.join(kept, "customer_id").select(F.col("id").alias("cart_id"), "kept_id"))
    next_carts = carts.join(moves.where("cart_id != kept_id").select(F.col("cart_id").alias("id")), "id", "left_anti")
    lines = items.join(moves, "cart_id").withColumn("cart_id", F.col("kept_id"))
    newest = F.struct("updated_at", "id")
    merged = lines.groupBy(*LINE).agg(
        F.min_by("id", age).alias("id"), F.sum("quantity").cast("int").alias("quantity"), F.max_by("unit_price", newest).alias("unit_price"),
        F.min("created_at").alias("created_at"), F.max("updated_at").alias("updated_at"))
    return next_carts, items.join(moves, "cart_id", "left_anti").unionByName(merged.select(*items.columns))


def merge_duplicate_customers(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Merge customers whose phones have equal ASCII digits into the oldest one.

    ``tables``: customers, shop_orders, messages, rewards, portal_sessions, carts,
    cart_items.  Returns their next versions, ``merged_ids`` (removed_id, customer_id)
    and ``result``: one row per survivor with what it has afterwards.  Phones without
    a digit are no duplicates.  A second run finds nothing to merge.
    """
    customers = tables["customers"]
    ids = stored(merged_ids(customers))
    survivors = ids.select("customer_id").distinct()
    merged = stored(_merged_customers(customers, ids))
    gone = ids.select(F.explode(F.array("removed_id", "customer_id")).alias("id")).distinct()
    # The result shows the sum of all balances; the table's column is narrower.
    fits = merged.withColumn("balance", F.col("balance").cast(customers.schema["balance"].dataType))
    nxt = {"customers": customers.join(gone, "id", "left_anti").unionByName(fits.select(*customers.columns))}
    for name, row in OWNED.items():
        table = tables[name]
        moved = salted_join(table, ids.withColumnRenamed("customer_id", "new_id"), "customer_id", "removed_id", row, how="left")
        nxt[name] = moved.withColumn("customer_id", F.coalesce("new_id", "customer_id")).select(*table.columns)
    nxt["carts"], nxt["cart_items"] = _merged_carts(stored(nxt["carts"]), tables["cart_items"], survivors)

    result = merged.select(F.col("id").alias("customer_id"), "name", "email", "country", "address", "balance").join(
        ids.groupBy("customer_id").agg(F.count("*").alias("removed")), "customer_id")
    for name, column in (("shop_orders", "orders"), ("messages", "messages"), ("rewards", "rewards")):
        counts = nxt[name].groupBy("customer_id").agg(F.count("*").alias(column))
        result = result.join(counts, "customer_id", "left")
    active = nxt["carts"].where("status = 'active'").join(survivors, "customer_id", "left_semi").select(F.col("id").alias("cart_id"), "customer_id")
    units = nxt["cart_items"].join(active, "cart_id").groupBy("customer_id").agg(F.sum("quantity").alias("cart_units"))
    result = result.join(units, "customer_id", "left")
    counted = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("orders", "messages", "rewards", "cart_units")]
    return {"result": result.select("customer_id", "removed", "name", "email", "country", "address", "balance", *counted), "merged_ids": ids, **nxt}
