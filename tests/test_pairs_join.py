"""Pairs of keys that have many rows on both sides."""

import re

from pyspark.sql import functions as F

from souq.operators import joins


def test_pairs_of_a_large_key_are_dealt_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(joins, "BLOCK_ROWS", 4)
    monkeypatch.setattr(joins, "TASK_PAIRS", 50)
    # Key 0 has 20 orders and 10 owners, keys 1 to 3 have one of each, and null matches nothing.
    key = F.when(F.col("id") < 20, 0).when(F.col("id") < 24, F.col("id") - 20)
    orders = spark.range(26).select(F.col("id").alias("order_id"), key.alias("o_key"))
    owners = spark.range(100, 115).select(F.col("id").alias("c_id"), F.when(F.col("id") < 110, 0).when(F.col("id") < 114, F.col("id") - 110).alias("c_key"))
    found = joins.pairs_join(orders, owners, "o_key", "c_key", "order_id", "c_id")
    left, right = orders.collect(), owners.collect()
    assert sorted((r.order_id, r.c_id) for r in found.collect()) == sorted((a.order_id, b.c_id) for a in left for b in right if a.o_key is not None and a.o_key == b.c_key)
    assert re.search(r"REPARTITION_BY_NUM", found._jdf.queryExecution().executedPlan().toString())


def test_a_row_of_a_large_key_meets_one_block_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(joins, "BLOCK_ROWS", 4)
    # Every order has the key of every owner; two rows repeat on either side.
    orders, owners = (spark.range(n).select((F.col("id") % (n - 2)).alias(name), F.lit("").alias(key)) for n, name, key in ((30, "order_id", "o_key"), (11, "c_id", "c_key")))
    found = joins.pairs_join(orders, owners, "o_key", "c_key", "order_id", "c_id")
    assert sorted(map(tuple, found.select("order_id", "c_id").collect())) == sorted((a % 28, b % 9) for a in range(30) for b in range(11))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[_key#\d+, _left_block#\d+L, _right_block#\d+L\]", plan)
    assert "collect_list" not in plan
