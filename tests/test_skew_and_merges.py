"""Long chains, many hot keys and unusual payloads, on made-up rows."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from souq.operators.components import connected_components
from souq.operators.joins import salted_join
from souq.operators.jsonmerge import as_map, merged_text


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(300).select(F.explode(F.array(F.col("id"), F.col("id") + 1)).alias("member"), F.col("id").alias("hub"))
    members = spark.range(305).select(F.col("id").alias("member"))
    found = dict(connected_components(members, edges).collect())
    assert found == {i: 0 if i <= 300 else i for i in range(305)}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_every_hot_key_is_joined(spark, how):
    big = spark.range(12_000).select("id", F.when(F.col("id") % 5 > 0, F.col("id") % 1_500).alias("k"))
    small = spark.range(0, 3_000, 2).select(F.col("id").alias("s"))
    got = salted_join(big, small, "k", "s", "id", how, min_rows=2)
    want = big.join(small, F.col("k") == F.col("s"), how)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


@pytest.mark.parametrize(("old", "new"), [
    ('{"x":1,"x":2,"k":"keep"}', '{"a":true,"k":"keep","x":2}'),
    ('{"x":1', '{"x":1'),
    ("[1]", "[1]"),
    (None, '{"a":true}'),
    ("", '{"a":true}'),
    ('{"a":false,"b":{"c":[1,null]}}', '{"a":true,"b":{"c":[1,null]}}'),
])
def test_merges_lose_nothing(spark, old, new):
    """The first three payloads are deliberately odd: a repeated key, cut text, no object."""
    row = spark.createDataFrame([(old,)], "old string").select(merged_text(F.col("old"), as_map(F.lit('{"a":true}'))).alias("m")).first()
    import json

    try:
        assert json.loads(row.m) == json.loads(new)
    except json.JSONDecodeError:
        assert row.m == new
