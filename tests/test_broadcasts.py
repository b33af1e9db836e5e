"""Tables that grow with the shop are never broadcast, however small their files are."""

import pytest
from pyspark.sql import functions as F

from souq.operators.joins import salted_join
from souq.session import stored
from souq.sources.changes import with_session_customer


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_a_lookup_side_beyond_the_bound_is_shuffled(spark, how):
    calls = spark.range(100).select(F.col("id").alias("seq"), F.lit("a").alias("key"))
    names = stored(spark.range(3).select(F.col("id").cast("string").alias("name")))
    assert "SortMergeJoin" in plan(salted_join(calls, names, "key", "name", "seq", how=how))


def test_sessions_are_shuffled(spark):
    log = stored(spark.range(9).select(F.col("id").alias("seq"), F.expr("timestamp'2024-01-01'").alias("ts"), F.lit("t").alias("token_hash")))
    sessions = stored(spark.sql("select 't' as token_hash, 'c' as customer_id, timestamp'2024-01-02' as expires_at"))
    found = with_session_customer(log, sessions)
    assert "SortMergeJoin" in plan(found)
    assert found.first()["session_customer_id"] == "c"
