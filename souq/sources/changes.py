"""The change feed: every back-office call, customer call and trigger firing.

``change_log`` is ordered by ``seq``.  A row can be delivered twice (identical
copies share a seq) and ``ts`` is not monotonic in ``seq``, so every consumer
de-duplicates on seq and orders by seq, never by ts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souq.functions import json as J
from souq.operators.joins import shuffled
from souq.operators.keys import one_per_seq


def calls(change_log: DataFrame, *kinds: str) -> DataFrame:
    """Rows of the given kinds, each seq once."""
    return one_per_seq(change_log.where(F.col("kind").isin(*kinds)))


def call_args(change_log: DataFrame, kinds: Iterable[str], keys: Iterable[str], prefix: str = "a_") -> tuple[DataFrame, J.Doc]:
    """Calls of the given kinds with the listed ``args`` keys extracted once."""
    d = J.Doc(prefix)
    return d.attach(calls(change_log, *kinds), "args", keys), d


def with_session_customer(df: DataFrame, sessions: DataFrame, out: str = "session_customer_id") -> DataFrame:
    """The customer of the session whose token matches and that was still valid
    at the call's ``ts`` (expires_at strictly later); NULL otherwise."""
    s = sessions.select(
        F.col("token_hash").alias("_s_token"), F.col("customer_id").alias(out), F.col("expires_at").alias("_s_exp")
    )
    joined = df.join(shuffled(s), (F.col("token_hash") == F.col("_s_token")) & (F.col("_s_exp") > F.col("ts")), "left")
    return joined.drop("_s_token", "_s_exp")
