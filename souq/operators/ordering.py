"""Global order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead, rows are range-partitioned on the sort key and sorted inside each
partition; each row records its partition id and its index inside the
partition.  That frame is checkpointed (written once to the session's
checkpoint folder) before it is used twice, because a range partitioner
samples its bounds anew on every evaluation and two evaluations could cut
the rows differently.  Per-partition totals are one row per partition, so the
table of offsets is bounded by the partition count and broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souq.session import checkpoint_dir


def range_partitioned(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> tuple[DataFrame, list[str]]:
    """``df`` range-partitioned and sorted on ``order``, with ``_pid`` and ``_local``
    (0-based index inside the partition), materialised once."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    keys = [f"_ord{i}" for i in range(len(order))]
    keyed = df.select("*", *[c.alias(k) for c, k in zip(order, keys)])
    ranged = keyed.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    ranged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    )
    return ranged.checkpoint(eager=True), keys


def global_positions(df: DataFrame, order: Sequence[Column], out: str = "position", partitions: int | None = None) -> DataFrame:
    """Add a 1-based consecutive position following ``order``: value expressions
    sorted ascending (negate a value for descending order), unique together."""
    ranged, keys = range_partitioned(df, order, partitions)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    positioned = ranged.join(F.broadcast(offsets), "_pid")
    return positioned.withColumn(out, F.col("_offset") + F.col("_local") + 1).drop("_pid", "_local", "_offset", *keys)
