"""Picking one row per key.

All pickers are aggregations (``max_by`` / ``min_by`` over a struct), not
windows: Spark computes them with a map-side partial aggregate, so a key that
holds a large share of the rows is reduced inside each input task before the
shuffle and never lands whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(df: DataFrame, keys: Sequence[str], cols: Sequence[str] | None) -> list[str]:
    return [c for c in (cols or df.columns) if c not in keys]


def latest_by(df: DataFrame, keys: Sequence[str], order: Column | str, cols: Sequence[str] | None = None) -> DataFrame:
    """The row with the greatest ``order`` per key (``order`` must be unique per key)."""
    keep = _cols(df, keys, cols)
    order = F.col(order) if isinstance(order, str) else order
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*keep), order).alias("_row"))
    return picked.select(*keys, *[F.col("_row." + c).alias(c) for c in keep])


def earliest_by(df: DataFrame, keys: Sequence[str], order: Column | str, cols: Sequence[str] | None = None) -> DataFrame:
    """The row with the smallest ``order`` per key."""
    keep = _cols(df, keys, cols)
    order = F.col(order) if isinstance(order, str) else order
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*keep), order).alias("_row"))
    return picked.select(*keys, *[F.col("_row." + c).alias(c) for c in keep])


def oldest_first(ts: str = "created_at", tie: str = "id") -> Column:
    """Ordering key: oldest ``ts`` first, ties by ascending ``tie``."""
    return F.struct(F.col(ts), F.col(tie))


def newest_first(ts: str = "created_at", tie: str = "id") -> Column:
    """Ordering key for ``min``: newest ``ts`` first, ties by ascending ``tie``."""
    return F.struct(-F.unix_micros(F.col(ts)), F.col(tie))


def one_per_seq(df: DataFrame) -> DataFrame:
    """Change-feed rows that share a seq are identical copies: keep one."""
    return df.dropDuplicates(["seq"])
