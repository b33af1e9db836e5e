"""Vector columns as matrices, and searches of query groups over blocks of rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str, allow_zero: bool = True) -> Column:
    """Whether a vector is neither null nor empty and holds finite numbers only."""
    x = F.col(vector)
    sound = F.size(x) > 0
    sound &= F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(sound if allow_zero else sound & F.exists(x, lambda v: v != 0), F.lit(False))


def one_per_id(vectors: DataFrame, vector: Column) -> DataFrame:
    """vec_id and ``vector``; an id that occurs again keeps its smallest vector, a null id goes."""
    return vectors.where("vec_id is not null").groupBy("vec_id").agg(F.min(vector).alias("vector"))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column of equally long vectors as a matrix of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def best_per_query(found: DataFrame, k: int) -> DataFrame:
    """The k highest scores of each query over all blocks, ties to the smaller vec_id.

    Every block sends k rows of a query at most; they are sorted as one array.
    """
    row = F.struct((-F.col("score")).alias("s"), "vec_id")
    top = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(row)), 1, k).alias("top"))
    top = top.select("query_id", F.posexplode("top").alias("rank", "x"))
    return top.select("query_id", (F.col("rank") + 1).alias("rank"), "x.vec_id", (-F.col("x.s")).alias("score"))


def search_blocks(queries: DataFrame, rows: DataFrame, search: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]], blocks: int) -> DataFrame:
    """Run ``search`` on each query group and each block of the rows sent to that group.

    ``queries``: vec_id, vector, part; ``rows``: vec_id, vector, part.  Rows are
    dealt into ``blocks`` by their id, and every block of a part meets all of
    its queries in one task, rows in the order of their ids.
    """
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    asked = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))

    def run(own: pa.Table, other: pa.Table) -> pa.Table:
        if not own.num_rows or not other.num_rows:
            return pa.table({c: np.zeros(0, t) for c, t in (("query_id", np.int64), ("vec_id", np.int64), ("score", np.float64))})
        ids = other.column("vec_id").to_numpy()
        order = np.argsort(ids)
        query, row, score = search(own.column("vec_id").to_numpy(), matrix(own.column("vector")), ids[order], matrix(other.column("vector"))[order])
        return pa.table({"query_id": query, "vec_id": row, "score": score})

    return asked.groupBy("part", "block").cogroup(rows.withColumn("block", block).groupBy("part", "block")).applyInArrow(run, "query_id long, vec_id long, score double")
