"""Exact search for the highest inner products by a Voronoi join.

Adding one coordinate to every row gives all rows the same length, and then the
highest inner product is the nearest point.  Pivots divide the queries into
groups.  For each group, its radius and a bound on how far its k-th neighbours
can be, both taken from summaries, tell which rows can matter: only those are
sent to the group, in blocks, and solved there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souq.llm.vectors import best_per_query, matrix, one_per_id, search_blocks, usable
from souq.session import stored

GROUP_QUERIES = 4_000
BLOCK_ROWS = 16_384


def quantised(vector: str) -> Column:
    """floor(256 x) of every component x."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * 256))


def _top(queries: np.ndarray, points: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k highest products of each query; rows come in the order of their ids, so a
    stable sort gives ties to the smaller id."""
    found = []
    for start in range(0, len(queries), 256):
        own = queries[start : start + 256]
        score = points[start : start + 256] @ rows.T
        score[own[:, None] == ids] = -np.inf
        # Only what reaches the k-th highest score needs sorting.
        least = np.partition(score, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
        query, row = np.nonzero((score >= least[:, None]) & (score > -np.inf))
        value = score[query, row]
        order = np.lexsort((row, -value, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order = order[place < k]
        found.append((own[query[order]], ids[row[order]], value[order]))
    return tuple(np.concatenate(x) for x in zip(*found))


def search(vectors: DataFrame, queries: str, k: int, group_queries: int = GROUP_QUERIES, summary_rows: int = 2_000) -> DataFrame:
    """The k highest integer inner products of every query with the other rows.

    ``vectors``: vec_id, embedding; ``queries``: a condition on vec_id.  Each
    component x counts as floor(256 x).  Vectors that are null, empty or hold a
    null or non-finite component take no part, and all others have one length.
    Returns query_id, rank, vec_id, score; no rows if there is no other vector.
    """
    rows = stored(one_per_id(vectors.where(usable("embedding")), quantised("embedding")))
    longest, count, asked = rows.agg(F.max(F.aggregate("vector", F.lit(0).cast("long"), lambda a, x: a + x * x)), F.count("*"), F.count_if(F.expr(queries))).first()
    wanted = rows.where(queries)
    summary = rows.orderBy(F.xxhash64("vec_id")).limit(summary_rows).toPandas()
    square = float(longest or 0)
    points = np.array([*summary["vector"]], np.float64) if count else np.zeros((1, 1))
    pivots = np.unique(points, axis=0)[:: max(1, len(points) // max(4, -(-asked // group_queries)))]
    ids = summary["vec_id"].to_numpy(np.int64)

    def lifted(x: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, square - (x**2).sum(1)))

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query's nearest pivot, its distance, and that of its k-th neighbour in the summary."""
        for batch in batches:
            x, own = matrix(batch.column("vector")), batch.column("vec_id").to_numpy()
            product = x @ pivots.T
            length = (x**2).sum(1) + square
            known = np.where(own[:, None] == ids, -np.inf, x @ points.T)
            kth = np.sort(known, 1)[:, -k] if len(ids) >= k else np.full(len(x), -np.inf)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), *map(pa.array, (product.argmax(1), np.sqrt(np.maximum(0, length - 2 * product.max(1))), np.sqrt(np.maximum(0, length - 2 * kth))))],
                ["vec_id", "vector", "part", "radius", "reach"],
            )

    grouped = stored(wanted.mapInArrow(group, "vec_id long, vector array<long>, part long, radius double, reach double"))
    bounds = grouped.groupBy("part").agg(F.max("radius") + F.max("reach")).toPandas().to_numpy()
    parts = bounds[:, 0].astype(np.int64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each row to the groups whose bound it is within; the bound is widened for rounding."""
        for batch in batches:
            x = matrix(batch.column("vector"))
            product = x @ pivots[parts].T + lifted(x)[:, None] * lifted(pivots[parts])
            distance = np.sqrt(np.maximum(0, 2 * square - 2 * product))
            row, part = np.nonzero(distance <= bounds[:, 1] * (1 + 1e-9) + 1e-6)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(row)), batch.column("vector").take(pa.array(row)), pa.array(parts[part])], ["vec_id", "vector", "part"])

    sent = rows.mapInArrow(send, "vec_id long, vector array<long>, part long")
    found = search_blocks(grouped.select("vec_id", "vector", "part"), sent, lambda q, x, i, y: _top(q, x, i, y, k), 1 + count // BLOCK_ROWS)
    return best_per_query(found, k).withColumn("score", F.col("score").cast("long"))
