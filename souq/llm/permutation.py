"""Approximate nearest neighbours by a permutation index.

Pivots lie along the principal axes of a sample, in both directions.  A vector
is represented by the order of its nearest pivots.  Each block of rows keeps an
inverted file per pivot with the place that the pivot has for every row; a
query reads the files of its own nearest pivots, adds up how far the places
differ (Spearman's footrule), and compares exactly with the rows that differ
least.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souq.llm.vectors import best_per_query, one_per_id, search_blocks, usable
from souq.session import stored

GROUP_QUERIES = 1_024
BLOCK_ROWS = 16_384


def places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The place of every pivot in each vector's order; those beyond half of them share the last."""
    order = np.argsort(-(vectors @ pivots.T), 1, kind="stable")
    place = np.empty_like(order)
    np.put_along_axis(place, order, np.arange(len(pivots))[None, :], 1)
    return np.minimum(place, len(pivots) // 2).astype(np.int16)


def search(vectors: DataFrame, queries: str, k: int, sample_rows: int = 4_096, reranked: float = 0.03, least_reranked: int = 200) -> DataFrame:
    """About the k largest inner products of every query with the other rows.

    ``vectors``: vec_id, embedding; ``queries``: a condition on vec_id.  The
    pivots are fitted on ``sample_rows`` vectors; every row is indexed.  In each
    block, the share ``reranked`` of its rows and at least ``least_reranked``
    are compared exactly.  Vectors that are null, empty or zero or hold a null
    or non-finite component take no part, and all others have one length.
    Returns query_id, rank, vec_id, score (the exact product).
    """
    rows = stored(one_per_id(vectors.where(usable("embedding", allow_zero=False)), F.col("embedding").cast("array<double>")))
    sample = np.array([x for (x,) in rows.orderBy(F.xxhash64("vec_id")).limit(sample_rows).select("vector").collect()])
    axes = np.linalg.svd(sample, full_matrices=False)[2] if len(sample) else np.zeros((1, 1))
    pivots = np.concatenate([axes, -axes])
    count, asked = rows.agg(F.count("*"), F.count_if(F.expr(queries))).first()

    def look(query: np.ndarray, points: np.ndarray, ids: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        files = np.ascontiguousarray(places(block, pivots).T)
        tie = np.arange(len(ids), dtype=np.int64)
        most = min(len(ids), max(least_reranked, int(reranked * len(ids)), k + 1))
        found = []
        for own, point, place in zip(query, points, places(points, pivots)):
            differ = np.zeros(len(ids), np.int32)
            for pivot in np.flatnonzero(place < len(pivots) // 2):
                # Every row has equally many near pivots, so adding its place makes up for the files not read.
                differ += np.abs(files[pivot] - place[pivot]) + files[pivot]
            near = np.argpartition(differ * np.int64(len(ids)) + tie, most - 1)[:most]
            near = near[ids[near] != own]
            score = (block[near] * point).sum(1)
            best = np.lexsort((ids[near], -score))[:k]
            found.append((np.full(len(best), own), ids[near[best]], score[best]))
        return tuple(np.concatenate(x) for x in zip(*found))

    parts = 1 + asked // GROUP_QUERIES
    grouped = rows.where(queries).withColumn("part", F.pmod(F.xxhash64("vec_id", F.lit("query")), F.lit(parts)))
    sent = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>")))
    return best_per_query(search_blocks(grouped, sent, look, 1 + count // BLOCK_ROWS), k)
