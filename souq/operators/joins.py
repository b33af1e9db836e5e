"""Join helpers that stay safe when one key holds a large share of the rows.

* ``bounded_broadcast`` broadcasts a side only after proving it is small: it
  counts at most ``max_rows + 1`` rows of that side and falls back to a
  shuffle join beyond the bound.
* ``shuffled`` keeps a side that is larger than its files out of broadcasts.
* ``salted_join`` first tries the same proof on its lookup side and broadcasts
  it when small (no shuffle, so no skew).  Beyond the bound it spreads
  every hot key of the large side over as many tasks as its rows need.
  Rows of a hot key get a salt computed from a hash of a row column (so a
  recomputed task puts every row in the same bucket again); the matching rows
  of the other side are copied once per salt.  Keys that are not hot use
  salt 0 and join as usual.  A lookup side beyond the bound is never broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souq.session import stored

DEFAULT_BROADCAST_ROWS = 100_000
MOST_HOT_KEYS = 10_000
BLOCK_ROWS = 1_000
TASK_PAIRS = 20_000_000


def _conf_int(df: DataFrame, key: str, default: int) -> int:
    try:
        return int(df.sparkSession.conf.get(key, str(default)))
    except Exception:
        return default


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    max_rows = _conf_int(df, "souq.broadcast.maxRows", DEFAULT_BROADCAST_ROWS) if max_rows is None else max_rows
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def shuffled(df: DataFrame) -> DataFrame:
    """``df``, never broadcast in the join that it takes part in.

    Spark judges a side by the size of the files below it.  Exploded rows and rows
    that compress well can be a hundred times larger, and a broadcast would collect
    them on the driver.
    """
    return df.hint("merge")


def hot_keys(df: DataFrame, key: Column, min_rows: int) -> DataFrame:
    """Keys with at least ``min_rows`` rows and at least one in ``MOST_HOT_KEYS`` of all
    rows, with the number of buckets that makes their parts that small.

    No more than ``MOST_HOT_KEYS`` keys can hold so large a share each, so the
    result can be broadcast whatever the table's size.
    """
    counts = df.where(key.isNotNull()).groupBy(key.alias("_hot_key")).count()
    least = F.greatest(F.lit(min_rows), counts.agg(F.ceil(F.sum("count") / MOST_HOT_KEYS)).scalar())
    return counts.where(F.col("count") >= least).select("_hot_key", F.ceil(F.col("count") / least).alias("_buckets"))


def salted_join(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    salt_source: str,
    how: str = "inner",
    min_rows: int | None = None,
    check_small: bool = True,
) -> DataFrame:
    """Equi-join ``big.big_key == small.small_key`` with hot keys of ``big`` salted.

    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti': every mode that
    keeps ``big``'s rows as the driving side.  Each salt bucket holds a full
    copy of the other side's rows for a hot key, so matches, semi and anti
    tests see exactly what an unsalted join sees.  ``salt_source`` names a
    column of ``big`` whose hash spreads a hot key's rows.  Rows without a key
    match nothing and are spread as well.

    ``check_small=False`` skips the broadcast proof; use it when ``small`` is
    itself the result of an aggregation, which the proof would compute once
    more just to count it.
    """
    if check_small and fits_broadcast(small):
        return big.join(F.broadcast(small), big[big_key] == small[small_key], how)
    hot = F.broadcast(hot_keys(big, F.col(big_key), min_rows or _conf_int(big, "souq.skew.hotKeyRows", 5000)))
    spread = F.xxhash64(F.col(salt_source))
    salt = F.when(F.col(big_key).isNull(), spread).when(F.col("_buckets").isNotNull(), F.pmod(spread, F.col("_buckets")))
    b = big.join(hot, F.col(big_key) == F.col("_hot_key"), "left").withColumn("_salt", F.coalesce(salt, F.lit(0)))
    b = b.drop("_hot_key", "_buckets")
    copies = F.sequence(F.lit(0).cast("bigint"), F.coalesce("_buckets", F.lit(1)) - 1)
    s = small.join(hot, F.col(small_key) == F.col("_hot_key"), "left").withColumn("_salt_s", F.explode(copies))
    s = s.drop("_hot_key", "_buckets")
    s = shuffled(s) if check_small else s
    joined = b.join(s, (b[big_key] == s[small_key]) & (b["_salt"] == s["_salt_s"]), how)
    return joined.drop("_salt") if how in ("left_semi", "left_anti") else joined.drop("_salt", "_salt_s")


def pairs_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_id: str, right_id: str) -> DataFrame:
    """Inner equi-join that also spreads keys with very many rows on both sides.

    The pairs of such a key outnumber the rows by far, so tasks that read equal amounts
    put out very different ones.  Its rows are dealt into blocks on both sides, every
    block meets every block of the other side, and a task joins about ``TASK_PAIRS``
    pairs.  Spark holds back all pairs of a left row until it has made the last one, so
    a block also bounds how many wait.  ``left_id`` and ``right_id`` name columns
    whose hashes deal the rows into blocks.
    """
    n_left, n_right = (df.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias(n)) for df, key, n in ((left, left_key, "_l"), (right, right_key, "_r")))
    large = stored(n_left.join(n_right.where("_key is not null"), "_key").where(F.col("_l") * F.col("_r") >= BLOCK_ROWS * BLOCK_ROWS))
    pairs = large.agg(F.sum(F.col("_l").cast("double") * F.col("_r"))).first()[0]
    if not pairs:
        return salted_join(left, right, left_key, right_key, left_id)
    cell = ["_key", "_left_block", "_right_block"]

    def dealt(df: DataFrame, key: str, spread: str, own: tuple[str, str], other: tuple[str, str]) -> DataFrame:
        n_own, n_other = (F.ceil(F.col(rows) / BLOCK_ROWS) for rows, _ in (own, other))
        placed = df.join(F.broadcast(large), F.col(key) == F.col("_key")).withColumn(own[1], F.pmod(F.xxhash64(spread), n_own))
        copied = placed.withColumn(other[1], F.explode(F.sequence(F.lit(0).cast("bigint"), n_other - 1)))
        return copied.select(*df.columns, *cell).repartition(int(pairs // TASK_PAIRS) + 1, *cell)

    def others(df: DataFrame, key: str) -> DataFrame:
        return df.join(F.broadcast(large.select("_key")), F.col(key) == F.col("_key"), "left_anti")

    of_left, of_right = ("_l", "_left_block"), ("_r", "_right_block")
    met = dealt(left, left_key, left_id, of_left, of_right).join(shuffled(dealt(right, right_key, right_id, of_right, of_left)), cell).drop(*cell)
    return salted_join(others(left, left_key), others(right, right_key), left_key, right_key, left_id).unionByName(met)
