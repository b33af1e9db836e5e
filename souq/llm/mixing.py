"""Mixing sources to target weights by Sainte-Lague apportionment.

Every source gets a target number of words from its weight.  The mix is dealt
out in blocks of equally many words: blocks go to the sources with the highest
quotients target / 1, 3, 5, ..., and a source's blocks go to its shards in the
same way, which gives whole quotas.  A shard's documents stand in a seeded
order and are cut into blocks.  Its quota is a run of blocks from a seeded
place, so few documents are taken in part; a quota over the number of blocks
takes all of them again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souq.operators.ordering import global_positions
from souq.session import stored

#: What separates words.
BLANKS = r"\x20\x09-\x0D"


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(f"[^{BLANKS}]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, most_repeats: int = 3) -> DataFrame:
    """Add ``target`` to ``sources`` (weight, source_size).

    All words are shared by weight; a target stops at ``most_repeats`` times
    its source's size and the excess is shared among the others again, until
    none is above.
    """
    limit = F.col("source_size") * most_repeats
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    share, capped = 0.0, -1
    while True:
        above = limit < F.col("weight") * share
        taken, weight, now = sources.agg(F.coalesce(F.sum(F.when(above, limit)), F.lit(0)), F.sum(F.when(~above, F.col("weight"))), F.count_if(above)).first()
        if now == capped or not weight:
            return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.lit(share)))
        share, capped = (words - taken) / weight, now


def apportion(rows: DataFrame, groups: list[str], votes: str, seats: str, key: str, out: str) -> DataFrame:
    """Add ``out``: each row's share of its group's ``seats`` by the highest quotients
    votes / 1, 3, 5, ..., ties to the smaller ``key``.

    A row's seats differ from its exact share by little, so only the quotients
    near that share are ranked; those before them are sure.
    """
    group = Window.partitionBy(*groups)
    exact = F.try_divide(F.col(votes) * F.col(seats), F.sum(votes).over(group))  # null where nobody has votes
    sure = F.greatest(F.lit(0), F.floor(F.coalesce(exact, F.lit(0.0))) - 2).cast("long")
    ranked = rows.withColumn("_sure", sure).withColumn("_open", F.col(seats) - F.sum("_sure").over(group))
    ranked = ranked.withColumn("_k", F.explode(F.sequence(F.col("_sure"), F.col("_sure") + 5)))
    order = Window.partitionBy(*groups).orderBy(F.desc(F.col(votes) / (2 * F.col("_k") + 1)), key, "_k")
    won = ranked.withColumn("_won", (F.row_number().over(order) <= F.col("_open")).cast("long"))
    return won.groupBy(*rows.columns).agg((F.first("_sure") + F.sum("_won")).alias(out))


def mix(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), block_words: int = 16, shard_words: int = 4_000_000, shard_documents: int = 20_000, seed: int = 0, most_repeats: int = 3) -> DataFrame:
    """How many words the mix takes from each document, repeats counted.

    ``documents``: doc_id, source, size (words).  Sources in code point order,
    null last, have the ``weights`` in turn.  Returns doc_id, source, size,
    source_size, target (its source's) and taken, at most ``most_repeats``
    times the size.  Reruns with the same seed agree.  An empty table gives an
    empty result.
    """
    sized = stored(documents.select("doc_id", "source", "size", F.xxhash64("doc_id", "source", "size", F.lit(seed)).alias("_draw")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_documents"))
    order = [F.col("source").isNull(), F.coalesce("source", F.lit(""))]
    sources = global_positions(sources, order, "_number")
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("_number") - 1, F.lit(len(weights))) + 1).cast("int")))
    sources = source_targets(stored(sources), most_repeats)
    blocks = sources.agg(F.round(F.sum("target") / block_words).cast("long")).first()[0] or 0
    sources = apportion(sources.withColumn("_blocks", F.lit(blocks)), ["_blocks"], "target", "_blocks", "_number", "_quota")
    shards = 1 + F.greatest(F.floor(F.col("source_size") / shard_words), F.floor(F.col("_documents") / shard_documents))
    sources = stored(sources.select("source", "source_size", "target", "_number", "_quota", shards.alias("_shards")))

    same = sized["source"].eqNullSafe(sources["source"])
    placed = sized.join(sources.select("source", "source_size", "target", "_number", "_quota", "_shards"), same).drop(sources["source"])
    placed = placed.withColumn("_shard", F.pmod(F.xxhash64("_draw"), F.col("_shards")))
    sizes = placed.groupBy("_number", "_quota", "_shard").agg(F.sum("size").alias("_words"))
    quotas = apportion(sizes, ["_number"], "_words", "_quota", "_shard", "_own").select("_number", "_shard", "_words", "_own")
    line = Window.partitionBy("_number", "_shard").orderBy("_draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("_end", F.sum("size").over(line)).join(quotas, ["_number", "_shard"])

    n = F.greatest(F.lit(1), F.ceil(F.col("_words") / block_words))
    own = F.least(F.col("_own"), n * most_repeats)
    whole, extra = F.floor(own / n), own % n

    first = F.pmod(F.xxhash64("_number", "_shard", F.lit(seed)), n)

    def chosen(block: Column) -> Column:
        """Extra blocks among the first ``block``: a run from ``first``, on from the start if it passes the end."""
        return F.greatest(F.lit(0), F.least(block - first, extra)) + F.greatest(F.lit(0), F.least(block, first + extra - n))

    def words_before(position: Column) -> Column:
        block = F.floor(position / block_words)
        return block_words * chosen(block) + (position % block_words) * (chosen(block + 1) - chosen(block))

    taken = whole * F.col("size") + words_before(F.col("_end")) - words_before(F.col("_end") - F.col("size"))
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))
