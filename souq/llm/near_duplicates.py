"""Near-duplicate documents by an n-gram Jaccard join with several token orders.

A document is the set of its five-word shingles.  Two sets as similar as asked
for must share a token among the first few of each set, under any order of all
tokens.  The join uses several orders, rarest tokens first with ties broken
differently, and verifies only pairs that pass under all of them:

1. Every chunk of documents learns which of its shingles occur elsewhere.  A
   set that shares too few with all others together has no partner and leaves.
2. Under the first order, sets that share a leading token are joined into
   families, without listing pairs.
3. Inside a family, pairs that share leading tokens under every other order,
   and are not connected yet, are compared exactly.  Large families are split
   into blocks that meet pairwise.

Links are exact and complete; equal sets are treated as one throughout.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souq.llm.consult import QUESTIONS, Answers, answers, deal, questions
from souq.llm.text import LOWER, Fingerprints, mix, shingles, slices, words
from souq.operators.components import component_labels
from souq.session import stored

#: Further token orders that a pair has to pass inside its family.
ORDERS = 2
BLOCK_SETS = 1_024


def _sets(table: pa.Table) -> list[np.ndarray]:
    """The distinct shingles of every text, sorted."""
    out = []
    for batch in table.to_batches():
        for *_, data, offsets in slices(batch.column("text")):
            data = LOWER[data]
            starts, ends = words(data, offsets)
            found, bounds = shingles(Fingerprints(data).of(starts, ends), np.searchsorted(starts, offsets))
            out += [np.unique(found[i:j]) for i, j in zip(bounds[:-1], bounds[1:])]
    return out


def _leading(size: np.ndarray | int, percent: int):
    """How many first tokens two similar sets must share one of."""
    return size - -(-size * percent // 100) + 1


def components(documents: DataFrame, percent: int = 75) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    ``documents``: doc_id, text.  Words are separated by ASCII white space and
    compared without regard to the case of A-Z.  A text with fewer than five
    words has one shingle; one without words has none and is linked with
    nothing.  Returns doc_id, n_shingles and component_id, the smallest doc_id
    reachable by links.  An empty table gives an empty result.
    """
    dealt, bits = deal(documents.select("doc_id", "text"))

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        return questions(key[0].as_py(), np.concatenate(_sets(table)), bits, width=4)

    def keep(table: pa.Table, told: pa.Table) -> pa.Table:
        """Size and identity of each set; for those that can have a partner also the
        tokens in the first order and the shared ones among the leading."""
        sets = _sets(table)
        every = np.concatenate([*sets, np.zeros(0, np.uint64)])
        known = Answers(every, told)
        rows = []
        for own in sets:
            n = len(own)
            identity = int(mix(own + np.uint64(n)).sum(dtype=np.uint64).view(np.int64)) if n else None
            total, _ = known.of(own)
            if n == 0 or 100 * np.count_nonzero(total > 1) < percent * n:
                rows.append((n, identity, None, None))
                continue
            first = np.lexsort((own, total))[: _leading(n, percent)]
            rows.append((n, identity, own.tobytes(), own[first][total[first] > 1].view(np.int64)))
        kinds = (("n_shingles", pa.int64()), ("set_id", pa.int64()), ("tokens", pa.binary()), ("leading", pa.list_(pa.int64())))
        return pa.table({"doc_id": table.column("doc_id"), **{c: pa.array(x, k) for (c, k), x in zip(kinds, zip(*rows))}})

    told = answers(dealt.groupBy("chunk").applyInArrow(ask, QUESTIONS), width=4)
    schema = "doc_id long, n_shingles long, set_id long, tokens binary, leading array<long>"
    kept = stored(dealt.groupBy("chunk").cogroup(told.groupBy("chunk")).applyInArrow(keep, schema))
    sets = stored(kept.where("tokens is not null").groupBy("set_id").agg(F.first("tokens").alias("tokens"), F.first("leading").alias("leading")))

    postings = sets.select("set_id", F.explode("leading").alias("token"))
    lists = postings.groupBy("token").agg(F.min("set_id").alias("v"), F.count("*").alias("n")).where("n > 1")
    families = component_labels(postings.join(lists, "token").select(F.col("set_id").alias("u"), "v"))
    links = _links(sets.select("set_id", "tokens"), families.select(F.col("node").alias("set_id"), F.col("component").alias("family")), percent)

    labels = component_labels(links)
    placed = kept.select("doc_id", "n_shingles", "set_id").join(labels, F.col("set_id") == F.col("node"), "left")
    placed = placed.withColumn("group", F.coalesce("component", "set_id"))
    smallest = placed.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "group", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _links(sets: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Enough links (u, v) inside the families to connect what is similar."""
    sizes = families.groupBy("family").agg((1 + F.floor((F.count("*") - 1) / BLOCK_SETS)).alias("blocks"))
    placed = families.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")))
    sets = sets.join(placed, "set_id")
    # Blocks i <= j of a family meet in one task; families of one block share tasks.
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    met = sets.withColumn("other", other).select("set_id", "tokens", "family", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "blocks")
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(256))).otherwise(F.xxhash64("family", "low", "high"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("family", "ascending"), ("low", "ascending"), ("high", "ascending"), ("set_id", "ascending")])
        ids, block = table.column("set_id").to_numpy(), table.column("block").to_numpy()
        meeting = np.stack([table.column(c).to_numpy() for c in ("family", "low", "high")])
        cuts = np.flatnonzero((np.diff(meeting) != 0).any(0)) + 1
        found = []
        for rows in np.split(np.arange(len(ids)), cuts):
            tokens = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("tokens").take(pa.array(rows))]
            across = block[rows] if meeting[1, rows[0]] != meeting[2, rows[0]] else None
            found += [(ids[rows[a]], ids[rows[b]]) for a, b in _connect(tokens, across, percent)]
        return pa.table({"u": pa.array([int(a) for a, _ in found], pa.int64()), "v": pa.array([int(b) for _, b in found], pa.int64())})

    return stored(met.withColumn("task", task).groupBy("task").applyInArrow(compare, "u long, v long"))


def _connect(sets: list[np.ndarray], blocks: np.ndarray | None, percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets; with ``blocks``, of different blocks only."""
    n = len(sets)
    if n < 2:
        return []
    size = np.array([len(x) for x in sets])
    bounds = np.concatenate([[0], np.cumsum(size)])
    token, where, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), size)
    candidates = np.ones((n, n), bool) if blocks is None else blocks[:, None] != blocks[None, :]
    small, large = np.minimum.outer(size, size), np.maximum.outer(size, size)
    candidates &= 100 * small >= percent * large
    for order in range(ORDERS):
        ranked = np.lexsort((mix(token + np.uint64(order))[where], count[where], owner))
        first = ranked[np.arange(len(ranked)) - bounds[owner] < _leading(size, percent)[owner]]
        first = first[count[where[first]] > 1]
        first = first[np.argsort(where[first], kind="stable")]
        shared = np.zeros((n, n), bool)
        for members in np.split(owner[first], np.flatnonzero(np.diff(where[first])) + 1):
            shared[members[:, None], members] = True
        candidates &= shared
    group, links = np.arange(n), []
    has = np.zeros(len(token), bool)
    for a in range(n):
        partners = np.flatnonzero(candidates[a, :a])
        partners = partners[group[partners] != group[a]]
        if not len(partners):
            continue
        own = where[bounds[a] : bounds[a + 1]]
        has[own] = True
        for part in np.split(partners, np.arange(512, len(partners), 512)):
            part = part[group[part] != group[a]]
            if not len(part):
                continue
            at = np.concatenate([[0], np.cumsum(size[part])])
            held = has[where[np.arange(at[-1]) + np.repeat(bounds[part] - at[:-1], size[part])]]
            both = np.add.reduceat(held, at[:-1], dtype=np.int64)
            for b in part[100 * both >= percent * (size[a] + size[part] - both)]:
                if group[b] != group[a]:
                    links.append((a, int(b)))
                    group[group == group[b]] = group[a]
        has[own] = False
    return links
