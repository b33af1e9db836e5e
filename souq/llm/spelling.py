"""Spelling variants of frequent words, by asymmetric q-chunks.

Two words are near if one inserted, deleted or replaced code point turns one into
the other.  Of such a pair, one word gives two disjoint chunks of half its length
and the other its positional grams.  One edit spoils at most one chunk, so the
other stands in the second word too, shifted by no more than one place; the
difference in length says by how much, and grams elsewhere are never sent.

Chunks that very many words share (common beginnings and endings) would pair all
of them.  Such words are split again: what is left of both beside the chunk must
be near as well, so the same rule applies to it, until few words share all chunks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souq.session import stored

#: Different words that a task counts before it sends them on.
COUNTED_WORDS = 200_000
#: Pairs that one chunk may give before its words are split further.
CHUNK_PAIRS = 2_500


def word_counts(documents: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n): words of at least ``min_length`` letters that occur ``min_count`` times.

    Words are maximal runs of A-Z, a-z and U+00C0 to U+00FF, with only A-Z
    lower-cased.  ``documents``: text (null counts as empty).
    """
    run_of_letters = re.compile(f"[a-zÀ-ÿ]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                seen.update(run_of_letters.findall((text.as_py() or b"").lower().decode()))
                if len(seen) > COUNTED_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": [*seen], "n": [*seen.values()]})
                    seen.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array([*seen], pa.string()), "n": pa.array([*seen.values()], pa.int64())})

    counted = documents.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _split(rows: DataFrame) -> DataFrame:
    """Both chunks of every row: the key grows by the chunk, the rest shrinks by it.

    ``long`` is the length of the rest on the side that gives chunks; the side that
    gives grams has as many code points or one less.
    """
    q, size = F.floor(F.col("long") / 2).cast("int"), F.length("rest")
    second = q + 1 - (F.col("long") - size)
    parts = F.array(*[
        F.struct(F.xxhash64("key", F.lit(i), F.substring("rest", at, q)).alias("key"),
                 F.concat(F.substring("rest", F.lit(1), at - 1), F.substring("rest", at + q, size)).alias("rest"))
        for i, at in enumerate((F.lit(1), second))])
    return rows.select("word", "chunks", (F.col("long") - q).alias("long"), F.inline(parts))


def near_words(words: DataFrame, chunk_pairs: int = CHUNK_PAIRS) -> DataFrame:
    """(a, b): every pair of near words, once.  ``words``: word, distinct, not null."""
    size = F.length("word")
    sides = F.array(*[F.struct(F.lit(chunks).alias("chunks"), (size + more).alias("long")) for chunks, more in ((True, 0), (False, 0), (False, 1))])
    rows = words.select("word", F.inline(sides)).where("long > 1")
    rows = rows.select("word", "chunks", "long", F.xxhash64("long").alias("key"), F.col("word").alias("rest"))
    found = []
    while True:
        rows = stored(_split(rows))
        pairs = F.count_if("chunks") * F.count_if(~F.col("chunks"))
        keys = rows.groupBy("key").agg(pairs.alias("pairs"), F.max("long").alias("left")).where("pairs > 0")
        # A rest of one code point can't be split; no more words than letters share all before it.
        crowded = stored(keys.where((F.col("pairs") > chunk_pairs) & (F.col("left") > 1)).select("key"))
        few = rows.join(crowded, "key", "left_anti")
        a, b = (few.where(side).select("key", F.col("word").alias(name)) for side, name in (("chunks", "a"), ("not chunks", "b")))
        # Words of one length meet in both roles; one of them is enough.
        once = (F.length("a") != F.length("b")) | (F.col("a") < F.col("b"))
        found.append(a.join(b, "key").where(once & (F.levenshtein("a", "b", 1) == 1)).select("a", "b"))
        if crowded.isEmpty():
            return reduce(DataFrame.unionByName, found).distinct()
        rows = rows.join(crowded, "key", "left_semi")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for the words of ``forms`` (word, form), each form more frequent than its word."""
    links = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(further, "root", "left_semi").isEmpty():
            return links
        links = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def variants(documents: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """The usual form of every word of ``documents`` (text).

    A word's form is its near word of largest count (ties: smallest in code-point
    order), if that occurs at least ``ratio`` times as often; else null.  Returns
    word, form, root (the end of the chain of forms; the word itself without a
    form), n, n_near (number of near words) and form_n.  Repeated rows count as
    often as they occur; texts that are null or have no words add nothing, and an
    empty table gives an empty result.
    """
    words = stored(word_counts(documents, min_length, min_count))
    pairs = near_words(words.select("word"))
    both = pairs.select(F.inline(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")), F.struct(F.col("b").alias("word"), F.col("a").alias("near")))))
    counted = both.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = counted.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    taken = -F.col("best.less") >= ratio * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(taken, F.col("best.near")).alias("form"), F.when(taken, -F.col("best.less")).alias("form_n")))
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
