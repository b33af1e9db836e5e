"""Removing long repeated strings by longest-previous-factor arrays.

The suffixes of all texts stand in an order that puts equal beginnings next to
each other.  A suffix's longest previous factor comes from its neighbours in
that order that start earlier in the corpus; where it reaches ``min_length``,
the string there is a later copy.  Longest next factors do the same for later
neighbours, so that the first copy can go too.

Only factors of at least ``min_length`` bytes matter, so suffixes are compared
by fingerprints of their first ``min_length`` bytes, and most never need to be:

* In every such string, the k-gram with the smallest hash is its anchor.  Equal
  strings have equal anchors, so strings around an anchor that occurs once are
  unique.
* Strings that follow each other around one anchor form a segment.  If all
  segments around equal anchors are equal, one fingerprint settles them all.
* Only where segments differ around equal anchors, which is at the edges of
  repeated passages, are the strings themselves put in order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from souq.llm.consult import QUESTIONS, Answers, answers, deal, questions
from souq.llm.text import Fingerprints, mix, slices
from souq.session import stored


class _Segments:
    """The segments of one slice of texts: strings ``first`` to ``last`` share an anchor.

    Fingerprints take eight bytes for each byte of text, so they are made again where
    they are needed and not kept for all slices of a chunk at once.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int):
        self.data, self.offsets, self.length = data, offsets, length
        self.first = self.last = np.zeros(0, np.int64)
        self.anchor = self.whole = np.zeros(0, np.uint64)
        n = len(data) - length + 1
        if n <= 0:
            return
        prints = Fingerprints(data)
        gram = max(1, length // 3)
        window = length - gram + 1
        at = np.arange(len(data) - gram + 1)
        low = np.uint64((1 << max(1, len(data).bit_length())) - 1)
        best = (prints.of(at, at + gram) & ~low) | at.astype(np.uint64)
        width = 1
        while 2 * width <= window:
            best = np.minimum(best[: len(best) - width], best[width:])
            width *= 2
        anchor = (np.minimum(best[:n], best[window - width : window - width + n]) & low).astype(np.int64)
        inside = np.zeros(n + 1, np.int64)
        starts, ends = offsets[:-1], offsets[1:] - length + 1
        long_ = ends > starts
        np.add.at(inside, starts[long_], 1)
        np.add.at(inside, ends[long_], -1)
        inside = np.cumsum(inside[:-1]) > 0
        cut = np.ones(n + 1, bool)
        cut[1:-1] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])
        cut[starts[long_]] = True
        bounds = np.flatnonzero(cut)
        kept = inside[bounds[:-1]]
        self.first, self.last = bounds[:-1][kept], bounds[1:][kept] - 1
        place = anchor[self.first]
        self.anchor = prints.of(place, place + gram)
        self.whole = mix(prints.of(self.first, self.last + length) + (place - self.first).astype(np.uint64) + np.uint64(1))

    def strings(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and fingerprints of all strings in the ``chosen`` segments."""
        if not len(chosen):
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        sizes = (self.last - self.first + 1)[chosen]
        before = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.first[chosen] - before, sizes)
        return at, Fingerprints(self.data).of(at, at + self.length)


def _scan(table: pa.Table, length: int) -> tuple[pa.Table, list[_Segments]]:
    """A chunk in the order of its ids, and the segments of its slices."""
    table = table.combine_chunks().sort_by("doc_id")
    return table, [_Segments(data, offsets, length) for batch in table.to_batches() for *_, data, offsets in slices(batch.column("text"))]


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([*parts, np.zeros(0, np.uint64)])


def _later(keys: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Which keys have a previous occurrence: in an earlier chunk or before them in this one."""
    _, first = np.unique(keys, return_index=True)
    again = np.ones(len(keys), bool)
    again[first] = False
    return again | earlier


def remove_repeats(documents: DataFrame, min_length: int = 400, keep_first: bool = True, carry: tuple[str, ...] = (), whole_characters: bool = False) -> DataFrame:
    """Remove every byte covered by a string of ``min_length`` bytes that also starts elsewhere.

    ``documents``: doc_id, text (null counts as empty).  Strings lie within a
    text and are judged on the input; overlapping copies count.  With
    ``keep_first``, the first of equal strings stays, in an order of the corpus
    that is the same on every run; otherwise all copies go.  With
    ``whole_characters``, a character that loses a byte goes entirely.  Returns doc_id,
    n_bytes, kept (the remaining bytes), starts and ends (the removed runs), and
    the columns named in ``carry``.  An empty table gives an empty result.
    """
    bare, bits = deal(documents.select("doc_id", "text"))
    dealt, _ = (bare, bits) if not carry else deal(documents.select("doc_id", "text", *carry))
    names = ["anchor", "whole"]

    def ask_segments(key: tuple, table: pa.Table) -> pa.Table:
        _, parts = _scan(table, min_length)
        return questions(key[0].as_py(), _joined([getattr(p, n) for p in parts for n in names]), bits)

    def settle(parts: list[_Segments], told: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """For each slice the segments to look into; for all segments whether they are copies throughout."""
        known = Answers(_joined([getattr(p, n) for p in parts for n in names]), told)
        whole = _joined([p.whole for p in parts])
        around, _ = known.of(_joined([p.anchor for p in parts]))
        same, earlier = known.of(whole)
        copies = (around > 1) & (same == around)
        if keep_first:
            copies &= _later(whole, earlier)
        cuts = np.cumsum([len(p.whole) for p in parts])[:-1]
        return [np.flatnonzero(x) for x in np.split(around > same, cuts)], copies, cuts

    def ask_strings(key: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
        _, parts = _scan(table, min_length)
        open_, *_ = settle(parts, told)
        return questions(key[0].as_py(), _joined([p.strings(x)[1] for p, x in zip(parts, open_)]), bits)

    def cut(table: pa.Table, told: pa.Table) -> pa.Table:
        table, parts = _scan(table, min_length)
        about_strings = told.column("strings").to_numpy()
        open_, copies, cuts = settle(parts, told.filter(pa.array(~about_strings)))
        asked = [p.strings(x) for p, x in zip(parts, open_)]
        prints = _joined([x for _, x in asked])
        total, earlier = Answers(prints, told.filter(pa.array(about_strings))).of(prints)
        repeated = _later(prints, earlier) if keep_first else total > 1
        sizes, kept, starts, ends = [], [], [], []
        for part, whole, (at, _), again in zip(parts, np.split(copies, cuts), asked, np.split(repeated, np.cumsum([len(x) for x, _ in asked])[:-1])):
            n = len(part.data)
            cover = np.bincount(part.first[whole], minlength=n + 1) - np.bincount(part.last[whole] + min_length, minlength=n + 1)
            cover += np.bincount(at[again], minlength=n + 1) - np.bincount(at[again] + min_length, minlength=n + 1)
            gone = np.cumsum(cover) > 0
            if whole_characters and gone.any():
                character = np.cumsum((part.data & 0xC0) != 0x80)
                hurt = np.zeros(character[-1] + 1, bool)
                hurt[character[gone[:n]]] = True
                gone[:n] = hurt[character]
            for i, j in zip(part.offsets[:-1], part.offsets[1:]):
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone[i:j], [False]]).astype(np.int8)))
                sizes.append(j - i)
                starts.append(edges[::2])
                ends.append(edges[1::2])
                kept.append((part.data[i:j][~gone[i:j]] if len(edges) else part.data[i:j]).tobytes())
        runs = pa.list_(pa.int64())
        rest = {c: table.column(c) for c in carry}
        return pa.table({"doc_id": table.column("doc_id"), "n_bytes": pa.array(sizes, pa.int64()), "kept": pa.array(kept, pa.binary()), "starts": pa.array(starts, runs), "ends": pa.array(ends, runs), **rest})

    told = stored(answers(bare.groupBy("chunk").applyInArrow(ask_segments, QUESTIONS)))
    strings = answers(bare.groupBy("chunk").cogroup(told.groupBy("chunk")).applyInArrow(ask_strings, QUESTIONS))
    both = told.withColumn("strings", F.lit(False)).unionByName(strings.withColumn("strings", F.lit(True)))
    schema = StructType.fromDDL("doc_id long, n_bytes long, kept binary, starts array<long>, ends array<long>")
    for c in carry:
        schema = schema.add(c, documents.schema[c].dataType)
    return dealt.groupBy("chunk").cogroup(both.groupBy("chunk")).applyInArrow(cut, schema)

