"""Language-model scores by context-tree weighting.

The model predicts bytes.  Each byte falls into one of 64 classes, a class is
decided by six binary choices, and every choice has a tree of contexts: the
zero to five preceding classes.  A node estimates its choice by
Krichevsky-Trofimov counts, and context-tree weighting mixes the estimates of
all depths by how well each coded the training texts.

Counts cover the whole corpus.  The tree keeps every context that occurs
``LEAST`` times, so it grows with the corpus; what a node's rarer contexts hold
is pooled in one branch of that node.  Only contexts of up to ``TOP`` classes,
whose number the alphabet limits, are held by every task.  Longer ones stay in a
Spark table, dealt into parts by their nearest ``TOP`` classes: a part holds
whole subtrees, and texts ask it for the contexts they need.

Texts are scored as lower-case words with one blank between them and an end
mark, next to a word-frequency baseline.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souq.llm.consult import pack, unpack
from souq.llm.text import BLANK, LOWER, Fingerprints, slices, text_of, words
from souq.session import stored

DEPTH = 5
TOP = 2
LEAST = 2
PART_KEYS = 1 << 16
END = 10
CHUNK_BYTES = 16 << 20


def _classes() -> np.ndarray:
    """Letters, blank, end, period and comma have classes of their own; digits share
    one, other ASCII eight, UTF-8 continuation bytes sixteen and leading bytes eight."""
    out = np.zeros(256, np.int64)
    for byte in range(256):
        if 97 <= byte <= 122:
            out[byte] = byte - 97
        elif byte in (32, END, 46, 44):
            out[byte] = 26 + (32, END, 46, 44).index(byte)
        elif 48 <= byte <= 57:
            out[byte] = 30
        elif byte < 128:
            out[byte] = 31 + byte % 8
        elif byte < 192:
            out[byte] = 39 + byte % 16
        else:
            out[byte] = 55 + byte % 8
    return out


CLASS = _classes()


def _choices(low: int = 0, high: int = 64) -> list[tuple[int, int, int]]:
    """The binary choices that lead to a class: ``low`` to ``middle``, or ``middle`` to ``high``."""
    middle = (low + high) // 2
    return [(low, middle, high), *_choices(low, middle), *_choices(middle, high)] if high - low > 1 else []


CHOICES = _choices()


@dataclass
class ByteModel:
    """``counts``: how often each class follows each context of DEPTH classes, as one
    number ``key``, with its ``part`` of ``parts``.

    ``contexts``: the kept contexts of up to TOP classes by depth, and ``table``: log10
    of every class's probability in each.  ``start``: for each choice and context of
    TOP classes, the settled share of the chance and the weight left for longer
    contexts.  ``within``: log10 of every byte's probability within its class.
    """

    counts: DataFrame
    parts: int
    contexts: list[np.ndarray]
    table: np.ndarray
    start: np.ndarray
    within: np.ndarray


def _stream(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text as DEPTH end marks (its first context), its words with one blank
    between them and an end mark; and the bounds of the texts."""
    starts, _ = words(data, offsets)
    firsts = np.searchsorted(starts, offsets)
    later = np.ones(len(starts), bool)
    later[firsts[:-1][np.diff(firsts) > 0]] = False
    inside = ~BLANK[data]
    kept = inside.copy()
    kept[starts[later] - 1] = True
    symbols = np.where(inside, LOWER[data], 32)[kept]
    ends = np.concatenate([[0], np.cumsum(kept)])[offsets]
    sizes = np.diff(ends)
    bounds = np.concatenate([[0], np.cumsum(sizes + DEPTH + 1)])
    out = np.full(bounds[-1], END, np.uint8)
    out[np.arange(len(symbols)) + np.repeat(bounds[:-1] + DEPTH - ends[:-1], sizes)] = symbols
    return out, bounds


def _keys(stream: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Context and class of every scored byte as one number, six bits a symbol with
    the nearest lowest, and the byte positions."""
    symbol = CLASS[stream]
    key = symbol.copy()
    for back in range(1, DEPTH + 1):
        key[back:] |= symbol[:-back] << (6 * back)
    scored = np.ones(len(stream), bool)
    scored[(bounds[:-1, None] + np.arange(DEPTH)).ravel()] = False
    return key, np.flatnonzero(scored)


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    if not keys:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    unique, where = np.unique(np.concatenate(keys), return_inverse=True)
    return unique, np.bincount(where, np.concatenate(counts), len(unique)).astype(np.int64)


def train(texts: DataFrame, text: str = "text") -> ByteModel:
    """Learn from every text in ``texts``; null counts as empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, single = [], [], np.zeros(256, np.int64)
        for batch in batches:
            for *_, data, offsets in slices(batch.column(0)):
                stream, bounds = _stream(data, offsets)
                key, scored = _keys(stream, bounds)
                single += np.bincount(stream[scored], minlength=256)
                found = np.unique(key[scored], return_counts=True)
                keys.append(found[0])
                counts.append(found[1])
            if len(keys) > 64:
                keys, counts = ([x] for x in _summed(keys, counts))
        key, n = _summed(keys, counts)
        yield pa.RecordBatch.from_pydict({"key": np.append(key.astype(np.int64), np.arange(256) - 256), "n": np.append(n, single)})

    found = stored(texts.select(text).mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")))
    bytes_ = found.where("key < 0").toPandas()
    single = np.zeros(256)
    single[bytes_["key"].to_numpy(np.int64) + 256] = bytes_["n"]
    parts = 1 + found.count() // PART_KEYS
    counts = found.where("key >= 0").select("key", "n", _part(F.shiftright("key", 6) % (1 << 6 * TOP), parts).alias("part"))

    def climb(table: pa.Table) -> pa.Table:
        tree = _Tree(table.column("key").to_numpy(), table.column("n").to_numpy(), TOP, DEPTH)
        under = np.stack([tree.climb(c, 1)[2] for c in CHOICES], 2)
        return pa.table({"context": tree.contexts[0], "under": pa.array([x.tobytes() for x in under.transpose(1, 0, 2)], pa.binary())})

    # The alphabet limits both tables, to 64 ** (TOP + 1) and 64 ** TOP rows.
    short = counts.groupBy((F.col("key") % (1 << 6 * (TOP + 1))).alias("key")).agg(F.sum("n").alias("n")).toPandas()
    subtrees = counts.groupBy("part").applyInArrow(climb, "context long, under binary").orderBy("context").toPandas()
    under = np.frombuffer(b"".join(map(bytes, subtrees["under"]))).reshape(-1, 3, len(CHOICES))
    top = _Tree(short["key"].to_numpy(np.int64), short["n"].to_numpy(np.int64), 0, TOP)
    table, start = top.weigh(np.array([[[0.0]], [[1.0]]]).repeat(len(CHOICES), 1), 0, under)
    within = np.log10((single + 0.5) / np.bincount(CLASS, single + 0.5)[CLASS])
    return ByteModel(counts, parts, top.contexts, table, start, within)


def _part(nearest, parts: int):
    """The part of the contexts with these ``nearest`` TOP classes; a column or an array."""
    return nearest * 40_503 % 65_521 % parts


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """ln of the gamma function for x >= 0.5, by Stirling's series at x + 4."""
    y = x + 4
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(x * (x + 1) * (x + 2) * (x + 3))


def _code_length(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """ln of the Krichevsky-Trofimov probability of a and b outcomes."""
    out, seen = np.zeros(len(a)), np.flatnonzero(a + b)
    a, b = a[seen], b[seen]
    out[seen] = _log_gamma(a + 0.5) + _log_gamma(b + 0.5) - _log_gamma(a + b + 1) - np.log(np.pi)
    return out


class _Tree:
    """The kept contexts of ``first`` to ``last`` classes, in order by depth, and how
    often each class follows them.  ``parents``: places one depth above."""

    def __init__(self, key: np.ndarray, n: np.ndarray, first: int, last: int):
        self.contexts, self.counts, self.parents = [], [], []
        for depth in range(first, last + 1):
            context, row = np.unique((key >> 6) & ((1 << 6 * depth) - 1), return_inverse=True)
            kept = np.bincount(row, n, len(context)) >= (LEAST if depth else 0)
            if depth == 0 and not len(context):
                context, kept = np.zeros(1, np.int64), np.ones(1, bool)
            own = kept[row]
            place = (np.cumsum(kept) - 1)[row[own]] * 64 + (key[own] & 63)
            context = context[kept]
            above = self.contexts[-1] if self.contexts else np.zeros(1, np.int64)
            self.parents.append(np.searchsorted(above, context & ((1 << 6 * max(0, depth - 1)) - 1)) if self.contexts else np.zeros(len(context), np.int64))
            self.contexts.append(context)
            self.counts.append(np.bincount(place, n[own], 64 * len(context)).reshape(-1, 64))

    def outcomes(self, choice: tuple[int, int, int]) -> list[tuple[np.ndarray, np.ndarray]]:
        low, middle, high = choice
        return [(t[:, low:middle].sum(1), t[:, middle:high].sum(1)) for t in self.counts]

    def climb(self, choice: tuple[int, int, int], skip: int, under: np.ndarray | None = None) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        """From the deepest contexts up, but not to the first ``skip`` depths: the weight
        of each context's own estimate, and the chance in its pooled branch.

        ``under``: for each of the deepest contexts, the sums of its children's ln
        probability and of both outcomes; None if there are no children.  The same
        sums for the last contexts skipped are returned as well.
        """
        stops, pooled = [], []
        counts = self.outcomes(choice)
        for depth in range(len(counts) - 1, skip - 1, -1):
            x, y = rest_x, rest_y = counts[depth]
            below, stop = _code_length(x, y), np.ones(len(x))
            if under is not None:
                own, rest_x, rest_y = below, np.maximum(0, x - under[1]), np.maximum(0, y - under[2])
                below = np.log(0.5) + np.logaddexp(own, under[0] + _code_length(rest_x, rest_y))
                stop = np.exp(np.log(0.5) + own - below)
            stops.insert(0, stop)
            pooled.insert(0, (rest_x + 0.5) / (rest_x + rest_y + 1))
            size = len(self.contexts[depth - 1]) if depth else 1
            under = np.stack([np.bincount(self.parents[depth], v, size) for v in (below, x, y)])
        return stops, pooled, under

    def weigh(self, start: np.ndarray, skip: int, under: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """log10 of every class's probability in each context after the first ``skip``
        depths, the mix along its path; and what ``start`` is for longer contexts."""
        table = np.zeros((sum(map(len, self.contexts[skip:])), 64), np.float32)
        ends = []
        for i, choice in enumerate(CHOICES):
            stops, pooled, _ = self.climb(choice, skip, None if under is None else under[:, :, i].T)
            sure, left = start[:, i]
            chances = []
            for (x, y), up, stop, rest in zip(self.outcomes(choice)[skip:], self.parents[skip:], stops, pooled):
                sure, left = sure[up] + left[up] * stop * (x + 0.5) / (x + y + 1), left[up] * (1 - stop)
                chances.append(sure + left * rest)
            chance = np.clip(np.concatenate(chances), 1e-12, 1 - 1e-12)
            low, middle, high = choice
            table[:, low:middle] += np.log10(chance)[:, None]
            table[:, middle:high] += np.log10(1 - chance)[:, None]
            ends.append((sure, left))
        return table, np.array(ends).transpose(1, 0, 2)


def _look_up(key: np.ndarray, contexts: list[np.ndarray], table: np.ndarray, first: int, out: np.ndarray) -> None:
    """Put the log10 probability of each key's class in its longest context into ``out``."""
    row = 0
    for depth, context in enumerate(contexts, first):
        asked = (key >> 6) & ((1 << 6 * depth) - 1)
        at = np.searchsorted(context, asked)
        found = np.flatnonzero(np.append(context, -1)[at] == asked)
        out[found] = table[row + at[found], key[found] & 63]
        row += len(context)


def _log_probability(keys: np.ndarray, chances: np.ndarray, within: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    stream, bounds = _stream(data, offsets)
    key, scored = _keys(stream, bounds)
    each = np.zeros(len(stream))
    each[scored] = chances[np.searchsorted(keys, key[scored])] + within[stream[scored]]
    return np.add.reduceat(each, bounds[:-1])


def score(documents: DataFrame, model: ByteModel) -> DataFrame:
    """Score every text against the model and against word frequencies.

    ``documents``: doc_id, text, and the boolean held_out, which keeps a text's
    words out of the frequencies.  Returns doc_id, held_out, n_tokens (words
    and one end), n_known (those seen in training), train_tokens, base_score
    (log10 probability under add-one word frequencies), score (the model's
    log10 probability) and bits_per_byte, the model's code length.

    Word counts are exact and, like the model's longer contexts, never leave the
    executors: documents are dealt into chunks, each chunk asks once for each of
    its distinct words and contexts, and the answers come back to the chunk.
    """
    documents = documents.select("doc_id", "held_out", "text")
    size, ends = documents.agg(F.sum(F.octet_length("text")), F.count_if(~F.col("held_out"))).first()
    chunks = 1 + (size or 0) // CHUNK_BYTES
    dealt = documents.withColumn("chunk", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(chunks)))
    parts, contexts, top, start, within = model.parts, model.contexts, model.table, model.start, model.within

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        learned = ~table.column("held_out").to_numpy()
        asked, counts, needed = [], [], []
        for batch in table.to_batches():
            for first, end, data, offsets in slices(batch.column("text")):
                data = LOWER[data]
                starts, stops = words(data, offsets)
                word, where = np.unique(Fingerprints(data).of(starts, stops), return_inverse=True)
                asked.append(word.view(np.int64))
                counts.append(np.bincount(where, learned[first:end][text_of(offsets, starts)], len(word)))
                context, scored = _keys(*_stream(data, offsets))
                needed.append(np.unique(context[scored]))
        word, n = _summed(asked, counts)
        context = np.unique(np.concatenate([*needed, np.zeros(0, np.int64)]))
        part = _part((context >> 6) % (1 << 6 * TOP), parts)
        context = context[np.argsort(part, kind="stable")]
        ends = np.cumsum(np.bincount(part, minlength=parts))
        rows = [(p, pack(x)) for p, x in enumerate(np.split(context, ends[:-1])) if len(x)]
        part, packed = zip(*rows) if rows else ((), ())
        about_contexts = {"chunk": np.full(len(rows), key[0].as_py()), "part": pa.array(part, pa.int64()), "keys": pa.array(packed, pa.binary())}
        return pa.concat_tables([pa.table({"chunk": np.full(len(word), key[0].as_py()), "word": word, "n": n}), pa.table(about_contexts)], promote_options="default")

    def tell(asked: pa.Table, counted: pa.Table) -> pa.Table:
        nearest = contexts[TOP]
        tree = _Tree(counted.column("key").to_numpy(), counted.column("n").to_numpy(), TOP, DEPTH)
        table, _ = tree.weigh(start[:, :, np.searchsorted(nearest, tree.contexts[0])], 1)
        chances = []
        for packed in asked.column("keys"):
            key = unpack(packed.as_py(), np.int64)
            out = np.zeros(len(key), np.float32)
            _look_up(key, contexts, top, 0, out)
            _look_up(key, tree.contexts[1:], table, TOP + 1, out)
            chances.append(out.tobytes())
        return pa.table({"chunk": asked.column("chunk"), "keys": asked.column("keys"), "chances": pa.array(chances, pa.binary())})

    asked = stored(dealt.groupBy("chunk").applyInArrow(ask, "chunk long, word long, n long, part long, keys binary"))
    about_words = asked.where("word is not null").select("chunk", "word", "n")
    n_words, distinct = about_words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_distinct(F.when(F.col("n") > 0, F.col("word")))).first()
    told = asked.where("keys is not null").select("chunk", "part", "keys").groupBy("part").cogroup(model.counts.groupBy("part")).applyInArrow(tell, "chunk long, keys binary, chances binary")
    answers = about_words.select("chunk", "word", F.sum("n").over(Window.partitionBy("word")).alias("total")).unionByName(told, allowMissingColumns=True)
    tokens, known = n_words + ends, distinct + (ends > 0)

    def answer(texts: pa.Table, counted: pa.Table) -> pa.Table:
        texts = texts.combine_chunks()
        about_words = counted.filter(counted.column("word").is_valid())
        word, total = about_words.column("word").to_numpy(), about_words.column("total").to_numpy()
        order = np.argsort(word)
        word, total = word[order], total[order]
        about_contexts = counted.filter(counted.column("keys").is_valid())
        context = np.concatenate([*(unpack(x.as_py(), np.int64) for x in about_contexts.column("keys")), np.zeros(0, np.int64)])
        chance = np.frombuffer(b"".join(x.as_py() for x in about_contexts.column("chances")), np.float32)
        order = np.argsort(context)
        context, chance = context[order], chance[order]
        floor = np.log10(tokens + known + 1)
        out: dict[str, list[np.ndarray]] = {c: [] for c in ("n_tokens", "n_known", "base_score", "score", "bytes")}
        for batch in texts.to_batches():
            for first, end, data, offsets in slices(batch.column("text")):
                lower = LOWER[data]
                starts, stops = words(lower, offsets)
                count = total[np.searchsorted(word, Fingerprints(lower).of(starts, stops).view(np.int64))]
                owner, n = text_of(offsets, starts), end - first
                out["n_tokens"].append(np.bincount(owner, minlength=n) + 1)
                out["n_known"].append(np.bincount(owner, count > 0, n).astype(np.int64) + int(ends > 0))
                out["base_score"].append(np.bincount(owner, np.log10(count + 1) - floor, n) + np.log10(ends + 1) - floor)
                out["score"].append(_log_probability(context, chance, within, data, offsets))
                out["bytes"].append(np.diff(offsets) + 1)
        done = {c: np.concatenate(v) if v else np.zeros(0) for c, v in out.items()}
        bits = -done["score"] * np.log2(10) / done.pop("bytes")
        return pa.table({"doc_id": texts.column("doc_id"), "held_out": texts.column("held_out"), **done, "bits_per_byte": bits})

    found = dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        answer, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, bits_per_byte double"
    )
    return found.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score", "bits_per_byte")
