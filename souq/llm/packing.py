"""Packing token sequences into as few fixed-size sequences as possible.

Every partition packs its pieces by best-fit decreasing.  Dual feasible
functions give a lower bound on the number of sequences that its pieces need;
a partition that meets its bound is finished.  The others keep their full
sequences, exchange the pieces of the rest and pack again, in fewer partitions
each time.
"""

from __future__ import annotations

import bisect
import json
import sys
import types
import zlib
from array import array
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souq.session import stored

#: Pieces that one task packs at a time.
PARTITION_PIECES = 200_000
#: Words whose ids a Python worker remembers between texts.
REMEMBERED_WORDS = 600_000


def _byte_characters() -> dict[int, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable
    ones for themselves, the others for those from 256 on, in order."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in plain)}


class WordEncoder:
    """Token ids of texts, for a byte-level tokenizer that ignores case and white space.

    A word's ids do not depend on its neighbours, so a repeated word is encoded
    once.  New words go straight to the tokenizer's merge model, cut by its own
    pattern: far cheaper than a call of the whole tokenizer.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.normalizer, self.model = self.tokenizer.normalizer, self.tokenizer.model
        self.parts = regex.compile(json.loads(definition)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.characters = _byte_characters()
        self.known: dict[bytes, bytes] = {}

    def _learn(self, word: bytes) -> None:
        text = word.decode()
        if text.isascii() and text.isprintable():
            parts = self.parts.findall(text)
        else:
            found = self.parts.findall(self.normalizer.normalize_str(text))
            parts = [part.encode().decode("latin-1").translate(self.characters) for part in found]
        self.known[word] = array("I", [token.id for part in parts for token in self.model.tokenize(part)]).tobytes()

    def encode(self, text: bytes) -> bytes:
        """Little-endian unsigned 32-bit ids of a text."""
        if b"<|" in text:  # special tokens, which keep their case
            return array("I", self.tokenizer.encode(text.decode(), add_special_tokens=False).ids).tobytes()
        found = text.lower().split()
        new = {*found}.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
            new = {*found}
        for word in new:
            self._learn(word)
        return b"".join(map(self.known.__getitem__, found))


def tokenized(documents: DataFrame, tokenizer: str, capacity: int, end: int = 1, keep_ids: bool = False) -> DataFrame:
    """Cut every text's ids, followed by ``end``, into pieces of at most ``capacity``.

    ``tokenizer`` is the path of a definition that the driver reads.  Null
    counts as empty, so every document has a piece.  Returns doc_id, piece,
    start, length, ids_crc32 and, if ``keep_ids``, the ids as little-endian
    unsigned 32-bit numbers.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + keep_ids]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A Python worker runs many tasks, and each can use the words that the earlier ones encoded.
        shared = sys.modules.setdefault("souq_word_encoders", types.ModuleType("souq_word_encoders"))
        name = f"encoder_{zlib.crc32(definition.encode())}"
        if not hasattr(shared, name):
            setattr(shared, name, WordEncoder(definition))
        encoder = getattr(shared, name)
        last = np.uint32(end).tobytes()
        for batch in batches:
            for first in range(0, len(batch), 512):
                part = batch.slice(first, 512)
                rows = []
                for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").cast(pa.binary())):
                    ids = encoder.encode(text.as_py() or b"") + last
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at : at + 4 * capacity]
                        rows.append((doc, piece, at // 4, len(own) // 4, zlib.crc32(own), own)[: len(names)])
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that these lengths need at least.

    For each threshold t up to half the capacity, the function that counts
    lengths over capacity - t as full, drops those under t and keeps the rest is
    dual feasible; the largest sum of them all is the bound.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    t = np.arange(capacity // 2 + 1)
    full = number[-1] - number[capacity - t]
    kept = total[capacity - t] - np.where(t > 0, total[np.maximum(t - 1, 0)], 0)
    return int((full + -(-kept // capacity)).max())


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each length's bin and offset, and how full every bin is."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms: list[int] = []
    filled: list[int] = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        at = bisect.bisect_left(open_rooms, length)
        if at < len(open_rooms):
            left = open_rooms[at]
            bin_ = room[left].pop()
            if not room[left]:
                del open_rooms[at]
        else:
            left, bin_ = capacity, len(filled)
            filled.append(0)
        bins[i], offsets[i] = bin_, filled[bin_]
        filled[bin_] += length
        left -= length
        if left:
            if not room[left]:
                bisect.insort(open_rooms, left)
            room[left].append(bin_)
    return bins, offsets, np.array(filled, np.int64)


def pack(pieces: DataFrame, capacity: int, partition_pieces: int = PARTITION_PIECES) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, whose ``length`` is 1 to ``capacity``.

    The pieces of a sequence follow each other without gaps from offset 0.  An
    empty table gives an empty result.
    """
    fields = pieces.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    pieces = stored(pieces)
    count, before = pieces.count(), float("inf")
    finished: list[DataFrame] = []
    while count:
        partitions = -(-count // partition_pieces)
        # One partition has nobody to exchange with, and an exchange that hardly shrinks the rest is the last.
        last = partitions == 1 or count > 0.9 * before
        # Another deal in each round; sorted rows make a repeated task give the same result.
        deal = F.pmod(F.xxhash64(*fields, F.lit(len(finished))), F.lit(partitions))
        dealt = pieces.repartition(partitions, deal).sortWithinPartitions(*fields)
        placed = stored(dealt.mapInArrow(_packer(capacity, partition_pieces, len(finished), last), f"{schema}, sequence_id long, offset long"))
        finished.append(placed.where("sequence_id is not null"))
        pieces = placed.where("sequence_id is null").select(*fields)
        count, before = pieces.count(), count
    if not finished:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    return reduce(DataFrame.unionByName, finished)


def _packer(capacity: int, most: int, round_: int, last: bool):
    """Packs a partition, at most about twice ``most`` pieces at a time.

    Sequences get an id if it is the ``last`` round, if the pieces meet their
    lower bound, or if they are full; the other pieces go on without one.
    """

    def packed(batches: list[pa.RecordBatch], first_id: int) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        lengths = table.column("length").to_numpy()
        bins, offsets, filled = best_fit(lengths, capacity)
        certified = last or len(filled) == lower_bound(lengths, capacity)
        kept = (filled == capacity) | certified
        ids = pa.array(first_id + bins, mask=~kept[bins])
        yield from table.append_column("sequence_id", ids).append_column("offset", pa.array(offsets)).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = (round_ << 56) + (TaskContext.get().partitionId() << 34)
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if (n := sum(map(len, held))) >= 2 * most:
                yield from packed(held, first_id)
                first_id, held = first_id + n, []
        if held:
            yield from packed(held, first_id)

    return run
