"""Token ids in binary files, with Elias-Fano encoded document boundaries.

A file holds the ids of many documents one after the other, each with an end id,
and two short structures instead of tables of 64-bit numbers:

    ids      all token ids, 2 or 4 bytes each
    ends     where each document ends, Elias-Fano encoded
    names    the documents' ids in ascending order, less the smallest, likewise
    footer   the sizes of these parts, see ``FOOTER``

All numbers are little-endian.  An Elias-Fano list keeps the low bits of its
ascending numbers side by side and the high parts in unary: number i sets bit
high + i.  That takes about 2 bits a number beyond the low ones.  The places of
every 256th set bit are stored too, so that any number is found without reading
the ones before it.
"""

from __future__ import annotations

import json
import re
import sys
import types
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souq.llm.packing import _byte_characters
from souq.session import stored

MAGIC = int.from_bytes(b"SOUQTOK1", "little")
#: After the magic number: bytes per id; ids; documents; documents without an id, which come
#: first; the smallest document id (two's complement); low bits, bytes of low bits, of high
#: bits and of places, for the ends and then for the names.
FOOTER = np.dtype([("magic", "<u8"), ("width", "<u8"), ("ids", "<u8"), ("documents", "<u8"), ("unnamed", "<u8"), ("smallest", "<i8"),
                   ("ends", "<u8", 4), ("names", "<u8", 4)])
EVERY = 256
#: Documents and ids that are read at a time.
READ_DOCUMENTS, READ_IDS = 4_096, 1 << 20
#: Text that goes into one file.
FILE_BYTES = 32 << 20
#: Pieces of text whose ids a Python worker remembers.
REMEMBERED_PIECES = 400_000
#: How a byte-level vocabulary splits text: English endings, words, numbers and other signs,
#: each with the space before it, and white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class EliasFano:
    """An ascending list of numbers from 0 on, in near-minimal space."""

    def __init__(self, size: int, low_bits: int, low: np.ndarray, high: np.ndarray, places: np.ndarray):
        self.size, self.low_bits, self.low, self.high, self.places = size, low_bits, low, high, places

    @classmethod
    def of(cls, numbers: np.ndarray) -> EliasFano:
        numbers = numbers.astype(np.uint64)
        n = len(numbers)
        low_bits = max(0, (int(numbers[-1]) // n).bit_length() - 1) if n else 0
        # 65,536 numbers at a time, whose low bits fill whole bytes.
        low = [np.packbits((part[:, None] >> np.arange(low_bits, dtype=np.uint64)).astype(np.uint8) & 1, bitorder="little")
               for part in np.split(numbers, range(1 << 16, n, 1 << 16))]
        set_ = (numbers >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        unary = np.zeros(int(set_[-1]) + 1 if n else 0, np.uint8)
        unary[set_] = 1
        return cls(n, low_bits, np.concatenate(low), np.packbits(unary, bitorder="little"), set_[::EVERY].astype("<u4"))

    def parts(self) -> list[np.ndarray]:
        return [self.low, self.high, self.places]

    def sizes(self) -> list[int]:
        return [self.low_bits, *(part.nbytes for part in self.parts())]

    @classmethod
    def read(cls, size: int, sizes: np.ndarray, data: bytes) -> EliasFano:
        low_bits, *lengths = map(int, sizes)
        cuts = np.cumsum([0, *lengths])
        low, high, places = (np.frombuffer(data[i:j], kind) for i, j, kind in zip(cuts[:-1], cuts[1:], ("u1", "u1", "<u4")))
        return cls(size, low_bits, low, high, places)

    def select(self, i: int) -> int:
        """The place of set bit ``i``: from the stored one before it, over at most a few bytes."""
        place = int(self.places[i // EVERY])
        first, left = place // 8, i % EVERY
        step = 64
        skipped = int(np.bitwise_count(self.high[first] & np.uint8((1 << place % 8) - 1)))
        left += skipped
        while True:
            counts = np.cumsum(np.bitwise_count(self.high[first : first + step]), dtype=np.int64)
            if counts[-1] > left:
                byte = int(np.searchsorted(counts, left, "right"))
                before = int(counts[byte - 1]) if byte else 0
                set_ = np.flatnonzero(np.unpackbits(self.high[first + byte : first + byte + 1], bitorder="little"))
                return 8 * (first + byte) + int(set_[left - before])
            first, left = first + step, left - int(counts[-1])

    def __getitem__(self, i: int) -> int:
        at = i * self.low_bits
        field = int.from_bytes(self.low[at // 8 : (at + self.low_bits + 7) // 8].tobytes(), "little") >> at % 8
        return (self.select(i) - i << self.low_bits) | field & (1 << self.low_bits) - 1

    def slice(self, first: int, end: int) -> np.ndarray:
        """Numbers ``first`` to ``end``, read in one go."""
        if first >= end:
            return np.zeros(0, np.uint64)
        start, last = self.select(first), self.select(end - 1)
        unary = np.unpackbits(self.high[start // 8 : last // 8 + 1], bitorder="little")[start % 8 :]
        high = np.flatnonzero(unary)[: end - first] + start - np.arange(first, end)
        at, stop = first * self.low_bits, end * self.low_bits
        bits = np.unpackbits(self.low[at // 8 : -(-stop // 8)], bitorder="little")[at % 8 :][: stop - at].reshape(end - first, self.low_bits)
        low = (bits.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(1, dtype=np.uint64)
        return (high.astype(np.uint64) << np.uint64(self.low_bits)) | low


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the name in it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


class TokenFile:
    """Reads documents of one file, at any place, without reading the rest."""

    def __init__(self, path: str):
        system, name = _located(path)
        self.file = system.open_input_file(name)
        size = self.file.size()
        footer = np.frombuffer(self.file.read_at(FOOTER.itemsize, size - FOOTER.itemsize), FOOTER)[0]
        if footer["magic"] != MAGIC:
            raise ValueError(f"not a token file: {path}")
        self.size, self.width = int(footer["documents"]), int(footer["width"])
        self.unnamed, self.smallest = int(footer["unnamed"]), int(footer["smallest"])
        at = int(footer["ids"]) * self.width
        ends, names = (int(footer[k][1:].sum()) for k in ("ends", "names"))
        self.ends = EliasFano.read(self.size, footer["ends"], self.file.read_at(ends, at))
        self.names = EliasFano.read(self.size - self.unnamed, footer["names"], self.file.read_at(names, at + ends))

    def ids(self, start: int, end: int) -> np.ndarray:
        """Token ids ``start`` to ``end`` of the file."""
        return np.frombuffer(self.file.read_at((end - start) * self.width, start * self.width), f"<u{self.width}")

    def document(self, i: int) -> np.ndarray:
        return self.ids(self.ends[i - 1] if i else 0, self.ends[i])

    def doc_ids(self, first: int, end: int) -> list[int | None]:
        """The ids of documents ``first`` to ``end``."""
        named = self.names.slice(max(0, first - self.unnamed), max(0, end - self.unnamed))
        return [None] * (end - first - len(named)) + [int(x) + self.smallest for x in named]


class PieceEncoder:
    """Token ids of texts, for a byte-level tokenizer that splits text as ``PIECES`` says.

    The ids of a piece do not depend on its neighbours, so the tokenizer's merge
    model sees each only once.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token["content"] for token in json.loads(definition)["added_tokens"]]
        self.find = regex.compile(PIECES).findall
        self.characters = _byte_characters()
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Unsigned 32-bit ids of a text."""
        if any(token in text for token in self.special):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        pieces = self.find(text)
        new = {*pieces}.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_PIECES:
            self.known.clear()
            new = {*pieces}
        for piece in new:
            written = piece.encode().decode("latin-1").translate(self.characters)
            self.known[piece] = array("I", [token.id for token in self.tokenizer.model.tokenize(written)]).tobytes()
        return b"".join(map(self.known.__getitem__, pieces))


def write(documents: DataFrame, tokenizer: str, folder: str, end: int = 0, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write the token ids of all ``documents`` (doc_id, text) to files in ``folder``.

    ``tokenizer`` is the path of a definition that the driver reads.  Documents go
    by ascending doc_id over all files, null first, those of one doc_id by text; a
    null text counts as empty, and each document ends with the id ``end``.  Returns
    one row per file: number (in order), path, documents, ids.  Only files named
    there count: a task that was tried twice may leave another.  An empty table
    gives no files.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    sizes = documents.agg(F.sum(F.octet_length("text")).alias("bytes"), F.count("*").alias("rows")).first()
    files = 1 + ((sizes["bytes"] or 0) + 8 * sizes["rows"]) // file_bytes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A Python worker runs many tasks, and each can use the pieces that the earlier ones encoded.
        shared = sys.modules.setdefault("souq_piece_encoders", types.ModuleType("souq_piece_encoders"))
        key = f"encoder_{zlib.crc32(definition.encode())}"
        if not hasattr(shared, key):
            setattr(shared, key, PieceEncoder(definition))
        encoder = getattr(shared, key)
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end + 1) <= 1 << 16 else 4
        number, last = TaskContext.get().partitionId(), np.uint32(end).tobytes()
        path = f"{folder.rstrip('/')}/{number:08d}-{uuid.uuid4().hex}.tokens"
        system, name = _located(path)
        system.create_dir(name.rpartition("/")[0], recursive=True)
        lengths, names = array("Q"), []
        with system.open_output_stream(name) as out:
            for batch in batches:
                names.append(batch.column("doc_id"))
                for text in batch.column("text"):
                    ids = np.frombuffer(encoder.encode(text.as_py() or "") + last, "<u4")
                    out.write(ids.astype(f"<u{width}").tobytes())
                    lengths.append(len(ids))
            named = pa.chunked_array(names, pa.int64()).drop_null().to_numpy()
            smallest = int(named[0]) if len(named) else 0
            ends = EliasFano.of(np.cumsum(np.frombuffer(lengths, np.uint64), dtype=np.uint64))
            ids = EliasFano.of(named.view(np.uint64) - np.uint64(smallest % (1 << 64)))
            for part in (*ends.parts(), *ids.parts()):
                out.write(part.tobytes())
            total = sum(lengths)
            footer = (MAGIC, width, total, len(lengths), len(lengths) - len(named), smallest, ends.sizes(), ids.sizes())
            out.write(np.array([tuple(footer)], FOOTER).tobytes())
        yield pa.RecordBatch.from_pydict({"number": [number], "path": [path], "documents": [len(lengths)], "ids": [total]})

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(run, "number long, path string, documents long, ids long").where("documents > 0"))


def read(files: DataFrame) -> DataFrame:
    """All documents of the ``files`` that ``write`` returned: doc_id, start (ids of all
    documents before it), ids (little-endian unsigned 32-bit numbers, with the end id).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
                file, at, first = TokenFile(path), 0, 0
                while first < file.size:
                    # As many documents as have about a million ids, at least one.
                    ends = file.ends.slice(first, min(first + READ_DOCUMENTS, file.size)).astype(np.int64)
                    ends = ends[: max(1, int(np.searchsorted(ends, at + READ_IDS, "right")))]
                    ids = file.ids(at, int(ends[-1])).astype("<u4")
                    texts = [part.tobytes() for part in np.split(ids, ends[:-1] - at)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(file.doc_ids(first, first + len(ends)), pa.int64()), pa.array(before + np.concatenate([[at], ends[:-1]])), pa.array(texts, pa.binary())],
                        ["doc_id", "start", "ids"])
                    at, first = int(ends[-1]), first + len(ends)

    # One row per file, so that the running sum over all of them is short.
    before = F.sum("ids").over(Window.orderBy("number")) - F.col("ids")
    placed = files.select("number", "path", before.alias("before"))
    return placed.repartitionByRange(max(1, files.count()), "number").select("path", "before").mapInArrow(run, "doc_id long, start long, ids binary")
