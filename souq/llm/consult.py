"""Corpus-wide counts for tasks that hold many keys.

Documents are dealt into chunks.  Each chunk asks once about each of its
distinct keys; keys are split into parts by their leading bits, and one task
answers a part: how often the key occurs in all chunks, and whether an earlier
chunk has it.  Questions and answers travel as packed arrays, so a key costs a
few bytes, and a key that very many texts share is asked once per chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 16 << 20
QUESTIONS = "chunk long, part long, keys binary, counts binary"


def deal(documents: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, int]:
    """Add ``chunk``, about ``chunk_bytes`` of text each, and the number of bits that
    split the keys into as many parts."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = 1 + size // chunk_bytes
    return documents.withColumn("chunk", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(chunks))), int(chunks - 1).bit_length()


def pack(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, byte by byte of all of them: the high bytes are
    mostly zero, which shuffles compress away."""
    steps = np.diff(keys, prepend=keys.dtype.type(0))
    return steps.view(np.uint8).reshape(len(keys), -1).T.tobytes()


def unpack(packed: bytes, kind: type) -> np.ndarray:
    steps = np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.cumsum(np.ascontiguousarray(steps.T).view(kind).ravel(), dtype=kind)


def questions(chunk: int, keys: np.ndarray, bits: int, width: int = 8) -> pa.Table:
    """Rows that ask about ``keys``, which may repeat.

    ``width`` 4 keeps only the 32 bits after the part's: smaller, and right for
    uses where a key that seems to occur elsewhere does no harm.
    """
    keys, counts = np.unique(keys, return_counts=True)
    parts = (keys >> np.uint64(63)) >> np.uint64(63) if bits == 0 else keys >> np.uint64(64 - bits)
    bounds = np.searchsorted(parts, np.arange((1 << bits) + 1))
    packed = ((keys << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32) if width == 4 else keys
    rows = [(p, pack(packed[i:j]), np.minimum(counts[i:j], 1 << 31).astype(np.uint32).tobytes()) for p, (i, j) in enumerate(zip(bounds[:-1], bounds[1:])) if i < j]
    part, sent, n = zip(*rows) if rows else ((), (), ())
    return pa.table({"chunk": pa.array([chunk] * len(rows), pa.int64()), "part": pa.array(part, pa.int64()), "keys": pa.array(sent, pa.binary()), "counts": pa.array(n, pa.binary())})


def answers(asked: DataFrame, width: int = 8) -> DataFrame:
    """chunk, part, totals and earlier: packed arrays in the order of the keys asked."""
    kind = np.uint64 if width == 8 else np.uint32

    def answer(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("chunk")
        sent = [unpack(x.as_py(), kind) for x in table.column("keys")]
        counts = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in table.column("counts")])
        _, first, where = np.unique(np.concatenate(sent), return_index=True, return_inverse=True)
        totals = np.minimum(np.bincount(where, counts), (1 << 32) - 1).astype(np.uint32)[where]
        earlier = first[where] != np.arange(len(where))
        cuts = np.cumsum([len(x) for x in sent])[:-1]
        return pa.table({
            "chunk": table.column("chunk"), "part": table.column("part"),
            "totals": pa.array([x.tobytes() for x in np.split(totals, cuts)], pa.binary()), "earlier": pa.array([x.tobytes() for x in np.split(earlier, cuts)], pa.binary()),
        })

    return asked.groupBy("part").applyInArrow(answer, "chunk long, part long, totals binary, earlier binary")


class Answers:
    """What a chunk was told about its keys."""

    def __init__(self, keys: np.ndarray, table: pa.Table):
        table = table.combine_chunks().sort_by("part")
        self.keys = np.unique(keys)
        self.totals = np.frombuffer(b"".join(x.as_py() for x in table.column("totals")), np.uint32)
        self.earlier = np.frombuffer(b"".join(x.as_py() for x in table.column("earlier")), bool)

    def of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.keys, keys)
        return self.totals[at], self.earlier[at]
