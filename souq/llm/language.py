"""Language identification by the nearest centroid.

A text is a vector of hashed three-byte sequences of its words, weighted by
TF-IDF and normalised.  Each language has several centroids, found by
clustering its training vectors by cosine.  A text gets the language of its
nearest centroid, or ``und`` when that is farther than ``max_distance``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souq.llm.tasks import add_columns
from souq.llm.text import LOWER, slices, text_of

DIMENSIONS = 4_096
UNKNOWN = "und"
#: White space, digits and ASCII punctuation: they say nothing of a language.
_OTHER = ~np.isin(np.arange(256), [*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)])


@dataclass
class LanguageModel:
    """Unit centroids, the language of each, and the weight of each dimension."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray


def _frequencies(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Damped counts of three-byte sequences; a word's edges count as blanks."""
    rows = len(offsets) - 1
    letters = np.where(_OTHER[data], 32, LOWER[data]).astype(np.int64)
    padded = np.full(len(data) + 2 * rows, 32)
    padded[np.arange(len(data)) + 2 * text_of(offsets, np.arange(len(data))) + 1] = letters
    left, middle, right = padded[:-2], padded[1:-1], padded[2:]
    owner = text_of(offsets + 2 * np.arange(rows + 1), np.arange(1, len(padded) - 1))
    kept = middle != 32
    hashed = (((left << 16 | middle << 8 | right) * 0x9E3779B1) & 0xFFFFFFFF) >> 20
    counts = np.bincount(owner[kept] * DIMENSIONS + hashed[kept], minlength=rows * DIMENSIONS)
    return np.log1p(counts).astype(np.float32).reshape(rows, DIMENSIONS)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-12)


def train(documents: DataFrame, max_documents: int = 6_000, clusters: int = 4, rounds: int = 10) -> LanguageModel:
    """Fit centroids on at most about ``max_documents`` texts with a known language,
    shared out evenly among the languages; one with fewer texts than its share gives all.

    ``documents``: doc_id, text, lang; rows with a null text or lang are ignored.
    """
    known = documents.select("doc_id", "text", "lang").where("text is not null and lang is not null")

    sizes = known.groupBy("lang").agg(F.count("*").alias("size"))
    share = max_documents / max(1, sizes.count())
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000_000)) * F.col("size") < share * 1_000_000_000
    chosen = known.join(F.broadcast(sizes), "lang").where(drawn).select("doc_id", "text", "lang")

    def compute(column: pa.Array) -> dict[str, list[bytes]]:
        return {"vector": [x.astype(np.float16).tobytes() for *_, data, offsets in slices(column) for x in _frequencies(data, offsets)]}

    sample = add_columns(chosen, "text", compute, "vector binary").orderBy("lang", "doc_id", F.crc32("vector")).toPandas()
    vectors = np.frombuffer(b"".join(map(bytes, sample["vector"])), np.float16).reshape(-1, DIMENSIONS).astype(np.float32)
    idf = np.log((1 + len(vectors)) / (1 + (vectors > 0).sum(0))).astype(np.float32) + 1
    vectors = _unit(vectors * idf)
    languages, centroids = [], []
    for language in sorted(set(sample["lang"])):
        own = vectors[(sample["lang"] == language).to_numpy()]
        own = own[own.any(1)]
        if not len(own):
            continue
        centres = own[np.linspace(0, len(own) - 1, min(clusters, len(own))).astype(int)]
        for _ in range(rounds):
            nearest = (own @ centres.T).argmax(1)
            centres = _unit(np.stack([own[nearest == k].sum(0) if (nearest == k).any() else centres[k] for k in range(len(centres))]))
        languages += [language] * len(centres)
        centroids.append(centres)
    return LanguageModel(languages, np.concatenate([*centroids, np.zeros((0, DIMENSIONS), np.float32)]), idf)


def identify(documents: DataFrame, model: LanguageModel, text: str = "text", max_distance: float = 1.0) -> DataFrame:
    """Replace ``text`` by ``lang_pred`` and ``score``, the cosine to the nearest centroid.

    Texts that are null, hold no letter or are farther than ``max_distance``
    (one minus the cosine) get ``und``, and so does every text if no language
    was learned.
    """
    names = np.array([*model.languages, UNKNOWN], object)

    def compute(column: pa.Array) -> dict[str, np.ndarray]:
        best, near = np.full(len(column), len(names) - 1), np.zeros(len(column))
        if len(names) > 1:
            for first, end, data, offsets in slices(column):
                cosine = _unit(_frequencies(data, offsets) * model.idf) @ model.centroids.T
                best[first:end], near[first:end] = cosine.argmax(1), cosine.max(1)
            best[1 - near > max_distance] = len(names) - 1
        return {"lang_pred": names[best], "score": np.clip(near, 0, 1)}

    lettered = documents.withColumn("_lettered", F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    found = add_columns(lettered, text, compute, "lang_pred string, score double")
    return found.withColumns({
        "lang_pred": F.when(F.col("_lettered"), F.col("lang_pred")).otherwise(UNKNOWN),
        "score": F.when(F.col("_lettered"), F.col("score")).otherwise(0.0),
    }).drop("_lettered")
