"""Toxicity by multiple-instance learning.

A document is a bag of sentences.  Each sentence gets a logistic score from the
words and word beginnings in it, and the document's score is their noisy-or:
one minus the chance that no sentence is toxic.  Sentences without a learned
feature add nothing to it, so that length alone makes no text toxic.  Only documents are labelled;
training on the noisy-or finds the sentences that make a document toxic, and
``locate`` returns them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souq.llm.tasks import add_columns, keep_rows
from souq.llm.text import LOWER, NOT_ALPHANUMERIC, Fingerprints, slices, text_of, words
from souq.session import stored

FEATURE_BITS = 20
#: Bytes at the start of a word that count as a feature of their own.
BEGINNINGS = (4, 5, 6)
SENTENCE_END = np.isin(np.arange(256), [*b".!?\n"])


@dataclass
class ToxicityModel:
    """A weight for every hashed feature, and the bias of a sentence."""

    weights: np.ndarray
    bias: float


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature, sentence and text of every word; sentences are numbered through the slice."""
    data = LOWER[data]
    starts, ends = words(data, offsets, NOT_ALPHANUMERIC)
    prints = Fingerprints(data)
    text = text_of(offsets, starts)
    sentence = np.cumsum(SENTENCE_END[data])[starts] + text if len(starts) else text
    found = [prints.of(starts, ends), *(prints.of(starts, np.minimum(starts + k, ends)) + np.uint64(k) for k in BEGINNINGS)]
    return (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.tile(sentence, len(found)), np.tile(text, len(found))


def _sentence_scores(model: ToxicityModel, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-odds of each sentence with words (minus infinity without a learned feature),
    its text and the feature rows' sentence numbers."""
    feature, sentence, text = _features(data, offsets)
    n = int(sentence.max()) + 1 if len(sentence) else 0
    weight = model.weights[feature]
    odds = np.where(np.bincount(sentence, weight != 0, n) > 0, model.bias + np.bincount(sentence, weight, n), -np.inf)
    owner = np.full(n, -1)
    owner[sentence] = text
    return odds, owner, sentence


def _noisy_or(odds: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    return -np.expm1(-np.bincount(owner, np.logaddexp(0, odds), n))


def _sampled(labels: DataFrame, most: int) -> tuple[DataFrame, np.ndarray]:
    """About ``most`` labels at most, the same on every run, and the share taken of each class.

    The rarer class gets at least a tenth of the sample, as far as it goes.
    """
    counts = np.zeros(2, np.int64)
    for row in labels.groupBy("toxic").count().collect():
        counts[row["toxic"]] = row["count"]
    taken = np.minimum(counts, most * np.maximum(counts / max(1, counts.sum()), 0.1))
    shares = taken / np.maximum(counts, 1)
    place = F.xxhash64("doc_id", F.lit("sample")) / F.lit(2.0**64) + 0.5
    return labels.where(place <= F.when(F.col("toxic") == 1, float(shares[1])).otherwise(float(shares[0]))), shares


def train(documents: DataFrame, labels: DataFrame, max_documents: int = 20_000, max_features: int = 4_096, steps: int = 400) -> ToxicityModel:
    """Fit a model on at most about ``max_documents`` labelled documents.

    ``documents``: doc_id, text; ``labels``: doc_id, toxic (rows with a null in
    either are ignored).  Tasks count in how many toxic and clean texts each
    feature occurs; the ``max_features`` that tell them apart best are kept,
    and the driver fits their weights.  Where labels are left out, each text counts
    for as many of its class as it stands for.  Without labelled texts, or with one
    class only, the model has no weights and scores every text low.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg((F.max("toxic") > 0).cast("long").alias("toxic"))
    sample, shares = _sampled(stored(labels), max_documents)
    # The sample is bounded, so texts stay where they are; both passes below read the few that it names.
    rows = stored(documents.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id"))
    size = 1 << FEATURE_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, size), np.int64)
        texts = np.zeros(2, np.int64)
        for batch in batches:
            toxic = batch.column("toxic").to_numpy() > 0
            texts += np.bincount(toxic, minlength=2)
            for first, end, data, offsets in slices(batch.column("text")):
                feature, _, text = _features(data, offsets)
                once = np.unique(text * size + feature)
                for label in (0, 1):
                    seen[label] += np.bincount(once[toxic[first:end][once // size] == label] % size, minlength=size)
        kept = np.flatnonzero(seen[1])
        yield pa.RecordBatch.from_pydict({"feature": np.append(kept, -1), "clean": np.append(seen[0][kept], texts[0]), "toxic": np.append(seen[1][kept], texts[1])})

    counts = rows.select("toxic", "text").mapInArrow(count, "feature long, clean long, toxic long").groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    totals = counts.where("feature = -1").collect()
    clean, toxic = (totals[0]["clean"], totals[0]["toxic"]) if totals else (0, 0)
    model = ToxicityModel(np.zeros(size, np.float32), -12.0)
    if not clean or not toxic:
        return model
    lift = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    best = counts.where("feature >= 0 and toxic >= 3").select("feature", (lift * F.sqrt("toxic")).alias("lift")).where("lift > 3").orderBy(F.desc("lift"), "feature").limit(max_features).toPandas()
    number = np.full(size, -1)
    number[best["feature"].to_numpy(np.int64)] = np.arange(len(best))

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy() > 0
            ids = batch.column("doc_id")
            for first, end, data, offsets in slices(batch.column("text")):
                feature, sentence, text = _features(data, offsets)
                kept = number[feature] >= 0
                order = np.lexsort((sentence[kept], text[kept]))
                bounds = np.searchsorted(text[kept][order], np.arange(end - first + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(bounds), pa.array(x[kept][order])) for x in (number[feature], sentence)]
                yield pa.RecordBatch.from_arrays([ids[first:end], pa.array(toxic[first:end]), *lists], ["doc_id", "toxic", "features", "places"])

    found = rows.select("doc_id", "toxic", "text").mapInArrow(bags, "doc_id long, toxic boolean, features array<long>, places array<long>").orderBy("doc_id").toArrow()
    return _fit(model, best["feature"].to_numpy(np.int64), found, steps, shares)


def _fit(model: ToxicityModel, names: np.ndarray, bags: pa.Table, steps: int, shares: np.ndarray) -> ToxicityModel:
    """Gradient steps on the likelihood of the document labels under the noisy-or."""
    feature, place = (pc.list_flatten(bags[name]).to_numpy() for name in ("features", "places"))
    text = np.repeat(np.arange(len(bags)), pc.list_value_length(bags["features"]).to_numpy())
    _, sentence = np.unique(text * (place.max(initial=0) + 1) + place, return_inverse=True)
    n = int(sentence.max(initial=-1)) + 1
    owner = np.zeros(n, np.int64)
    owner[sentence] = text
    toxic = bags["toxic"].to_numpy().astype(bool)
    stands_for = 1 / shares[toxic.astype(int)]
    stands_for /= stands_for.mean()
    weights, bias = np.full(len(names), 1.0), -8.0
    speed, bias_speed = np.full(len(names), 1e-8), 1e-8
    for _ in range(steps):
        odds = bias + np.bincount(sentence, weights[feature], n)
        none = np.bincount(owner, np.logaddexp(0, odds), len(bags))
        pull = stands_for * np.where(toxic, 1 / np.expm1(np.clip(none, 1e-9, 500)), -1.0)
        slope = pull[owner] / (1 + np.exp(-odds))
        step = np.bincount(feature, slope[sentence], len(names)) / len(bags) - 1e-5 * weights
        bias_step = slope.sum() / len(bags)
        speed += step**2
        bias_speed += bias_step**2
        weights = weights + 0.3 * step / np.sqrt(speed)
        bias = min(-6.0, bias + 0.1 * bias_step / np.sqrt(bias_speed))
    model.weights[names] = weights
    model.bias = float(bias)
    return model


def _scores(column: pa.Array, model: ToxicityModel) -> np.ndarray:
    out = np.zeros(len(column))
    for first, end, data, offsets in slices(column):
        odds, owner, _ = _sentence_scores(model, data, offsets)
        out[first:end] = _noisy_or(odds[owner >= 0], owner[owner >= 0], end - first)
    return np.clip(out, 0, 1)


def score(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``score``, from 0 to 1; null, empty and wordless texts score 0."""
    return add_columns(documents, text, lambda column: {"score": _scores(column, model)}, "score double")


def without_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.3, text: str = "text") -> DataFrame:
    """The documents that score under ``threshold``, with all their columns."""
    return keep_rows(documents, text, lambda column: _scores(column, model) < threshold)


def locate(documents: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The offending sentences: doc_id, start and length in UTF-8 bytes, score, sentence."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for first, _, data, offsets in slices(batch.column("text")):
                odds, owner, _ = _sentence_scores(model, data, offsets)
                number = np.cumsum(SENTENCE_END[data]) - SENTENCE_END[data] + text_of(offsets, np.arange(len(data)))
                bad = np.flatnonzero((owner >= 0) & (odds >= np.log(threshold / (1 - threshold))))
                starts, ends = np.searchsorted(number, bad), np.searchsorted(number, bad, "right")
                yield pa.RecordBatch.from_pydict({
                    "doc_id": ids.take(pa.array(first + owner[bad])), "start": starts - offsets[owner[bad]], "length": ends - starts,
                    "score": 1 / (1 + np.exp(-odds[bad])), "sentence": [bytes(data[i:j]).decode(errors="replace") for i, j in zip(starts, ends)],
                })

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, start long, length long, score double, sentence string")
