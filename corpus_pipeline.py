"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, and its result is
written before the next one starts.  Documents are told apart by all their
columns, so repeated ids do no harm; rows that are equal throughout count as
copies of one document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souq.llm import mixing, near_duplicates, packing, repeats, toxicity
from souq.session import stored

SEQUENCE_TOKENS = 4_096
#: Nearly every passage of over 50 words has so many bytes.
REPEATED_BYTES = 250


def _keyed(docs: DataFrame) -> DataFrame:
    """Two numbers that tell distinct rows apart, and the row itself.  Where the first one
    is the same for different rows, the second keeps both of them."""
    return docs.select(F.xxhash64(*docs.columns).alias("key"), F.xxhash64(F.lit("second"), *docs.columns).alias("key2"), F.struct(*docs.columns).alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic, by a model of the labelled ones."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.without_toxic(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    rows = _keyed(docs)
    groups = near_duplicates.components(rows.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text")))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    return rows.join(first, "key", "left_semi").dropDuplicates(["key", "key2"]).select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of long strings; those with nothing left go."""
    rest = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    found = repeats.remove_repeats(docs.select("doc_id", "text", F.struct(*rest, F.col("n_chars")).alias("row")), REPEATED_BYTES, carry=("row",), whole_characters=True)
    kept = found.where("n_bytes = 0 or octet_length(kept) > 0").select("doc_id", F.col("kept").cast("string").alias("text"), "row.*")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of the sources: a document occurs as often as it is taken, and the
    part of one that is taken in part is its beginning."""
    rows = _keyed(docs)
    sizes = rows.select(F.col("key").alias("doc_id"), F.col("row.source").alias("source"), F.col("row.text").alias("text"))
    mixed = mixing.mix(sizes.select("doc_id", "source", mixing.word_count("text").alias("size")))
    taken = mixed.groupBy(F.col("doc_id").alias("key")).agg(F.sum("taken").alias("taken"), F.first("size").alias("size")).where("taken > 0")
    times = rows.join(taken, "key").dropDuplicates(["key", "key2"]).withColumn("copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")))))
    words = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    start = F.array_join(F.slice(F.split("row.text", rf"(?<=[{mixing.BLANKS}])(?=[^{mixing.BLANKS}])"), F.lit(1), words.cast("int")), "")
    text = F.when(words < F.col("size"), start).otherwise(F.col("row.text"))
    return times.select("row.*", text.alias("_text")).withColumns({"text": F.col("_text"), "n_chars": F.length("_text").cast("long")}).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token ids and their places in the training sequences.

    A sequence is the ``ids`` (little-endian unsigned 32-bit numbers) of all rows with
    its sequence_id, by ascending offset.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.tokenized(docs, tokenizer, SEQUENCE_TOKENS, keep_ids=True)
    pieces = stored(pieces.withColumn("number", F.monotonically_increasing_id()))
    # Only lengths are packed, so that no task holds the tokens of many pieces.
    places = packing.pack(pieces.select("number", "length"), SEQUENCE_TOKENS)
    return pieces.join(places.drop("length"), "number").drop("number")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated strings", cut_repeats),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a snapshot."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
