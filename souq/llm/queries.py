"""The corpus operators applied to a snapshot's tables with production settings."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souq.llm import language, mixing, near_duplicates, packing, permutation, repeats, scoring, token_files, toxicity, urls, voronoi
from souq.llm.tasks import fold
from souq.session import checkpoint_dir


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, from labels of three folds in four."""
    documents = _read(spark, folder, "documents").select("doc_id", "text", (fold("doc_id", 4) == 2).alias("held_out"))
    model = toxicity.train(documents.where("not held_out"), _read(spark, folder, "labels"))
    return toxicity.score(documents, model).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two folds in three."""
    documents = _read(spark, folder, "documents").select("doc_id", "text", "lang", (fold("doc_id", 3) == 1).alias("held_out"))
    model = language.train(documents.where("not held_out"))
    return language.identify(documents.drop("lang"), model)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document, learned from six folds in seven."""
    documents = _read(spark, folder, "documents").select("doc_id", "text", (fold("doc_id", 7) == 2).alias("held_out"))
    return scoring.score(documents, scoring.train(documents.where("not held_out")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.tokenized(_read(spark, folder, "documents"), tokenizer, 4_096), 4_096)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix of the sources weighted 1, 2, 3 in turn."""
    documents = _read(spark, folder, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    return mixing.mix(documents).select("doc_id", "size", "source_size", "target", "taken")


def highest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 highest integer inner products of every 50th vector, exactly."""
    return voronoi.search(_read(spark, folder, "embeddings").select("vec_id", "embedding"), "vec_id % 50 = 0", 5)


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 nearest vectors of every 20th vector."""
    return permutation.search(_read(spark, folder, "embeddings").select("vec_id", "embedding"), "vec_id % 20 = 0", 20)


#: Host, path and verdict.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict on every page's URL."""
    return urls.judge(_read(spark, folder, "pages").select("page_id", "url"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicates.components(_read(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once all copies of repeated 400-byte strings are gone."""
    found = repeats.remove_repeats(_read(spark, folder, "documents"), 400, keep_first=False)
    removed = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda a, b: a + b)
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
                        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def token_files_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids, written to binary files and read back from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = token_files.write(_read(spark, folder, "documents"), tokenizer, f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}")
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return token_files.read(files).select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
