"""The pipeline from documents to sequences, and each of its stages on odd input.
All texts are made up for the test."""

import collections
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=60, syllables=("ka", "lo", "mi", "ru", "te", "so")):
    r = random.Random(seed)
    return " ".join("".join(r.choices(syllables, k=r.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A snapshot with near copies, a shared passage, toxic texts and odd rows."""
    shared = prose(500)
    rows = [(i, f"{prose(i)}. {prose(i + 100)}" + " blorgish" * (i % 5 == 0), "en", f"s{i % 3}", 0) for i in range(60)]
    rows += [(100 + i, f"� {prose(200 + i)} é{shared}é {prose(300 + i)} �", "en", "s1", 0) for i in range(3)]
    rows += [(200, rows[1][1], "en", "s1", 0), rows[1], (201, None, None, None, None), (None, "", None, "s0", 0), (202, prose(9, 30_000, ("ba", "di", "fu")), "en", None, 0)]
    path = str(tmp_path_factory.mktemp("snapshot"))
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(60)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_sequences_decode_to_the_texts_that_the_stages_kept(spark, folder):
    from tokenizers import Tokenizer

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder))
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode
    want = collections.Counter((r.doc_id, (*encode(r.text or "", add_special_tokens=False).ids, 1)) for r in docs.collect())
    sequences = collections.defaultdict(list)
    for r in corpus_pipeline.run(spark, folder).orderBy("sequence_id", "offset").collect():
        assert r.offset == sum(len(ids) for *_, ids in sequences[r.sequence_id])
        sequences[r.sequence_id].append((r.doc_id, r.start, tuple(np.frombuffer(r.ids, "<u4").tolist())))
    assert all(sum(len(ids) for *_, ids in s) <= corpus_pipeline.SEQUENCE_TOKENS for s in sequences.values())
    pieces = collections.Counter((doc, start, ids) for s in sequences.values() for doc, start, ids in s)
    size = corpus_pipeline.SEQUENCE_TOKENS
    assert pieces == sum((collections.Counter({(doc, at, ids[at : at + size]): n for at in range(0, len(ids), size)}) for (doc, ids), n in want.items()), collections.Counter())


def test_stages_take_effect(spark, folder):
    stages = dict(corpus_pipeline.STAGES)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = stages["toxicity"](spark, docs, folder)
    assert {r.doc_id for r in docs.exceptAll(clean).collect()} == set(range(0, 60, 5))
    single = stages["near copies"](spark, docs, folder)
    assert {r.doc_id for r in docs.exceptAll(single).collect()} <= {1, 200} and single.count() == docs.count() - 2
    cut = stages["repeated strings"](spark, docs.where("doc_id between 100 and 102"), folder)
    texts = [r.text for r in cut.collect()]
    assert sum(prose(500) in t for t in texts) == 1 and all(t.count("�") == 2 for t in texts)


@pytest.mark.parametrize("number", range(5))
def test_stages_on_no_and_odd_documents(spark, folder, number):
    name, stage = corpus_pipeline.STAGES[number]
    odd = [(None, None, None, None, None)] * 2 + [(1, "", None, "s", None), (1, "one", "en", "s", 3), (1, "one", "en", "s", 3), (2, " \t\n", "en", None, 3), (3, "é" * 900 + " é" * 90, "xx", "s", 0)]
    docs = spark.createDataFrame(odd, DOCUMENTS).withColumn("key", F.lit("another"))
    for given in (docs, docs.limit(0)):
        found = stage(spark, given, folder)
        assert (found.count() > 0) == (given is docs)
        assert name == "packing" or found.columns == docs.columns
