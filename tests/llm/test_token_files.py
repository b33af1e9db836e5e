"""Token files: exact round trips, also of single documents and odd ids."""

import os

import numpy as np
import pytest

from souq.llm import token_files

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.parametrize(("n", "most"), [(1, 0), (5, 5), (2_000, 100), (70_000, 10**9), (3_000, 2**62)])
def test_elias_fano_finds_every_number(n, most):
    numbers = np.sort(np.random.default_rng(n).integers(0, most + 1, n)).astype(np.uint64)
    made = token_files.EliasFano.of(numbers)
    read = token_files.EliasFano.read(n, np.array(made.sizes()), b"".join(p.tobytes() for p in made.parts()))
    assert (read.slice(0, n) == numbers).all() and (read.slice(n // 3, n // 2) == numbers[n // 3 : n // 2]).all()
    assert all(read[i] == numbers[i] for i in range(0, n, 1 + n // 500))
    assert sum(p.nbytes for p in read.parts()) <= n * (3.2 + np.log2(1 + most / n)) / 8 + 8


def test_files_give_back_every_document(spark, scratch):
    from tokenizers import Tokenizer

    texts = [None, "", "One  two\n\n three's 12 ½ é", "<|endoftext|> inside", "again again", "again again", "word " * 60_000, " \t"]
    ids = [7, -(2**62), None, 3, 5, 5, 2**62, None]
    documents = spark.createDataFrame([(i, t, 0) for i, t in zip(ids, texts)], "doc_id long, text string, start long")
    files = token_files.write(documents, TOKENIZER, scratch, file_bytes=1_000)
    assert files.count() > 1
    order = sorted(range(len(ids)), key=lambda k: (ids[k] is not None, ids[k] or 0, texts[k] or ""))
    encode = Tokenizer.from_file(TOKENIZER).encode
    want, at = [], 0
    for k in order:
        tokens = [*encode(texts[k] or "", add_special_tokens=False).ids, 0]
        want.append((ids[k], at, tokens))
        at += len(tokens)
    found = [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read(files).orderBy("start").collect()]
    assert found == want
    one_by_one = []
    for f in files.orderBy("number").collect():
        file = token_files.TokenFile(f.path)
        one_by_one += [file.document(i).tolist() for i in range(file.size)]
    assert one_by_one == [tokens for *_, tokens in want]


def test_no_documents_give_no_files(spark, scratch):
    files = token_files.write(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER, scratch)
    assert files.count() == 0 and token_files.read(files).count() == 0
