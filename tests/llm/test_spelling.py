"""Spelling variants against a comparison of all word pairs, on words made up here."""

import collections
import random
import re

import pytest

from souq.llm import spelling


def edits_one(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def expected(texts, ratio):
    n = collections.Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").encode().lower().decode()) if len(w) >= 7)
    n = {w: c for w, c in n.items() if c >= 2}
    near = {w: [v for v in n if edits_one(v, w)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.fixture(scope="module")
def texts():
    r = random.Random(5)
    words = ["".join(r.choices("abcé", k=r.randint(6, 10))) for _ in range(150)]
    # Many words with one beginning, and chains of ever more frequent forms.
    words += ["mmmmmm" + "".join(r.choices("xyzñ", k=r.randint(1, 4))) for _ in range(150)]
    texts = [" ".join(r.choices(words, k=200)) for _ in range(6)]
    chain = ["straight", "straigth", "straigh", "straightt", "traightt", "traighttu"]
    texts += [" ".join([w] * (2 * 4**i)) for i, w in enumerate(chain)]
    return [*texts, None, "", "§$%", "STRAIGHT, Élégants ÉLÉGANTS élégants Élégants", "x" * 50_000 + " " + "x" * 50_000, texts[0]]


@pytest.mark.parametrize("chunk_pairs", [4, 2_500])
def test_variants_equal_all_pairs(spark, texts, chunk_pairs, monkeypatch):
    monkeypatch.setattr(spelling.near_words, "__defaults__", (chunk_pairs,))
    documents = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n long")
    found = [tuple(r) for r in spelling.variants(documents, ratio=4).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(texts, 4)
    assert any(form and root != form for _, form, root, *_ in found)


def test_nothing_gives_nothing(spark):
    assert spelling.variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling.variants(spark.createDataFrame([(None,), ("",), ("short words",)], "text string")).count() == 0
