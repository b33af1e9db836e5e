"""Corpus operators against brute force, round trips and held-out accuracy, on
small tables made up here: nulls, empty and very long texts, ties, repeated rows,
empty tables and columns with clashing names."""

import collections
import hashlib
import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from souq.llm import language, mixing, near_duplicates, packing, permutation, repeats, scoring, toxicity, urls, voronoi
from souq.llm.queries import URL_RULES

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def invented_words(seed, n, syllables=("ka", "lo", "mi", "ru", "te", "so")):
    r = random.Random(seed)
    return ["".join(r.choices(syllables, k=r.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    base = invented_words(1, 120)
    near = [*base[:60], "changed", *base[61:]]
    passage = " ".join(invented_words(2, 90))
    rows = [None, "", " \t\n", "word", "WORD ", "two words", " ".join(base), " ".join(base).upper(), " ".join(near), "x" * 900, "é" * 450]
    rows += [f"{' '.join(invented_words(s, 40))} {passage} {' '.join(invented_words(s + 50, 30))}" for s in range(10, 16)]
    rows += [" ".join(invented_words(99, 20_000)), " ".join(base)]
    return rows


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en", f"s{i % 3}" if i % 4 else None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]], DOCUMENTS).withColumn("chunk", F.lit("another"))


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


def shingle_set(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_equal_all_pairs(documents, nothing, texts):
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.components(documents).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert near_duplicates.components(nothing).count() == 0


def test_blocks_of_a_family_find_the_links_between_them():
    sets = [np.arange(i, i + 100, dtype=np.uint64) for i in range(0, 40, 4)]
    blocks = np.array([0, 1] * 5)
    whole = near_duplicates._connect(sets, None, 75)
    assert len(whole) == len(sets) - 1
    assert all(blocks[a] != blocks[b] for a, b in near_duplicates._connect(sets, blocks, 75))


@pytest.mark.parametrize("keep_first", [True, False])
def test_repeats_equal_every_window(documents, nothing, texts, keep_first):
    texts = [*texts, texts[-1]]
    data = [(t or "").encode() for t in texts]
    times = collections.Counter(b[k : k + 200] for b in data for k in range(len(b) - 199))
    before = set()  # so small a corpus is one chunk, whose order is that of the ids
    for row, raw in zip(repeats.remove_repeats(documents, 200, keep_first).orderBy("doc_id", F.desc(F.size("starts"))).collect(), data):
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - 199):
            string = raw[k : k + 200]
            if string in before if keep_first else times[string] > 1:
                gone[k : k + 200] = True
            before.add(string)
        assert hashlib.sha256(row.kept).digest() == hashlib.sha256(np.frombuffer(raw, np.uint8)[~gone].tobytes()).digest()
        assert row.n_bytes == len(raw) and sum(row.ends) - sum(row.starts) == gone.sum()
    assert repeats.remove_repeats(nothing).count() == 0


def test_pipeline_cuts_repeated_passages_of_over_50_words(spark):
    passage = " ".join(w[:5] for w in invented_words(7, 55, ("kalor", "mirut", "tesol")))
    assert 250 <= len(passage) < 400
    rows = [(i, f"{' '.join(invented_words(i + 300, 40))} {passage} {' '.join(invented_words(i + 400, 40))}", "en", "s", 0) for i in range(3)]
    kept = corpus_pipeline.cut_repeats(spark, spark.createDataFrame(rows, DOCUMENTS), "").collect()
    assert len(kept) == 3 and sum(passage in r.text for r in kept) == 1


def test_packing_round_trip(documents, nothing, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = packing.tokenized(documents, TOKENIZER, 512, keep_ids=True)
    packed = packing.pack(pieces, 512, partition_pieces=40).collect()
    whole = collections.defaultdict(bytes)
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        assert r.ids_crc32 == zlib.crc32(r.ids) and r.length == len(r.ids) // 4
        whole[r.doc_id] += r.ids if r.doc_id != len(texts) - 1 else b""
    for i, text in enumerate(texts[:-1]):
        assert whole[i] == np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], np.uint32).tobytes()
    sequences = collections.defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == np.cumsum([0, *(n for _, n in parts)])[:-1].tolist() and sum(n for _, n in parts) <= 512
    assert packing.pack(packing.tokenized(nothing, TOKENIZER, 512), 512).count() == 0


def test_lower_bound_never_exceeds_what_is_needed():
    r = np.random.default_rng(3)
    for _ in range(50):
        lengths = r.integers(1, 101, 60)
        assert -(-lengths.sum() // 100) <= packing.lower_bound(lengths, 100) <= len(packing.best_fit(lengths, 100)[2])
    assert packing.lower_bound(np.array([51] * 7), 100) == 7


def test_mix_meets_its_targets(spark, nothing):
    rows = [(i, None if i % 10 == 0 else f"s{i % 10 % 4}", (i * 37) % 400) for i in range(3_000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = mixing.mix(table, shard_words=50_000).toPandas()
    assert found.equals(mixing.mix(table, shard_words=50_000).toPandas())
    assert ((found.taken >= 0) & (found.taken <= 3 * found["size"])).all()
    by = found.fillna({"source": "~"}).groupby("source").agg(taken=("taken", "sum"), target=("target", "first"), size=("size", "sum"))
    assert np.allclose(by.taken, by.target, rtol=0.01) and np.isclose(by.target.sum(), by["size"].sum())
    free = by[by.target < 3 * by["size"] - 1e-6]
    weights = dict(zip(["s0", "s1", "s2", "s3", "~"], [1, 2, 3, 1, 2]))
    assert np.ptp([t / weights[s] for s, t in free.target.items()]) < 1e-6
    assert mixing.mix(nothing.withColumn("size", F.lit(0).cast("long"))).count() == 0


def vectors(spark, n=600):
    x = np.random.default_rng(5).normal(size=(n, 8))
    x[7] = x[3]
    x[20:40] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(n, None), (n + 50, []), (n + 100, [1.0, None] + [0.0] * 6), (n + 150, [float("nan")] * 8), (n + 200, [float("inf")] + [0.0] * 7)]
    return x, spark.createDataFrame([*rows, rows[5], *odd], "vec_id long, embedding array<double>")


def test_voronoi_search_is_exact(spark):
    x, table = vectors(spark)
    whole = np.floor(256 * x)
    found = collections.defaultdict(list)
    for r in voronoi.search(table, "vec_id % 50 = 0", 5, group_queries=3).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert set(found) == set(range(0, 600, 50))
    for q, got in found.items():
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(600), -score)) if i != q][:5]
        assert got == [(i, int(score[i])) for i in best]


def test_permutation_index_recall(spark):
    x, table = vectors(spark)
    found = permutation.search(table, "vec_id % 20 = 0", 20, least_reranked=120).toPandas()
    hits = 0
    for q, got in found.groupby("query_id"):
        best = [i for i in np.lexsort((np.arange(600), -(x @ x[q]))) if i != q][:20]
        hits += len(set(best) & set(got.vec_id))
        assert np.allclose(got.score, x[got.vec_id] @ x[q])
    assert found.query_id.nunique() == 30 and hits >= 0.9 * 600


@pytest.mark.parametrize("search", [voronoi.search, permutation.search])
def test_search_without_vectors(spark, search):
    assert search(spark.createDataFrame([], "vec_id long, embedding array<double>"), "vec_id % 2 = 0", 3).count() == 0


def test_url_rules(spark):
    pages = [
        (1, "http://a.com/x?y"), (2, "https://EXAMPLE.com/en/1#t"), (3, "http://m.www.example.com/en/"), (4, "http://notexample.com/en/"),
        (5, "http://a.net/es/1"), (6, "http://a.net"), (7, None), (8, "no scheme"), (9, ""), (10, "http://a.com"), (10, "http://a.com"),
    ]
    found = {r.page_id: r[1:] for r in urls.judge(spark.createDataFrame(pages, "page_id long, url string"), URL_RULES).collect()}
    assert found[1] == ("a.com", "/x", "com/", "allow")
    assert found[2] == ("example.com", "/en/1", "example.com/en/", "block")
    assert found[3][2:] == ("www.example.com/en/", "allow")
    assert found[4][2:] == ("com/", "allow")
    assert found[5][2:] == ("net/es/", "block")
    assert found[7] == found[8] == found[9] == ("", "", None, "allow")
    assert found[6][2] is None and found[10][:3] == ("a.com", "", None)


def test_url_model_tells_hosts_apart(spark):
    """Invented hosts: those without a rule resemble either kind of host with one."""
    good, bad = ["library", "gardens", "museum"], ["casinowin", "freebets", "luckyspin"]
    pages = [(i, f"http://{(good + bad)[i % 6]}{i}.{'com' if i % 6 < 3 else 'net'}/fr/p") for i in range(240)]
    pages += [(1_000 + i, f"http://{(good + bad)[i % 6]}{i}.org/fr/p") for i in range(60)]
    found = urls.judge(spark.createDataFrame(pages, "page_id long, url string"), URL_RULES).where("rule is null").toPandas()
    right = (found.page_id - 1_000) % 6 < 3
    assert len(found) == 60 and (right == (found.verdict == "allow")).mean() > 0.9


def test_scores_are_probabilities(documents, nothing, texts):
    """Word frequencies equal a plain count, and one more byte's chances sum to one."""
    learned = documents.withColumn("held_out", F.col("doc_id") % 3 == 0)
    model = scoring.train(learned.where("not held_out"))
    assert np.allclose((10 ** model.table).sum(1), 1, atol=1e-4)
    counts = collections.Counter()
    split = [[*(t or "").encode().lower().split(), None] for t in [*texts, texts[-1]]]
    ids = [*range(len(texts)), len(texts) - 1]
    for i, w in zip(ids, split):
        counts.update(w if i % 3 else [])
    total, distinct = sum(counts.values()), len(counts)
    for r in scoring.score(learned, model).collect():
        own = split[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (total + distinct + 1)) for w in own))
        assert r.score < 0
    assert scoring.score(nothing.withColumn("held_out", F.lit(False)), scoring.train(nothing)).count() == 0


def test_contexts_dealt_into_parts_score_like_one_tree(documents, texts, monkeypatch):
    monkeypatch.setattr(scoring, "PART_KEYS", 500)
    model = scoring.train(documents)
    assert model.parts > 3
    counts = model.counts.toPandas()
    tree = scoring._Tree(counts.key.to_numpy(), counts.n.to_numpy(), 0, scoring.DEPTH)
    table, _ = tree.weigh(np.array([[[0.0]], [[1.0]]]).repeat(63, 1), 0)
    assert np.allclose((10**table).sum(1), 1, atol=1e-4)
    for r in scoring.score(documents.withColumn("held_out", F.lit(False)), model).collect():
        data = np.frombuffer((texts[r.doc_id] or "").encode(), np.uint8)
        stream, bounds = scoring._stream(data, np.array([0, len(data)]))
        key, scored = scoring._keys(stream, bounds)
        chance = np.zeros(len(scored))
        scoring._look_up(key[scored], tree.contexts, table, 0, chance)
        assert r.score == pytest.approx((chance + model.within[stream[scored]]).sum(), rel=1e-4)


def test_rare_contexts_stay_however_large_the_corpus(spark):
    """A made-up name that occurs 12 times is as likely after its beginning in 4 MB of other text as in 40 KB."""
    gain = []
    for copies in (1, 100):
        rows = [(i, " ".join(invented_words(i % 10, 800)), False) for i in range(10 * copies)] + [(5_000 + i, "qvzxjwk", False) for i in range(12)]
        table = spark.createDataFrame([*rows, (9_000, "qvzxjwk", True), (9_001, "qvzxj", True)], "doc_id long, text string, held_out boolean")
        found = {r.doc_id: r.score for r in scoring.score(table, scoring.train(table.where("not held_out"))).where("held_out").collect()}
        gain.append(found[9_000])
    assert gain[1] > gain[0] - 4


def test_language_of_held_out_texts(spark, nothing):
    speech = {"aa": ("ka", "lo", "mi"), "bb": ("ug", "en", "sch"), "cc": ("ción", "ez", "que")}
    rows = [(i, " ".join(invented_words(i, 30, speech[x])), x) for i, x in enumerate(sorted(speech) * 40)]
    model = language.train(spark.createDataFrame(rows[:90], "doc_id long, text string, lang string"))
    odd = [(900, None, "aa"), (901, "", "aa"), (902, "12 34 !?", "aa"), (903, None, None)]
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame([*rows[90:], *odd], "doc_id long, text string, lang string"), model).collect()}
    assert all(found[i].lang_pred == x for i, _, x in rows[90:])
    assert {found[i].lang_pred for i, *_ in odd} == {language.UNKNOWN}
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language.identify(nothing, language.train(nothing)).count() == 0


def test_rare_languages_are_learned(spark):
    rows = [(i, "kalo miru", "aa") for i in range(2_000)] + [(5_000 + i, "schen ugen", "bb") for i in range(3)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), max_documents=40)
    assert set(model.languages) == {"aa", "bb"}


def test_toxic_sentences_are_found(spark, nothing):
    """Invented texts; one made-up insult stands in a sentence of every toxic one."""
    rows = []
    for i in range(300):
        sentences = [" ".join(invented_words(1_000 * i + s, 8)) for s in range(6)]
        if i % 3 == 0:
            sentences[i % 6] += f" blorgish{i % 2 * 'ly'} kalo"
        rows.append((i, ". ".join(sentences), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.where("doc_id < 200"), table.select("doc_id", "toxic"))
    tested = table.where("doc_id >= 200").select("doc_id", "text", "toxic").unionByName(spark.createDataFrame([(900, None, 0), (901, "", 0)], table.schema))
    assert all((r.score >= 0.3) == (r.toxic == 1) for r in toxicity.score(tested, model).collect())
    # Made-up clean sentences; only their number is unusual.
    long_ = spark.createDataFrame([(901, "the weather was fine. " * 50_000)], "doc_id long, text string")
    assert toxicity.score(long_, model).first().score < 0.3 and toxicity.without_toxic(long_, model).count() == 1
    found = toxicity.locate(tested, model).collect()
    assert {r.doc_id for r in found} == {i for i in range(200, 300) if i % 3 == 0} and all("blorgish" in r.sentence for r in found)
    assert toxicity.score(nothing, toxicity.train(nothing, table.select("doc_id", "toxic"))).count() == 0


def test_rare_toxic_texts_are_learned(spark):
    """Invented texts; a made-up insult stands in 6 of 3,000, of which a small sample is drawn."""
    rows = [(i, " ".join(invented_words(i, 8)) + " blorgish" * (i % 500 == 0), int(i % 500 == 0)) for i in range(3_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table, table.select("doc_id", "toxic"), max_documents=100)
    found = toxicity.score(table, model).where("score >= 0.3").select("doc_id").collect()
    assert {r.doc_id for r in found} == {i for i, _, toxic in rows if toxic}


def test_word_encoder_equals_the_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    # Made-up texts with unusual letters, digits, blanks and contractions.
    for text in ("", " \t\n", "It's o'clock'll 'd x's", "a.b,,c 12ab34 ١٢٣", "İstanbul ΟΔΟΣ é e\u0301 ﬁ 각", "x🙂🙂y \u200b \u00a0a\u2003b", "\x00a\x7f b\x1cc", "<|endoftext|> A", "word " * 5_000):
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text.encode()), np.uint32).tolist() == ids


def test_segments_hold_little_more_than_their_text():
    data = np.random.default_rng(1).integers(97, 123, 1 << 20).astype(np.uint8)
    offsets = np.arange(0, len(data) + 1, 1 << 14)
    repeats._Segments(data, offsets, 400)  # fills the tables that all slices share
    tracemalloc.start()
    kept = [repeats._Segments(data, offsets, 400) for _ in range(3)]
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < len(kept) * len(data)
