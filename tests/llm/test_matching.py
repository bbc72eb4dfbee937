"""Joins, searches and repeat removal against brute force, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from quarry.llm import graphs, repeats, similar_sets, vector_search


def _groups(texts, size, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a & b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return {i: (len(s), x) for i, (s, x) in enumerate(zip(sets, label, strict=True))}


@pytest.mark.parametrize(("size", "percent", "tile_bytes"), [(3, 90, 24_000_000), (5, 80, 2_000)])
def test_similar_documents(spark, size, percent, tile_bytes):
    rng = random.Random(size)
    texts = ["", None, " \n ", "Same Two", "same two"]
    for _ in range(25):
        base = [f"w{rng.randrange(300)}" for _ in range(rng.choice([1, 4, 12, 40, 200]))]
        for _ in range(rng.randrange(1, 7)):
            copy = list(base)
            for _ in range(rng.randrange(len(copy) // 45 + 1)):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(300)}"
            texts.append(rng.choice([" ", " \n"]).join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(4)
    found = similar_sets.similar_documents(docs, shingle_words=size, percent=percent, tile_bytes=tile_bytes).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _groups(texts, size, percent)


def test_copies_with_a_common_passage_stay_in_separate_blocks(spark, monkeypatch):
    """Texts made up for the test: six copies each of 40 texts that share one passage."""
    rng = random.Random(1)
    common = [f"c{i}" for i in range(60)]
    texts = [" ".join([*common, *(f"w{rng.randrange(10**6)}" for _ in range(60))]) for _ in range(40)] * 6
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    blocked = []

    def components(edges):
        blocked.append(edges.where("a != b").count())
        return graphs.components(edges)

    monkeypatch.setattr(similar_sets, "components", components)
    found = similar_sets.similar_documents(docs, shingle_words=3, percent=90).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 40 for i in range(240)}
    assert blocked[0] == 0


def test_one_document_per_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(1, text, "a"), (2, text + " end", "b"), (2, text + " end", "b"), (3, None, None), (None, text, "c"), (4, "other", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_shingles string")
    kept = similar_sets.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted(docs.where("doc_id is null or doc_id <> 2").collect(), key=str)
    assert similar_sets.keep_one_per_group(docs.limit(0)).count() == 0


def _cut(texts, length):
    counts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        yield len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone, strict=True) if not g)


@pytest.mark.parametrize("max_stretches", [50_000, 20])
def test_cut_repeats(spark, max_stretches):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdé") for _ in range(rng.randint(1, 6))) for _ in range(60)]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    shared = [prose(rng.randint(8, 50)) for _ in range(6)]
    texts = [prose(rng.randrange(40)) + rng.choice(shared)[rng.randrange(9) :] + prose(rng.randrange(20)) for _ in range(80)]
    texts += [*texts[:5], "a" * 300, "ab" * 150, "", None, "b" * 59, "c" * 60, texts[3][:70]]
    docs = spark.createDataFrame([(i, t, i, 0) for i, t in enumerate(texts)], "doc_id int, text string, `runs` int, `repeats` int").repartition(4)
    found = {r.doc_id: r.repeats for r in repeats.cut_repeats(docs, length=60, max_stretches=max_stretches).collect()}
    wanted = list(_cut([(t or "").encode() for t in texts], 60))
    assert [(found[i].n_bytes, found[i].n_removed, found[i].n_spans, bytes(found[i].kept)) for i in range(len(texts))] == wanted
    assert all(found[i].text == bytes(found[i].kept).decode(errors="ignore") for i in range(len(texts)) if found[i].n_spans == 0)
    empty = repeats.cut_repeats(docs.limit(0), length=60)
    assert empty.columns == ["doc_id", "text", "runs", "repeats"] and empty.count() == 0


def test_lines_repeated_inside_texts(spark):
    rng = random.Random(9)
    lines = [f"{rng.randrange(10**6)} is it." for _ in range(3)]
    texts = [f"{rng.random()} {rng.choice(lines) * rng.choice([1, 3, 9, 30])} {rng.random()}" * rng.choice([1, 1, 2]) for _ in range(60)]
    alone = "only here, over and over; " * 12
    for some in (texts, [alone], [alone, None, alone[3:90]]):
        docs = spark.createDataFrame(list(enumerate(some)), "doc_id int, text string").repartition(3)
        wanted = list(_cut([(t or "").encode() for t in some], 60))
        for most in (50_000, 5):
            found = {r.doc_id: r.repeats for r in repeats.cut_repeats(docs, length=60, max_stretches=most).collect()}
            assert [(found[i].n_bytes, found[i].n_removed, found[i].n_spans, bytes(found[i].kept)) for i in range(len(some))] == wanted


def test_repeated_stretches_survive_hash_collisions(monkeypatch):
    real = repeats.W.span_hashes
    calls = iter(range(10**9))

    def colliding(prefixes, starts, ends):
        return real(prefixes, starts, ends) & np.uint64(1 if next(calls) < 40 else 2**64 - 1)

    monkeypatch.setattr(repeats.W, "span_hashes", colliding)
    texts = [b"xxabcdefghijkl", b"yyabcdefghijzz"]
    owner, place = repeats.repeated_windows(texts, np.zeros(2, np.int64), np.array([4, 4]), np.array([5, 5]), 8)
    assert sorted(zip(owner.tolist(), place.tolist(), strict=True)) == [(i, at) for i in (0, 1) for at in (2, 3, 4)]


def test_top_k_products(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 6)).astype(np.float32)
    x[50:60] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [float("nan")] * 6), (902, [1.0, None] * 3), (None, [1.0] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.top_k_products(vectors.where("vec_id % 100 = 0"), vectors, block_rows=70, query_rows=2).collect()
    whole = np.floor(x.astype(float) * 1024).astype(int)
    for query in (0, 100, 200):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:10]
        mine = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert mine == [(n, i, scores[i]) for n, i in enumerate(best, start=1)]
    assert len(found) == 30


@pytest.mark.parametrize("factor", [1, 10**7])
def test_one_search_serves_many_queries(factor):
    rng = np.random.default_rng(3)
    ids, vectors = rng.permutation(2_000), rng.integers(-40, 40, (2_000, 5)) * factor
    vectors[:600] = vectors[0]
    index = vector_search.ImpactIndex(ids, vectors)
    asked, found, scores = index.search(ids[500:700], vectors[500:700], 7)
    expected = []
    for i in range(500, 700):
        exact = vectors @ vectors[i]
        expected += [(ids[i], ids[j], exact[j]) for j in np.lexsort((ids, -exact)) if j != i][:7]
    assert sorted(zip(asked, found, scores, strict=True)) == sorted(expected)
