"""Near duplicates and repeats against brute-force versions on invented texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from stridekit.llm.components import connected_components
from stridekit.llm.embedding_duplicates import near_duplicate_vectors
from stridekit.llm.near_duplicates import near_duplicates
from stridekit.llm.repeated_bytes import remove_repeated_bytes
from stridekit.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, content int, rows string"  # the last two clash with internal names
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented_texts():
    """Made-up word sequences with copies, edited copies, shared passages and odd rows."""
    rng = random.Random(5)
    words = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(400)]
    draw = lambda n: [rng.choice(words) for _ in range(n)]
    passage = draw(60)
    texts = [None, "", "  \n", "one", "One", "a b", "Was " * 300, "na " * 90]
    for _ in range(6):
        base = draw(rng.randint(50, 300))
        texts.append(" ".join(base))
        for edits in (0, 1, 3, 12, 40):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(("  " if edits == 1 else " ").join(copy))
        texts.append(" ".join(draw(30) + passage + draw(30)))
    return list(enumerate(texts, start=3))


@pytest.fixture(scope="module")
def texts():
    return invented_texts()


def frame(spark, rows):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], SCHEMA).repartition(3)


def components(ids, linked):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: root(i) for i in ids}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(spark, texts, size):
    sets = {}
    for i, text in texts:
        w = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    alike = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    expected = components(sorted(sets), alike)
    rows = near_duplicates(frame(spark, texts), shingle_words=size).collect()
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in rows)


def test_repeated_passages(spark, texts):
    words = {i: WORD.findall(t or "") for i, t in texts}
    seen = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    for r in remove_repeated_passages(frame(spark, texts)).collect():
        w = words[r.doc_id]
        gone = {k + j for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for j in range(35)}
        assert (r.n_words, r.n_removed) == (len(w), len(gone))
        assert r.kept == " ".join(x for k, x in enumerate(w) if k not in gone)


def test_repeated_bytes(spark, texts):
    seen, expected = set(), {}
    for i, text in sorted(texts):
        data = (text or "").encode()
        gone = set()
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(data[k : k + 100])
        spans = sum(k - 1 not in gone for k in gone)
        expected[i] = (len(data), len(gone), spans, bytes(b for k, b in enumerate(data) if k not in gone))
    rows = remove_repeated_bytes(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == expected


def test_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    x = np.concatenate([centres + rng.normal(scale=s, size=centres.shape) for s in (0, 0.05, 0.1, 0.2)] + [centres[:3]])
    rows = [(i, [float(v) for v in row], i % 12 % 2) for i, row in enumerate(x)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [1.0, None], 0), (904, rows[0][1], None), (905, [], 1)]
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = lambda a, b: rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.98
    ids = range(len(rows))
    assert {i: found[i].component_id for i in ids} == components(ids, close)
    assert {i: found[i].n_links for i in ids} == {a: sum(a != b and close(a, b) for b in ids) for a in ids}
    assert all(found[i].n_links == 0 and found[i].component_id == i for i, *_ in odd)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (200, None)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.vertex: r.component for r in rows} == {**{i: 1 for i in range(1, 41)}, **{100 + i: 100 for i in range(30)}}


def test_components_of_a_large_star_with_arms(spark):
    """A vertex with most of the links, whose neighbours are dealt into several lists."""
    links = [(5000, i) for i in range(5001, 15000)] + [(i, i + 20000) for i in range(5001, 7000)] + [(26999, 3)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.component for r in rows} == {3} and len(rows) == len(links) + 1


def test_empty_tables_and_repeated_rows(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    for operator in (near_duplicates, remove_repeated_passages, remove_repeated_bytes):
        assert operator(nothing).count() == 0
        assert operator(frame(spark, [(1, "same text"), (1, "same text"), (None, "same text"), (None, None)])).count() == 4
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
