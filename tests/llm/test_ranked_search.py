"""Ranked search against scoring every document for every query. All texts are made up."""

import math
import random
import re
from collections import Counter

import pytest

from stridekit.llm import ranked_search
from stridekit.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, score int, rank string", "item_id int, text string, doc_id long"  # some names clash


def terms_of(text):
    return TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def by_scoring_everything(docs, items, k=10):
    docs = [(i, Counter(terms_of(t))) for i, t in docs if i is not None]
    docs = [(i, c) for i, c in docs if c]
    n_docs, n_words = len(docs), sum(sum(c.values()) for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, c in docs:
            m = 100 - 90 + 90 * sum(c.values()) * n_docs // n_words
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms_of(text)) if c[t])
            if s > 0:
                scores.append((-s, i))
        found += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return found


def made_up(n_docs, seed):
    rng = random.Random(seed)
    words = [f"Wörd{i}" for i in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    draw = lambda n: " ".join(rng.choices(words, weights, k=n))
    docs = [(i, draw(rng.choice([1, 5, 40, 200]))) for i in range(n_docs)]
    docs += [(10_000 + i, docs[i % 7][1]) for i in range(40)] + [(-1, None), (-2, ""), (-3, " ?! "), (None, words[0]), (-4, "x" * 100_000)]
    rng.shuffle(docs)
    items = [(i, draw(rng.choice([1, 3, 30]))) for i in range(40)] + [(90, None), (91, "nowhere"), (92, "wörd0 WÖRD0 Wörd0")]
    return docs, items


@pytest.mark.parametrize("shard, terms", [(1 << 16, 200_000), (30, 150)])
def test_same_as_scoring_everything(spark, monkeypatch, shard, terms):
    """Also with many small shards and blocks of queries."""
    monkeypatch.setattr(ranked_search, "QUERY_TERMS_AT_ONCE", terms)
    docs, items = made_up(900, seed=shard)
    frame = spark.createDataFrame([(*d, 0, "x") for d in docs], DOCS).repartition(2)
    found = rank_documents(frame, spark.createDataFrame([(*i, 5) for i in items], ITEMS), shard_documents=shard).collect()
    assert sorted(tuple(r) for r in found) == by_scoring_everything(docs, items)


def test_skipping_loses_nothing():
    """Shards searched in small strips, with few and with many matching documents."""
    import numpy as np

    rng = np.random.default_rng(4)
    for n_docs in (1, 50, 6000):
        sizes = [max(1, int(n_docs * s)) for s in (1, 0.7, 0.5, 0.2, 0.01, 0.001)]
        docs = [np.sort(rng.choice(n_docs, s, replace=False)) for s in sizes]
        term = np.repeat(np.arange(len(docs)), sizes)
        doc = np.concatenate(docs)
        score = rng.integers(1, 50, len(doc)) * (term + 1)
        shard = ranked_search.Shard(n_docs, doc, term, score, len(docs))
        for terms in ([0], [0, 1, 2], [5, 3, 0], [0, 1, 2, 3, 4, 5]):
            chosen = np.isin(term, terms)
            total = np.bincount(doc[chosen], score[chosen], minlength=n_docs).astype(int)
            for floor in (1, 60, 10**6):
                got = dict(zip(*(x.tolist() for x in shard.best(np.array(terms), 10, floor))))
                least = max(floor, sorted(total)[-10:][0])
                assert got == {i: t for i, t in enumerate(total.tolist()) if t >= least}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", 0, "x")], DOCS), spark.createDataFrame([(1, "a", 5)], ITEMS)
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in rank_documents(docs.union(docs), items).collect()] == [(1, 1, 1), (1, 2, 1)]
