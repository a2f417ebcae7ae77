"""Periodic runs against the definition, on made-up texts."""

import hashlib
import random
import re
from fractions import Fraction

import numpy as np

from stridekit.llm.periodic_runs import find_runs, periodic_runs, run_digests

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, runs int, n_words string"  # the last two clash with output columns


def runs_by_definition(words):
    """Every period is tried at every place."""
    n, found, covered = len(words), [], set()
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if length >= max(6, 4 * q) and not any(s <= i and i + length <= s + n_ and q % p == 0 for s, n_, p in covered):
                found.append((i, length, q))
                covered.add((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_texts():
    rng = random.Random(8)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "na " * 3000, "a b " * 4, "a b a b a b a", "é x é x\té x é x é x é x"]
    for size in (2, 2, 2, 3, 5, 50):
        for _ in range(25):
            words = [f"w{rng.randrange(size)}" for _ in range(rng.randrange(1, 120))]
            for _ in range(rng.randrange(3)):
                at, p = rng.randrange(len(words)), rng.randrange(1, 25)
                words[at:at] = (words[at : at + p] * 9)[: rng.randrange(1, 9 * p)]
            texts.append("  ".join(words))
    return texts


def test_runs(spark):
    texts = made_up_texts()
    rows = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], SCHEMA)
    found = periodic_runs(rows.repartition(2))
    digests = {r.doc_id: r for r in run_digests(found).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in found.collect():
        words = WORD.findall(texts[r.doc_id] or "")
        runs = runs_by_definition(words)
        assert (r.n_words, [tuple(x) for x in r.runs]) == (len(words), runs)
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
        best = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=None)
        expected = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        assert tuple(digests[r.doc_id])[1:] == (len(runs), *expected, sha("".join(f"{s},{n},{q}\n" for s, n, q in runs)), sha(r.collapsed))


def test_equal_texts_side_by_side_do_not_match_each_other():
    text = np.arange(40, dtype=np.uint64) % np.uint64(7)
    runs = find_runs(np.tile(text, 9), np.arange(10) * 40)
    assert runs.tolist() == [[i, 0, 40, 7] for i in range(9)]


def test_no_documents(spark):
    assert run_digests(periodic_runs(spark.createDataFrame([(None, None, 0, "x")], SCHEMA))).count() == 1
    assert run_digests(periodic_runs(spark.createDataFrame([], SCHEMA))).count() == 0
