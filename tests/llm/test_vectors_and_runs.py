"""Periodic runs, fingerprints and whitening against plain versions of what they promise."""

import random
from collections import Counter

import numpy as np
import pytest

from apron.llm import fingerprints, periodic, whitening


def plain_runs(words, least):
    """Every run by definition: (start, length, period)."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start : end + period]
            if len(run) >= max(least, 2 * period) and not any(run[q:] == run[:-q] for q in range(1, period)):
                found.append((start, len(run), period))
            start = end + 1 if end > start else start + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_of_random_sequences(least):
    picks = random.Random(least)
    for _ in range(1500):
        words = [picks.randint(1, picks.randint(1, 4)) for _ in range(picks.randint(0, 40))]
        found = [(s, n, p) for s, p, n in periodic.find_runs(words, least).tolist()]
        assert found == plain_runs(words, least)


def test_collapsed_texts(spark):
    picks = random.Random(5)
    texts = [None, "", " \n", "a", "ab " * 6, "ab " * 5, "x y z " * 9 + "q", "　a b c " * 20, "w " * 30000]
    for _ in range(60):
        words = [picks.choice("abcdefgh") + picks.choice("éß12") for _ in range(picks.randint(0, 50))]
        at, period = picks.randint(0, len(words)), picks.randint(1, 9)
        texts.append(picks.choice([" ", "\t\n"]).join(words[:at] + words[at : at + period] * picks.randint(0, 9) + words[at:]))
    docs = spark.createDataFrame([(i // 2, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    rows = periodic.collapse_runs(docs.coalesce(1)).collect()
    assert [r.doc_id for r in rows] == [i // 2 for i in range(len(texts))]
    for row, text in zip(rows, texts):
        words = (text or "").encode().split()
        runs = [(0, 30000, 1)] if len(words) == 30000 else plain_runs(words, 12)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.n_words == len(words) and [tuple(r) for r in row.runs] == runs
        assert row.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic.collapse_runs(docs.limit(0)).count() == 0


def test_likeness_estimates_weighted_jaccard(spark):
    picks = random.Random(7)
    pairs = [(None, ""), (" ", ""), ("", "a"), ("A b", "b  a"), ("a a a", "a")]
    # Words of its own for every pair: pairs that share words also share their errors.
    for i in range(200):
        words = [f"{i}w{int(picks.paretovariate(0.7))}" for _ in range(picks.randint(20, 400))]
        kept = words[: picks.randint(0, len(words))]
        pairs.append((" ".join(words), " ".join(kept + [f"{i}v{picks.randint(0, 99)}" for _ in range(picks.randint(0, 200))])))
    docs = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "doc_id long, text string, fingerprint string")
    one = fingerprints.fingerprint_texts(docs, ["doc_id", "fingerprint"], name="one")
    both = fingerprints.fingerprint_texts(one, ["doc_id", "one"], "fingerprint", name="other")
    found = {r.doc_id: r.near for r in both.select("doc_id", fingerprints.likeness("one", "other").alias("near")).collect()}
    assert (found[0], found[1], found[3]) == (1, 1, 1) and found[2] < 0.05 and found[4] < 0.6
    missed = []
    for i, (a, b) in enumerate(pairs[5:], 5):
        a, b = Counter(a.split()), Counter(b.split())
        missed.append(found[i] - sum((a & b).values()) / sum((a | b).values()))
    assert abs(np.mean(missed)) < 0.015 and np.abs(missed).max() < 0.25
    assert fingerprints.fingerprint_texts(docs.limit(0), ["doc_id"]).count() == 0


@pytest.mark.parametrize("size, wanted", [(1, 8), (5, 8), (40, 8), (40, 3)])
def test_components_equal_full_decomposition(size, wanted):
    draw = np.random.default_rng(size)
    mixed = draw.normal(size=(size, size)) * np.geomspace(1, 1e-3, size)
    covariance = mixed @ mixed.T
    values, vectors = whitening.principal_components(covariance, wanted)
    expected = np.linalg.eigvalsh(covariance)[::-1][:wanted]
    assert np.allclose(values, expected, rtol=1e-9)
    assert np.allclose(covariance @ vectors.T, vectors.T * values, atol=1e-11 * expected[0])
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)


def test_components_of_equal_and_missing_variance():
    values, vectors = whitening.principal_components(np.diag([2.0, 2, 2, 1, 1, 0, 0]), 4)
    assert np.allclose(values, [2, 2, 2, 1]) and np.allclose(vectors @ vectors.T, np.eye(4))
    assert len(whitening.principal_components(np.diag([3.0, 0, 0]), 2)[0]) == 1
    assert len(whitening.principal_components(np.zeros((3, 3)))[0]) == 0


def test_whitened_vectors(spark):
    draw = np.random.default_rng(2)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(draw.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 1] + 1000)]
    rows += [(1, rows[1][1], "x"), (None, rows[2][1], None)]
    odd = [(900, None, "x"), (901, [], "x"), (902, [1.0], "x"), (903, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (904, [float("nan")] * 6, "x")]
    docs = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, vector string").repartition(5)
    fitted = whitening.fit_whitening(docs, components=4)
    found = whitening.whiten(docs, fitted, ["vec_id", "vector"])
    values = np.array([r.whitened for r in found.collect()])
    assert fitted.n == len(values) == 302 and values.shape[1] == 4
    assert np.allclose(values.mean(0), 0, atol=1e-9) and np.allclose(np.cov(values.T, bias=True), np.eye(4), atol=1e-9)
    assert whitening.whitening_error(found) < 1e-9
    empty = docs.where("vec_id >= 900")
    assert whitening.whiten(empty.where("vec_id = 900"), whitening.fit_whitening(empty.where("vec_id = 900")), ["vec_id"]).count() == 0
