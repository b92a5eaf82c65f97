"""Classifier, language model, fixity audit and pipeline on small made-up tables."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from apron.llm import language_model, quality, warc


def test_classifier_is_accurate_on_held_out_documents(spark, data_dir):
    scores = quality.document_quality_scores(spark, f"{data_dir}/sf0.01")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    rows = scores.where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 50 and sum(r.predicted == r.quality for r in rows) >= 0.9 * len(rows)


def test_attention_gradients_equal_differences():
    draw = np.random.default_rng(3)
    x, text = draw.normal(size=(9, quality.FEATURES)), np.array([0, 0, 1, 2, 2, 2, 3, 3, 3])
    labels, begin = np.array([0, 1, 1, 0]), np.array([0, 2, 3, 6])
    model = quality.PassageAttention()
    model.p = {k: v.astype(float) for k, v in model.p.items()}

    def loss():
        p = model.scores(x, text)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, gradient in model._gradients(x, begin, text, labels).items():
        values = model.p[name]
        at = tuple(draw.integers(s) for s in values.shape)
        values[at] += 1e-5
        up = loss()
        values[at] -= 2e-5
        assert (up - loss()) / 2e-5 == pytest.approx(gradient[at], abs=1e-6), name


def test_scores_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "  \n"), (3, "x " * 50_000), (3, "a")], "doc_id long, text string")
    model = quality.learn_quality(docs, spark.createDataFrame([(9, 1), (1, None)], "doc_id long, quality int"))
    found = quality.score_quality(docs, model, ["doc_id"]).collect()
    assert len(found) == 5 and all(0 <= r.score <= 1 for r in found)


def _discounted(counts):
    """Good-Turing discounted counts, computed plainly; half a count off where there is no estimate."""
    of = Counter(counts.values())
    tail = 6 * of[6] / max(1, of[1])
    kept = {}
    for item, n in counts.items():
        factor = ((n + 1) * of[n + 1] / (n * of[n]) - tail) / (1 - tail) if n <= 5 and of[n + 1] and tail < 1 else 0
        kept[item] = n if n > 5 else n * factor if 0 < factor < 1 else n - 0.5
    return kept


def test_scores_equal_a_plain_katz_model_that_sums_to_one(spark):
    picks = random.Random(5)
    words = [f"w{min(picks.randrange(90), picks.randrange(90))}" for _ in range(1500)]
    texts = [" ".join(words[i * 50 : i * 50 + 50]) for i in range(30)] + [None, "", "new w1 W2 new", "w1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    tokens = [["<start>", *(t or "").lower().split(), "<end>"] for t in texts]
    learned = [t for i, t in enumerate(tokens) if i % 5]
    single = Counter(w for t in learned for w in t[1:])
    pairs = Counter(p for t in learned for p in zip(t, t[1:]))
    total = sum(single.values())
    p = {w: n / total for w, n in _discounted(single).items()}
    unknown = 1 - sum(p.values())
    kept = _discounted(pairs)
    model = {}
    for before in {b for b, _ in pairs}:
        seen = {w: n for (b, w), n in kept.items() if b == before}
        share = max(sum(n for (b, _), n in pairs.items() if b == before), sum(seen.values()) + 0.5)
        backoff = (1 - sum(seen.values()) / share) / (1 - sum(p[w] for w in seen))
        model[before] = {w: seen[w] / share if w in seen else backoff * p[w] for w in p} | {None: backoff * unknown}
        assert sum(model[before].values()) == pytest.approx(1, abs=1e-9)
    rows = language_model.score_texts(docs, F.col("doc_id") % 5 == 0).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = 0
        for before, word in zip(tokens[row.doc_id], tokens[row.doc_id][1:]):
            after = model.get(before, p | {None: unknown})
            expected += math.log10(after.get(word, after[None]))
        assert row.score == pytest.approx(expected, abs=1e-7)


def test_base_scores_equal_plain_counts(spark):
    texts = {1: "A b a c", 2: "b  b", 3: None, 4: "new b", 5: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = language_model.score_texts(docs, F.col("doc_id") == 4).collect()
    tokens = {i: [*(t or "").lower().split(" "), "END"] for i, t in texts.items()}
    tokens = {i: [w for w in t if w] for i, t in tokens.items()}
    counts = Counter(w for i, t in tokens.items() if i != 4 for w in t)
    total = sum(counts.values())
    assert len(rows) == 5
    for row in rows:
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own))
        assert row.score < 0


def test_scores_do_not_depend_on_blocks(spark, monkeypatch):
    draw = random.Random(5)
    texts = [" ".join(draw.choices("abcdefgh", k=draw.randrange(400))) for _ in range(60)]
    docs = spark.createDataFrame([(i % 50, t) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    held_out = F.col("doc_id") % 5 == 0
    whole = sorted(map(tuple, language_model.score_texts(docs, held_out).collect()))
    monkeypatch.setattr(language_model.W, "BLOCK_BYTES", 500)
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", 300)
    monkeypatch.setattr(language_model, "RANGE_ENTRIES", 100)
    split = sorted(map(tuple, language_model.score_texts(docs.repartition(7), held_out).collect()))
    assert len(whole) == 60
    for a, b in zip(whole, split):
        assert a == pytest.approx(b)


def test_audit_finds_exactly_the_damage(spark):
    # Made-up pages; the copy is damaged on purpose.
    rows = [(f"f{i % 3}", i, f"body {i} " * (1 + i % 500)) for i in range(900)] + [(None, 7, None)]
    pages = spark.createDataFrame(rows, "file string, record_id long, body string")
    records = pages.withColumn("record", warc.warc_record(F.lit("u"), F.col("record_id"), F.col("body")))
    digests = warc.record_digests(records)
    assert warc.audit_copy(digests, digests).count() == 0
    assert warc.audit_copy(digests, warc.copy_digests(records, digests)).count() == 0
    kind = F.col("record_id") % 50
    cut = F.expr("substring(record, 1, length(record) - 9)")
    changed = F.when(kind == 1, F.concat("record", F.lit(b"x"))).when(kind == 2, cut).otherwise(F.col("record"))
    lost = (kind == 3) | ((F.col("file") == "f1") & (F.col("record_id") > 700))
    copy = records.withColumn("record", changed).where(~F.coalesce(lost, F.lit(False)))
    added = records.where("file = 'f2' and record_id = 50").withColumn("record_id", F.lit(5000).cast("long"))
    # One of two records with the same id is cut short.
    twice = records.where("file = 'f0' and record_id = 6")
    digests = warc.record_digests(records.union(twice.withColumn("record", F.lit(b"second"))))
    copy = copy.union(added).union(twice.withColumn("record", F.lit(b"sec")))
    expected = {}
    for r in digests.collect():
        if r.record_id % 50 == 3 or r.file == "f1" and r.record_id > 700:
            expected[r.file, r.offset] = "missing"
        elif r.record_id % 50 in (1, 2) or r.length == 6:
            expected[r.file, r.offset] = "changed"
    end = max(r.offset + r.length for r in digests.where("file = 'f2'").collect())
    found = warc.audit_copy(digests, warc.copy_digests(copy, digests)).collect()
    assert len(found) == len(expected) + 1
    assert {(r.file, r.offset): r.status for r in found} == expected | {("f2", end): "extra"}
    assert {r.status for r in warc.audit_copy(digests.where("false"), digests).collect()} == {"extra"}


def test_pipeline_keeps_clean_documents_and_columns(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, source)
        assert docs.columns == columns, name
    kept = corpus_pipeline.run(spark, source)
    assert 50 < kept.count() < 200 and kept.where("size(ids) > 0").count() > 50


def test_pipeline_stages_take_empty_tables(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{source}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, source).count() == 0
