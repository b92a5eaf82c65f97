"""Benchmark hits and repeated passages against brute force over small made-up corpora."""

import random
import re

import pytest

from apron.llm import decontaminate, passages

BENCHMARK_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def corpus(seed, n, sources):
    """Made-up texts that mix random words with stretches of the sources and of each other."""
    picks = random.Random(seed)
    texts = []
    for _ in range(n):
        parts = []
        for _ in range(picks.randint(0, 5)):
            source = picks.choice(sources + texts[-9:])
            words = source.split()
            if words and picks.random() < 0.7:
                start = picks.randrange(len(words))
                parts += words[start : start + picks.randint(1, 45)]
            else:
                parts += [picks.choice("a b c d e é the of x1".split()) for _ in range(picks.randint(1, 30))]
        texts.append(picks.choice([" ", "\n", "  "]).join(parts))
    return texts


def words_of(text, pattern):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(pattern, lowered)


def test_benchmark_hits_equal_brute_force(spark):
    picks = random.Random(3)
    long = [" ".join(f"w{picks.randrange(300)}" for _ in range(picks.randint(10, 60))) for _ in range(12)]
    items = [*enumerate(long), (50, "short Item here"), (51, long[0]), (52, ""), (53, None), (None, long[1]), (54, "b")]
    texts = [None, "", "SHORT item, here! short-item here", *corpus(4, 120, long), long[2].upper() * 3, "w1 " * 5000]
    docs = [(i, t, "x") for i, t in enumerate(texts)] + [(7, texts[9], "x")] * 2
    found = decontaminate.benchmark_hits(
        spark.createDataFrame(docs, "doc_id long, text string, items string"),
        spark.createDataFrame(items, "item_id long, text string"),
        ["doc_id", "text"],
    ).collect()
    assert len(found) == len(docs)
    windows = {}
    for item, text in items:
        words = words_of(text, BENCHMARK_WORD)
        size = min(10, len(words))
        for i in range(len(words) - size + 1) if size else ():
            windows.setdefault(tuple(words[i : i + size]), set()).add(item)
    for row in found:
        words = words_of(row.text, BENCHMARK_WORD)
        hit, ids = set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    ids |= owners
        assert (row.n_words, row.n_hit) == (len(words), len(hit))
        assert row.items == sorted(str(i) for i in ids - {None})


def test_contaminated_rows_go_and_all_columns_stay(spark):
    item = " ".join(f"q{i}" for i in range(14))
    docs = spark.createDataFrame([(1, f"so {item} it", 5), (None, item, 6), (2, None, 7), (3, "clean", 8)], "doc_id long, text string, n_words int")
    kept = decontaminate.drop_contaminated(docs, spark.createDataFrame([(0, item)], "item_id long, text string"))
    assert kept.columns == docs.columns and {r.n_words for r in kept.collect()} == {7, 8}
    empty = decontaminate.drop_contaminated(docs, spark.createDataFrame([], "item_id long, text string"))
    assert empty.count() == 4


@pytest.mark.parametrize("seed", [5, 6])
def test_removed_passages_equal_brute_force(spark, seed):
    picks = random.Random(seed)
    sources = [" ".join(f"W{picks.randrange(400)}" for _ in range(picks.randint(20, 150))) for _ in range(8)]
    texts = [None, "", *corpus(seed, 150, sources), "z " * 200, sources[0], sources[0]]
    picks.shuffle(texts)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, place int").repartition(5)
    found = {r.doc_id: r for r in passages.drop_repeated_passages(docs).collect()}
    assert len(found) == len(texts)
    seen = set()
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            if window in seen:
                gone.update(range(start, start + 20))
            seen.add(window)
        kept = " ".join(w for at, w in enumerate(words) if at not in gone)
        assert (found[i].n_words, found[i].n_removed, found[i].kept) == (len(words), len(gone), kept), i


def test_repeated_ids_and_rows_have_a_defined_result(spark):
    text = " ".join(f"u{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (1, text + " end"), (None, text)], "doc_id long, text string")
    rows = sorted((r.doc_id is None, r.n_removed) for r in passages.drop_repeated_passages(docs).collect())
    assert rows == [(False, 30), (False, 30), (False, 30), (True, 0)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert passages.drop_repeated_passages(none).count() == 0
    assert decontaminate.benchmark_hits(none, items, ["doc_id"]).count() == 0
