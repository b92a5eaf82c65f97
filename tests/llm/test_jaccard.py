"""Similar sets against all pairs, on made-up families of near copies."""

import random
import re
from functools import partial

import pytest

import corpus_pipeline
from apron.llm import jaccard
from apron.llm import words as W
from apron.llm.components import components
from apron.llm.saved import saved


def shingles(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def smallest_reachable(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def family(picks, size, copies, edits):
    """A text and copies with changed, dropped and added words, some of them copies of copies."""
    texts = [[f"w{picks.randrange(10**6)}" for _ in range(size)]]
    for _ in range(copies):
        words = list(picks.choice(texts[:4]))
        for _ in range(picks.randint(0, edits)):
            at = picks.randrange(len(words))
            words[at : at + picks.randint(0, 1)] = [f"n{picks.randrange(4)}"] * picks.randint(0, 2)
            words = words or ["x"]
        texts.append(words)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("seed, size, percent", [(1, 3, 90), (2, 3, 90), (3, 5, 80)])
def test_components_equal_all_pairs(spark, seed, size, percent):
    picks = random.Random(seed)
    texts = [None, "", " ", "One", "one", "one two", "ONE TWO", "a b c", "a b c d"]
    for length, copies, edits in ((150, 60, 6), (60, 50, 4), (400, 30, 16), (25, 40, 2), (10, 20, 1), (9, 20, 1), (2000, 6, 40)):
        texts += family(picks, length, copies, edits)
    picks.shuffle(texts)
    docs = spark.createDataFrame([(10 * i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, blocks string")
    found = {r.doc_id: r for r in jaccard.similar_sets(docs.repartition(4), shingle=size, percent=percent).collect()}
    sets = {10 * i: shingles(t, size) for i, t in enumerate(texts)}
    ids = [i for i in sets if sets[i]]
    links = [(a, b) for a in ids for b in ids if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = smallest_reachable(sets, links)
    assert len(found) == len(texts) and len(links) > 300
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(s), expected[i]) for i, s in sets.items()}


def test_lists_of_the_same_sets_keep_their_links(spark):
    """Families in which two linked sets meet only in lists that have the same members."""
    texts = [t for seed in (20002440, 50005712) for t in family(random.Random(seed), 60, 6, 4)]
    sets = {i: shingles(t) for i, t in enumerate(texts)}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    found = jaccard.similar_sets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == smallest_reachable(sets, links)


def test_keeps_one_row_of_each_component(spark):
    docs = spark.createDataFrame([(3, "a b c d"), (2, "a b c d"), (None, "a b c d"), (4, None), (5, None)], "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in jaccard.keep_one_of_each(docs).collect()) == ["2", "4", "5", "None"]


def test_pipeline_drops_copies_with_a_fifth_added(spark):
    words = [f"w{i}" for i in range(120)]
    docs = spark.createDataFrame([(1, " ".join(words[:100])), (2, " ".join(words))], "doc_id long, text string")
    assert [r.doc_id for r in dict(corpus_pipeline.STAGES)["near duplicates"](spark, docs, "").collect()] == [1]
    assert jaccard.keep_one_of_each(docs).count() == 2


def test_chains_and_stars_of_links(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 30)] + [(50, 50), (29, 60)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 7 for i in [*range(7, 30), 60]}


def test_empty_table(spark):
    assert jaccard.similar_sets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_large_families_need_one_comparison_a_set_and_leader(spark):
    """Families of made-up near copies, some linked and some just too different: comparisons grow with their size."""
    pairs = {}
    for copies in (300, 600, 1200):
        picks = random.Random(copies)
        base = [f"w{i}" for i in range(300)]
        texts = []
        for _ in range(copies):
            words = list(base)
            for at in picks.sample(range(300), picks.randint(1, 9)):
                words[at] = f"n{picks.randrange(50)}"
            texts.append(" ".join(words))
        docs = saved(spark.createDataFrame(list(enumerate(texts)), "id long, text string"))
        sized = jaccard.W.map_texts(docs, partial(jaccard._sizes, size=3), "n_shingles long, set long, parities array<long>", ["id"])
        index = partial(jaccard._index, size=3, percent=90, seen=set())
        rows = jaccard.W.map_texts(docs, index, "set long, blocks array<long>", []).selectExpr("set", "explode(blocks) AS block")
        pairs[copies] = jaccard._answers(rows, sized, docs, 3, 90).count()
        if copies == 600:
            sets = dict(enumerate(map(shingles, texts)))
            links = [(a, b) for a in sets for b in range(a) if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
            found = jaccard.similar_sets(docs, "id").collect()
            assert {r.id: r.component_id for r in found} == smallest_reachable(sets, links)
    assert pairs[1200] < 5 * pairs[300] < 100 * 300


def test_parts_of_a_large_group_find_the_same_links(spark, monkeypatch):
    texts = family(random.Random(9), 150, 80, 9)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = {r.doc_id: r.component_id for r in jaccard.similar_sets(docs).collect()}
    monkeypatch.setattr(jaccard, "PART", 10)
    monkeypatch.setattr(jaccard, "_FREQUENT", 5)
    assert {r.doc_id: r.component_id for r in jaccard.similar_sets(docs).collect()} == whole and len(set(whole.values())) > 5


def test_sets_with_a_partner_stay_in_a_list_of_strangers(spark):
    """All sets in one list: those that can link with nothing there leave it, and no linked set does."""
    picks = random.Random(5)
    texts = [t for length in (280, 290, 300, 310) for t in family(picks, length, 5, 7)]
    texts += [family(picks, length, 0, 0)[0] for length in (280, 290, 300, 310)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    sized = W.map_texts(docs, partial(jaccard._sizes, size=3), "n long, set long, parities array<long>", ["id"])
    chosen = saved(sized.dropDuplicates(["set"]))
    set_of = {r.id: r.set for r in chosen.collect()}
    leader = min(set_of.values())
    pairs = spark.createDataFrame([(leader, s) for s in set_of.values() if s != leader], "leader long, set long")
    left = {r.set for r in jaccard._close_pairs(pairs, chosen, 90).collect()}
    sets = {set_of[i]: shingles(texts[i]) for i in set_of}
    linked = {a for a in sets for b in sets if a != b and 10 * len(sets[a] & sets[b]) >= 9 * len(sets[a] | sets[b])}
    assert len(linked) > 10 and linked - {leader} <= left
    assert not left & {set_of[i] for i in range(len(texts) - 4, len(texts))}
