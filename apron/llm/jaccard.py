"""Exact Jaccard links between shingle sets, without comparing all pairs of a group.

Index. The hash range is cut into blocks, more of them than two linked sets can have
different shingles, so linked sets agree on a whole block. A block's content is an index
list; lists of one set are skipped. Texts with equal sets count as one.

Answers. A list can hold many sets that are close to each other, so its sets are only
compared with one of them, its leader. What that comparison finds, the few shingles by
which each set differs from the leader, answers the rest: two sets of a list differ by
what only one of these differences holds. So no two sets are ever compared in full but a
set and its leader, and sets that both link with the leader need no answer at all.

Parities. Sets can agree on a block and have little else in common. Each set therefore has
a short row of bits, the parities of how many of its shingles fall on each. Two sets differ by
at least as many shingles as their rows by bits, so a set whose row is too far from those of
its leader and of all others in the list links with none of them, and leaves the list unread.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apron.llm import words as W
from apron.llm.components import components
from apron.llm.saved import saved

#: Words of a shingle, and the similarity at which sets link: 100 * shared >= PERCENT * united.
SHINGLE = 3
PERCENT = 90
#: Sets of one leader whose differences are compared in one task; more are split into parts, and each two parts meet.
PART = 2048
#: Shingles that at least so many sets differ by are counted as columns of a matrix, others pair by pair.
_FREQUENT = 64
_ID_SLOTS = 1 << 22


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts and the text of each, by text and hash."""
    data, offsets = W.buffer(texts)
    data = W.lower(data)
    starts, ends, owner = W.spans(data, offsets, W.NOT_SPACE)
    hashes = W.word_hashes(data, starts, ends)
    first = W.windows(owner, size)
    counts = np.bincount(owner, minlength=len(texts))
    begins = np.cumsum(counts) - counts
    short = np.flatnonzero((counts > 0) & (counts < size))
    shingle = np.concatenate(
        [W.range_hashes(hashes, first, first + size), W.range_hashes(hashes, begins[short], begins[short] + counts[short])]
    )
    text = np.concatenate([owner[first], short])
    order = np.lexsort((shingle, text))
    shingle, text = shingle[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])
    return shingle[new], text[new]


def _levels(most: int, percent: int) -> np.ndarray:
    """Upper bounds of set sizes by level, each larger than the one before by half, below 90 % by a quarter.

    Linked sets are never more than one level apart. Less similar sets need more blocks, and
    narrow levels keep these from being empty.
    """
    bounds = [1]
    while bounds[-1] <= most:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 3 // 2 if percent >= 90 else bounds[-1] * 5 // 4))
    return np.array(bounds)


def _identities(shingle: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """A hash of every text's whole set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(W.mix(shingle + np.uint64(1)), dtype=np.uint64)])
    edges = np.searchsorted(text, np.arange(n + 1))
    return W.mix(sums[edges[1:]] - sums[edges[:-1]] + np.diff(edges).astype(np.uint64))


def _index(texts: pa.Array, size: int, percent: int, seen: set) -> list:
    """Every set's identity and the hashes of its blocks; no blocks if the task has `seen` the same set.

    A set is cut for its own level, and for the level below if a set there can link with it.
    Sets linked at a level with sizes below `bound` differ in at most
    2 * (bound - 1) * (100 - percent) / (100 + percent) shingles.
    Empty blocks would list sets that have nothing in common. So there are two more blocks for
    each empty one that a set may leave out, and linked sets still agree on one that both list.
    """
    shingle, text = _shingles(texts, size)
    identity = _identities(shingle, text, len(texts)).view(np.int64)
    new = np.zeros(len(texts), bool)
    for at, one in enumerate(identity.tolist()):
        if one not in seen:
            seen.add(one)
            new[at] = True
    inside = new[text]
    shingle, text = shingle[inside], text[inside]
    sizes = np.bincount(text, minlength=len(texts))
    bounds = _levels(int(sizes.max(initial=0)), percent)
    level = np.searchsorted(bounds, sizes, "right")
    found = []
    for below in (0, 1):
        bound = bounds[np.maximum(level - below, 0)]
        used = (sizes > 0) & (level >= below)
        if below:
            used &= percent * sizes <= 100 * (bound - 1)
        blocks = 2 * (bound - 1) * (100 - percent) // (100 + percent) + 1
        spare = np.where(blocks < 8, 0, 1 + blocks * (100 - percent) ** 2 // 4000)
        blocks = np.where(used, blocks + 2 * spare, 0)
        begin = np.cumsum(blocks) - blocks
        inside = used[text]
        owner, member = text[inside], shingle[inside]
        place = begin[owner] + ((member >> np.uint64(32)) % blocks[owner].astype(np.uint64)).astype(np.int64)
        sums = np.zeros(blocks.sum(), np.uint64)
        np.add.at(sums, place, W.mix(member))
        of = np.repeat(np.arange(len(texts)), blocks)
        empty = np.bincount(place, minlength=len(sums)) == 0
        earlier = np.concatenate([[0], np.cumsum(empty)])
        listed = ~empty | (earlier[:-1] - earlier[begin][of] >= spare[of])
        number = np.arange(len(sums)) - begin[of]
        hashes = W.mix(sums + W.mix(((bound[of] << 32) + number).astype(np.uint64)))
        found.append((of[listed], hashes[listed]))
    of, block = (np.concatenate(x) for x in zip(*found))
    block = block[np.argsort(of, kind="stable")]
    offsets = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=len(texts)))])
    return [identity, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(block.view(np.int64)))]


def _parities(shingle: np.ndarray, text: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Parities of each text's shingles as 64-bit words: a power of two of them, at least one bit for each shingle."""
    words = 1 << np.ceil(np.log2(np.maximum(sizes, 64) / 64)).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(words)])
    bit = 64 * offsets[text] + (shingle & (64 * words[text] - 1).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(bit, minlength=64 * offsets[-1]).astype(np.uint8) & 1
    rows = np.packbits(odd, bitorder="little").view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(rows))


def _sizes(texts: pa.Array, size: int) -> list:
    shingle, text = _shingles(texts, size)
    sizes = np.bincount(text, minlength=len(texts)).astype(np.int64)
    return [sizes, _identities(shingle, text, len(texts)).view(np.int64), _parities(shingle, text, sizes)]


def _sets_of(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """(id, own_set, shingles) for a superset of the rows of `docs` (id, text) with these ids, found without a shuffle.

    Every task gets a filter of fixed size; the joins that follow drop what it lets through.
    Filter and shingles share one Python worker, as each more takes its own memory.
    """
    slots = np.zeros(_ID_SLOTS, bool)
    slot = F.pmod(F.xxhash64("id"), F.lit(_ID_SLOTS)).alias("slot")
    slots[ids.select(slot).distinct().toPandas()["slot"].to_numpy(int)] = True

    def run(batches):
        for batch in batches:
            for part in W.split_batch(batch.filter(pa.array(slots[batch.column(1).to_numpy()]))):
                shingle, text = _shingles(pc.fill_null(part.column(2), ""), size)
                own = _identities(shingle, text, part.num_rows).view(np.int64)
                offsets = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=part.num_rows))])
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(shingle.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(own), lists], names=["id", "own_set", "shingles"])

    rows = docs.select("id", slot, F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, own_set long, shingles array<long>")


def _linked(sizes, different, percent: int):
    """Does 100 * shared >= percent * united hold for two sets with these sizes in all and this many different shingles."""
    return 100 * (sizes - different) >= percent * (sizes + different)


def _halved(parities: Column, words: Column) -> Column:
    """Parities over half as many bits, if there are more than `words` words of them."""
    both = F.zip_with(F.slice(parities, 1, words), F.slice(parities, words + 1, words), lambda x, y: x.bitwiseXOR(y))
    return F.when(F.size(parities) > words, both).otherwise(parities)


def _may_link(percent: int) -> Column:
    """Can the set link with its leader, by their sizes and parities? Sizes of linked sets are so close that one halving is enough."""
    words = F.least(F.size("parities"), F.size("lead_parities"))
    bits = F.zip_with(_halved(F.col("parities"), words), _halved(F.col("lead_parities"), words), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    different = F.aggregate(bits, F.lit(0), lambda total, x: total + x)
    close = 100 * F.least("n", "lead_n") >= percent * F.greatest("n", "lead_n")
    return F.when(close, _linked(F.col("n") + F.col("lead_n"), different, percent)).otherwise(False)


def _with_partner(group: pa.Table, percent: int) -> pa.Table:
    """Those sets of one leader that can't link with it, but with another of its sets."""
    leader, ids, n, linked = (group.column(c).to_numpy() for c in ("leader", "set", "n", "linked"))
    lists = group.column("parities").combine_chunks()
    words = lists.value_lengths().to_numpy(zero_copy_only=False)
    begin, flat = np.cumsum(words) - words, lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    width = words.min()
    rows = np.zeros((len(ids), width), np.uint64)
    for fold in range(words.max() // width):
        longer = np.flatnonzero(words > fold * width)
        rows[longer] ^= flat[(begin[longer] + fold * width)[:, None] + np.arange(width)]
    found = np.zeros(len(ids), bool)
    for one in np.flatnonzero(~linked):
        near = _linked(n[one] + n, np.bitwise_count(rows ^ rows[one]).sum(1, dtype=np.int64), percent)
        near[one] = False
        found[one] = near.any()
    return pa.table({"leader": leader[found], "set": ids[found]})


def _by_leader(rows: DataFrame, *columns: str) -> DataFrame:
    """Rows (leader, set, linked and `columns`) of leaders with several sets, one of them not linked, in groups (leader, low, high).

    More than PART sets of a leader are split into parts. Then each set goes to all pairs of parts that hold its own.
    """
    groups = rows.groupBy("leader").agg(F.count("*").alias("size"), F.count_if(~F.col("linked")).alias("open"))
    groups = groups.where("size > 1 and open > 0").select("leader", F.ceil(F.col("size") / PART).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("set"), "parts").cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: (p != F.col("part")) | (F.col("parts") == 1))
    return (
        rows.join(groups, "leader")
        .withColumn("part", part)
        .withColumn("other", F.explode(others))
        .select("leader", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "set", "linked", *columns)
    )


def _members(pairs: DataFrame) -> DataFrame:
    """Every set and leader of `pairs` once."""
    return pairs.select("set").union(pairs.select("leader")).distinct()


def _close_pairs(pairs: DataFrame, chosen: DataFrame, percent: int) -> DataFrame:
    """The (leader, set) of `pairs` without sets that can link neither with the leader nor with another of its sets."""
    own = chosen.select("set", "n", "parities")
    both = pairs.join(own, "set").join(own.toDF("leader", "lead_n", "lead_parities"), "leader")
    compared = saved(both.select("leader", "set", "n", "parities", _may_link(percent).alias("linked")))
    groups = _by_leader(compared, "n", "parities").groupBy("leader", "low", "high")
    others = groups.applyInArrow(lambda group: _with_partner(group, percent), "leader long, set long")
    return saved(compared.where("linked").select("leader", "set").union(others.distinct()))


def _answers(rows: DataFrame, sized: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Compare every set of an index list that may have links there with the list's leader, its smallest identity.

    (leader, set, n, different, linked), where `different` holds the shingles that only one of the two has.
    It is null for the only set of a leader, as there are no other sets that it could answer for.
    """
    listed = Window.partitionBy("block").orderBy("set")
    pairs = saved(
        rows.withColumn("leader", F.first("set").over(listed)).where("set <> leader").select("leader", "set").distinct()
    )
    # One text for each set.
    one = (F.min("id").alias("id"), F.any_value("n_shingles").alias("n"), F.any_value("parities").alias("parities"))
    chosen = saved(sized.join(_members(pairs), "set").groupBy("set").agg(*one))
    pairs = _close_pairs(pairs, chosen, percent)
    several = pairs.groupBy("leader").agg((F.count("*") > 1).alias("several"))
    chosen = saved(chosen.join(_members(pairs), "set").select("set", "id"))
    sets = _sets_of(docs, chosen, size)
    sets = sets.join(chosen, "id").where("own_set = set").groupBy("set").agg(F.any_value("shingles").alias("shingles"))
    lead = sets.toDF("leader", "lead")
    return saved(
        pairs.join(several, "leader").join(sets, "set").join(lead, "leader").select(
            "leader",
            "set",
            "several",
            F.size("shingles").cast("long").alias("n"),
            F.concat(F.array_except("shingles", "lead"), F.array_except("lead", "shingles")).alias("different"),
            (F.size("shingles") + F.size("lead")).alias("sizes"),
        )
        .withColumn("linked", _linked(F.col("sizes"), F.size("different"), percent))
        .withColumn("different", F.when(F.col("several"), F.col("different")))
        .drop("sizes", "several")
    )


def _shared(row: np.ndarray, token: np.ndarray, asking: np.ndarray, n: int) -> np.ndarray:
    """How many tokens each `asking` row has in common with each of n rows; (row, token) lists the tokens that rows share."""
    place = np.full(n, -1)
    place[asking] = np.arange(len(asking))
    found = np.zeros((len(asking), n), np.float32)
    order = np.argsort(token, kind="stable")
    row, token = row[order], token[order]
    begin = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
    count = np.diff(np.append(begin, len(token)))
    column = np.repeat(np.arange(len(begin)), count)
    frequent = count >= _FREQUENT
    number = np.cumsum(frequent) - 1
    for low in range(0, int(frequent.sum()), 1024):
        inside = frequent[column] & (number[column] >= low) & (number[column] < low + 1024)
        has = np.zeros((n, 1024), np.float32)
        has[row[inside], number[column[inside]] - low] = 1
        found += has[asking] @ has.T
    # Every entry of a rare token meets the token's other entries.
    rare = np.flatnonzero(~frequent[column] & (place[row] >= 0))
    times = count[column[rare]]
    one = np.repeat(rare, times)
    other = np.repeat(begin[column[rare]] - (np.cumsum(times) - times), times) + np.arange(len(one))
    cells = np.bincount(place[row[one]] * n + row[other], minlength=found.size)
    return found + cells.reshape(found.shape)


def _group_links(group: pa.Table, percent: int) -> pa.Table:
    """Links that connect what is linked among the sets of one leader; at most one for each set that the leader doesn't link with."""
    ids, n, linked = (group.column(c).to_numpy() for c in ("set", "n", "linked"))
    lists = group.column("different").combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    _, token, times = np.unique(lists.flatten().to_numpy(zero_copy_only=False), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(ids)), sizes)
    common = times[token] > 1
    row, token = row[common], token[common]
    # A partner lacks at least the differences that no other set has.
    alone = sizes - np.bincount(row, minlength=len(ids))
    asking = np.flatnonzero(~linked & (alone * percent <= n * (100 - percent)))
    near = np.zeros((0, len(ids)), bool)
    if len(asking):
        different = sizes[asking, None] + sizes - 2 * _shared(row, token, asking, len(ids))
        near = _linked(n[asking, None] + n, different, percent)
    # Every set takes the smallest number among its partners, until none changes. The leader joins those it links with.
    joined = np.arange(len(ids))
    while True:
        least = np.minimum(joined[asking], np.where(near, joined, len(ids)).min(1, initial=len(ids)))
        moved = np.minimum(joined, np.where(near, least[:, None], len(ids)).min(0, initial=len(ids)))
        moved[asking] = np.minimum(moved[asking], least)
        moved[linked] = moved[linked].min(initial=len(ids))
        moved = np.minimum(moved, moved[moved])
        if (moved == joined).all():
            break
        joined = moved
    # One link for all sets that the leader links with.
    told = np.concatenate([np.flatnonzero(~linked), np.flatnonzero(linked)[:1]])
    told = told[joined[told] != told]
    return pa.table({"a": ids[joined[told]], "b": ids[told]})


def _further_links(answers: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) among sets of one leader, of which the leader links with one at most."""
    placed = _by_leader(answers, "n", "different")
    return placed.groupBy("leader", "low", "high").applyInArrow(lambda group: _group_links(group, percent), "a long, b long")


def similar_sets(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, percent: int = PERCENT
) -> DataFrame:
    """(`key`, n_shingles, component_id), one row per input row.

    A text's set holds its distinct shingles of `shingle` words, lower-cased; a shorter text has
    one shingle, an empty or null text none. Sets link when they share `percent` % (80 to 100) of
    their union, and `component_id` is the smallest key reachable over links. Texts without a
    shingle, and rows without a key, link with nothing. Rows of one key share its component.
    """
    if not 80 <= percent <= 100:
        raise ValueError(f"percent is {percent}, not 80 to 100")
    named = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    sized = saved(W.map_texts(named, partial(_sizes, size=shingle), "n_shingles long, set long, parities array<long>", ["id"]))
    keyed, sets = named.where("id is not null"), sized.where("id is not null and n_shingles > 0")
    index = partial(_index, size=shingle, percent=percent, seen=set())
    rows = W.map_texts(keyed, index, "set long, blocks array<long>", []).select("set", F.explode("blocks").alias("block"))
    answers = _answers(rows, sets, keyed, shingle, percent)
    links = answers.where("linked").select(F.col("leader").alias("a"), F.col("set").alias("b"))
    repeated = sets.groupBy("id").agg(F.min("set").alias("a"), F.max("set").alias("b")).where("a <> b").select("id", "a")
    of_one_key = sets.join(repeated, "id").select("a", F.col("set").alias("b"))
    joined = components(links.union(_further_links(answers, percent)).union(of_one_key)).toDF("set", "joined")
    # The smallest key of each component; sets without links are components of their own.
    member = sets.join(joined, "set", "left").select("set", "id", F.coalesce("joined", "set").alias("joined"))
    least = member.groupBy("joined").agg(F.min("id").alias("component_id"))
    component = member.select("set", "joined").distinct().join(least, "joined").select("set", "component_id")
    placed = F.when(F.col("id").isNotNull() & (F.col("n_shingles") > 0), F.col("set"))
    return sized.withColumn("set", placed).join(component, "set", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def keep_one_of_each(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, percent: int = PERCENT
) -> DataFrame:
    """The rows of `docs` whose key is the smallest of its component, with all columns."""
    found = similar_sets(docs, key, text, shingle, percent)
    others = found.where(F.col(key) != F.col("component_id")).select(F.col(key).alias("__key")).distinct()
    return docs.join(others, docs[key] == others["__key"], "left_anti")


def document_similar_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shingle count of every document and the component of near-equal documents it belongs to."""
    return similar_sets(spark.read.parquet(f"{source_dir}/documents.parquet"))
