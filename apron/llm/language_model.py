"""A word bigram model with Katz backoff, counted, stored and applied as tables.

Pairs seen in training keep their Good-Turing discounted share of their context. What the
discounts free goes to all words not seen there, in proportion to the word model, so every
context sums to one exactly.

Texts are kept in blocks. A block sends each of its words and pairs once, in packed lists by
ranges of the hash space, and gets their totals over all blocks back in the same order. So a
frequent pair costs one entry a block, and no table of single pairs is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apron.llm import words as W
from apron.llm.saved import saved

#: Counts above this are taken as they are.
DISCOUNTED = 5
#: Tokens of the texts that form a block; a longer single text is a block of its own.
BLOCK_TOKENS = 1 << 21
#: Entries that one range of the hash space gets from all blocks, about.
RANGE_ENTRIES = 1 << 21
#: The end of a text as a token, and the context of its first token.
_END, _START = np.uint64(1), np.uint64(2)
_WORDS, _PAIRS, _CONTEXTS = 1, 2, 3

_SENT = "kind int, range int, block long, at int, keys binary, values array<binary>"
_TOTALS = "kind int, block long, at int, values array<binary>, seen array<long>"
_lists = pa.list_(pa.binary())
_SENT_ARROW = pa.schema(
    [("kind", pa.int32()), ("range", pa.int32()), ("block", pa.int64()), ("at", pa.int32()), ("keys", pa.binary()), ("values", _lists)]
)
_TOTALS_ARROW = pa.schema(
    [("kind", pa.int32()), ("block", pa.int64()), ("at", pa.int32()), ("values", _lists), ("seen", pa.list_(pa.int64()))]
)


def _pack(values: np.ndarray) -> bytes:
    """Values byte by byte, all lowest bytes first, compressed: the higher bytes are long runs."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind)[:, 0]


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, and tokens per text; a text ends in one end token."""
    data, offsets = W.buffer(texts)
    data = W.lower(data)
    starts, ends, owner = W.spans(data, offsets, W.NOT_SPACE)
    token = np.full(len(owner) + len(texts), _END, np.uint64)
    token[np.arange(len(owner)) + owner] = W.word_hashes(data, starts, ends)
    return token, np.bincount(owner, minlength=len(texts)) + 1


def token_blocks(docs: DataFrame) -> DataFrame:
    """Texts of `docs` (id, held_out, text) as blocks of about BLOCK_TOKENS tokens, one row each."""
    listed = T.StructType([T.StructField(f.name, T.ArrayType(f.dataType)) for f in docs.select("id", "held_out").schema])
    packed = T._parse_datatype_string("block long, n_tokens long, sizes binary, words binary, tokens binary")

    def block(number: int, parts: list[tuple]) -> pa.RecordBatch:
        token, sizes = (np.concatenate([p[i] for p in parts]) for i in (1, 2))
        words, place, n = np.unique(token, return_inverse=True, return_counts=True)
        # Frequent words get small numbers, which pack well.
        order = np.argsort(-n, kind="stable")
        rank = np.empty(len(words), np.int32)
        rank[order] = np.arange(len(words), dtype=np.int32)
        rows = pa.Table.from_batches([p[0] for p in parts]).combine_chunks()
        lists = [pa.ListArray.from_arrays(pa.array([0, len(sizes)], pa.int32()), pa.concat_arrays(c.chunks)) for c in rows.columns]
        binaries = [pa.array([_pack(x)], pa.binary()) for x in (sizes.astype(np.int64), words[order], rank[place])]
        return pa.RecordBatch.from_arrays([*lists, pa.array([number]), pa.array([len(token)]), *binaries], names=names)

    schema = T.StructType(listed.fields + packed.fields)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for part in W.split_batch(batch):
                found = _tokens(pc.fill_null(part.column(2), ""))
                parts.append((part.select(["id", "held_out"]), *found))
                size += len(found[0])
                if size >= BLOCK_TOKENS:
                    yield block(number, parts)
                    number, parts, size = number + 1, [], 0
        if parts:
            yield block(number, parts)

    return saved(docs.select("id", "held_out", "text").mapInArrow(run, schema))


class _Block:
    """One block's tokens, its distinct words and pairs, and their keys."""

    def __init__(self, row: dict):
        self.number = row["block"]
        self.sizes = _unpack(row["sizes"], np.int64)
        self.tokens = _unpack(row["tokens"], np.int32)
        words = _unpack(row["words"], np.uint64)
        self.end, self.start = int(np.flatnonzero(words == _END)[0]), len(words)
        self.begins = np.cumsum(self.sizes) - self.sizes
        before = np.concatenate([[self.start], self.tokens[:-1]]).astype(np.int64)
        before[self.begins] = self.start
        pairs, self.pair = np.unique(before << 32 | self.tokens, return_inverse=True)
        self.before, self.word = pairs >> 32, pairs & 0xFFFFFFFF
        contexts = np.append(words, _START)
        self.keys = {
            _WORDS: W.mix(words),
            _PAIRS: W.mix(W.mix(contexts)[self.before] + words[self.word]),
            _CONTEXTS: W.mix(contexts),
        }

    def send(self, kind: int, bits: int, values: list[np.ndarray]) -> pa.RecordBatch:
        """The block's keys of a kind with their values, in order, one row for each range of 2^-bits of the hash space."""
        order = np.argsort(self.keys[kind])
        keys, values = self.keys[kind][order], [v[order].astype(np.float64) for v in values]
        ranges = (keys >> np.uint64(64 - bits)).astype(np.int64)
        edges = [0, *(np.flatnonzero(np.diff(ranges)) + 1).tolist(), len(keys)]
        rows = [
            {
                "kind": kind, "range": int(ranges[a]), "block": self.number, "at": a,
                "keys": _pack(np.diff(keys[a:b], prepend=np.uint64(0))), "values": [_pack(v[a:b]) for v in values],
            }
            for a, b in zip(edges, edges[1:])
        ]
        return pa.RecordBatch.from_pylist(rows, _SENT_ARROW)

    def totals(self, kind: int, rows: list[dict]) -> list[np.ndarray]:
        """What came back for the keys of a kind: the totals, then which keys this block answers for."""
        rows = sorted((r for r in rows if r["kind"] == kind), key=lambda r: r["at"])
        order = np.argsort(self.keys[kind])
        found = []
        for parts in zip(*(r["values"] for r in rows)):
            found.append(np.empty(len(order)))
            found[-1][order] = np.concatenate([_unpack(p, np.float64) for p in parts])
        return found


def _add_up(sent: pa.Table) -> pa.Table:
    """Totals by key over what all blocks sent for one range, returned to each block in its own order.

    The first block with a key answers for it. `seen` sums up the first value's totals: their
    sum, how many are above zero, and how many are 1, 2 and so on.
    """
    rows = sent.to_pylist()
    keys = [np.cumsum(_unpack(r["keys"], np.uint64), dtype=np.uint64) for r in rows]
    ends = np.cumsum([len(k) for k in keys])
    _, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    totals = [np.bincount(place, np.concatenate([_unpack(v, np.float64) for v in parts])) for parts in zip(*(r["values"] for r in rows))]
    answers = np.zeros(len(place))
    answers[first] = 1
    back = [*(t[place] for t in totals), answers]
    times = np.bincount(np.minimum(totals[0], DISCOUNTED + 2).astype(np.int64), minlength=DISCOUNTED + 3)
    seen = [int(totals[0].sum()), int((totals[0] > 0).sum()), *times[1 : DISCOUNTED + 2].tolist()]
    found = [
        {"kind": r["kind"], "block": r["block"], "at": r["at"], "values": [_pack(x[end - len(k) : end]) for x in back], "seen": None if i else seen}
        for i, (r, k, end) in enumerate(zip(rows, keys, ends))
    ]
    return pa.Table.from_pylist(found, _TOTALS_ARROW)


def _factors(times: list[int]) -> np.ndarray:
    """Good-Turing factor of each count up to DISCOUNTED, then 1; times[n - 1] is how many were seen n times.

    Where a small corpus gives no usable estimate (none seen so often, or no factor between
    0 and 1), half a count is taken off instead.
    """
    of = [0, *times]
    tail = (DISCOUNTED + 1) * of[DISCOUNTED + 1] / max(1, of[1])
    factors = np.ones(DISCOUNTED + 2)
    for n in range(1, DISCOUNTED + 1):
        factor = 0.0
        if of[n] and of[n + 1] and tail < 1:
            factor = ((n + 1) * of[n + 1] / (n * of[n]) - tail) / (1 - tail)
        factors[n] = factor if 0 < factor < 1 else 1 - 0.5 / n
    return factors


class KatzModel:
    """Counts and backoff sums of a corpus in tables, and the few figures that all blocks share.

    `counts` and `contexts` hold the totals of every word, pair and context by block; they
    grow with the corpus. `unknown` is the probability of any word not seen.
    """

    def __init__(self, blocks: DataFrame):
        """Learn from the texts of `token_blocks` that are not held out."""
        size = blocks.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
        bits = min(31, max(1, (size // RANGE_ENTRIES).bit_length()))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (r for batch in batches for r in batch.to_pylist()):
                block = _Block(row)
                train = np.repeat(~np.array(row["held_out"], bool), block.sizes)
                yield block.send(_WORDS, bits, [np.bincount(block.tokens, train, len(block.keys[_WORDS]))])
                yield block.send(_PAIRS, bits, [np.bincount(block.pair, train, len(block.before))])

        sent = blocks.select("block", "held_out", "sizes", "words", "tokens").mapInArrow(count, _SENT)
        self.counts = saved(sent.groupBy("kind", "range").applyInArrow(_add_up, _TOTALS))
        figures = {_WORDS: [0] * (DISCOUNTED + 3), _PAIRS: [0] * (DISCOUNTED + 3)}
        for r in self.counts.select("kind", F.posexplode("seen")).groupBy("kind", "pos").agg(F.sum("col").alias("n")).collect():
            figures[r["kind"]][r["pos"]] = r["n"]
        self.n_tokens, self.n_words, *times = figures[_WORDS]
        self.word_factors, self.pair_factors = _factors(times), _factors(figures[_PAIRS][2:])
        freed = sum(n * of * (1 - self.word_factors[n]) for n, of in enumerate(times[:DISCOUNTED], 1))
        self.scale = 1 / max(1, self.n_tokens)
        self.unknown = freed * self.scale if self.n_tokens else 1.0
        if self.unknown <= 0:
            # Every word is frequent: leave a new one the share of half a count.
            self.unknown = 0.5 / (self.n_tokens + 0.5)
            self.scale *= 1 - self.unknown
        self.contexts = self._contexts(blocks, bits)

    def kept(self, n: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """The discounted counts."""
        return n * factors[np.minimum(n, DISCOUNTED + 1).astype(np.int64)]

    def word_probability(self, n: np.ndarray) -> np.ndarray:
        """Probability of words counted n times, whatever stands before them."""
        return np.where(n > 0, self.kept(n, self.word_factors) * self.scale, self.unknown)

    def _contexts(self, blocks: DataFrame, bits: int) -> DataFrame:
        """For every context, the discounted counts of the words seen there and these words' own probabilities, summed."""
        figures = _Figures(self)

        def send(texts: pa.Table, counts: pa.Table) -> pa.Table:
            block, rows = _Block(texts.to_pylist()[0]), counts.to_pylist()
            n_word = block.totals(_WORDS, rows)[0]
            n_pair, answers = block.totals(_PAIRS, rows)
            own = np.flatnonzero((answers > 0) & (n_pair > 0))
            of, size = block.before[own], block.start + 1
            kept = np.bincount(of, figures.kept(n_pair[own], figures.pair_factors), size)
            lower = np.bincount(of, figures.word_probability(n_word)[block.word[own]], size)
            return pa.Table.from_batches([block.send(_CONTEXTS, bits, [kept, lower])])

        texts = blocks.select("block", "sizes", "words", "tokens").groupBy("block")
        sent = texts.cogroup(self.counts.drop("seen").groupBy("block")).applyInArrow(send, _SENT)
        return saved(sent.groupBy("kind", "range").applyInArrow(_add_up, _TOTALS))


class _Figures:
    """The model's figures without its tables, as tasks need them."""

    kept, word_probability = KatzModel.kept, KatzModel.word_probability

    def __init__(self, model: KatzModel):
        self.n_tokens, self.n_words = model.n_tokens, model.n_words
        self.word_factors, self.pair_factors = model.word_factors, model.pair_factors
        self.scale, self.unknown = model.scale, model.unknown

    def log10(self, block: _Block, rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        """Training count of each word of a block, and log probability of each of its pairs."""
        n_word, n_pair = block.totals(_WORDS, rows)[0], block.totals(_PAIRS, rows)[0]
        kept, lower = block.totals(_CONTEXTS, rows)[:2]
        # Every text has one start and one end; nothing follows an end.
        total = np.append(n_word, n_word[block.end])
        # A context without any discount has nothing to give: take half a count off.
        share = np.maximum(total, kept + 0.5)
        backoff = np.where(kept > 0, (1 - kept / share) / (1 - lower), 1.0)
        seen = self.kept(n_pair, self.pair_factors) / share[block.before]
        return n_word, np.log10(np.where(n_pair > 0, seen, backoff[block.before] * self.word_probability(n_word)[block.word]))


def score_texts(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text under a model of the texts that are not held out, one row per input row.

    (`key`, held_out, n_tokens, n_known, train_tokens, base_score, score). Tokens are lower-cased
    words without ASCII white space and one end; null texts count as empty. `base_score` is an
    add-0.1 word model's, `score` the Katz model's log10 probability. Repeated rows and null keys
    keep their own rows.
    """
    blocks = token_blocks(
        docs.select(
            F.col(f"`{key}`").alias("id"),
            F.coalesce(held_out, F.lit(False)).alias("held_out"),
            F.col(f"`{text}`").cast("string").alias("text"),
        )
    )
    model = KatzModel(blocks)
    figures = _Figures(model)
    floor = model.n_tokens + 0.1 * (model.n_words + 1)

    def score(texts: pa.Table, totals: pa.Table) -> pa.Table:
        block = _Block(texts.select(["block", "sizes", "words", "tokens"]).to_pylist()[0])
        n_word, log10 = figures.log10(block, totals.to_pylist())
        base = np.log10((n_word + 0.1) / floor)
        known, base, found = (np.add.reduceat(x, block.begins) for x in ((n_word > 0)[block.tokens].astype(np.int64), base[block.tokens], log10[block.pair]))
        own = [pc.list_flatten(texts[c]) for c in ("id", "held_out")]
        return pa.Table.from_arrays([*own, *map(pa.array, [block.sizes, known, np.full(len(known), figures.n_tokens), base, found])], names=names)

    added = "n_tokens long, n_known long, train_tokens long, base_score double, score double"
    own = [T.StructField(c, blocks.schema[c].dataType.elementType) for c in ("id", "held_out")]
    schema = T.StructType([*own, *T._parse_datatype_string(added).fields])
    names = schema.names
    totals = model.counts.union(model.contexts).drop("seen")
    scored = blocks.drop("n_tokens").groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(score, schema)
    return scored.withColumnRenamed("id", key)


def document_language_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them, beside a plain word model's."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0)
