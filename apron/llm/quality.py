"""Quality classifier: attention over passages, learned from labels of whole documents.

A document is a bag of passages of 64 words. Every passage is encoded on its own, gated
attention decides how much each one tells about the document, and the weighted mean of the
encodings gives the score. So one page of junk in a long text can count, and no text is cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from apron.llm import words as W

PASSAGE_WORDS = 64
#: Labelled documents that the model learns from at most; their hash decides which.
TRAINING_ROWS = 6000
#: A document passes from this score on.
THRESHOLD = 0.7

_BYTES = 129
FEATURES = _BYTES + 4
_CODED, _GATES = 24, 12


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the text of each; a text without words has one passage of zeros.

    Shares of each ASCII character (all others as one), word length, repeated words,
    capitals inside words, and how full the passage is.
    """
    data, offsets = W.buffer(texts)
    starts, ends, owner = W.spans(data, offsets, W.NOT_SPACE)
    counts = np.bincount(owner, minlength=len(texts))
    passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    begin = np.cumsum(passages) - passages
    text = np.repeat(np.arange(len(texts)), passages)
    found = np.zeros((len(text), FEATURES), np.float32)
    if not len(starts):
        return found, text
    number = np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
    passage = begin[owner] + number // PASSAGE_WORDS
    sizes = np.bincount(passage, minlength=len(text))
    # White space belongs to the word before it, and leading white space to the first word.
    sizes_in_bytes = np.diff(starts, append=len(data))
    sizes_in_bytes[0] += starts[0]
    symbol = np.repeat(passage * _BYTES, sizes_in_bytes)
    symbol += np.minimum(data, _BYTES - 1)
    shares = np.bincount(symbol, minlength=len(text) * _BYTES).reshape(-1, _BYTES)
    total = np.maximum(1, shares.sum(1, keepdims=True))
    found[:, :_BYTES] = np.sqrt(shares / total)
    hashes = W.word_hashes(W.lower(data), starts, ends)
    _, again = W.repeated(W.mix(hashes + passage.astype(np.uint64)))
    some = np.maximum(1, sizes)
    found[:, _BYTES] = np.bincount(passage, ends - starts, len(text)) / some / 10
    found[:, _BYTES + 1] = np.bincount(passage[again], minlength=len(text)) / some
    found[:, _BYTES + 2] = shares[:, 65:91].sum(1) / total[:, 0]
    found[:, _BYTES + 3] = sizes / PASSAGE_WORDS
    return found, text


class PassageAttention:
    """Gated attention over encoded passages, trained with Adam on the log loss."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        shapes = {"code": (FEATURES, _CODED), "tanh": (_CODED, _GATES), "gate": (_CODED, _GATES), "weight": (_GATES,), "out": (_CODED,)}
        self.p = {k: (draw.normal(size=s) / np.sqrt(s[0])).astype(np.float32) for k, s in shapes.items()}
        self.p |= {"code_bias": np.zeros(_CODED, np.float32), "bias": np.zeros(1, np.float32)}

    def _forward(self, x: np.ndarray, begin: np.ndarray, text: np.ndarray) -> dict[str, np.ndarray]:
        p = self.p
        h = np.tanh(x @ p["code"] + p["code_bias"])
        t, g = np.tanh(h @ p["tanh"]), 1 / (1 + np.exp(-h @ p["gate"]))
        e = (t * g) @ p["weight"]
        e = np.exp(e - np.maximum.reduceat(e, begin)[text])
        a = e / np.add.reduceat(e, begin)[text]
        z = np.add.reduceat(a[:, None] * h, begin)
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "score": 1 / (1 + np.exp(-(z @ p["out"] + p["bias"])))}

    def scores(self, x: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Score of each text, from its passages in order."""
        begin = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
        return self._forward(x, begin, text)["score"]

    def _gradients(self, x, begin, text, labels) -> dict[str, np.ndarray]:
        f, p = self._forward(x, begin, text), self.p
        miss = (f["score"] - labels) / len(labels)
        dz = miss[:, None] * p["out"]
        da = (dz[text] * f["h"]).sum(1)
        de = f["a"] * (da - np.add.reduceat(f["a"] * da, begin)[text])
        dt = de[:, None] * p["weight"] * f["g"] * (1 - f["t"] ** 2)
        dg = de[:, None] * p["weight"] * f["t"] * f["g"] * (1 - f["g"])
        dh = (f["a"][:, None] * dz[text] + dt @ p["tanh"].T + dg @ p["gate"].T) * (1 - f["h"] ** 2)
        return {
            "out": f["z"].T @ miss, "bias": miss.sum(keepdims=True), "weight": (f["t"] * f["g"]).T @ de,
            "tanh": f["h"].T @ dt, "gate": f["h"].T @ dg, "code": x.T @ dh, "code_bias": dh.sum(0),
        }

    def fit(self, x: np.ndarray, text: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 128, rate: float = 0.01) -> None:
        """Learn from passages `x` of texts 0, 1, ... with one label each; few texts are gone over more often."""
        epochs = max(epochs, 500 * batch // len(labels))
        begin = np.searchsorted(text, np.arange(len(labels) + 1))
        first, second, step = {}, {}, 0
        draw = np.random.default_rng(1)
        for _ in range(epochs):
            order = draw.permutation(len(labels))
            for at in range(0, len(order), batch):
                picked = order[at : at + batch]
                sizes = begin[picked + 1] - begin[picked]
                starts = np.cumsum(sizes) - sizes
                inner = np.repeat(np.arange(len(picked)), sizes)
                rows = begin[picked][inner] + np.arange(len(inner)) - starts[inner]
                step += 1
                for k, g in self._gradients(x[rows], starts, inner, labels[picked]).items():
                    first[k] = 0.9 * first.get(k, 0) + 0.1 * g
                    second[k] = 0.99 * second.get(k, 0) + 0.01 * g * g
                    move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)
                    self.p[k] = (self.p[k] - rate * move).astype(np.float32)


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> PassageAttention:
    """A model of `labels` (doc_id, quality) over `docs` (doc_id, text), from at most `rows` of them.

    Labels that are null or have no document teach nothing. Without any label the model
    gives every text the score of an untrained one.
    """
    model = PassageAttention()
    picked = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # At most `rows` ids and labels.
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    bag = "passages binary"

    def encode(texts: pa.Array) -> list:
        x, text = passage_features(texts)
        edges = np.searchsorted(text, np.arange(len(texts) + 1))
        return [pa.array([x[a:b].astype(np.float16).tobytes() for a, b in zip(edges, edges[1:])], pa.binary())]

    found = W.map_texts(sample, encode, bag, ["doc_id", "quality"]).toPandas().sort_values("doc_id", kind="stable")
    if len(found):
        bags = [np.frombuffer(b, np.float16).reshape(-1, FEATURES) for b in found["passages"]]
        text = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
        model.fit(np.concatenate(bags).astype(np.float32), text, found["quality"].to_numpy(np.float32))
    return model


def score_quality(docs: DataFrame, model: PassageAttention, keep: list[str], text: str = "text") -> DataFrame:
    """`keep` columns and `score` (0 to 1) of every whole text, one row per input row; null texts score as empty ones."""

    def score(texts: pa.Array) -> list:
        return [model.scores(*passage_features(texts)).astype(np.float64)]

    return W.map_texts(docs, score, "score double", keep, text)


def held_out(key: str = "doc_id") -> Column:
    """A quarter of the documents, by id, whose labels the model never sees."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` that score at least THRESHOLD, with all columns; null and empty texts are scored like others."""
    model = learn_quality(docs, labels.where(~held_out()))
    at = docs.columns.index("text")

    def good(batches):
        for batch in batches:
            for part in W.split_batch(batch, at):
                scores = model.scores(*passage_features(pc.fill_null(part.column(at), "")))
                yield part.filter(pa.array(scores >= THRESHOLD))

    return docs.mapInArrow(good, docs.schema)


def document_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document and whether it passes; a quarter of the labels is held out to test it."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    model = learn_quality(docs, labels.where(~held_out()))
    return score_quality(docs, model, ["doc_id"]).select(
        F.col("doc_id").cast(LongType()).alias("doc_id"),
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
