"""Remove passages that repeat within and across documents, by seed and extend.

A seed is the smallest 5-word hash of a 20-word window. Neighbouring windows mostly share
their seed, so a text has about one seed for every eight words, and a passage that two
texts share has the same seeds in both. Documents join on seeds. A seed is then extended
both ways over all windows that it stands for: where the whole stretch repeats, one hash
settles it, and only stretches at the edge of a repeat are compared window by window.
Overlapping windows add up to the longest repeated passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apron.llm import words as W
from apron.llm.decontaminate import _listed
from apron.llm.saved import saved

WINDOW = 20
_GRAM = 5
_REACH = WINDOW - _GRAM + 1


def _stretches(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and seed hash of every run of windows with one seed."""
    first = W.windows(owner, WINDOW)
    if not len(first):
        return first, first, np.zeros(0, np.uint64)
    grams = W.range_hashes(hashes, at := np.arange(len(hashes) - _GRAM + 1), at + _GRAM)
    least, place = grams[first], first.copy()
    for step in range(1, _REACH):
        other = grams[first + step]
        less = other < least
        least[less] = other[less]
        place[less] = first[less] + step
    new = np.concatenate([[True], (place[1:] != place[:-1]) | (owner[first[1:]] != owner[first[:-1]])])
    begin = np.flatnonzero(new)
    return first[begin], np.diff(np.concatenate([begin, [len(first)]])), least[begin]


def _seeds(texts: pa.Array) -> list:
    """Per text: start and number of windows, seed and hash of the whole stretch, for every seed."""
    data, offsets = W.buffer(texts)
    starts, ends, owner = W.spans(data, offsets, W.NOT_SPACE)
    hashes = W.word_hashes(data, starts, ends)
    first, n, seed = _stretches(owner, hashes)
    # The seed's place in the stretch follows from its words, so equal stretches hold the same windows.
    whole = W.range_hashes(hashes, first, first + n + WINDOW - 1, seed=2)
    begins = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))])
    columns = {
        "place": ((first - begins[owner[first]]) * _REACH + n - 1).astype(np.int64),
        "seed": seed.view(np.int64),
        "stretch": whole.view(np.int64),
    }
    return [_listed(owner[first], len(texts), columns)]


def _text_key(docs: DataFrame, key: str, text: str) -> DataFrame:
    """id, a short digest that tells texts of a repeated id apart, and the text."""
    return docs.select(
        F.col(f"`{key}`").alias("id"),
        F.crc32(F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")).alias("digest"),
        F.col(f"`{text}`").alias("text"),
    )


def _later(group: str) -> Column:
    """Over groups with their first place: is this row's place a later one."""
    return F.struct("id", "digest", "place") > F.col(group)


def _repeats(places: DataFrame, group: str) -> DataFrame:
    """Places whose group value also stands earlier. The least place of each group is found before any row moves."""
    first = (
        places.groupBy(group)
        .agg(F.min(F.struct("id", "digest", "place")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    return places.join(first, group).where(_later("first")).select("id", "digest", "place")


def _edge_windows(texts: pa.Array, places: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, place and hash of every single window of the listed stretches."""
    data, offsets = W.buffer(texts)
    starts, ends, owner = W.spans(data, offsets, W.NOT_SPACE)
    hashes = W.word_hashes(data, starts, ends)
    begins = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))])
    listed = [np.asarray(p, np.int64) for p in places]
    text = np.repeat(np.arange(len(listed)), [len(p) for p in listed])
    place = np.concatenate(listed) if listed else np.zeros(0, np.int64)
    n = place % _REACH + 1
    row = np.repeat(np.arange(len(place)), n)
    inner = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    window = place[row] // _REACH + inner
    first = begins[text[row]] + window
    return text[row], window * _REACH, W.range_hashes(hashes, first, first + WINDOW, seed=3).view(np.int64)


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, digest, places): per text with any, the runs of 20-word windows that also start earlier.

    Earlier means a smaller id, or an earlier start in the same text. A place packs the first
    word of the run and its number of windows.
    """
    texts = _text_key(docs, key, text)
    found = "array<struct<place: long, seed: long, stretch: long>>"
    seeds = W.map_texts(texts, _seeds, f"seeds {found}", ["id", "digest"]).select("id", "digest", F.inline("seeds"))
    shared = (
        seeds.groupBy("seed")
        .agg(F.count("*").alias("n"), (F.min("stretch") != F.max("stretch")).alias("varies"))
        .where("n > 1")
        .drop("n")
    )
    candidates = saved(seeds.join(shared, "seed").select("id", "digest", "place", "stretch", "varies"))
    whole = saved(_repeats(candidates.select("id", "digest", "place", "stretch"), "stretch"))

    edges = (
        candidates.where("varies")
        .groupBy("stretch")
        .agg(F.min(F.struct("id", "digest", "place")).alias("first"))
        .select("first.*")
        .groupBy("id", "digest")
        .agg(F.collect_list("place").alias("places"))
    )

    def extend(batches):
        for batch in batches:
            for part in W.split_batch(batch):
                rows, window, sequence = _edge_windows(part.column(3).fill_null(""), part.column(2).to_pylist())
                kept = [part.column(i).take(pa.array(rows)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(window), pa.array(sequence)], names=["id", "digest", "place", "sequence"])

    schema = T.StructType([texts.schema["id"], texts.schema["digest"]])
    schema = schema.add("place", "long").add("sequence", "long")
    same = _same_text(texts, edges)
    windows = texts.join(edges.withColumnsRenamed({"id": "i", "digest": "d"}), same).select("id", "digest", "places", "text")
    single = _repeats(saved(windows.mapInArrow(extend, schema)), "sequence")
    return whole.union(single).groupBy("id", "digest").agg(F.collect_list("place").alias("places"))


def _same_text(texts: DataFrame, other: DataFrame) -> Column:
    return F.col("id").eqNullSafe(F.col("i")) & (F.col("digest") == F.col("d"))


def _kept(batches):
    for batch in batches:
        for part in W.split_batch(batch):
            texts = part.column(2).fill_null("")
            data, offsets = W.buffer(texts)
            starts, ends, owner = W.spans(data, offsets, W.NOT_SPACE)
            counts = np.bincount(owner, minlength=len(texts))
            n_removed, kept = [], []
            for text, n, places in zip(texts.to_pylist(), counts.tolist(), part.column(1)):
                words = text.encode().split()
                if places.is_valid:
                    place = np.asarray(places.as_py(), np.int64)
                    gone = W.covered(place // _REACH, place % _REACH + WINDOW, n)
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                n_removed.append(n - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(counts.astype(np.int64)), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                names=["id", "n_words", "n_removed", "kept"],
            )


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: `key`, `n_words`, `n_removed` and `kept`, the words that stay joined by one space.

    A word goes if it lies in a 20-word sequence that also starts earlier in the corpus.
    Words are runs without ASCII white space. Null and empty texts keep nothing and lose
    nothing. Null ids come first; of a repeated id the texts are ordered by a digest, and
    rows that repeat both id and text are one document.
    """
    repeats = repeated_passages(docs, key, text).withColumnsRenamed({"id": "i", "digest": "d"})
    texts = _text_key(docs, key, text)
    joined = texts.join(repeats, _same_text(texts, repeats), "left").select("id", "places", "text")
    schema = T.StructType([texts.schema["id"]]).add("n_words", "long").add("n_removed", "long").add("kept", "string")
    return joined.mapInArrow(_kept, schema).withColumnRenamed("id", key)


def document_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that every document loses to passages repeated from earlier ones, and a digest of what it keeps."""
    cleaned = drop_repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
