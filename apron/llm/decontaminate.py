"""Benchmark decontamination by winnowing.

Every 10-word window keeps the smallest hash of its 5-word sequences as fingerprint, so a
window that documents and benchmark share has the same fingerprint in both. Documents join
benchmark windows on it, and a hit counts once the whole window agrees.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apron.llm import words as W
from apron.llm.saved import saved

WINDOW = 10
#: Digits, lower-case a-z and everything beyond ASCII.
_WORD = W.byte_class(lambda b: 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80)
#: Slots of the fingerprint filter that every task gets: at most this many numbers for any benchmark.
_SLOT_BITS = 20


def _fingerprints(hashes: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, fingerprint and hash of every window of `size` words."""
    first = W.windows(owner, size)
    gram = (size + 1) // 2
    grams = W.range_hashes(hashes, at := np.arange(max(0, len(hashes) - gram + 1)), at + gram)
    least = grams[first]
    for step in range(1, size - gram + 1):
        least = np.minimum(least, grams[first + step])
    return first, least, W.range_hashes(hashes, first, first + size, seed=1)


def _listed(owner: np.ndarray, n: int, columns: dict[str, np.ndarray]) -> pa.ListArray:
    """Rows of columns, sorted by owner, as one list of structs per owner."""
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))])
    values = pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


_WINDOWS = "array<struct<start: int, size: int, fingerprint: long, sequence: long>>"


def _windows(texts: pa.Array, sizes: list[int] | None = None, slots: np.ndarray | None = None) -> list:
    """Word counts, and the windows of each text: of benchmark items, or those of a document that pass the filter."""
    data, offsets = W.buffer(texts)
    data = W.lower(data)
    starts, ends, owner = W.spans(data, offsets, _WORD)
    hashes = W.word_hashes(data, starts, ends)
    counts = np.bincount(owner, minlength=len(texts))
    found = []
    for size in sizes if sizes is not None else range(1, WINDOW + 1):
        first, least, sequence = _fingerprints(hashes, owner, size)
        if slots is not None:
            keep = slots[least >> np.uint64(64 - _SLOT_BITS)]
        elif size < WINDOW:
            keep = counts[owner[first]] == size
        else:
            keep = slice(None)
        first = first[keep]
        found.append((owner[first], first, np.full(len(first), size), least[keep], sequence[keep]))
    text, first, size, least, sequence = map(np.concatenate, zip(*found))
    order = np.argsort(text, kind="stable")
    begins = np.concatenate([[0], np.cumsum(counts)])[text]
    columns = {
        "start": (first - begins).astype(np.int32),
        "size": size.astype(np.int32),
        "fingerprint": least.view(np.int64),
        "sequence": sequence.view(np.int64),
    }
    return [counts.astype(np.int64), _listed(text, len(texts), {k: v[order] for k, v in columns.items()})]


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text", item: str = "item_id"
) -> DataFrame:
    """`keep` columns with `n_words`, `n_hit` and `items`, one row per input row.

    `n_hit` counts the words inside any occurrence of a benchmark window, `items` lists the
    ids of items with such windows, sorted as strings. A window is 10 words in a row, or a
    whole item of fewer; texts are lower-cased and split at ASCII punctuation and spaces.
    Null and empty texts have no words, items without words have no windows, and hits of
    items without an id count but are not listed. Repeated rows keep their own rows.
    """
    windows = saved(
        W.map_texts(benchmark, _windows, f"n_words long, windows {_WINDOWS}", [item])
        .select(F.col(item).cast("string").alias("item"), F.inline("windows"))
        .drop("start")
        .distinct()
    )
    sizes = sorted(r.size_ for r in windows.select(F.col("size").alias("size_")).distinct().collect())
    slot = F.shiftrightunsigned("fingerprint", 64 - _SLOT_BITS)
    slots = np.zeros(1 << _SLOT_BITS, bool)
    slots[windows.select(slot.alias("slot")).distinct().toPandas()["slot"].to_numpy(int)] = True
    if not sizes:
        sizes = [WINDOW]

    scanned = saved(
        W.map_texts(docs, lambda texts: _windows(texts, sizes, slots), f"n_words long, windows {_WINDOWS}", keep, text)
        .withColumn("__row", F.monotonically_increasing_id())
    )
    key = ["size", "fingerprint", "sequence"]
    candidates = scanned.select("__row", F.inline("windows"))
    hit = candidates.join(windows.select(*key).distinct(), key)
    places = hit.groupBy("__row").agg(F.array_sort(F.collect_set(F.struct("start", "size"))).alias("places"))
    items = (
        candidates.select("__row", *key).distinct().join(windows, key)
        .groupBy("__row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    # Ranges by start: each adds what lies beyond the end of all before it.
    n_hit = F.aggregate(
        "places",
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("hit")),
        lambda a, x: F.struct(
            F.greatest(a["end"], x["start"] + x["size"]).alias("end"),
            (a["hit"] + F.greatest(F.lit(0), x["start"] + x["size"] - F.greatest(a["end"], x["start"]))).alias("hit"),
        ),
        lambda a: a["hit"].cast("long"),
    )
    return (
        scanned.drop("windows").join(places, "__row", "left").join(items, "__row", "left")
        .select(
            *[F.col(f"`{c}`") for c in keep],
            "n_words",
            F.coalesce(n_hit, F.lit(0).cast("long")).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows of `docs` whose text holds no benchmark window, with all columns."""
    digest = F.xxhash64(text)
    hits = benchmark_hits(docs.withColumn("__digest", digest), benchmark, [key, "__digest"], text)
    bad = hits.where("n_hit > 0").select(F.col(key).alias("__key"), F.col("__digest").alias("__text")).distinct()
    return docs.join(bad, docs[key].eqNullSafe(bad["__key"]) & (digest == bad["__text"]), "left_anti")


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's words that lie in benchmark passages, and a digest of the items they come from."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    hits = benchmark_hits(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"), ["doc_id"])
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
