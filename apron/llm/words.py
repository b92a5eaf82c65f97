"""Texts as byte buffers: blocks of bounded size, words, and hashes of words and word windows.

Operators that look at every word run inside Arrow tasks on whole blocks of texts at
once. A block is one UTF-8 buffer with the offsets of its texts, so words, sequences
and per-text sums are array expressions instead of Python loops over words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of text handled at once; a longer single text is a block of its own.
BLOCK_BYTES = 1 << 20

_TEXT = "__text"
_ODD = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
_powers = {_ODD: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def byte_class(test: Callable[[int], bool]) -> np.ndarray:
    """A 256-entry truth table over byte values."""
    return np.array([test(b) for b in range(256)])


#: Everything but the six ASCII white-space characters.
NOT_SPACE = byte_class(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def map_texts(
    docs: DataFrame,
    compute: Callable[[pa.Array], list],
    result: str,
    keep: list[str],
    text: str = "text",
) -> DataFrame:
    """`keep` columns of `docs` plus the columns of the DDL string `result`, one row per input row.

    `compute` gets a string array (null texts are empty) of about BLOCK_BYTES and returns
    one array per result column. Other columns of `docs` are never read.
    """
    added = T._parse_datatype_string(result)
    schema = T.StructType([docs.schema[c] for c in keep] + added.fields)
    source = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").cast("string").alias(_TEXT))
    return source.mapInArrow(_runner(compute, schema.names), schema)


def _runner(compute, names):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in split_batch(batch):
                texts = pc.fill_null(part.column(part.num_columns - 1), "")
                new = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(texts)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *new], names=names)

    return run


def split_batch(batch: pa.RecordBatch, column: int = -1) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose text column holds about BLOCK_BYTES each."""
    sizes = pc.fill_null(pc.binary_length(batch.columns[column]), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and the offsets where each text starts (one more than texts)."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def lower(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z; every other byte as it is."""
    return _LOWER[data]


def spans(data: np.ndarray, offsets: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every longest run of member bytes within one text, and its text's index."""
    inside = np.concatenate([members[data], [False]])
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    ends = offsets[1:][offsets[1:] > 0] - 1
    last[ends] = inside[ends]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(offsets, starts, "right") - 1


def per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of per-byte values over each text."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _power(base: np.uint64, n: int) -> np.ndarray:
    known = _powers[base]
    if len(known) < n:
        steps = np.full(max(n, 2 * len(known)), base)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one to one)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit hash of each sequence values[start:end]; equal sequences get equal hashes anywhere."""
    values = mix(values.astype(np.uint64) + np.uint64(1 + seed))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_ODD, len(values)), out=sums[1:])
    found = (sums[ends] - sums[starts]) * _power(_INVERSE, len(values) + 1)[starts]
    return mix(found + (ends - starts).astype(np.uint64) * _ODD)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    return range_hashes(data, starts, ends, seed)


def windows(owner: np.ndarray, size: int) -> np.ndarray:
    """First word of every run of `size` consecutive words of one text."""
    if len(owner) < size:
        return np.zeros(0, np.int64)
    return np.flatnonzero(owner[: len(owner) - size + 1] == owner[size - 1 :])


def covered(starts: np.ndarray, sizes: np.ndarray | int, n: int) -> np.ndarray:
    """Which of n positions lie in any range [start, start + size)."""
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + sizes, -1)
    return np.cumsum(depth[:-1]) > 0


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does it occur twice or more, and does it occur earlier."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later = np.zeros(len(keys), bool)
    later[order[1:]] = same
    shared = later.copy()
    shared[order[:-1]] |= same
    return shared, later
