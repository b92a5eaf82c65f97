"""Fingerprints of whole texts by consistent weighted sampling.

A text is its words, each weighted by how often it occurs. For every sample, each word draws
a height below its weight and a rank from gamma variables that depend on the word alone, and
the word of the lowest rank is the sample, together with its height. Two texts agree on a
sample with a probability that equals their generalised Jaccard similarity: the sum of the
smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apron.llm import words as W

#: Samples of a fingerprint. The likeness of two texts has a standard error of at most half of 1 / sqrt(SAMPLES).
SAMPLES = 64


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of every distinct word of each text; an empty text has one term of its own."""
    data, offsets = W.buffer(texts)
    data = W.lower(data)
    starts, ends, owner = W.spans(data, offsets, W.NOT_SPACE)
    empty = np.flatnonzero(np.bincount(owner, minlength=len(texts)) == 0)
    text = np.concatenate([owner, empty])
    word = np.concatenate([W.word_hashes(data, starts, ends), np.zeros(len(empty), np.uint64)])
    order = np.lexsort((word, text))
    text, word = text[order], word[order]
    new = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (text[1:] != text[:-1])])[: len(text)])
    return text[new], word[new], np.diff(np.append(new, len(text)))


def _gamma_quantiles(shares: np.ndarray) -> np.ndarray:
    """Values that a gamma variable of shape 2 stays below with these probabilities."""
    x = np.geomspace(1e-6, 60, 1 << 18)
    return np.interp(shares, -np.expm1(-x) - x * np.exp(-x), x)


def _log_ranks() -> np.ndarray:
    """Logarithms of gamma values by 32-bit number: one for each float with 11 bits after the first, so small ones stay apart."""
    edges = ((np.arange((33 << 11) + 1) + (127 << 11)).astype(np.uint32) << np.uint32(12)).view(np.float32).astype(np.float64)
    return np.log(_gamma_quantiles(np.minimum(1, (edges[1:] + edges[:-1]) / 2**33))).astype(np.float32)


_LOG_C = _log_ranks()
_R = _gamma_quantiles((np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.float32)


def _draws(word: np.ndarray, log_weight: np.ndarray, sample: int) -> np.ndarray:
    """Rank (upper half) and identity (lowest byte) of each word's draw for one sample."""
    seed = W.mix(word + np.uint64((sample + 1) * 0xC2B2AE3D27D4EB4F & (1 << 64) - 1))
    upper, lower = (seed >> np.uint64(32)).astype(np.uint32), seed.astype(np.uint32)
    log_c = _LOG_C[(np.maximum(upper, 1).astype(np.float32).view(np.uint32) >> np.uint32(12)) - np.uint32(127 << 11)]
    r = _R[lower & np.uint32(0xFFFF)]
    beta = (lower >> np.uint32(16)).astype(np.float32) / np.float32(1 << 16)
    height = np.floor(log_weight / r + beta)
    # Above zero, floats sort like their bits.
    rank = log_c - r * (height - beta + 1) + np.float32(128)
    drawn = (seed + height.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(56)
    return (rank.view(np.uint32).astype(np.uint64) << np.uint64(32)) | drawn


def _fingerprints(texts: pa.Array, samples: int) -> list:
    text, word, count = _terms(texts)
    # A word of the same count draws the same in every text.
    _, one, place = np.unique(W.mix(word + W.mix(count.astype(np.uint64))), return_index=True, return_inverse=True)
    begins = np.searchsorted(text, np.arange(len(texts)))
    word, log_weight = word[one], np.log(count[one]).astype(np.float32)
    found = np.empty((samples, len(texts)), np.uint8)
    for k in range(samples):
        found[k] = np.minimum.reduceat(_draws(word, log_weight, k)[place], begins) & np.uint64(255)
    digits = np.frombuffer(found.T.tobytes().hex().encode(), np.uint8)
    edges = np.arange(len(texts) + 1, dtype=np.int32) * (2 * samples)
    return [pa.StringArray.from_buffers(len(texts), pa.py_buffer(edges), pa.py_buffer(digits))]


def fingerprint_texts(
    docs: DataFrame, keep: list[str], text: str = "text", samples: int = SAMPLES, name: str = "fingerprint"
) -> DataFrame:
    """`keep` columns and the fingerprint of every whole text in column `name`, one row per input row.

    A fingerprint has two hexadecimal digits per sample. It depends on the words and their
    counts only, A-Z read as a-z, so equal texts get equal ones. Null and empty texts, and those
    of white space alone, share a fingerprint of their own.
    """
    return W.map_texts(docs, partial(_fingerprints, samples=samples), f"`{name}` string", keep, text)


def likeness(one: str, other: str) -> Column:
    """Estimated generalised Jaccard similarity (0 to 1) of the texts behind two fingerprint columns; null if one is null.

    Samples that differ still show the same two digits once in 256 cases, which is taken out.
    """

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        found = np.full(len(a), np.nan)
        both = (a.notna() & b.notna()).to_numpy()
        if both.any():
            left, right = (np.frombuffer("".join(x[both]).encode(), np.uint16).reshape(both.sum(), -1) for x in (a, b))
            found[both] = np.maximum(0, ((left == right).mean(1) * 256 - 1) / 255)
        return pd.Series(found).astype("Float64").mask(~both)

    return compare(one, other)
