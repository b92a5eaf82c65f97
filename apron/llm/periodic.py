"""Periodic runs of words, found by common extensions, and texts with their repetitions collapsed.

A run is a stretch of words in which every word equals the one a period earlier, at least two
periods long. Every run has a root that is a Lyndon word: the longest one that starts at its
place, in the order of the words or in the reverse order. So two candidates for each word are
enough. Each is extended both ways by the common extension of two places, which suffix trees
of the words and of their reversal answer in constant time.

Every word of a run lies in a short window that its text holds twice, so all other words are
left out before any tree is built.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from apron.llm import words as W

#: Words of the shortest run.
LEAST_WORDS = 12


class SuffixTree:
    """Suffix tree of a sequence of positive numbers, built from left to right, with constant-time common prefixes."""

    def __init__(self, symbols: list[int]):
        #: Zero ends the sequence and sorts before all else.
        self.symbols = [*symbols, 0]
        self._build()
        self._order, meets = self._tour(reverse=False)
        self.rank = _inverse(self._order)
        self._meets = _range_minima(np.array(meets))

    def _build(self) -> None:
        """Add one symbol to all suffixes at once; a leaf's edge stays open to the end."""
        s, n = self.symbols, len(self.symbols)
        first, last, link, children = [0], [0], [0], [{}]
        node = edge = length = pending = 0
        for at, symbol in enumerate(s):
            pending += 1
            unlinked = 0
            while pending:
                if not length:
                    edge = at
                branches = children[node]
                child = branches.get(s[edge])
                if child is None:
                    branches[s[edge]] = len(first)
                    parent = node
                else:
                    begin = first[child]
                    size = min(last[child], at + 1) - begin
                    if length >= size:
                        edge += size
                        length -= size
                        node = child
                        continue
                    if s[begin + length] == symbol:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    parent = len(first)
                    branches[s[edge]] = parent
                    first.append(begin)
                    last.append(begin + length)
                    link.append(0)
                    children.append({s[begin + length]: child, symbol: parent + 1})
                    first[child] = begin + length
                first.append(at)
                last.append(n)
                link.append(0)
                children.append(None)
                if unlinked:
                    link[unlinked] = parent
                unlinked = parent if child is not None else 0
                pending -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = at - pending + 1
        self._first, self._last, self._children = first, last, children

    def _tour(self, reverse: bool) -> tuple[list[int], list[int]]:
        """Suffixes in sorted order, and how deep the tour goes back up before each of them.

        `reverse` sorts by the reverse order of symbols, in which the end still comes first.
        """
        first, last, children = self._first, self._last, self._children
        order, meets, stack = [], [], [(0, 0)]
        while stack:
            node, depth = stack.pop()
            meets.append(depth)
            while (branches := children[node]) is not None:
                depth += last[node] - first[node]
                symbols = sorted(branches, reverse=not reverse)
                if reverse and symbols[0] == 0:
                    symbols.append(symbols.pop(0))
                node = branches[symbols.pop()]
                for symbol in symbols:
                    stack.append((branches[symbol], depth))
            order.append(first[node] - depth)
        return order, meets

    def reverse_rank(self) -> np.ndarray:
        """Rank of every suffix in the reverse order of symbols."""
        return _inverse(self._tour(reverse=True)[0])

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the suffixes at a and b, for two different places each."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        return np.minimum(self._meets[level, low], self._meets[level, high - (1 << level)])


def _inverse(order: list[int]) -> np.ndarray:
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return rank


def _range_minima(values: np.ndarray) -> np.ndarray:
    """Row k holds the least of each 2**k values from every place on."""
    rows, width = [values], 1
    while 2 * width <= len(values):
        row = rows[-1].copy()
        row[:-width] = np.minimum(row[:-width], row[width:])
        rows.append(row)
        width *= 2
    return np.array(rows)


def _next_smaller(rank: list[int]) -> np.ndarray:
    """For every suffix but the last, which is the smallest, the next one that sorts before it."""
    found, stack = [0] * len(rank), []
    for at, value in enumerate(rank):
        while stack and rank[stack[-1]] > value:
            found[stack.pop()] = at
        stack.append(at)
    return np.array(found[:-1], np.int64)


def find_runs(symbols: list[int], least: int = LEAST_WORDS) -> np.ndarray:
    """Rows (start, period, length) of all runs of at least `least` positive numbers, sorted."""
    n = len(symbols)
    if n < 2:
        return np.zeros((0, 3), np.int64)
    tree, back = SuffixTree(symbols), SuffixTree(symbols[::-1])
    a = np.tile(np.arange(n), 2)
    b = np.concatenate([_next_smaller(rank.tolist()) for rank in (tree.rank, tree.reverse_rank())])
    period = b - a
    # The end of the sequence agrees with no other place, and nothing stands before the first.
    start = np.where(a > 0, a - back.common(n - np.maximum(a, 1), n - np.maximum(b, 2)), a)
    length = b + tree.common(a, b) - start
    found = np.stack([start, period, length], 1)
    return np.unique(found[(length >= 2 * period) & (length >= least)], axis=0)


def _collapse(texts: pa.Array, least: int) -> list:
    data, offsets = W.buffer(texts)
    starts, ends, owner = W.spans(data, offsets, W.NOT_SPACE)
    hashes = W.word_hashes(data, starts, ends)
    # A run of period p repeats max(least - p, p) words or more, so half of `least` at any rate.
    size = max(1, -(-least // 2))
    first = W.windows(owner, size)
    again, _ = W.repeated(W.mix(W.range_hashes(hashes, first, first + size) + owner[first].astype(np.uint64)))
    word = np.flatnonzero(W.covered(first[again], size, len(owner)))
    # Stretches of such words follow each other, with a number of its own after each.
    cut = np.concatenate([np.flatnonzero((np.diff(word) > 1) | (np.diff(owner[word]) > 0)) + 1, [len(word)]])
    _, symbol = np.unique(hashes[word], return_inverse=True)
    symbols = np.insert(symbol + 1, cut, len(word) + 1 + np.arange(len(cut)))
    start, period, length = find_runs(symbols.tolist(), least).T
    begin = word[start - np.searchsorted(cut + np.arange(len(cut)), start)] if len(start) else start
    text = owner[begin]

    gone = W.covered(begin + period, length - period, len(owner))
    counts = np.bincount(owner, minlength=len(texts))
    begins = np.concatenate([[0], np.cumsum(counts)])
    losing = np.bincount(owner[gone], minlength=len(texts)) > 0
    collapsed = []
    for i, whole in enumerate(texts.to_pylist()):
        kept = whole.encode().split()
        if losing[i]:
            kept = [w for w, g in zip(kept, gone[begins[i] : begins[i + 1]].tolist()) if not g]
        collapsed.append(b" ".join(kept).decode())
    edges = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    runs = pa.StructArray.from_arrays([begin - begins[text], length, period], names=["start", "length", "period"])
    return [counts.astype(np.int64), pa.ListArray.from_arrays(pa.array(edges), runs), pa.array(collapsed, pa.string())]


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """One row per input row: `key`, `n_words`, its `runs` (start, length, period) and the `collapsed` text.

    Words are stretches without ASCII white space, numbered from 0. A run has `least` words and
    two periods at least, its period is the smallest, and no neighbouring word continues it. Runs
    are listed by start, then period. The collapsed text keeps, joined by one space, the words
    that no run holds after its first period. Null and empty texts have no words and no runs;
    repeated rows and null keys keep their own rows.
    """
    runs = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return W.map_texts(docs, lambda texts: _collapse(texts, least), runs, [key], text)
