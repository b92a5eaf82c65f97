"""Byte-level BPE vocabularies: how texts split into pre-tokens, and exact ids for each of them.

Encoding is dynamic programming over prefixes. Every prefix of a pre-token has exactly one
last token in its BPE encoding, and a token can follow that of a shorter prefix exactly if
the two stay apart when merged in vocabulary order. The tokens that end at each position
come from one automaton over the vocabulary; following the stored last tokens back from the
end gives the ids.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
import weakref
from array import array
from collections.abc import Iterator
from functools import cache, cached_property

import ahocorasick
import numpy as np
import regex
from pyspark.sql import SparkSession
from tokenizers.pre_tokenizers import ByteLevel

#: How byte-level vocabularies split a text before any merge.
PRE_TOKENS = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
)
#: The same over ASCII texts, where the standard library is faster.
_ASCII_PRE_TOKENS = re.compile(
    r""" ?[A-Za-z]+|'s|'t|'re|'ve|'m|'ll|'d| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+""", re.ASCII
)
_CUT = regex.compile(r"\P{White_Space}(?= \P{White_Space})")
_PART = 1 << 20
#: Pre-tokens remembered by a task; it forgets all of them beyond this.
REMEMBERED = 200_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


@cache
def _new_letters() -> frozenset[str]:
    """Letters and digits that are younger than Python's own tables.

    The tokenizer library has an older Unicode than `regex` and may take them for symbols,
    so it splits texts with such characters itself.
    """
    known = regex.compile(r"[\p{L}\p{N}]")
    return frozenset(
        c for c in map(chr, range(128, sys.maxunicode + 1)) if unicodedata.category(c) == "Cn" and known.match(c)
    )


def _split(part: str) -> list[str]:
    if part.isascii():
        return _ASCII_PRE_TOKENS.findall(part)
    if not _new_letters().isdisjoint(part):
        return [part[a:b] for _, (a, b) in ByteLevel(add_prefix_space=False).pre_tokenize_str(part)]
    return PRE_TOKENS.findall(part)


def pre_tokens(text: str) -> Iterator[list[str]]:
    """Pre-tokens of a text, in lists from parts of about a million characters.

    A cut falls before a single space between two words, where a pre-token starts anyway.
    """
    start = 0
    while len(text) - start > _PART and (m := _CUT.search(text, start + _PART)):
        yield _split(text[start : m.end()])
        start = m.end()
    yield _split(text[start:])


def vocabulary_json(spark: SparkSession, path: str) -> str:
    """The vocabulary file's content, read through Spark so that any store works."""
    return spark.read.text(path, wholetext=True).first()[0]


class Vocabulary:
    """One vocabulary with its merges, special tokens and what tasks remember of it."""

    def __init__(self, content: str):
        self.content = content

    def __getstate__(self):
        return {"content": self.content}

    @cached_property
    def _file(self) -> dict:
        return json.loads(self.content)

    @cached_property
    def special(self) -> dict[str, int]:
        return {t["content"]: t["id"] for t in self._file["added_tokens"]}

    @cached_property
    def _splitter(self):
        longest = sorted(self.special, key=len, reverse=True)
        return regex.compile("(" + "|".join(map(regex.escape, longest)) + ")") if longest else None

    def sections(self, text: str) -> list[str]:
        """The text cut at special tokens, which stand at odd places of the list."""
        return self._splitter.split(text) if self._splitter else [text]

    @cached_property
    def token_bytes(self) -> list[bytes]:
        """Bytes of every token by id; a special token stands for its own text."""
        byte = {c: b for b, c in enumerate(byte_letters())}
        known = {i: bytes(byte[c] for c in t) for t, i in self._file["model"]["vocab"].items()}
        known |= {i: t.encode() for t, i in self.special.items()}
        return [known.get(i, b"") for i in range(max(known) + 1)]

    @cached_property
    def _merges(self) -> tuple[dict, dict]:
        """Rank of each mergeable pair of ids; rank and parts of each merged token."""
        ids = self._file["model"]["vocab"]
        ranks, parts = {}, {}
        for rank, pair in enumerate(self._file["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            ranks[ids[left], ids[right]] = rank
            parts.setdefault(ids[left + right], (rank, ids[left], ids[right]))
        return ranks, parts

    @cached_property
    def _matcher(self) -> ahocorasick.Automaton:
        """All vocabulary tokens, one character per byte, with their length and id."""
        found = ahocorasick.Automaton()
        special = {*self.special.values()}
        for i, token in enumerate(self.token_bytes):
            if token and i not in special:
                found.add_word(token.decode("latin-1"), (len(token), i))
        found.make_automaton()
        return found

    @cached_property
    def _apart(self) -> dict[tuple[int, int], bool]:
        return {}

    def stay_apart(self, left: int, right: int) -> bool:
        """Does BPE leave these two tokens as they are when they stand side by side.

        Undo the latest merge on either side of the border again and again. If the two
        pieces at the border could merge before the merge just undone, BPE would have
        merged them first, and the pair can't come about.
        """
        ranks, parts = self._merges
        none = (-1, 0, 0)
        undone, from_left = len(ranks), False
        while True:
            rank = ranks.get((left, right))
            # Of equal merges BPE does the leftmost first.
            if rank is not None and (rank < undone or rank == undone and not from_left):
                return False
            a, b = parts.get(left, none), parts.get(right, none)
            if a[0] < 0 and b[0] < 0:
                return True
            if a[0] > b[0]:
                undone, from_left, left = a[0], True, a[2]
            else:
                undone, from_left, right = b[0], False, b[1]

    def encode_piece(self, piece: str) -> array:
        """Ids of one pre-token."""
        data = piece.encode().decode("latin-1")
        last, size_of = [-1] * (len(data) + 1), [0] * (len(data) + 1)
        apart = self._apart
        for at, (size, token) in self._matcher.iter(data):
            end = at + 1
            if last[end] >= 0:
                continue
            if size < end:
                before = last[end - size]
                if before < 0:
                    continue
                fits = apart.get((before, token))
                if fits is None:
                    fits = apart[before, token] = self.stay_apart(before, token)
                if not fits:
                    continue
            last[end], size_of[end] = token, size
        if len(apart) > 2 * REMEMBERED:
            apart.clear()
        ids, end = [], len(data)
        while end:
            ids.append(last[end])
            end -= size_of[end]
        ids.reverse()
        return array("i", ids)

    @cached_property
    def _known(self) -> dict[str, bytes]:
        # A plain reference back would keep the vocabularies of finished tasks in the worker's memory.
        owner = weakref.ref(self)
        return _Remembered(lambda piece: owner().encode_piece(piece).tobytes())

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; special tokens in it become their own ids."""
        known, found = self._known, []
        for i, section in enumerate(self.sections(text)):
            if i % 2:
                found.append(array("i", [self.special[section]]).tobytes())
            else:
                for pieces in pre_tokens(section):
                    found.append(b"".join(map(known.__getitem__, pieces)))
            known.trim()
        return np.frombuffer(b"".join(found), np.int32)


class _Remembered(dict):
    """Results of a function by argument, all forgotten together when they become many."""

    def __init__(self, function):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        value = self[key] = self.function(key)
        return value

    def trim(self) -> None:
        if len(self) > REMEMBERED:
            self.clear()
