"""Secret scans: one keyword automaton over the text, anchored patterns only where it hits, then checksums."""

from __future__ import annotations

import re
import zlib
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apron.llm import words as W

#: Kinds in report order; spans that start together are listed in it.
KINDS = ["assign", "access", "hex", "github", "npm"]

_ASSIGN_WORDS = ["password", "passwd", "secret", "token", "api_key", "apikey"]
#: Prefixes of access tokens that end in a checksum of their random part.
_CHECKED = {"ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github", "ghr_": "github", "npm_": "npm"}
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

_PATTERNS = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII,
    ),
    "access": re.compile(r"(AKIA[A-Z0-9]+)"),
    "github": re.compile(r"(gh[opusr]_[A-Za-z0-9]{36})(?![A-Za-z0-9])"),
    "npm": re.compile(r"(npm_[A-Za-z0-9]{36})(?![A-Za-z0-9])"),
}
_LEAST = {"assign": 8, "access": 16, "github": 40, "npm": 40}
_HEX = re.compile(r"[0-9a-f]{32,}")


@cache
def _keywords() -> ahocorasick.Automaton:
    """Lower-case keywords with the kind whose pattern is tried where they start."""
    found = ahocorasick.Automaton()
    for word in _ASSIGN_WORDS:
        found.add_word(word, ("assign", len(word)))
    found.add_word("akia", ("access", 4))
    for word, kind in _CHECKED.items():
        found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def checksum_holds(token: str) -> bool:
    """Does the token's 6-character base-62 tail equal the CRC-32 of the 30 characters after its prefix."""
    body, tail = token[-36:-6], token[-6:]
    value = 0
    for c in tail:
        value = 62 * value + _DIGITS.index(c)
    return value == zlib.crc32(body.encode())


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret in code points, end exclusive, by start and then kind.

    Matches of one kind never overlap and the leftmost counts. An assigned value needs 8
    characters, an access key id 16, a run of lower-case hex digits 32; tokens with a
    built-in checksum count only if it holds.
    """
    # One character per byte: all patterns are ASCII, and lower-casing keeps every position.
    raw = text.encode()
    data = raw.decode("latin-1")
    found = [(m.start(), m.end(), "hex") for m in _HEX.finditer(data)]
    hits = sorted({(end - size + 1, kind) for end, (kind, size) in _keywords().iter(raw.lower().decode("latin-1"))})
    done = dict.fromkeys(KINDS, 0)
    for start, kind in hits:
        if start < done[kind] or not (m := _PATTERNS[kind].match(data, start)):
            continue
        done[kind] = m.end()
        if len(m[1]) >= _LEAST[kind] and (kind not in ("github", "npm") or checksum_holds(m[1])):
            found.append((start, m.end(), kind))
    if found and not text.isascii():
        found = [(len(raw[:a].decode()), len(raw[:b].decode()), kind) for a, b, kind in found]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))


def _scan(texts: pa.Array) -> list:
    found = [[{"start": a, "end": b, "kind": kind} for a, b, kind in find_secrets(t)] for t in texts.to_pylist()]
    return [pa.array(found, _SPANS)]


def secret_spans(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """`keep` columns and `secrets`, an array of (start, end, kind), one row per input row.

    Null and empty texts have an empty array; repeated rows and null keys keep their own rows.
    """
    return W.map_texts(docs, _scan, "secrets array<struct<start: long, end: long, kind: string>>", keep, text)


def _mask(texts: pa.Array) -> list:
    masked = []
    for text in texts.to_pylist():
        parts, at = [], 0
        for start, end, kind in find_secrets(text):
            if end > at:
                parts += [text[at : max(at, start)], f"[{kind}]" if start >= at else ""]
                at = end
        masked.append("".join([*parts, text[at:]]) if at else text)
    return [pa.array(masked, pa.string())]


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """All columns of `docs`, with each secret in `text` replaced by its kind in brackets.

    Overlapping secrets are replaced as one. A null text stays null.
    """
    keep = [c for c in docs.columns if c != text]
    marked = docs.withColumn("__null", F.col(text).isNull())
    masked = W.map_texts(marked, _mask, "__masked string", [*keep, "__null"], text)
    return masked.select(*[F.when(~F.col("__null"), F.col("__masked")).alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns])


def _listed(spans) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts of the three base kinds, a digest of their spans, and all spans."""
    found = secret_spans(spark.read.parquet(f"{source_dir}/documents.parquet"), ["doc_id"])
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
