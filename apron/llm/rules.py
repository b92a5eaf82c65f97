"""Quality rules as a ledger: measure every text once, keep one failure bit per rule, decide later.

`rule_ledger` stores the measurements of each text and a bitmask of the rules it fails.
A policy is a named set of rules, so changing a policy, comparing two versions or asking
what one rule removes reads the ledger, not the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apron.llm import words as W

_SYMBOLS = W.byte_class(lambda b: chr(b) in "#*$%&|<>")
_UPPER = W.byte_class(lambda b: 65 <= b <= 90)
_LINE = W.byte_class(lambda b: b != 0x0A)
REPEAT_WINDOW = 8

#: Rules in bit order: a text fails a rule where its condition holds. Only append, so old ledgers stay readable.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_lines > 2 and 100 * n_dup_lines > 60 * n_lines",
    "capitals": "100 * n_upper > 50 * word_chars",
    "word_length": "n_words > 0 and (word_chars < 2 * n_words or word_chars > 15 * n_words)",
}

#: Policies by version.
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "v1": list(RULES),
}


def _measure(texts: pa.Array) -> list:
    data, offsets = W.buffer(texts)
    n = len(texts)
    starts, ends, owner = W.spans(data, offsets, W.NOT_SPACE)
    n_words = np.bincount(owner, minlength=n)
    points = W.per_text(W.NOT_SPACE[data] & ((data & 0xC0) != 0x80), offsets)

    line_starts, line_ends, line_owner = W.spans(data, offsets, _LINE)
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_owner = line_starts[with_word], line_ends[with_word], line_owner[with_word]
    lines = W.range_hashes(data, line_starts, line_ends)
    _, later = W.repeated(W.mix(lines + line_owner.astype(np.uint64)))

    first = W.windows(owner, REPEAT_WINDOW)
    runs = W.range_hashes(W.word_hashes(data, starts, ends), first, first + REPEAT_WINDOW)
    shared, _ = W.repeated(W.mix(runs + owner[first].astype(np.uint64)))
    again = W.covered(first[shared], REPEAT_WINDOW, len(owner))

    return [
        n_words.astype(np.int64),
        points,
        W.per_text(_SYMBOLS[data], offsets),
        W.per_text(_UPPER[data], offsets),
        np.bincount(line_owner, minlength=n).astype(np.int64),
        np.bincount(line_owner[later], minlength=n).astype(np.int64),
        np.bincount(owner[again], minlength=n).astype(np.int64),
    ]


def rule_ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: `key`, the measurements and `failures`, one bit per rule of RULES.

    Words are runs without ASCII white space. `n_repeat_words` counts words inside 8-word
    sequences that the text holds twice or more, `n_dup_lines` lines equal to an earlier line
    (lines without a word never count). Null and empty texts measure 0 everywhere and so fail
    `few_words`; repeated rows and null keys keep their own rows.
    """
    measured = W.map_texts(
        docs,
        _measure,
        "n_words long, word_chars long, n_symbols long, n_upper long, n_lines long, n_dup_lines long, n_repeat_words long",
        [key],
        text,
    )
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures)


def policy_mask(policy: str) -> int:
    """The bits of the policy's rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Over a ledger: does the row fail no rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: texts it fails, and texts that only this rule removes.

    The ledger is first counted by bitmask, so the report reads a handful of rows.
    """
    mask = policy_mask(policy)
    masks = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failed")).count()
    names = list(RULES)
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).alias("bit")) for r in POLICIES[policy]])
    return (
        masks.select("failed", "count", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("failed") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_failed_alone"),
        )
    )


def document_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's measurements, whether it fails the base policy, and whether the current policy keeps it."""
    ledger = rule_ledger(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes("base")).alias("base_failed"),
        (passes("base") & passes("v1")).alias("kept"),
        "failures",
    )
