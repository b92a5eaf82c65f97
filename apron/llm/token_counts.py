"""Token counts without token ids: count each distinct pre-token once, then sum by frequency."""

from __future__ import annotations

import os
from collections import Counter
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from apron.llm import words as W
from apron.llm.bpe import VOCABULARY
from apron.llm.pieces import REMEMBERED, Vocabulary, pre_tokens, vocabulary_json


@cache
def _tokenizer(content: str) -> tuple[Tokenizer, dict[str, int]]:
    """The library's tokenizer, and the piece counts this worker has found so far."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, {}


def count_tokens(docs: DataFrame, vocabulary: str, keep: list[str], text: str = "text") -> DataFrame:
    """`keep` columns with `n_bytes` (UTF-8) and `n_tokens` of the whole text, one row per input row.

    Each block of texts is reduced to pre-token frequencies per text. Pre-tokens that the
    worker has not met yet are tokenised in one batch, and the join of frequencies with
    piece counts adds up to the text's tokens. Special tokens in a text count as one.
    Null and empty texts count 0.
    """
    vocab = Vocabulary(vocabulary_json(docs.sparkSession, vocabulary))

    def count(texts: pa.Array) -> list:
        tokenizer, pieces = _tokenizer(vocab.content)
        totals = []
        for text in texts.to_pylist():
            frequency, total = Counter(), 0
            for i, section in enumerate(vocab.sections(text)):
                if i % 2:
                    total += 1
                else:
                    for part in pre_tokens(section):
                        frequency.update(part)
            if len(pieces) > REMEMBERED:
                pieces.clear()
            new = [p for p in frequency if p not in pieces]
            pieces.update(zip(new, map(len, tokenizer.encode_batch(new, add_special_tokens=False))))
            totals.append(total + sum([n * pieces[p] for p, n in frequency.items()]))
        return [pc.binary_length(texts).cast(pa.int64()), pa.array(totals, pa.int64())]

    return W.map_texts(docs, count, "n_bytes long, n_tokens long", keep, text)


def document_token_counts(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None, limit: int = 512
) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than `limit` tokens."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return count_tokens(docs, vocabulary, ["doc_id"]).withColumn("over_limit", F.col("n_tokens") > limit)
