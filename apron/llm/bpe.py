"""Encode texts to exact byte-level BPE ids, and ids back to texts."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apron.llm import words as W
from apron.llm.pieces import Vocabulary, vocabulary_json

VOCABULARY = "byte_bpe_50k.json"


def encode_texts(docs: DataFrame, vocabulary: str, keep: list[str], text: str = "text") -> DataFrame:
    """`keep` columns and `ids`, the token ids of the whole text, one row per input row.

    Special tokens written in a text get their own ids. Null and empty texts have no ids.
    """
    vocab = Vocabulary(vocabulary_json(docs.sparkSession, vocabulary))

    def encode(texts: pa.Array) -> list:
        ids = [vocab.encode(t) for t in texts.to_pylist()]
        offsets = np.cumsum([0, *map(len, ids)])
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids)))]

    return W.map_texts(docs, encode, "ids array<int>", keep, text)


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """All columns of `encoded` and `decoded`, the text of its `ids`; null ids give an empty text."""
    vocab = Vocabulary(vocabulary_json(encoded.sparkSession, vocabulary))

    def run(batches):
        tokens = pa.array(vocab.token_bytes, pa.large_binary())
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index("ids"))
            ends = ids.offsets.to_pylist()
            texts = [_joined(tokens, ids.values.slice(a, b - a)) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=schema.names)

    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())])
    return encoded.mapInArrow(run, schema)


def _joined(tokens: pa.Array, ids: pa.Array) -> str:
    """The text of one row's ids: tokens taken in order already stand side by side in memory."""
    if not len(ids):
        return ""
    _, offsets, data = tokens.take(ids).buffers()
    return str(memoryview(data)[: np.frombuffer(offsets, np.int64)[len(ids)]], "utf-8", "replace")


def document_token_ids(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text they decode to."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    decoded = decode_ids(encode_texts(docs, vocabulary, ["doc_id"]), vocabulary)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
