"""Corpus pipeline: from raw documents to token ids, one written table after another.

Each stage takes (spark, docs, source_dir) and works on all that the stage before kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from apron.llm import bpe, decontaminate, jaccard, quality, secrets
from apron.llm.saved import saved


def _quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.drop_low_quality(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def _near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its 5-word shingles from copy to copy."""
    return jaccard.keep_one_of_each(docs, shingle=5, percent=80)


def _benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def _secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by the secret's kind."""
    return secrets.mask_secrets(docs)


def _tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document's text."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    return bpe.encode_texts(docs, vocabulary, ["doc_id", "lang", "source"])


STAGES = [
    ("quality classifier", _quality),
    ("near duplicates", _near_duplicates),
    ("benchmark decontamination", _benchmarks),
    ("secret masking", _secrets),
    ("token ids", _tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of the documents that pass every stage; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, source_dir))
    return docs
