"""The corpus pipeline: from raw documents to token records for training.

Stages run in order. Each gets the documents its predecessor kept and returns
a table with the same columns; the last one returns the written records.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from jobtrail.llm import decontamination, language, ngram_join, source_mix, token_records
from jobtrail.llm.storage import saved
from jobtrail.session import run_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters and those whose language can't be told."""
    return language.in_known_language(docs, language.fit_language_model(docs))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return ngram_join.one_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources give words by their weights."""
    return source_mix.take_mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write token records and describe each one as read back."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_records.token_record_digests(docs, run_folder(spark, "pipeline-tokens"), tokenizer_file)


STAGES = [
    ("language", keep_known_languages),
    ("similar", keep_one_of_similar),
    ("benchmark", drop_benchmark_leaks),
    ("mix", mix_to_weights),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each to the written result of the one before."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
