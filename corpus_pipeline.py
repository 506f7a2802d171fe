"""The training corpus, from raw documents to packed sequences.

Each stage takes (spark, docs, data_dir) and works on all that the stage before
it kept. Its result is written as Parquet in the cluster's shared folder and read
again, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatekit.llm import common, credentials, decontamination, ngram_join, packing, quality_rules
from estatekit.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality policy rejects."""
    return quality_rules.accepted(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its five-word shingles."""
    return ngram_join.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark, up to a few edits."""
    return decontamination.without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def redact_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind."""
    return credentials.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("n-gram join", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the packed pieces."""
    docs = common.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = common.stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
