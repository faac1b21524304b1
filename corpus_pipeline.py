"""From raw documents to training shards: filter, de-duplicate, decontaminate, mix and write tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdictflow.llm import decontamination, mixing, quality, simhash, token_shards
from verdictflow.llm.common import stored
from verdictflow.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_table(spark, tables_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle=3, radius=2)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontamination.decontaminate(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring the sources to their target shares; documents of short sources may repeat."""
    return mixing.in_mixed_order(docs)


def write_token_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token shards and return the index of their sequences; each shard keeps the mix of its part of the order."""
    return token_shards.shard_documents(spark, docs, window=token_shards.SHARD_SEQUENCES)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_sources),
    ("token shards", write_token_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each starts from its predecessor's stored rows.

    Null and empty texts count as any other to the filters and add no tokens. Repeated
    rows are copies, of which one stays; rows with a null doc_id all stay. Without
    documents the index is empty.
    """
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
