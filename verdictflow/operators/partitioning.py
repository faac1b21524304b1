"""Spreading CPU-heavy row work across the cluster's cores.

Text screening and verdict parsing cost far more CPU per byte than the scan
that feeds them, so when a scan yields fewer splits than the cluster has
cores (small or unsplittable files), rows are spread round-robin first. On
large inputs, with many more splits than cores, nothing changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Round-robin `df` over the default parallelism if it has fewer partitions than that."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


# Bytes of text per task for CPU-heavy row work (regular expressions, JSON).
TEXT_BYTES_PER_TASK = 32 * 1024 * 1024


def text_partitions(df: DataFrame) -> int:
    """Partitions for a CPU-heavy stage over `df`: one per 32 MB of estimated input,
    at least the cluster's cores and at most spark.sql.shuffle.partitions.

    The estimate is the optimizer's size statistic (from file sizes; no job).
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return max(cores, width)
    wanted = -(-size // TEXT_BYTES_PER_TASK)
    return max(cores, min(width, wanted))
