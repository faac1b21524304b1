"""Helpers shared by the streaming jobs: sources, runs to completion, batch-keyed writes.

Every stream keeps its progress in a checkpoint folder. Each micro-batch's
output goes to a new attempt folder under its batch id, and a commit record
is appended once the data is written. Readers take, per batch id, the last
committed attempt only, so a batch delivered again after a restart replaces
the earlier attempt logically, without anything being deleted. Together with
the checkpoint this gives exactly-once results with plain Parquet folders.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.sources import tables


def stream_table(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table of `base` read as a file stream, with the schema of the table as it is now."""
    path = tables.table_path(base, name)
    schema = spark.read.parquet(path).schema
    # A file stream needs a folder or a glob; the one-character class makes a
    # glob that matches exactly this table, whether it is one file or a folder of parts.
    pattern = path[: -len("parquet")] + "[p]arquet"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(pattern)


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restarts resume from the checkpoint)."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    err = q.exception()
    if err is not None:
        raise err


COMMIT_SCHEMA = "batch_id BIGINT, attempt STRING, committed_at TIMESTAMP"


def new_attempt() -> str:
    return "a" + uuid.uuid4().hex


def _commits_path(folder: str) -> str:
    return f"{folder.rstrip('/')}__commits"


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows to a new attempt folder, then record the commit."""
    attempt = new_attempt()
    df.write.parquet(f"{folder.rstrip('/')}/batch_id={batch_id}/attempt={attempt}")
    commit_attempt(df.sparkSession, folder, batch_id, attempt)


def attempt_folder(out_dir: str, output: str, batch_id: int, attempt: str) -> str:
    return f"{out_dir.rstrip('/')}/{output}/batch_id={batch_id}/attempt={attempt}"


def commit_attempt(spark: SparkSession, out_dir: str, batch_id: int, attempt: str) -> None:
    """Make what an attempt wrote to all outputs of `out_dir` count, at once."""
    record = spark.createDataFrame([(batch_id, attempt, datetime.now(timezone.utc))], COMMIT_SCHEMA)
    record.write.mode("append").parquet(_commits_path(out_dir))


def commits(spark: SparkSession, folder: str) -> DataFrame | None:
    """The last committed attempt per batch id, or None before the first commit."""
    c = tables.read_if_written(spark, _commits_path(folder))
    return None if c is None else c.groupBy("batch_id").agg(F.max_by("attempt", "committed_at").alias("attempt"))


def committed(spark: SparkSession, folder: str, log: str | None = None) -> DataFrame | None:
    """Rows of the committed attempts of every batch, with their batch_id; None if none.

    `log` names the folder whose commit records count, if `folder` is one of several outputs.
    """
    c = commits(spark, log or folder)
    if c is None:
        return None
    data = spark.read.option("basePath", folder).parquet(folder)
    # One commit row per micro-batch; adaptive execution broadcasts it while it is small.
    return data.join(c, ["batch_id", "attempt"], "left_semi").drop("attempt")


def last_batch(spark: SparkSession, folder: str, before: int | None = None) -> int | None:
    """The greatest committed batch id (below `before`, if given)."""
    c = commits(spark, folder)
    if c is None:
        return None
    if before is not None:
        c = c.filter(F.col("batch_id") < before)
    return c.select(F.max("batch_id")).first()[0]
