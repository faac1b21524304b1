"""Jobs that turn uploaded profile CSV files into profile rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.config import TAGS
from verdictflow.plans.context import Tables
from verdictflow.session import run_folder
from verdictflow.sources import uploads as U
from verdictflow.sources.tables import read_if_written


def read_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Every non-empty record of every uploaded file, as header-mapped strings, without validation."""
    return U.read_profiles(Tables(spark, base).csv_uploads)


def load_profile_uploads(spark: SparkSession, base: str, out_dir: str | None = None,
                         store: str | None = None) -> DataFrame:
    """Parse uploaded files into typed profile rows, quarantining malformed records.

    Quarantined records (file, record number, reason) go to their own table.
    Fit records of uploads that the profiles store does not hold yet are appended
    to it, so loading the same files again adds nothing. Returns the fit records.
    """
    out_dir = run_folder(spark, "uploads", out_dir)
    stored = f"{out_dir}/checked_records"
    U.checked_records(Tables(spark, base).csv_uploads).write.parquet(stored)
    table = spark.read.parquet(stored)
    table.filter(F.col("reason").isNotNull()).select("upload_id", "file_name", "row_no", "reason") \
        .write.parquet(f"{out_dir}/upload_quarantine")
    fit = table.filter(F.col("reason").isNull()).select("upload_id", "row_no", "about_me", "Human_flag", *TAGS)
    store = store or f"{out_dir}/profiles_store"
    held = read_if_written(spark, store)
    new = fit if held is None else fit.join(held.select("upload_id").distinct(), "upload_id", "left_anti")
    new.write.mode("append").parquet(store)
    return fit
