"""Readers for the Parquet tables the jobs work on.

Each reader declares the columns it needs so the scan prunes everything
else; filters applied later are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

PROFILE_COLUMNS = (
    "profile_id", "about_me", "Human_flag",
    "personal_information", "sensitive_information",
    "inappropriate_information", "poor_grammar",
    "locale", "submitted_at", "updated_at",
)

REPLY_COLUMNS = (
    "reply_id", "run_id", "model_name", "profile_id", "attempt", "raw_output",
    "new_tokens", "latency_ms", "generated_at", "logged_at",
)


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of the folder `base` (stored as <name>.parquet)."""
    return spark.read.parquet(table_path(base, name))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at `path`, or None if nothing was written there yet; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def profiles(spark: SparkSession, base: str, *more: str) -> DataFrame:
    """The known profile columns, and those named in `more`, that the table has; exports may lack a tag column."""
    table = read_table(spark, base, "profiles")
    return table.select(*[f"`{c}`" for c in dict.fromkeys((*PROFILE_COLUMNS, *more)) if c in table.columns])


def model_replies(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "model_replies").select(*REPLY_COLUMNS)


def model_specs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "model_specs")


def screen_rules(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "screen_rules")


def tag_aliases(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tag_aliases").select("alias", "tag")


def csv_uploads(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "csv_uploads")
