"""CSV sinks for the metrics and the wide results, in timestamped folders.

Both sinks name their folder from a path template: '{timestamp}' becomes
the run time as YYYY-MM-DD_HHMMSS and every '.csv' is removed, so one run
writes e.g. ``model_metrics_2025-03-04_050607/``. A folder that exists already
is never replaced: the write fails and leaves it as it is.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

METRICS_TEMPLATE = "model_metrics_{timestamp}.csv"
RESULTS_TEMPLATE = "profile_analysis_results_{timestamp}.csv"

# Header of the metrics file, in this order.
METRICS_FILE_COLUMNS = ("Precision", "Recall", "F1-Score", "Support", "TP", "FP", "FN", "Accuracy", "Tag", "Model")

# Options that keep free text intact through a write and a read: quotes are
# doubled, white space at either end is kept, quoted fields may span lines.
CSV_WRITE = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def run_stamp(run_time: datetime | None = None) -> str:
    return (run_time or datetime.now()).strftime("%Y-%m-%d_%H%M%S")


def timestamped_folder(out_dir: str, template: str, run_time: datetime | None = None) -> str:
    """out_dir joined with the template, '{timestamp}' filled in and '.csv' removed."""
    name = run_path(template, run_time)
    return os.path.join(out_dir, name) if "://" not in out_dir else f"{out_dir.rstrip('/')}/{name}"


def run_path(template: str, run_time: datetime | None = None) -> str:
    """The folder that a path template names for a run, '{timestamp}' filled in and '.csv' removed."""
    return template.replace("{timestamp}", run_stamp(run_time)).replace(".csv", "")


def write_metrics_csv(metrics: DataFrame, folder: str) -> None:
    """One headered CSV file of the metrics (a few rows per model), columns in the fixed order."""
    cols = [F.col(c if c != "F1-Score" else "F1_Score").alias(c) for c in METRICS_FILE_COLUMNS]
    metrics.select(*cols).coalesce(1).write.options(**CSV_WRITE).csv(folder)


def read_metrics_csv(spark: SparkSession, folder: str) -> DataFrame:
    schema = ("Precision DOUBLE, Recall DOUBLE, `F1-Score` DOUBLE, Support BIGINT, TP BIGINT, "
              "FP BIGINT, FN BIGINT, Accuracy DOUBLE, Tag STRING, Model STRING")
    df = spark.read.options(**CSV_READ).schema(schema).csv(folder)
    return df.select("Model", "Tag", "Precision", "Recall", F.col("`F1-Score`").alias("F1_Score"),
                     "Support", "TP", "FP", "FN", "Accuracy")


def is_array_export_column(name: str) -> bool:
    return name.endswith("_tags") or name.endswith("_improvement_points")


def stringify_arrays(results: DataFrame) -> DataFrame:
    """Every *_tags and *_improvement_points array column as JSON array text ('[]' when empty)."""
    cols = []
    for f in results.schema.fields:
        c = F.col(f"`{f.name}`")
        if is_array_export_column(f.name) and isinstance(f.dataType, ArrayType):
            c = F.coalesce(F.to_json(c), F.lit("[]")).alias(f.name)
        cols.append(c)
    return results.select(*cols)


def csv_schema(df: DataFrame) -> StructType:
    """The schema a CSV export of `df` reads back with (arrays already turned into text)."""
    fields = []
    for f in df.schema.fields:
        t = StringType() if isinstance(f.dataType, ArrayType) else f.dataType
        fields.append(StructField(f.name, t, True))
    return StructType(fields)


def write_results_csv(results: DataFrame, folder: str) -> StructType:
    """Write the results as headered CSV part files, in parallel; returns the read-back schema."""
    flat = stringify_arrays(results)
    flat.write.options(**CSV_WRITE).csv(folder)
    return csv_schema(flat)


def read_results_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    return spark.read.options(**CSV_READ).schema(schema).csv(folder)
