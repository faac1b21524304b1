"""A stream over uploaded profile files: load, screen and score each, and report back per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.config import TAGS
from verdictflow.functions.text import encode_label
from verdictflow.operators import screening as S
from verdictflow.operators.scoring import OVERALL, binary_metrics
from verdictflow.plans.context import Tables
from verdictflow.session import job_dir
from verdictflow.sources.uploads import checked_records
from verdictflow.streaming.common import attempt_folder, commit_attempt, committed, new_attempt, run_to_end, stream_table

REPORT_SCHEMA = ("upload_id BIGINT, file_name STRING, n_records BIGINT, n_quarantined BIGINT, n_flagged BIGINT, "
                 "Support BIGINT, Precision DOUBLE, Recall DOUBLE, F1_Score DOUBLE, Accuracy DOUBLE")
# The outputs of the stream, all committed together for each batch.
QUARANTINE, SCREENED, REPORTS = "quarantine", "screened", "reports"


def screened_records(uploads: DataFrame, rules: list[S.Rule]) -> DataFrame:
    """Every record of the files: its fields, why it is quarantined (null if it is fit), and the rule screen's quality and tags."""
    checked = checked_records(uploads).withColumnsRenamed({t: f"human_{t}" for t in TAGS})
    return S.rule_screen(checked, rules, keep=checked.columns).select(*checked.columns, "quality", "tags")


def file_reports(files: DataFrame, records: DataFrame) -> DataFrame:
    """One row for each of `files` (upload_id, file_name): its records counted, and the rule screen scored on its own labels.

    Ratios are 0 where no record has a usable label, and for files without records.
    """
    fit, human, rule = F.col("reason").isNull(), encode_label("Human_flag"), encode_label("quality")
    cells = {"TP": (1, 1), "FP": (0, 1), "FN": (1, 0), "TN": (0, 0)}
    counts = records.groupBy("upload_id").agg(
        F.count("*").alias("n_records"), F.count_if(~fit).alias("n_quarantined"), F.count_if(fit & (rule == 1)).alias("n_flagged"),
        *[F.count_if(fit & (human == y) & (rule == p)).alias(name) for name, (y, p) in cells.items()])
    all_files = files.join(counts, "upload_id", "left").fillna(0, counts.columns[1:])
    return binary_metrics(all_files.withColumn("Tag", F.lit(OVERALL))).select(*[c.split(" ")[0] for c in REPORT_SCHEMA.split(", ")])


def report_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str, rules: list[S.Rule]) -> None:
    """Write one batch's quarantine, screened records and reports, then commit them as one.

    A stop in between leaves nothing that counts, and a batch that is delivered again
    replaces its earlier outputs as a whole.
    """
    attempt = new_attempt()

    def store(output: str, rows: DataFrame) -> DataFrame:
        folder = attempt_folder(out_dir, output, batch_id, attempt)
        rows.write.parquet(folder)
        return spark.read.schema(rows.schema).parquet(folder)

    batch = batch.persist()
    try:
        # Parsed and screened once; the other outputs are taken from the stored records.
        records = store("records", screened_records(batch, rules))
        files = store("files", batch.select("upload_id", "file_name"))
    finally:
        batch.unpersist()
    store(QUARANTINE, records.where("reason is not null").select("upload_id", "file_name", "row_no", "reason"))
    labels = {f"human_{t}": t for t in TAGS}
    store(SCREENED, records.where("reason is null").drop("reason", "file_name").withColumnsRenamed(labels))
    store(REPORTS, file_reports(files, records))
    commit_attempt(spark, out_dir, batch_id, attempt)


def stream_report_uploads(spark: SparkSession, base: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Take each uploaded file, as it arrives, through loading, rule screening and scoring; one report row per file.

    The stream remembers the upload ids it has seen, so a file counts once however often
    it is delivered. Run it again with the same `out_dir` to go on after a stop. Beside the
    reports, `out_dir` holds the quarantined and the screened records; read them with
    `upload_output`.
    """
    out_dir = out_dir or job_dir(spark, "upload-reports")
    rules = S.load_rules(Tables(spark, base).screen_rules)
    files = stream_table(spark, base, "csv_uploads", max_files=max_files).select("upload_id", "file_name", "body").dropDuplicates(["upload_id"])
    run_to_end(files.writeStream.foreachBatch(lambda batch, batch_id: report_batch(spark, batch, batch_id, out_dir, rules)),
               f"{out_dir.rstrip('/')}/checkpoint")
    reports = upload_output(spark, out_dir, REPORTS)
    return spark.createDataFrame([], REPORT_SCHEMA) if reports is None else reports


def upload_output(spark: SparkSession, out_dir: str, output: str) -> DataFrame | None:
    """What the stream has committed to one of its outputs so far; None before the first batch."""
    rows = committed(spark, f"{out_dir.rstrip('/')}/{output}", log=out_dir)
    return None if rows is None else rows.drop("batch_id")
