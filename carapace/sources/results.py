"""The per-series anomaly summary as a CSV file, and the run log table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carapace.schemas import RUN_SCHEMA, SUMMARY_SCHEMA
from carapace.session import path_exists

RESULT_FILE_FOLDER = "anomaly_results"

# CSV dialect of the summary: header line, fields with a comma, quote or line
# break quoted, inner quotes doubled, white space kept.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
}


def write_results_csv(summary: DataFrame, path: str) -> str:
    """Write the summary as one CSV file with a header under ``path``.

    The summary holds one row per scored series, so a single output file is
    small; an empty summary still writes the header.  An older result at the
    same path is replaced.
    """
    ordered = summary.select(*[F.col(f.name).cast(f.dataType) for f in SUMMARY_SCHEMA.fields])
    ordered.repartition(1).write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return path


def read_results_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a summary CSV back with its fixed types; a missing path gives no rows."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return spark.read.schema(SUMMARY_SCHEMA).options(**_CSV_OPTIONS).csv(path)


def new_run_id() -> str:
    """A unique identifier for one scoring run."""
    return uuid.uuid4().hex


def append_run(
    spark: SparkSession,
    runs_path: str,
    run_id: str,
    metrics: DataFrame,
    model: str,
    period: int,
    threshold_std: float,
) -> DataFrame:
    """Append one run record (parameters and the one-row ``metrics``) to ``runs_path``.

    Earlier records are never rewritten.  Returns the appended row.
    """
    record = metrics.select(
        F.lit(run_id).alias("run_id"),
        F.lit(model).alias("model"),
        F.lit(int(period)).cast("bigint").alias("period"),
        F.lit(float(threshold_std)).cast("double").alias("threshold_std"),
        F.col("total_rows").cast("bigint"),
        F.col("total_anomalies").cast("bigint"),
        F.col("groups_scored").cast("bigint"),
    )
    record.write.mode("append").parquet(runs_path)
    return spark.read.schema(RUN_SCHEMA).parquet(runs_path).where(F.col("run_id") == run_id)
