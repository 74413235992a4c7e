"""Run the streaming silver upsert over the recorded bronze files.

The recorded ``bronze_files`` table holds file bodies as rows.  To drive the
file stream, each row is first written out as a file at its recorded path
under a fresh landing folder; the library's stream then reads that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carapace.session import new_output_dir, read_table
from carapace.sources import bronze as B
from carapace.streaming import upsert as U


def land_recorded_files(spark: SparkSession, tables_dir: str) -> str:
    """Write every recorded bronze body to ``<landing>/<file_path>``; return the landing root."""
    root = new_output_dir(spark, "landing")
    files = read_table(spark, tables_dir, "bronze_files")
    days = files.select("species_key", "ingest_date").distinct()
    B.write_chunks(files.select("file_path", F.coalesce("body", F.lit("")).alias("body")), days, root)
    return root


def bronze_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows after streaming every recorded file into a new table."""
    landing = land_recorded_files(spark, tables_dir)
    out = new_output_dir(spark, "stream")
    query = U.start_upsert(spark, landing, f"{out}/silver", f"{out}/_checkpoint")
    query.awaitTermination()
    return U.read_target(spark, f"{out}/silver")
