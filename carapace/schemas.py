"""Fixed schemas of every stored or published table.

Bronze keeps whatever the endpoint sent; from silver on the columns and their
types are fixed here so that no stage depends on schema inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Bronze member name -> silver column name, in silver column order.
SILVER_RENAMES: tuple[tuple[str, str], ...] = (
    ("id", "occurrence_id"),
    ("scientificName", "scientific_name"),
    ("species", "species"),
    ("decimalLatitude", "latitude"),
    ("decimalLongitude", "longitude"),
    ("eventDate", "event_date"),
    ("depth", "depth"),
    ("lifeStage", "life_stage"),
    ("basisOfRecord", "basis_of_record"),
    ("sst", "sea_surface_temp"),
    ("sss", "sea_surface_salinity"),
    ("dataset_id", "dataset_id"),
)

BRONZE_FIELDS: tuple[str, ...] = tuple(src for src, _ in SILVER_RENAMES)

# Silver columns carried as doubles; every other silver column is a string.
SILVER_DOUBLES = frozenset(
    {"latitude", "longitude", "depth", "sea_surface_temp", "sea_surface_salinity"}
)

SILVER_COLUMNS: tuple[str, ...] = tuple(dst for _, dst in SILVER_RENAMES)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DoubleType() if c in SILVER_DOUBLES else T.StringType(), True)
        for c in SILVER_COLUMNS
    ]
)

# Silver as stored: the partition column first, then the twelve columns.
SILVER_TABLE_SCHEMA = T.StructType(
    [T.StructField("species_key", T.StringType(), True)] + list(SILVER_SCHEMA.fields)
)

STAGING_COLUMNS: tuple[str, ...] = (
    "occurrence_id",
    "scientific_name",
    "species",
    "latitude",
    "longitude",
    "event_date",
    "year",
    "month",
    "depth_m",
    "life_stage",
    "basis_of_record",
    "sea_surface_temp",
    "sea_surface_salinity",
    "dataset_id",
)

REPORT_KEYS: tuple[str, ...] = ("ocean_basin", "scientific_name", "year", "month")
SERIES_KEYS: tuple[str, ...] = ("ocean_basin", "scientific_name")

REPORT_COLUMNS: tuple[str, ...] = REPORT_KEYS + (
    "sighting_count",
    "avg_sst",
    "avg_sss",
    "avg_depth",
)

DASHBOARD_COLUMNS: tuple[str, ...] = (
    "occurrence_id",
    "scientific_name",
    "latitude",
    "longitude",
    "event_date",
    "depth",
    "life_stage",
    "basis_of_record",
    "sea_surface_temp",
    "sea_surface_salinity",
    "dataset_id",
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("ocean_basin", T.StringType(), True),
        T.StructField("scientific_name", T.StringType(), True),
        T.StructField("n_months", T.LongType(), True),
        T.StructField("anomaly_count", T.LongType(), True),
        T.StructField("mean_residual", T.DoubleType(), True),
        T.StructField("std_residual", T.DoubleType(), True),
    ]
)

RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("model", T.StringType(), True),
        T.StructField("period", T.LongType(), True),
        T.StructField("threshold_std", T.DoubleType(), True),
        T.StructField("total_rows", T.LongType(), True),
        T.StructField("total_anomalies", T.LongType(), True),
        T.StructField("groups_scored", T.LongType(), True),
    ]
)
