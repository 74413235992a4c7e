"""Inputs that are easy to get slightly wrong: padded names, trailing bytes, missing runs."""

import datetime as dt
import json

from pyspark.sql import functions as F

from carapace.functions.dates import safe_date
from carapace.functions.json import parse_json_array
from carapace.operators.dashboard import approx_summary_stats
from carapace.plans.silver import changes_between_runs
from carapace.schemas import SUMMARY_SCHEMA
from carapace.sources.results import read_results_csv, write_results_csv


def test_result_csv_keeps_padded_and_empty_names(spark, scratch):
    names = ["a", " a", "a ", "", 'q"u,o\nte']
    values = {"bigint": 1, "double": 0.5}
    rows = [tuple(n if f.name == "scientific_name" else values.get(f.dataType.simpleString(), "Pacific") for f in SUMMARY_SCHEMA) for n in names]
    path = write_results_csv(spark.createDataFrame(rows, SUMMARY_SCHEMA), f"{scratch}/out")
    assert sorted(r["scientific_name"] for r in read_results_csv(spark, path).collect()) == sorted(names)


def test_date_with_a_line_break_is_no_date(spark):
    got = spark.createDataFrame([("2020-01-05",), ("2020-01-05\n",)], "d string").select(safe_date("d")).collect()
    assert [r[0] for r in got] == [dt.date(2020, 1, 5), None]


def test_bytes_after_an_array_are_damage(spark):
    # Deliberately damaged bodies.
    bodies = ["[1]", " [1, 2]\n", "[]", "[1][2]", "[1] x]", "[1],[2]", "[1", None, "{}"]
    df = spark.createDataFrame([(b,) for b in bodies], "b string").select(F.size(parse_json_array("b")))
    assert [r[0] if r[0] != -1 else None for r in df.collect()] == [1, 2, 0, None, None, None, None, None, None]


def test_small_distinct_counts_are_exact(spark):
    rows = spark.range(20_000).selectExpr("string(id div 10) common_name", "1d sea_surface_temp", "1d depth", "uuid() dataset_id")
    assert approx_summary_stats(rows).where("approx_datasets != 10").count() == 0


def test_removed_ids_count_when_a_species_has_no_file(spark):
    record = json.dumps([{"id": "x", "decimalLatitude": 1, "decimalLongitude": 2}])
    days = [dt.date(2026, 3, 1), dt.date(2026, 3, 8)]
    files = [("a", days[0], record), ("b", days[0], record), ("b", days[1], record)]
    rows = [(f"{s}/{d:%Y/%m/%d}/raw_page_000.json", s, d, dt.datetime(2026, 3, 9), b) for s, d, b in files]
    df = spark.createDataFrame(rows, "file_path string, species_key string, ingest_date date, landed_at timestamp, body string")
    got = {r["species_key"]: (r["removed"], r["unchanged"]) for r in changes_between_runs(df).collect()}
    assert got == {"a": (1, 0), "b": (0, 1)}
