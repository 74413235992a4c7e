"""Dashboard panels, quality checks and the summary CSV on hand-made rows."""

import pytest
from pyspark.sql import functions as F

from carapace.operators import dashboard as D
from carapace.operators import models as M
from carapace.operators import quality as Q
from carapace.schemas import SUMMARY_SCHEMA
from carapace.sources import results as R

ROWS = (
    "occurrence_id string, scientific_name string, latitude double, longitude double, event_date string, "
    "depth double, life_stage string, basis_of_record string, sea_surface_temp double, "
    "sea_surface_salinity double, dataset_id string"
)


def _rows(spark, data):
    return D.dashboard_rows(spark.createDataFrame(data, ROWS))


def test_life_stages_are_kept_apart(spark):
    data = [(str(i), "Caretta caretta", 0.0, 0.0, None, None, s, None, None, None, None) for i, s in enumerate(["adult", "Adult", "", None, "adult"])]
    counts = {r.life_stage: (r.sighting_count, r.rank_pos) for r in D.life_stage_counts(_rows(spark, data)).collect()}
    assert counts == {"adult": (2, 1), "": (1, 2), "Adult": (1, 3), "Unknown": (1, 4)}
    options = [r.life_stage for r in D.facet_options(_rows(spark, data)).orderBy("pos").collect()]
    assert options == ["", "Adult", "Unknown", "adult"]


def test_empty_selection(spark):
    data = [("1", "Caretta caretta", 0.0, 0.0, None, 5.0, None, None, 20.0, None, "d")]
    rows = _rows(spark, data)
    row = D.summary_stats(D.facet_filter(rows, common_names=[])).first()
    assert (row.sightings, row.avg_sst, row.avg_depth, row.unique_datasets) == (0, None, None, 0)
    fmt = D.format_stats(D.summary_stats(D.facet_filter(rows, life_stages=[]))).first()
    assert (fmt.total_sightings, fmt.avg_sst, fmt.unique_datasets) == ("0", None, "0")
    assert D.facet_filter(rows).count() == 1


@pytest.mark.parametrize("values,bins", [([0.0, 5.0, 10.0], {1: 1, 21: 1, 40: 1}), ([3.0, 3.0], {1: 2})])
def test_histogram_bins(spark, values, bins):
    data = [(str(i), None, 0.0, 0.0, None, None, None, None, v, None, None) for i, v in enumerate(values)]
    hist = D.histograms(_rows(spark, data)).where(F.col("measure") == "sea_surface_temp").collect()
    assert {r.bin: r.value_count for r in hist} == bins


def test_monthly_report_means(spark):
    occ = spark.createDataFrame(
        [(str(i), "Caretta caretta", "Caretta caretta", 10.0, -30.0, "2020-01-0" + str(i + 1), None, None, None, t, None, None, "k")
         for i, t in enumerate([10.0, None, 20.0])],
        ROWS.replace("dataset_id string", "dataset_id string, species_key string").replace(
            "scientific_name string,", "scientific_name string, species string,"
        ),
    )
    report = M.build_models(occ)["report"].first()
    assert (report.sighting_count, report.avg_sst, report.avg_depth, report.ocean_basin) == (3, 15.0, None, "South Atlantic")


def test_quality_gate_raises_on_faults(spark):
    facts = spark.createDataFrame(
        [(None, 1.0, 2.0, "North Pacific"), ("b", 1.0, 2.0, "Arctic"), ("c", 1.0, 2.0, "Other")],
        "occurrence_id string, latitude double, longitude double, ocean_basin string",
    )
    report = spark.createDataFrame([("North Pacific", 3)], "ocean_basin string, sighting_count bigint")
    checks = {(r.model, r.column_name, r.check_name): r.failures for r in Q.quality_checks(facts, report).collect()}
    assert len(checks) == 7
    assert checks[("facts", "occurrence_id", "not_null")] == 1
    assert checks[("facts", "ocean_basin", "accepted_values")] == 1
    assert sum(checks.values()) == 2
    offenders = [(r.ocean_basin, r.failures) for r in Q.check_accepted_values(facts).collect()]
    assert offenders == [("Arctic", 1)]
    with pytest.raises(Q.QualityGateError):
        Q.enforce_gate(Q.quality_checks(facts, report))


def test_results_csv_round_trip(spark, scratch):
    rows = [("North Pacific", 'Name, with "quotes"', 30, 2, 0.1235, 1.5), ("Indian Ocean", "Line\nbreak", 24, 0, -0.0001, 0.0)]
    summary = spark.createDataFrame(rows, SUMMARY_SCHEMA)
    path = f"{scratch}/results"
    R.write_results_csv(summary, path)
    back = sorted(tuple(r) for r in R.read_results_csv(spark, path).collect())
    assert back == sorted(rows)
    empty = f"{scratch}/empty"
    R.write_results_csv(spark.createDataFrame([], SUMMARY_SCHEMA), empty)
    assert R.read_results_csv(spark, empty).count() == 0
    assert R.read_results_csv(spark, f"{scratch}/missing").count() == 0
