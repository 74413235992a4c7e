"""Column functions on hand-made edge cases."""

import datetime as dt

import pytest

from carapace.functions import basin, dates, formatting, names, paths


def _one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


DATE_CASES = [
    ("2020-01-05", dt.date(2020, 1, 5)),
    ("2020-1-5", dt.date(2020, 1, 5)),
    ("  2020-01-05  ", dt.date(2020, 1, 5)),
    ("2020-02-29", dt.date(2020, 2, 29)),
    ("1758-01-01", dt.date(1758, 1, 1)),
    ("2020-01-05T10:30:00", None),
    ("2020-01-05T10:30:00Z", None),
    ("2020-01-05 10:30:00", None),
    ("2020-01-05/2020-01-09", None),
    ("2020-01", None),
    ("2020", None),
    ("2021-02-29", None),
    ("0000-01-01", None),
    ("98-01-05", None),
    ("12020-01-05", None),
    ("", None),
    (None, None),
]


def test_safe_date(spark):
    df = _one_col(spark, [c for c, _ in DATE_CASES])
    got = {r.v: r.d for r in df.select("v", dates.safe_date("v").alias("d")).collect()}
    for raw, want in DATE_CASES:
        assert got[raw] == want, raw


BASIN_CASES = [
    (0, -180, "North Pacific"),
    (-45, -100, "North Pacific"),
    (0, -99.9, "North Atlantic"),
    (90, -60, "North Atlantic"),
    (0, -60, "North Atlantic"),
    (-0.1, -60, "South Atlantic"),
    (53, -59.9, "South Atlantic"),
    (35, 20, "South Atlantic"),
    (35, 20.1, "Indian Ocean"),
    (-90, 147, "Indian Ocean"),
    (40, 147.1, "South Pacific"),
    (0, 180, "South Pacific"),
    (0, 180.1, "Other"),
    (91, -80, "Other"),
    (91, 0, "South Atlantic"),
]


def test_ocean_basin_edges(spark):
    df = spark.createDataFrame([(float(a), float(b)) for a, b, _ in BASIN_CASES], "latitude double, longitude double")
    got = [r.b for r in df.select(basin.ocean_basin().alias("b")).collect()]
    assert got == [c for _, _, c in BASIN_CASES]


def test_common_name(spark):
    cases = {
        "CHELONIA MYDAS agassizii": "Green Turtle",
        "Lepidochelys olivacea": "Other",
        None: "Other",
        "Chelonia mydas x Dermochelys coriacea": "Leatherback",
        "Chelonia  mydas": "Other",
        "Chelonia mydas": "Other",
        "  Caretta caretta ": "Loggerhead",
        "Eretmochelys": "Other",
    }
    df = _one_col(spark, list(cases))
    got = {r.v: r.c for r in df.select("v", names.common_name("v").alias("c")).collect()}
    assert got == cases


def test_life_stage_fill_keeps_values(spark):
    df = _one_col(spark, ["adult", "Adult", "", None, "unknown"])
    got = [r.c for r in df.select(names.life_stage_fill("v").alias("c")).collect()]
    assert got == ["adult", "Adult", "", "Unknown", "unknown"]


def test_format_numbers(spark):
    df = spark.createDataFrame([(1234567, 1234.56, -0.3, 0.0)], "c bigint, a double, b double, z double")
    row = df.select(
        formatting.format_count("c").alias("c"),
        formatting.format_mean("a").alias("a"),
        formatting.format_mean("b").alias("b"),
        formatting.format_count(df.c - df.c).alias("zero"),
    ).first()
    assert (row.c, row.a, row.b, row.zero) == ("1,234,567", "1234.6", "-0.3", "0")


@pytest.mark.parametrize("position,name", [(0, "raw_page_001.json"), (999, "raw_page_001.json"), (1000, "raw_page_002.json"), (1233999, "raw_page_1234.json")])
def test_chunk_path(spark, position, name):
    df = spark.createDataFrame([("caretta_caretta", dt.date(2026, 3, 8), position)], "s string, d date, p bigint")
    got = df.select(paths.chunk_path("s", "d", paths.chunk_number("p")).alias("f")).first().f
    assert got == f"caretta_caretta/2026/03/08/{name}"
