"""Robust STL and the anomaly flags."""

import numpy as np
import pandas as pd

from carapace.operators import series as S
from carapace.operators.stl import STLParams, stl
from carapace.operators.series import residual_flags

PATTERN = np.array([3, -1, 4, -1, -5, 9, -2, -6, 5, -3, 5, -8], float)
PATTERN = PATTERN - PATTERN.mean()


def naive_loess(y, span, xs, rw=None):
    """A plain loop over the textbook local-linear LOESS, for comparison."""
    n = len(y)
    out = []
    for x in xs:
        if span >= n:
            lo, hi = 1, n
        else:
            half = (span + 1) // 2
            lo = min(max(1, int(x) - half + 1), n - span + 1) if 1 <= x <= n else (1 if x < 1 else n - span + 1)
            hi = lo + span - 1
        h = max(x - lo, hi - x) + (max(span - n, 0) // 2)
        js = np.arange(lo, hi + 1)
        r = np.abs(js - x)
        w = np.where(r <= 0.999 * h, np.where(r <= 0.001 * h, 1.0, (1 - (r / h) ** 3) ** 3), 0.0)
        if rw is not None:
            w = w * rw[js - 1]
        w = w / w.sum()
        a = (w * js).sum()
        c = (w * (js - a) ** 2).sum()
        if np.sqrt(c) > 0.001 * (n - 1):
            w = w * ((x - a) / c * (js - a) + 1)
        out.append((w * y[js - 1]).sum())
    return np.array(out)


def test_vectorised_loess_matches_naive():
    from carapace.operators.stl import _smooth

    rng = np.random.default_rng(7)
    for n, span in [(40, 7), (40, 23), (10, 23), (100, 13)]:
        y = rng.normal(size=n)
        rw = rng.uniform(0.1, 1.0, size=n)
        got = _smooth(y[None, :], span, 1, rw[None, :])[0]
        want = naive_loess(y, span, np.arange(1, n + 1, dtype=float), rw)
        assert np.allclose(got, want, atol=1e-10)


def test_line_plus_season_is_recovered():
    x = np.arange(120)
    y = 2 + 0.5 * x + np.tile(PATTERN, 10)
    trend, seasonal, resid = stl(y)
    assert np.allclose(trend, 2 + 0.5 * x, atol=1e-8)
    assert np.allclose(seasonal, np.tile(PATTERN, 10), atol=1e-8)
    assert np.abs(resid).max() < 1e-8


def test_spike_is_flagged():
    rng = np.random.default_rng(1)
    y = 2 + 0.5 * np.arange(120) + np.tile(PATTERN, 10) + rng.normal(0, 0.1, 120)
    y[60] += 30
    _, _, resid = stl(y)
    assert np.abs(resid).argmax() == 60 and abs(resid[60]) > 2 * resid.std()


def test_degenerate_series_have_no_flags_or_nan():
    for y in [np.full(50, 7.0), np.arange(24) * 3.0 % 7, np.ones(24), np.arange(30.0)]:
        trend, seasonal, resid = stl(y)
        assert np.allclose(trend + seasonal + resid, y)
        assert not np.isnan(resid).any()
    

def test_flag_rule_examples(spark):
    rng = np.random.default_rng(0)
    for values, flagged in (([0.0] * 23 + [24.0], 1), ([0.0] * 18 + [4.0] * 3 + [-4.0] * 3, 0), ([0.0] * 24, 0)):
        rows = []
        for series in range(40):
            rows += [(f"b{series}", "n", float(v), 4.0) for v in rng.permutation(values)]
        df = spark.createDataFrame(rows, "ocean_basin string, scientific_name string, residual double, observed double")
        assert residual_flags(df).where("is_anomaly").count() == 40 * flagged


def _report(spark, rows):
    return spark.createDataFrame(
        rows, "ocean_basin string, scientific_name string, year bigint, month bigint, sighting_count bigint"
    )


def test_spark_decomposition_ignores_order_and_partitioning(spark):
    rng = np.random.default_rng(3)
    rows = []
    for name in ["A", "B"]:
        counts = rng.poisson(20, 60)
        for i, c in enumerate(counts):
            rows.append(("Indian Ocean", name, 2000 + i // 12, 1 + i % 12, int(c)))
    rows.append(("Indian Ocean", None, 2000, 1, 5))
    shuffled = list(rows)
    rng.shuffle(shuffled)
    a = S.stl_decompose(_report(spark, rows)).toPandas()
    b = S.stl_decompose(_report(spark, shuffled).repartition(5)).toPandas()
    key = ["scientific_name", "position"]
    a, b = a.sort_values(key).reset_index(drop=True), b.sort_values(key).reset_index(drop=True)
    assert len(a) == 120
    pd.testing.assert_frame_equal(a, b)
    assert np.allclose(a.trend + a.seasonal + a.residual, a.observed)
    series = a[a.scientific_name == "A"].sort_values("position")
    trend, seasonal, resid = stl(series.observed.to_numpy())
    assert np.allclose(series.residual, resid)


def test_min_history_and_skipped_cover_every_series(spark):
    rows = [("North Pacific", "long", 2000 + i // 12, 1 + i % 12, 3) for i in range(24)]
    rows += [("North Pacific", "short", 2000 + i // 12, 1 + i % 12, 3) for i in range(23)]
    rows += [("North Pacific", None, 2000 + i // 12, 1 + i % 12, 3) for i in range(30)]
    report = _report(spark, rows)
    kept = {r.scientific_name: r.n_months for r in S.min_history(report).collect()}
    skipped = {r.scientific_name: r.n_months for r in S.skipped_series(report).collect()}
    assert kept == {"long": 24} and skipped == {"short": 23}
    order = S.series_order(report).toPandas()
    assert sorted(order.position) == list(range(24))


def test_run_metrics_zero_on_empty(spark):
    empty = _report(spark, [])
    summary = S.anomaly_summary(S.residual_flags(S.median_residuals(S.series_order(empty)), scale="sighting_count"))
    row = S.run_metrics(empty, summary).first()
    assert (row.total_rows, row.total_anomalies, row.groups_scored) == (0, 0, 0)
    lines = S.anomaly_report(summary).collect()
    assert [(r.kind, r.line) for r in lines] == [("total", "Total anomalies detected: 0")]


def test_custom_params_change_spans():
    assert STLParams().resolved() == (7, 23, 13, 2, 15)
    assert STLParams(robust=False).resolved() == (7, 23, 13, 5, 0)
