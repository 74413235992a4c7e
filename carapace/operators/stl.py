"""Robust seasonal-trend decomposition by LOESS (STL).

The decomposition follows Cleveland, Cleveland, McRae and Terpenning, "STL: A
Seasonal-Trend Decomposition Procedure Based on Loess", Journal of Official
Statistics 6(1), 1990, with the conventions of the widely used implementation:
local-linear LOESS everywhere, no interpolation jumps, neighbourhoods that
reach ``(span - n) // 2`` points past the ends when a span exceeds the series,
0.001/0.999 cut-offs in the tricube and bisquare weights, and robustness
weights from ``6 * median |residual|``.

Spark runs one series per ``applyInPandas`` call after grouping by the series
key.  A series holds one row per month with sightings, so its size is bounded
by the calendar, not by the data volume; each call vectorises the LOESS fits
with NumPy over all evaluation points at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class STLParams:
    """Spans and iteration counts; defaults match period-12 robust STL."""

    period: int = 12
    seasonal: int = 7
    trend: int | None = None
    low_pass: int | None = None
    seasonal_deg: int = 1
    trend_deg: int = 1
    low_pass_deg: int = 1
    robust: bool = True
    inner: int | None = None
    outer: int | None = None

    def resolved(self) -> tuple[int, int, int, int, int]:
        """(seasonal, trend, low_pass, inner, outer) with defaults filled in."""
        seasonal = _odd(self.seasonal)
        trend = self.trend
        if trend is None:
            trend = int(np.ceil(1.5 * self.period / (1.0 - 1.5 / seasonal)))
        trend = _odd(trend)
        low_pass = self.low_pass if self.low_pass is not None else self.period + 1
        low_pass = _odd(low_pass)
        inner = self.inner if self.inner is not None else (2 if self.robust else 5)
        outer = self.outer if self.outer is not None else (15 if self.robust else 0)
        return seasonal, trend, low_pass, inner, outer


def _odd(x: int) -> int:
    x = int(x)
    return x if x % 2 == 1 else x + 1


def noise_tolerance(y: np.ndarray) -> float:
    """Scale below which residual spread counts as rounding noise."""
    return 1e-9 * max(1.0, float(np.max(np.abs(y))) if len(y) else 1.0)


def _loess(
    y: np.ndarray,
    span: int,
    deg: int,
    xs: np.ndarray,
    left: np.ndarray,
    width: int,
    rw: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Local fits of a batch of equal-length series at points ``xs``.

    ``y`` has shape (batch, n) with positions 1..n; each point uses the
    ``width`` consecutive positions starting at ``left``.  Returns the fitted
    values (batch, points) and whether each fit had positive weight.
    """
    n = y.shape[1]
    pos = left[:, None] + np.arange(width)[None, :]  # 1-based positions
    right = left + width - 1
    h = np.maximum(xs - left, right - xs).astype(float)
    if span > n:
        h = h + (span - n) // 2
    r = np.abs(pos - xs[:, None])
    h_col = h[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        tri = (1.0 - (r / h_col) ** 3) ** 3
    w = np.where(r <= 0.999 * h_col, np.where(r <= 0.001 * h_col, 1.0, tri), 0.0)
    w = np.broadcast_to(w, (y.shape[0],) + w.shape)
    if rw is not None:
        w = w * rw[:, pos - 1]
    total = w.sum(axis=2)
    ok = total > 0.0
    w = w / np.where(ok, total, 1.0)[:, :, None]
    if deg > 0:
        centre = (w * pos).sum(axis=2)
        offset = pos[None, :, :] - centre[:, :, None]
        b = xs[None, :] - centre
        c = (w * offset**2).sum(axis=2)
        tilt = (h[None, :] > 0) & (np.sqrt(c) > 0.001 * (n - 1))
        slope = np.where(tilt, b / np.where(tilt, c, 1.0), 0.0)
        w = w * (slope[:, :, None] * offset + 1.0)
    fit = (w * y[:, pos - 1]).sum(axis=2)
    return fit, ok


def _smooth(y: np.ndarray, span: int, deg: int, rw: np.ndarray | None) -> np.ndarray:
    """LOESS of each row of ``y`` at its own positions; a failed fit keeps ``y``."""
    n = y.shape[1]
    if n < 2:
        return y.astype(float).copy()
    xs = np.arange(1, n + 1, dtype=float)
    if span >= n:
        left = np.ones(n, dtype=int)
        width = n
    else:
        half = (span + 1) // 2
        idx = np.arange(1, n + 1)
        left = np.clip(idx - half + 1, 1, n - span + 1)
        width = span
    fit, ok = _loess(y, span, deg, xs, left, width, rw)
    return np.where(ok, fit, y)


def _cycle_subseries(
    y: np.ndarray, period: int, span: int, deg: int, rw: np.ndarray | None
) -> np.ndarray:
    """Smooth every cycle-subseries and extend it one step at both ends.

    Subseries of equal length are smoothed together as one batch.  Returns
    the seasonal candidate ``C`` of length ``n + 2 * period``.
    """
    n = len(y)
    out = np.zeros(n + 2 * period)
    starts = np.arange(min(period, n))
    lengths = (n - starts + period - 1) // period
    for k in np.unique(lengths):
        k = int(k)
        js = starts[lengths == k]
        idx = js[:, None] + period * np.arange(k)[None, :]
        sub = y[idx]
        sub_rw = rw[idx] if rw is not None else None
        smoothed = np.empty((len(js), k + 2))
        smoothed[:, 1 : k + 1] = _smooth(sub, span, deg, sub_rw)
        width = min(span, k)
        ends_x = np.array([0.0, float(k + 1)])
        ends_left = np.array([1, max(1, k - span + 1)])
        ends, ok = _loess(sub, span, deg, ends_x, ends_left, width, sub_rw)
        smoothed[:, 0] = np.where(ok[:, 0], ends[:, 0], smoothed[:, 1])
        smoothed[:, k + 1] = np.where(ok[:, 1], ends[:, 1], smoothed[:, k])
        out_idx = js[:, None] + period * np.arange(k + 2)[None, :]
        out[out_idx] = smoothed
    return out


def _moving_average(x: np.ndarray, length: int) -> np.ndarray:
    c = np.concatenate(([0.0], np.cumsum(x)))
    return (c[length:] - c[:-length]) / float(length)


def _robustness_weights(y: np.ndarray, fit: np.ndarray, tol: float) -> np.ndarray:
    r = np.abs(y - fit)
    h = max(6.0 * float(np.median(r)), tol)
    return np.where(r <= 0.001 * h, 1.0, np.where(r <= 0.999 * h, (1.0 - (r / h) ** 2) ** 2, 0.0))


def stl(y: np.ndarray, params: STLParams = STLParams()) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decompose ``y`` into (trend, seasonal, residual)."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    period = params.period
    ns, nt, nl, inner, outer = params.resolved()
    trend = np.zeros(n)
    season = np.zeros(n)
    if n == 0:
        return trend, season, np.zeros(0)
    tol = noise_tolerance(y)
    rw: np.ndarray | None = None
    for k in range(outer + 1):
        for _ in range(inner):
            c = _cycle_subseries(y - trend, period, ns, params.seasonal_deg, rw)
            low = _moving_average(_moving_average(_moving_average(c, period), period), 3)
            low = _smooth(low[None, :], nl, params.low_pass_deg, None)[0]
            season = c[period : period + n] - low
            trend = _smooth((y - season)[None, :], nt, params.trend_deg, None if rw is None else rw[None, :])[0]
        if k == outer:
            break
        rw = _robustness_weights(y, trend + season, tol)
    return trend, season, y - trend - season
