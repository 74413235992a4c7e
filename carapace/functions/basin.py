"""Ocean-basin labels from coordinate boxes.

Each rule is (label, longitude low, longitude high, latitude low, latitude
high), bounds inclusive, ``None`` meaning unbounded.  The first rule that holds
a point wins and a point in no box is ``Other``.  The boxes are coarse on
purpose (they are the labels the monthly report has always used); callers can
pass their own rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default basin boxes, in the order they are tested.
BASIN_RULES: tuple[tuple[str, float, float, float | None, float | None], ...] = (
    ("North Pacific", -180, -100, None, None),
    ("North Atlantic", -100, -60, 0, 90),
    ("South Atlantic", -100, -60, -90, 0),
    ("South Atlantic", -60, 20, None, None),
    ("Indian Ocean", 20, 147, None, None),
    ("South Pacific", 147, 180, None, None),
)

OTHER_BASIN = "Other"

# The labels a fact row may carry.
ACCEPTED_BASINS: tuple[str, ...] = (
    "North Pacific",
    "North Atlantic",
    "South Atlantic",
    "Indian Ocean",
    "South Pacific",
    "Other",
)


def ocean_basin(
    latitude: Column | str = "latitude",
    longitude: Column | str = "longitude",
    rules: Sequence[tuple[str, float, float, float | None, float | None]] = BASIN_RULES,
    default: str = OTHER_BASIN,
) -> Column:
    """Label of the first box holding (latitude, longitude), else ``default``."""
    lat = F.col(latitude) if isinstance(latitude, str) else latitude
    lon = F.col(longitude) if isinstance(longitude, str) else longitude
    expr = None
    for label, lon_lo, lon_hi, lat_lo, lat_hi in rules:
        cond = lon.between(F.lit(float(lon_lo)), F.lit(float(lon_hi)))
        if lat_lo is not None or lat_hi is not None:
            lo = float("-inf") if lat_lo is None else float(lat_lo)
            hi = float("inf") if lat_hi is None else float(lat_hi)
            cond = cond & lat.between(F.lit(lo), F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))
