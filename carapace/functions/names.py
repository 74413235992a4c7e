"""Display names used by the dashboard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common name and the lower-case binomial it is recognised by, tested in order.
COMMON_NAMES: tuple[tuple[str, str], ...] = (
    ("Leatherback", "dermochelys coriacea"),
    ("Green Turtle", "chelonia mydas"),
    ("Loggerhead", "caretta caretta"),
    ("Hawksbill", "eretmochelys imbricata"),
)

OTHER_NAME = "Other"
UNKNOWN_STAGE = "Unknown"


def common_name(
    scientific_name: Column | str = "scientific_name",
    names: Sequence[tuple[str, str]] = COMMON_NAMES,
    default: str = OTHER_NAME,
) -> Column:
    """First common name whose binomial the lower-cased name contains, else Other.

    NULL names give ``default``.  There is no trimming or space folding, so a
    doubled space between genus and species does not match.
    """
    name = F.col(scientific_name) if isinstance(scientific_name, str) else scientific_name
    lowered = F.lower(name)
    expr = None
    for label, pattern in names:
        cond = lowered.contains(F.lit(pattern))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def life_stage_fill(life_stage: Column | str = "life_stage") -> Column:
    """A NULL life stage becomes ``Unknown``; every other value is kept as is."""
    stage = F.col(life_stage) if isinstance(life_stage, str) else life_stage
    return F.coalesce(stage, F.lit(UNKNOWN_STAGE))
