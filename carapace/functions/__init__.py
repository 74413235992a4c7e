"""Column expressions shared by the operators."""

from carapace.functions.basin import BASIN_RULES, OTHER_BASIN, ocean_basin
from carapace.functions.dates import date_parts, month_start, safe_date
from carapace.functions.formatting import format_count, format_mean, round_stat
from carapace.functions.names import COMMON_NAMES, OTHER_NAME, common_name, life_stage_fill
from carapace.functions.paths import chunk_number, chunk_path

__all__ = [
    "BASIN_RULES",
    "COMMON_NAMES",
    "OTHER_BASIN",
    "OTHER_NAME",
    "chunk_number",
    "chunk_path",
    "common_name",
    "date_parts",
    "format_count",
    "format_mean",
    "life_stage_fill",
    "month_start",
    "ocean_basin",
    "round_stat",
    "safe_date",
]
