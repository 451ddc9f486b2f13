"""Column expressions shared by the operators; all built from Spark's own functions."""

from stormgrid.functions.codes import fips_from_parts, pad_code
from stormgrid.functions.parsing import (
    DECIMAL_PATTERN,
    count_text_reason,
    damage_dollars,
    decimal_or_zero,
    parse_compact_date,
    parse_storm_date,
    truncated_count,
)
from stormgrid.functions.calendar import calendar_columns, year_of_date_text

__all__ = [
    "DECIMAL_PATTERN",
    "calendar_columns",
    "count_text_reason",
    "damage_dollars",
    "decimal_or_zero",
    "fips_from_parts",
    "pad_code",
    "parse_compact_date",
    "parse_storm_date",
    "truncated_count",
    "year_of_date_text",
]
