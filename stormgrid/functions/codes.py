"""Geographic code normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_code(c, width: int) -> Column:
    """Left-pad a code with zeros to `width`, never shortening a longer code.

    Spark's `lpad` truncates text longer than the width, so it only applies to shorter text.
    """
    c = _col(c)
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def fips_from_parts(state_code, county_code) -> Column:
    """Five-digit county code from a state code (2 digits) and a county or zone number (3 digits)."""
    return F.concat(pad_code(state_code, 2), pad_code(county_code, 3))
