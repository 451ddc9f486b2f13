"""Calendar parts and the year of loosely formatted date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormgrid.functions.codes import _col

# Forms of the coverage history's year column: ISO date with an optional time,
# `M/d/yyyy`, and `M/d/yy` read as 20yy.
_ISO_DATE = r"^([0-9]{4})-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
_US_DATE_LONG = r"^[0-9]{1,2}/[0-9]{1,2}/([0-9]{4})$"
_US_DATE_SHORT = r"^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2})$"


def year_of_date_text(c) -> Column:
    """Year of a date written as `yyyy-MM-dd[ HH:mm:ss]`, `M/d/yyyy` or `M/d/yy` (20yy); else null."""
    t = F.trim(_col(c))
    return (
        F.when(t.rlike(_ISO_DATE), F.regexp_extract(t, _ISO_DATE, 1).cast("int"))
        .when(t.rlike(_US_DATE_LONG), F.regexp_extract(t, _US_DATE_LONG, 1).cast("int"))
        .when(t.rlike(_US_DATE_SHORT), F.regexp_extract(t, _US_DATE_SHORT, 1).cast("int") + 2000)
    )


def calendar_columns(date_col: str = "date") -> dict[str, Column]:
    """`year`, `month`, `day_of_week` (Monday = 0) and `day_of_year` of a date column."""
    d = F.col(date_col)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day_of_week": F.weekday(d),
        "day_of_year": F.dayofyear(d),
    }
