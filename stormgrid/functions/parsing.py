"""Parsing of the feeds' text fields into numbers and dates.

Numbers are validated with a regular expression before any cast: Spark's casts accept
forms such as `1d` or `1F` that the feeds treat as malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormgrid.functions.codes import _col

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A count written as a non-negative integer in digits only.
CLEAN_COUNT_PATTERN = r"^[0-9]+\z"
# Text that stands for a missing count.
MISSING_TOKENS = ("", "NA")

# Scale suffixes of damage amounts, upper case only.
DAMAGE_SCALES = {"K": 1e3, "M": 1e6, "B": 1e9}


def decimal_or_zero(c) -> Column:
    """The trimmed text as a double when it is a decimal number, else 0.0 (null included)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double")).otherwise(F.lit(0.0))


def truncated_count(c) -> Column:
    """Customer count from text: a decimal number truncated toward zero; anything else is 0,
    a number too large for a count included."""
    return F.coalesce(decimal_or_zero(c).try_cast("long"), F.lit(0).cast("long"))


def count_text_reason(c) -> Column:
    """Why a count text is not a clean whole number: missing, fraction, invalid; null if clean."""
    raw = _col(c)
    t = F.regexp_replace(raw, r"^\s+|\s+\z", "")
    return (
        F.when(raw.rlike(CLEAN_COUNT_PATTERN), F.lit(None).cast("string"))
        .when(raw.isNull() | t.isin(*MISSING_TOKENS), F.lit("missing"))
        .when(t.rlike(DECIMAL_PATTERN), F.lit("fraction"))
        .otherwise(F.lit("invalid"))
    )


def damage_dollars(c) -> Column:
    """Damage text such as `10.00K`, `1.50M`, `2B` or `250` in dollars; malformed text is 0.0."""
    t = F.trim(_col(c))
    suffix = F.substring(t, -1, 1)
    body = F.regexp_replace(t, r".$", "")
    scale = F.coalesce(
        *[F.when(suffix == s, F.lit(v)) for s, v in DAMAGE_SCALES.items()], F.lit(None).cast("double")
    )
    scaled = F.when(body.rlike(DECIMAL_PATTERN), body.try_cast("double") * scale)
    plain = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    value = F.when(scale.isNotNull(), scaled).otherwise(plain)
    return F.coalesce(value, F.lit(0.0))


def parse_compact_date(c) -> Column:
    """`yyyyMMdd` text to a date; other text gives null."""
    return F.to_date(F.try_to_timestamp(_col(c), F.lit("yyyyMMdd")))


def parse_storm_date(c) -> Column:
    """Calendar day of `d-MON-yy H:mm:ss` text; two-digit years 69-99 are 19yy, 00-68 are 20yy.

    Spark reads `yy` as 2000-2099, so years after 2068 move back a century.
    Text that does not parse gives null.
    """
    d = F.to_date(F.try_to_timestamp(_col(c), F.lit("d-MMM-yy H:mm:ss")))
    return F.when(F.year(d) > 2068, F.add_months(d, -1200)).otherwise(d)
