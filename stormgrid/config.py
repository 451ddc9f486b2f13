"""Fixed parameters of the county-by-day build.

Every operator takes these as arguments with the values below as defaults, so the
same code runs for another state or period.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Region:
    """One state, spelt the way each feed spells it."""

    name: str = "Texas"  # outage readings
    abbreviation: str = "TX"  # coverage history, station catalog, zone crosswalk
    upper_name: str = "TEXAS"  # storm events
    fips_prefix: str = "48"  # county codes


HOME = Region()

# Analysis period, inclusive.
FIRST_YEAR = 2014
LAST_YEAR = 2023
YEARS = tuple(range(FIRST_YEAR, LAST_YEAR + 1))


def period_bounds(years=YEARS) -> tuple[date, date]:
    return date(min(years), 1, 1), date(max(years), 12, 31)


# Length of one outage reading, in hours (readings are 15 minutes apart).
INTERVAL_HOURS = 0.25

# A county-day is significant when the peak share of customers out is above this.
SIGNIFICANT_THRESHOLD = 0.05

# Growth of the customer base relative to the baseline year of the customer counts,
# applied to the baseline count of each county; years not listed use 1.0.
GROWTH_FACTORS = {
    2014: 0.89,
    2015: 0.90,
    2016: 0.92,
    2017: 0.93,
    2018: 0.95,
    2019: 0.97,
    2020: 0.98,
    2021: 0.99,
    2022: 1.00,
    2023: 1.02,
}

# Daily weather elements kept, in output order (column names are the lower-case codes).
WEATHER_ELEMENTS = ("TMAX", "TMIN", "PRCP", "SNOW", "SNWD", "AWND")
# Elements stored in tenths of their metric unit (degrees C, mm, m/s).
TENTHS_ELEMENTS = ("TMAX", "TMIN", "PRCP", "AWND")

# Storm categories and the event types each one covers, matched exactly.
STORM_TAXONOMY = (
    ("tornado", ("Tornado",)),
    ("thunderstorm_wind", ("Thunderstorm Wind",)),
    ("hail", ("Hail",)),
    (
        "winter_storm",
        (
            "Winter Storm",
            "Winter Weather",
            "Ice Storm",
            "Blizzard",
            "Heavy Snow",
            "Cold/Wind Chill",
            "Extreme Cold/Wind Chill",
            "Frost/Freeze",
            "Sleet",
        ),
    ),
    ("hurricane", ("Hurricane", "Hurricane (Typhoon)", "Tropical Storm", "Tropical Depression")),
    ("flood", ("Flash Flood", "Flood", "Coastal Flood")),
    ("high_wind", ("High Wind", "Strong Wind")),
    ("heat", ("Heat", "Excessive Heat")),
    ("wildfire", ("Wildfire",)),
    ("lightning", ("Lightning",)),
)
STORM_CATEGORIES = tuple(c for c, _ in STORM_TAXONOMY)
OTHER_CATEGORY = "other"

# Degrees of latitude to kilometres, as a flat approximation.
KM_PER_DEGREE = 111.0

# Upper bounds on the rows of lookup tables that are broadcast to every task.
# County-level tables hold one row per county (about 3,200 in the country).
MAX_COUNTY_ROWS = 100_000
# Station tables hold one row per weather station (about 130,000 world-wide).
MAX_STATION_ROWS = 2_000_000
# Ids of storm events that stand in several revisions of a file.
MAX_REPEATED_EVENTS = 2_000_000
