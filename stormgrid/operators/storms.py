"""Storm events placed on counties and rolled up to county-days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormgrid import config
from stormgrid.functions import damage_dollars, decimal_or_zero, fips_from_parts, pad_code, parse_storm_date
from stormgrid.operators.lookup import bounded_broadcast, single_rows

# Year and revision stamp in a storm file name such as `storm_details_d2019_c20240410.csv`.
FILE_YEAR_PATTERN = r"_d([0-9]{4})"
FILE_REVISION_PATTERN = r"_c([0-9]{8})"

EVENT_COLUMNS = (
    "event_id",
    "state",
    "state_fips",
    "cz_type",
    "cz_fips",
    "begin_date_time",
    "event_type",
    "magnitude",
    "damage_property",
    "damage_crops",
    "injuries_direct",
    "deaths_direct",
    "event_narrative",
    "source_file",
)

LOCATED_COLUMNS = (
    "event_id",
    "cz_type",
    "fips_code",
    "date",
    "event_type",
    "category",
    "magnitude",
    "total_damage",
    "injuries",
    "deaths",
)

FLAG_COLUMNS = tuple(config.STORM_CATEGORIES) + (config.OTHER_CATEGORY,)
STORM_DAILY_COLUMNS = (
    ("fips_code", "date")
    + FLAG_COLUMNS
    + ("total_events", "max_magnitude", "total_damage", "total_injuries", "total_deaths", "any_storm")
)


def file_year(c="source_file"):
    return F.regexp_extract(F.col(c), FILE_YEAR_PATTERN, 1).try_cast("int")


def file_revision(c="source_file"):
    return F.regexp_extract(F.col(c), FILE_REVISION_PATTERN, 1)


def select_event_files(events: DataFrame, years=config.YEARS) -> DataFrame:
    """Events of the yearly files whose name carries a year of the period; every revision kept."""
    return events.where(file_year().between(min(years), max(years)))


def select_region_events(events: DataFrame, region: config.Region = config.HOME, years=config.YEARS) -> DataFrame:
    return select_event_files(events, years).where(F.col("state") == F.lit(region.upper_name))


def zone_county_pairs(crosswalk: DataFrame, region: config.Region = config.HOME) -> DataFrame:
    """(zone, fips_code) pairs of one state, zone padded to 3 and code to 5; repeats kept."""
    return crosswalk.where(F.col("state") == F.lit(region.abbreviation)).select(
        pad_code("zone", 3).alias("zone"), pad_code("fips", 5).alias("fips_code")
    )


def taxonomy_map(taxonomy=config.STORM_TAXONOMY):
    return F.create_map(*[x for cat, types in taxonomy for t in types for x in (F.lit(t), F.lit(cat))])


def categorize(event_type_col="event_type", taxonomy=config.STORM_TAXONOMY):
    """Category of an event type by exact match; anything else, null included, is `other`."""
    return F.coalesce(F.try_element_at(taxonomy_map(taxonomy), F.col(event_type_col)), F.lit(config.OTHER_CATEGORY))


def parsed_events(events: DataFrame) -> DataFrame:
    """Events with padded codes, start day, category, damage in dollars and casualties as numbers."""
    return events.withColumns(
        {
            "state_fips2": pad_code("state_fips", 2),
            "zone": pad_code("cz_fips", 3),
            "date": parse_storm_date("begin_date_time"),
            "category": categorize(),
            "total_damage": damage_dollars("damage_property") + damage_dollars("damage_crops"),
            "injuries": decimal_or_zero("injuries_direct"),
            "deaths": decimal_or_zero("deaths_direct"),
        }
    )


def map_events_to_counties(events: DataFrame, crosswalk: DataFrame, region: config.Region = config.HOME) -> DataFrame:
    """One row per event and county: county events directly, zone events fanned out to each
    county of the zone (damage and casualties copied whole). Unmatched zones and marine
    events drop out.

    One scan of the events and one broadcast left join: only zone events can match a
    crosswalk pair, so county events pass through once. The crosswalk has one row per zone
    and county of a state, a few thousand at most; it is broadcast once its row count is
    checked.
    """
    p = parsed_events(events).where(F.col("cz_type").isin("C", "Z"))
    pairs = zone_county_pairs(crosswalk, region).select(F.col("zone").alias("_zone"), F.col("fips_code").alias("_fips"))
    pairs = bounded_broadcast(pairs, config.MAX_COUNTY_ROWS)
    j = p.join(pairs, (F.col("cz_type") == "Z") & (F.col("zone") == F.col("_zone")), "left")
    j = j.where((F.col("cz_type") == "C") | F.col("_fips").isNotNull())
    fips = F.when(F.col("cz_type") == "C", fips_from_parts("state_fips2", "zone")).otherwise(F.col("_fips"))
    return j.withColumn("fips_code", fips).select(*LOCATED_COLUMNS)


def storm_events_by_county(events: DataFrame, crosswalk: DataFrame, region=config.HOME, years=config.YEARS) -> DataFrame:
    return map_events_to_counties(select_region_events(events, region, years), crosswalk, region)


def storm_daily(located: DataFrame, taxonomy=config.STORM_TAXONOMY) -> DataFrame:
    """Category flags and totals per county and start day, in one hash aggregation.

    Flags are conditional maxima, so every category column exists whatever the data; the
    aggregation is partial before the shuffle, so a county with a third of all events
    still sends one partial row per day and task.
    """
    cats = [c for c, _ in taxonomy] + [config.OTHER_CATEGORY]
    d = located.where(F.col("date").isNotNull())
    flags = [F.max(F.when(F.col("category") == c, 1).otherwise(0)).cast("int").alias(c) for c in cats]
    g = d.groupBy("fips_code", "date").agg(
        *flags,
        F.count("event_type").alias("total_events"),
        F.max("magnitude").alias("max_magnitude"),
        F.sum("total_damage").alias("total_damage"),
        F.sum("injuries").alias("total_injuries"),
        F.sum("deaths").alias("total_deaths"),
    )
    return g.withColumn("any_storm", F.greatest(*[F.col(c) for c, _ in taxonomy]).cast("int")).select(
        *STORM_DAILY_COLUMNS
    )


def build_storm_daily(events: DataFrame, crosswalk: DataFrame, region=config.HOME, years=config.YEARS) -> DataFrame:
    return storm_daily(storm_events_by_county(events, crosswalk, region, years))


def storm_event_rejects(events: DataFrame, crosswalk: DataFrame, region=config.HOME, years=config.YEARS) -> DataFrame:
    """In-state event rows that reach no county-day, with the first reason that applies:
    `marine` (not a county or zone event), `unmatched_zone`, `bad_date`."""
    p = parsed_events(select_region_events(events, region, years))
    zones = zone_county_pairs(crosswalk, region).select("zone").distinct().withColumn("_m", F.lit(1))
    zones = bounded_broadcast(zones, config.MAX_COUNTY_ROWS)
    j = p.join(zones, "zone", "left")
    reason = (
        F.when(~F.col("cz_type").isin("C", "Z") | F.col("cz_type").isNull(), F.lit("marine"))
        .when((F.col("cz_type") == "Z") & F.col("_m").isNull(), F.lit("unmatched_zone"))
        .when(F.col("date").isNull(), F.lit("bad_date"))
    )
    return (
        j.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("event_id", "source_file", "cz_type", "cz_fips", "begin_date_time", "event_type", "reason")
    )


def latest_event_revision(events: DataFrame, years=config.YEARS) -> DataFrame:
    """One row per event id: the row of the newest file revision (all states).

    Most events stand in one file only. Ids that come more than once are found from the id
    column alone, and only their rows are compared; all others pass through as they are.
    """
    chosen = select_event_files(events, years).select(*EVENT_COLUMNS)
    repeated = chosen.groupBy("event_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("event_id")
    repeated = bounded_broadcast(repeated, config.MAX_REPEATED_EVENTS)
    e = chosen.join(repeated, "event_id", "left_semi")
    cols = list(EVENT_COLUMNS)
    rev = F.struct(file_revision().alias("rev"), F.col("source_file"))
    g = e.groupBy("event_id").agg(F.max_by(F.struct(*[F.col(c) for c in cols if c != "event_id"]), rev).alias("r"))
    newest = g.select("event_id", *[F.col(f"r.{c}").alias(c) for c in cols if c != "event_id"])
    return chosen.join(repeated, "event_id", "left_anti").unionByName(newest)


def zone_mapping_report(events: DataFrame, crosswalk: DataFrame, region=config.HOME, years=config.YEARS) -> DataFrame:
    """Crosswalk size and how zone events fan out to counties or are lost, in one row."""
    pairs = zone_county_pairs(crosswalk, region)
    cw = pairs.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct("zone").alias("zones"),
        F.count_distinct("fips_code").alias("counties"),
    )
    e = parsed_events(select_region_events(events, region, years))
    counts = e.agg(
        F.count_if(F.col("cz_type") == "C").alias("county_events"),
        F.count_if(F.col("cz_type") == "Z").alias("zone_events"),
    )
    joined = e.where(F.col("cz_type") == "Z").join(bounded_broadcast(pairs, config.MAX_COUNTY_ROWS), "zone", "inner")
    fan = joined.agg(F.count(F.lit(1)).alias("zone_rows"), F.count_distinct("event_id").alias("_matched"))
    return single_rows(cw, counts, fan).select(
        "pairs",
        "zones",
        "counties",
        "county_events",
        "zone_events",
        "zone_rows",
        (F.col("zone_events") - F.col("_matched")).alias("unmatched_zone_events"),
    )


def storm_filter_retention(events: DataFrame, region=config.HOME, years=config.YEARS) -> DataFrame:
    """Per in-period storm file: rows read, rows of the state kept, and kept county and zone rows."""
    e = select_event_files(events, years)
    kept = F.col("state") == F.lit(region.upper_name)
    return e.groupBy("source_file").agg(
        F.first(file_year()).alias("year"),
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(kept).alias("rows_kept"),
        F.count_if(kept & (F.col("cz_type") == "C")).alias("kept_c"),
        F.count_if(kept & (F.col("cz_type") == "Z")).alias("kept_z"),
    )


def storm_category_coverage(storm: DataFrame, categories=config.STORM_CATEGORIES) -> DataFrame:
    """Flagged county-days per category, all categories listed in taxonomy order."""
    sums = storm.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in categories])
    pairs = F.array(*[F.struct(F.lit(c).alias("category"), F.col(c).alias("flagged_days")) for c in categories])
    return sums.select(F.inline(pairs))


def storm_event_impact(events: DataFrame, crosswalk: DataFrame, readings: DataFrame, days: int = 3, region=config.HOME, years=config.YEARS) -> DataFrame:
    """Per storm event of the state, its damage and casualties once, and the customer-hours lost
    in its counties from its day on for `days` days.

    `readings` are cleaned outage readings of the state. They are summed per county code and day
    before events look them up, so events that share a county and day cost one row each.
    """
    latest = latest_event_revision(events, years).where(F.col("state") == F.lit(region.upper_name))
    located = map_events_to_counties(latest, crosswalk, region).where(F.col("fips_code").isNotNull() & F.col("date").isNotNull())
    own = ("event_id", "date", "event_type", "category", "total_damage", "injuries", "deaths")
    located = located.select(*own, "fips_code").distinct()
    start, end = config.period_bounds(years)
    lost = readings.where(F.col("date").between(F.lit(start), F.lit(end))).groupBy("fips_code", F.col("date").alias("day"))
    lost = lost.agg(F.sum("customers").alias("lost"), F.max("customers").alias("peak"))
    window = located.withColumn("day", F.explode(F.sequence("date", F.date_add("date", days - 1))))
    counties = window.join(lost, ["fips_code", "day"], "left").groupBy(*own, "fips_code").agg(F.sum("lost").alias("lost"), F.max("peak").alias("peak"))
    return counties.groupBy(*own).agg(
        F.count(F.lit(1)).alias("counties"),
        F.count_if(F.col("peak") > 0).alias("outage_counties"),
        (config.INTERVAL_HOURS * F.coalesce(F.sum("lost"), F.lit(0))).alias("customer_hours"),
    ).select("event_id", "date", "event_type", "category", "counties", "total_damage", "injuries", "deaths", "outage_counties", "customer_hours")
