"""Every query that has a reference statement agrees with it, on the smallest tables and
on the small copy with nulls, repeated rows and repeated keys."""

import pytest

from compare import assert_same_rows, duck
from conftest import data_dir
from stormgrid.queries import features, outage, station, storm, weather

CASES = [
    (outage, "outage_daily"),
    (outage, "outage_daily_sparse"),
    (outage, "outage_daily_all_states"),
    (outage, "outage_reading_rejects"),
    (outage, "outage_impact_ratio"),
    (outage, "top_counties_by_frequency"),
    (outage, "top_counties_by_frequency_since_2018"),
    (outage, "top_counties_by_burden"),
    (outage, "top_counties_by_rate"),
    (outage, "county_year_heatmap"),
    (outage, "largest_daily_peaks"),
    (outage, "monthly_significant_frequency"),
    (outage, "monthly_outage_day_rate"),
    (outage, "monthly_outage_severity"),
    (outage, "outage_class_balance"),
    (outage, "significant_class_balance"),
    (outage, "outage_day_summary"),
    (outage, "outage_days_per_county_year"),
    (outage, "outage_duration_stats"),
    (outage, "outage_duration_histogram"),
    (outage, "impact_ratio_histogram"),
    (outage, "impact_ratio_stats"),
    (outage, "duration_box_stats"),
    (outage, "covered_yearly_summary"),
    (outage, "covered_outage_rate"),
    (outage, "period_outage_summary"),
    (outage, "outage_episodes"),
    (outage, "county_reliability"),
    (outage, "statewide_daily_outage"),
    (outage, "major_event_days"),
    (storm, "storm_event_impact"),
    (weather, "weather_gap_fill"),
    (station, "station_mapping_agreement"),
    (storm, "storm_events_by_county"),
    (storm, "storm_daily"),
    (storm, "storm_event_rejects"),
    (storm, "storm_events_latest_revision"),
    (storm, "storm_filter_retention"),
    (storm, "storm_category_coverage"),
    (storm, "zone_mapping_report"),
    (station, "station_catalog_table"),
    (station, "active_stations"),
    (station, "active_stations_per_year"),
    (station, "station_nearest_centroid"),
    (station, "station_county_located"),
    (station, "unlocated_stations"),
    (station, "station_mapping_comparison"),
    (station, "station_county"),
    (station, "station_county_by_boundary"),
    (station, "centroid_distance_report"),
    (station, "mapping_source_report"),
    (weather, "station_day_weather"),
    (weather, "weather_daily"),
    (weather, "weather_filter_retention"),
    (weather, "weather_completeness"),
    (features, "county_day_features"),
    (features, "county_year_summary"),
    (features, "outage_rate_by_tmin_band"),
    (features, "storm_outage_cooccurrence"),
    (features, "storm_outage_lag"),
    (features, "outage_daily_profile"),
    (features, "weather_daily_profile"),
    (features, "storm_daily_profile"),
    (features, "outage_filter_retention"),
    (features, "enrichment_match_report"),
]

# The small copy with dirty rows exercises the queries whose inputs carry the dirt.
ODD_CASES = {
    "outage_daily",
    "outage_daily_all_states",
    "outage_reading_rejects",
    "top_counties_by_frequency",
    "county_year_heatmap",
    "duration_box_stats",
    "outage_episodes",
    "storm_daily",
    "storm_event_rejects",
    "storm_events_latest_revision",
    "zone_mapping_report",
    "station_county_located",
    "station_county",
    "station_county_by_boundary",
    "weather_daily",
    "county_day_features",
}

PARAMS = [pytest.param(m, n, "sf0.001", id=f"{n}-sf0.001") for m, n in CASES] + [
    pytest.param(m, n, "odd", id=f"{n}-odd") for m, n in CASES if n in ODD_CASES
]


@pytest.mark.parametrize("module,name,sf", PARAMS)
def test_query_matches_reference_sql(spark, scratch, module, name, sf):
    d = data_dir(sf)
    df = getattr(module, name)(spark, d)
    assert_same_rows(df, duck(d), getattr(module, name.upper() + "_SQL"), scratch)
