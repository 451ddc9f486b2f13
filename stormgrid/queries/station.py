"""Queries over weather stations: catalog, active stations, county assignment and mapping reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormgrid.operators import spatial as G
from stormgrid.operators import stations as T
from stormgrid.sources.tables import Tables


def station_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.parse_station_catalog(Tables(spark, data_dir).station_catalog)


def active_stations(spark, data_dir):
    t = Tables(spark, data_dir)
    return T.active_stations(t.station_catalog, t.weather_obs)


def active_stations_per_year(spark, data_dir):
    t = Tables(spark, data_dir)
    return T.active_stations_per_year(t.station_catalog, t.weather_obs)


def active_stations_approx(spark, data_dir):
    return T.active_stations_approx(Tables(spark, data_dir).weather_obs)


def station_nearest_centroid(spark, data_dir):
    t = Tables(spark, data_dir)
    return T.station_nearest_centroid(t.station_catalog, t.weather_obs, t.county_centroids)


def station_county_located(spark, data_dir):
    t = Tables(spark, data_dir)
    return G.locate_points_in_counties(T.active_stations(t.station_catalog, t.weather_obs), t.county_boundaries)


def unlocated_stations(spark, data_dir):
    """Active in-state stations that lie in no in-state county outline."""
    t = Tables(spark, data_dir)
    active = T.active_stations(t.station_catalog, t.weather_obs)
    return G.unlocated_points(active, G.locate_points_in_counties(active, t.county_boundaries))


def station_mapping_comparison(spark, data_dir):
    t = Tables(spark, data_dir)
    return T.compare_station_mappings(T.primary_mapping(t.station_lookups), station_nearest_centroid(spark, data_dir))


def station_mapping_agreement(spark, data_dir):
    """How many stations were compared, how many disagree, and the percentage that agrees."""
    return T.mapping_agreement(station_mapping_comparison(spark, data_dir))


def station_county(spark, data_dir):
    t = Tables(spark, data_dir)
    return T.build_station_county(t.station_lookups, t.station_catalog, t.weather_obs, t.county_centroids)


def station_county_by_boundary(spark, data_dir):
    """Outline-based county of each active station, falling back to the nearest centroid."""
    t = Tables(spark, data_dir)
    active = T.active_stations(t.station_catalog, t.weather_obs)
    located = G.locate_points_in_counties(active, t.county_boundaries)
    return G.map_by_boundary(active, located, T.region_centroids(t.county_centroids))


def centroid_distance_report(spark, data_dir):
    return T.centroid_distance_report(station_nearest_centroid(spark, data_dir))


def mapping_source_report(spark, data_dir):
    return T.mapping_source_report(station_county(spark, data_dir))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------

CATALOG_SQL = r"""
SELECT trim(substr(line, 1, 11)) AS station_id,
       CASE WHEN regexp_full_match(trim(substr(line, 13, 8)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(substr(line, 13, 8)) AS DOUBLE) END AS lat,
       CASE WHEN regexp_full_match(trim(substr(line, 22, 9)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(substr(line, 22, 9)) AS DOUBLE) END AS lon,
       CASE WHEN regexp_full_match(trim(substr(line, 32, 6)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(substr(line, 32, 6)) AS DOUBLE) END AS elevation,
       nullif(trim(substr(line, 39, 2)), '') AS state,
       trim(substr(line, 42, 30)) AS name
FROM station_catalog
"""
STATION_CATALOG_TABLE_SQL = CATALOG_SQL

ACTIVE_STATIONS_SQL = f"""
SELECT station_id, lat, lon FROM ({CATALOG_SQL}) AS c
WHERE state = 'TX' AND station_id IN (
  SELECT station_id FROM weather_obs
  WHERE CAST(try_strptime(date, '%Y%m%d') AS DATE) BETWEEN DATE '2014-01-01' AND DATE '2023-12-31')
"""

ACTIVE_STATIONS_PER_YEAR_SQL = f"""
WITH s AS (
  SELECT DISTINCT o.station_id, CAST(substr(o.date, 1, 4) AS INTEGER) AS year
  FROM weather_obs o JOIN ({CATALOG_SQL}) AS c ON c.station_id = o.station_id AND c.state = 'TX'
  WHERE CAST(try_strptime(o.date, '%Y%m%d') AS DATE) BETWEEN DATE '2014-01-01' AND DATE '2023-12-31')
SELECT year, count(*) AS stations FROM s GROUP BY year
UNION ALL
SELECT CAST(NULL AS INTEGER) AS year, count(DISTINCT station_id) AS stations FROM s
"""

CENTROIDS_SQL = """
SELECT CASE WHEN length(fips_code) < 5 THEN lpad(fips_code, 5, '0') ELSE fips_code END AS fips_code,
       name AS county_name, lat AS c_lat, lng AS c_lon
FROM county_centroids
WHERE starts_with(CASE WHEN length(fips_code) < 5 THEN lpad(fips_code, 5, '0') ELSE fips_code END, '48')
"""

NEAREST_CENTROID_TEMPLATE = """
WITH a AS ({points}), c AS ({centroids}),
d AS (SELECT a.station_id, a.lat, a.lon, c.fips_code, c.county_name,
             sqrt((a.lat - c.c_lat) * (a.lat - c.c_lat) + (a.lon - c.c_lon) * (a.lon - c.c_lon)) AS distance_deg
      FROM a CROSS JOIN c)
SELECT station_id, lat, lon, fips_code, county_name, distance_deg FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY distance_deg, fips_code) AS rn FROM d) r
WHERE rn = 1
"""
STATION_NEAREST_CENTROID_SQL = NEAREST_CENTROID_TEMPLATE.format(points=ACTIVE_STATIONS_SQL, centroids=CENTROIDS_SQL)

PRIMARY_SQL = """
SELECT station_id, lat, lon, CASE WHEN length(fips_code) < 5 THEN lpad(fips_code, 5, '0') ELSE fips_code END AS fips_code,
       county_name FROM station_lookups
"""

STATION_MAPPING_COMPARISON_SQL = f"""
SELECT p.station_id, p.fips_code AS primary_fips, n.fips_code AS centroid_fips, n.distance_deg,
       CAST(coalesce(p.fips_code = n.fips_code, false) AS INTEGER) AS agree
FROM ({PRIMARY_SQL}) AS p JOIN ({STATION_NEAREST_CENTROID_SQL}) AS n ON n.station_id = p.station_id
"""

STATION_COUNTY_SQL = f"""
SELECT station_id, lat, lon, fips_code, county_name, 'fcc' AS source FROM ({PRIMARY_SQL}) AS p
UNION ALL
SELECT station_id, lat, lon, fips_code, county_name, 'centroid' AS source FROM ({STATION_NEAREST_CENTROID_SQL}) AS n
WHERE station_id NOT IN (SELECT station_id FROM station_lookups)
"""

CENTROID_DISTANCE_REPORT_SQL = f"""
SELECT count(*) AS stations, quantile_cont(distance_deg, 0.5) AS median_deg, max(distance_deg) AS max_deg,
       quantile_cont(distance_deg, 0.5) * 111.0 AS median_km, max(distance_deg) * 111.0 AS max_km,
       count(*) FILTER (WHERE distance_deg > 0.5) AS far_stations
FROM ({STATION_NEAREST_CENTROID_SQL}) AS n
"""

MAPPING_SOURCE_REPORT_SQL = f"""
WITH m AS ({STATION_COUNTY_SQL})
SELECT s.source, count(m.station_id) AS stations, count(DISTINCT m.fips_code) AS counties
FROM (VALUES ('fcc'), ('centroid')) AS s(source) LEFT JOIN m ON m.source = s.source GROUP BY s.source
UNION ALL
SELECT 'all' AS source, count(*) AS stations, count(DISTINCT fips_code) AS counties FROM m
"""

# Ray casting written out edge by edge: each ring is unnested into its consecutive point
# pairs, crossings of the eastward ray are counted per station and county, and an odd
# count means inside.
STATION_COUNTY_LOCATED_SQL = f"""
WITH a AS ({ACTIVE_STATIONS_SQL}),
b AS (SELECT fips_code, county_name, ring, row_number() OVER () AS rid FROM county_boundaries
      WHERE starts_with(fips_code, '48') AND len(ring) >= 4),
e AS (SELECT fips_code, county_name, rid, ring[i] AS p1, ring[i + 1] AS p2
      FROM b, LATERAL (SELECT unnest(range(1, len(b.ring))) AS i) AS t),
x AS (
  SELECT a.station_id, a.lat, a.lon, e.fips_code, e.county_name,
         CASE WHEN (e.p1.lat > a.lat) <> (e.p2.lat > a.lat)
               AND a.lon < CASE WHEN e.p1.lat < e.p2.lat
                                THEN e.p1.lon + (a.lat - e.p1.lat) * (e.p2.lon - e.p1.lon) / (e.p2.lat - e.p1.lat)
                                ELSE e.p2.lon + (a.lat - e.p2.lat) * (e.p1.lon - e.p2.lon) / (e.p1.lat - e.p2.lat) END
              THEN 1 ELSE 0 END AS c
  FROM a JOIN e ON true),
inside AS (SELECT station_id, lat, lon, fips_code FROM x GROUP BY station_id, lat, lon, fips_code HAVING sum(c) % 2 = 1),
names AS (SELECT fips_code, min(county_name) AS county_name FROM b GROUP BY fips_code)
SELECT i.station_id, i.lat, i.lon, i.fips_code, n.county_name
FROM (SELECT station_id, lat, lon, min(fips_code) AS fips_code FROM inside GROUP BY ALL) AS i
JOIN names n ON n.fips_code = i.fips_code
"""

STATION_COUNTY_BY_BOUNDARY_SQL = (
    f"SELECT station_id, lat, lon, fips_code, county_name, 'boundary' AS source FROM ({STATION_COUNTY_LOCATED_SQL}) AS l "
    "UNION ALL SELECT station_id, lat, lon, fips_code, county_name, 'centroid' AS source FROM ("
    + NEAREST_CENTROID_TEMPLATE.format(
        points=f"SELECT * FROM ({ACTIVE_STATIONS_SQL}) AS x WHERE station_id NOT IN "
        f"(SELECT station_id FROM ({STATION_COUNTY_LOCATED_SQL}) AS y)",
        centroids=CENTROIDS_SQL,
    )
    + ") AS n"
)

UNLOCATED_STATIONS_SQL = (
    f"SELECT * FROM ({ACTIVE_STATIONS_SQL}) AS x WHERE station_id NOT IN "
    f"(SELECT station_id FROM ({STATION_COUNTY_LOCATED_SQL}) AS y)"
)

STATION_MAPPING_AGREEMENT_SQL = f"""
SELECT count(*) AS stations, count(*) FILTER (WHERE agree = 0) AS disagreements, 100.0 * avg(agree) AS agreement_pct
FROM ({STATION_MAPPING_COMPARISON_SQL}) AS c
"""
