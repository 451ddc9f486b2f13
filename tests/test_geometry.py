"""Point-in-polygon and nearest-centroid joins against brute force."""

import math
import random

from stormgrid.operators import spatial as G
from stormgrid.operators import stations as T

RING = "fips_code string, county_name string, ring array<struct<lon:double,lat:double>>"


def square(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


def brute_inside(x, y, ring):
    inside = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        if (ay > y) != (by > y):
            (px, py), (qx, qy) = ((ax, ay), (bx, by)) if ay < by else ((bx, by), (ax, ay))
            if x < px + (y - py) * (qx - px) / (qy - py):
                inside = not inside
    return inside


def test_concave_hole_island_shared_edge_and_outside(spark):
    # County 48001: a concave "U" shape. 48003: square with a hole; the hole is an exclave of 48005.
    # 48007 has an island offshore. 48001 and 48003 share the edge x = 2.
    rings = [
        ("48001", "Alpha", [(0, 0), (2, 0), (2, 3), (1.5, 3), (1.5, 1), (0.5, 1), (0.5, 3), (0, 3), (0, 0)]),
        ("48003", "Beta", square(2, 0, 4, 3)),
        ("48003", "Beta", square(2.5, 1, 3.5, 2)),
        ("48005", "Gamma", square(2.5, 1, 3.5, 2)),
        ("48007", "Delta", square(5, 0, 6, 1)),
        ("48007", "Delta", square(7, 0, 7.5, 0.5)),
    ]
    bdf = spark.createDataFrame([(f, n, [{"lon": float(x), "lat": float(y)} for x, y in r]) for f, n, r in rings], RING)
    pts = [
        ("in_u_arm", 0.25, 2.5),
        ("in_u_notch", 1.0, 2.0),  # inside the notch of the U: outside every county
        ("in_beta", 2.2, 0.5),
        ("in_hole", 3.0, 1.5),  # Gamma's exclave inside Beta's hole
        ("on_shared_edge", 2.0, 0.5),
        ("island", 7.2, 0.2),
        ("outside", 10.0, 10.0),
    ]
    p = spark.createDataFrame([(s, y, x) for s, x, y in pts], "station_id string, lat double, lon double")
    got = {r.station_id: r.fips_code for r in G.locate_points_in_counties(p, bdf, cell_deg=0.5).collect()}
    assert got["in_u_arm"] == "48001"
    assert "in_u_notch" not in got and "outside" not in got
    assert got["in_beta"] == "48003"
    assert got["in_hole"] == "48005"
    assert got["on_shared_edge"] in ("48001", "48003")
    assert got["island"] == "48007"
    missing = {r.station_id for r in G.unlocated_points(p, G.locate_points_in_counties(p, bdf)).collect()}
    assert missing == {"in_u_notch", "outside"}


def test_point_on_shared_edge_belongs_to_exactly_one_county(spark):
    # Two counties sharing a slanted edge, traversed in opposite directions.
    left = [(0.0, 0.0), (1.0, 0.0), (1.7, 2.0), (0.0, 2.0), (0.0, 0.0)]
    right = [(1.0, 0.0), (3.0, 0.0), (3.0, 2.0), (1.7, 2.0), (1.0, 0.0)]
    bdf = spark.createDataFrame(
        [("48001", "L", [{"lon": x, "lat": y} for x, y in left]), ("48003", "R", [{"lon": x, "lat": y} for x, y in right])],
        RING,
    )
    edge_pts = [(f"e{i}", 1.0 + 0.7 * t, 2.0 * t) for i, t in enumerate([0.1, 0.25, 1 / 3, 0.5, 0.77])]
    p = spark.createDataFrame([(s, y, x) for s, x, y in edge_pts], "station_id string, lat double, lon double")
    in_left = {r.station_id for r in G.locate_points_in_counties(p, bdf.where("fips_code = '48001'")).collect()}
    in_right = {r.station_id for r in G.locate_points_in_counties(p, bdf.where("fips_code = '48003'")).collect()}
    assert in_left.isdisjoint(in_right)
    assert in_left | in_right == {s for s, _, _ in edge_pts}


def test_located_matches_brute_force_on_random_points(spark):
    rnd = random.Random(5)
    rings = []
    for k in range(12):
        cx, cy = (k % 4) * 1.0, (k // 4) * 1.0
        # star-shaped, concave polygon around a centre
        pts = []
        for i in range(9):
            a = 2 * math.pi * i / 9
            r = 0.35 + 0.3 * rnd.random()
            pts.append((cx + 0.5 + r * math.cos(a), cy + 0.5 + r * math.sin(a)))
        pts.append(pts[0])
        rings.append((f"48{2 * k + 1:03d}", f"C{k}", pts))
    bdf = spark.createDataFrame([(f, n, [{"lon": x, "lat": y} for x, y in r]) for f, n, r in rings], RING)
    points = [(f"s{i}", rnd.uniform(-0.5, 4.5), rnd.uniform(-0.5, 3.5)) for i in range(600)]
    p = spark.createDataFrame([(s, y, x) for s, x, y in points], "station_id string, lat double, lon double")
    got = {r.station_id: r.fips_code for r in G.locate_points_in_counties(p, bdf, cell_deg=0.3).collect()}
    want = {}
    for s, x, y in points:
        hits = sorted(f for f, _, r in rings if brute_inside(x, y, r))
        if hits:
            want[s] = hits[0]
    assert got == want


def test_nearest_centroid_matches_brute_force_including_far_points(spark):
    rnd = random.Random(9)
    cents = [(f"48{2 * k + 1:03d}", f"C{k}", rnd.uniform(26, 36), rnd.uniform(-106, -94)) for k in range(60)]
    cents.append(("48999", "Tie", cents[0][2], cents[0][3]))  # same point as the first: ties go to the lowest code
    cdf = spark.createDataFrame(cents, "fips_code string, county_name string, c_lat double, c_lon double")
    pts = [(f"s{i}", rnd.uniform(25, 37), rnd.uniform(-107, -93)) for i in range(400)]
    pts += [("far1", -40.0, 150.0), ("far2", 80.0, 10.0), ("on_centroid", cents[0][2], cents[0][3])]
    pdf = spark.createDataFrame(pts, "station_id string, lat double, lon double")
    got = {r.station_id: (r.fips_code, r.distance_deg) for r in T.nearest_centroid(pdf, cdf, cell_deg=0.5).collect()}
    assert len(got) == len(pts)
    for s, lat, lon in pts:
        best = min((math.sqrt((lat - cl) ** 2 + (lon - cn) ** 2), f) for f, _, cl, cn in cents)
        assert got[s][0] == best[1], s
        assert math.isclose(got[s][1], best[0], rel_tol=1e-12, abs_tol=1e-12)
