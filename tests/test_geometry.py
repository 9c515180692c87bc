"""Zone loading and the point-in-polygon test on small shapes built here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.operators import spatial as S
from tidemark.schema import ZONE_SOURCE_SCHEMA
from tidemark.sources.zones import zone_rejects, zones_load

SHAPES = {
    1: "SRID=4326;POLYGON((0 0,4 0,4 2,2 2,2 4,0 4,0 0))",  # concave
    2: "SRID=4326;POLYGON((0 0,8 0,8 8,0 8,0 0),(2 2,6 2,6 6,2 6,2 2))",  # with a hole
    3: "SRID=4326;POLYGON((0 0,4 0,0 4,0 0))",  # triangle
}

# point -> expected (concave, holed, triangle); None is unknown
CASES = [
    ((1.0, 1.0), (True, True, True)),
    ((0.0, 0.0), (True, True, True)),
    ((2.0, 2.0), (True, True, True)),
    ((3.0, 2.0), (True, True, False)),
    ((3.0, 3.0), (False, False, False)),
    ((1.0, 2.0), (True, True, True)),
    ((-1.0, 2.0), (False, False, False)),
    ((7.0, 7.0), (False, True, False)),
    ((float("nan"), 1.0), (False, False, False)),
    ((None, None), (None, None, None)),
]


@pytest.fixture(scope="module")
def zones(spark):
    rows = [(z, t, f"shape {z}") for z, t in SHAPES.items()]
    return zones_load(spark.createDataFrame(rows, ZONE_SOURCE_SCHEMA))


@pytest.fixture(scope="module")
def points(spark):
    rows = [(i, lon, lat) for i, ((lon, lat), _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "id int, longitude double, latitude double")


@pytest.mark.parametrize("zone_id", [1, 2, 3])
def test_inside_matches_table(zones, points, zone_id):
    got = {
        r["id"]: r["_inside"]
        for r in S.with_inside(points, zones, zone_id).select("id", "_inside").collect()
    }
    want = {i: expected[zone_id - 1] for i, (_, expected) in enumerate(CASES)}
    assert got == want


def test_polygon_filter_keeps_inside_and_boundary(zones, points):
    ids = sorted(r["id"] for r in S.polygon_filter(points, zones, 2).collect())
    assert ids == [i for i, (_, e) in enumerate(CASES) if e[1]]


def test_zone_join_pairs_each_point_with_every_zone_it_lies_in(zones, points):
    got = sorted((r["id"], r["zone_id"]) for r in S.zone_join(points, zones).select("id", "zone_id").collect())
    want = sorted((i, z) for i, (_, e) in enumerate(CASES) for z in (1, 2, 3) if e[z - 1])
    assert got == want


@pytest.mark.parametrize("corners", [300, 5000])
def test_zones_with_many_corners(spark, corners):
    """A star of alternating radii, against a plain loop over all its edges."""
    turns = np.linspace(0, 2 * np.pi, corners, endpoint=False)
    radius = np.where(np.arange(corners) % 2, 1.5, 2.0)
    ring = [(float(x), float(y)) for x, y in zip(radius * np.cos(turns), radius * np.sin(turns))]
    ring.append(ring[0])
    text = "SRID=4326;POLYGON((" + ",".join(f"{x!r} {y!r}" for x, y in ring) + "))"
    star = zones_load(spark.createDataFrame([(7, text, None)], ZONE_SOURCE_SCHEMA))
    spots = np.random.default_rng(7).uniform(-2.2, 2.2, (2000, 2)).tolist() + [list(ring[0]), list(ring[corners // 3])]

    def inside(x, y):
        if (x, y) in ring:
            return True
        crossed = 0
        for (ax, ay), (bx, by) in zip(ring, ring[1:]):
            crossed += (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay)
        return crossed % 2 == 1

    want = sorted(i for i, (x, y) in enumerate(spots) if inside(x, y))
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(spots)], "id int, longitude double, latitude double")
    assert sorted(r["id"] for r in S.zone_join(df, star).collect()) == want
    assert sorted(r["id"] for r in S.polygon_filter(df, star, 7).collect()) == want
    assert S.outside_zone(df, star, 7).count() == len(spots) - len(want)


def test_unknown_zone_selects_nothing(zones, points):
    assert S.polygon_filter(points, zones, 99).count() == 0


def test_zone_text_is_parsed_with_envelope(zones):
    z = {r["zone_id"]: r["shape"] for r in zones.collect()}
    assert sorted(z) == [1, 2, 3]
    assert (z[2]["xmin"], z[2]["ymin"], z[2]["xmax"], z[2]["ymax"], z[2]["srid"]) == (0, 0, 8, 8, 4326)
    assert len(z[2]["rings"]) == 2
    assert z[1]["rings"][0][1]["x"] == 4.0


def test_malformed_zones_are_refused_with_reason(spark):
    rows = [
        (10, "SRID=4326;POLYGON((0 0,4 0,4 4,0 0))", None),
        (11, "SRID=4326;POLYGON((0 0,4 0,4 4,0 4))", None),  # open ring
        (12, "SRID=3857;POLYGON((0 0,4 0,4 4,0 0))", None),
        (13, "SRID=4326;LINESTRING(0 0,4 4)", None),
        (14, None, None),
        (15, "SRID=4326;POLYGON((0 0,4 x,4 4,0 0))", None),
        (16, "  srid = 4326 ;  polygon ( ( 0 0 , 4 0 , 4 4 , 0 0 ) ) ", "free spacing"),
    ]
    df = spark.createDataFrame(rows, ZONE_SOURCE_SCHEMA)
    reasons = {r["zone_id"]: r["reason"] for r in zone_rejects(df).collect()}
    assert reasons == {11: "open_ring", 12: "bad_srid", 13: "not_polygon", 14: "null", 15: "unparsable"}
    assert sorted(r["zone_id"] for r in zones_load(df).collect()) == [10, 16]
