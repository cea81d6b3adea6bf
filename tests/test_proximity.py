"""Events that follow another close by. Rows are made up where no table is named."""

import math
import random

import pytest
from oracle import assert_same, duck_rows, spark_rows

from blotter.operators.proximity import EARTH_RADIUS, followers
from blotter.plans import near_repeats

REACH, WINDOW = 200.0, 14


def _metres(a, b):
    chord = math.sin(math.radians(b[0] - a[0]) / 2) ** 2 \
        + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * EARTH_RADIUS * math.asin(min(1.0, math.sqrt(chord)))


def _brute_force(rows):
    found = {}
    for group, lat, lon, at in rows:
        follows = any(g == group and at - WINDOW <= t < at and _metres((y, x), (lat, lon)) <= REACH for g, y, x, t in rows)
        events, following = found.get(group, (0, 0))
        found[group] = (events + 1, following + follows)
    return found


def _followers(spark, rows):
    events = spark.createDataFrame(rows, "kind string, lat double, lon double, at long")
    return {r.kind: (r.events, r.following) for r in followers(events, "kind", "lat", "lon", "at", REACH, WINDOW).collect()}


@pytest.mark.parametrize("lat,lon", [(34.05, -118.2), (0.0, 180.0), (-60.0, -180.0), (89.9995, 10.0)])
def test_matches_brute_force_across_cells(spark, lat, lon):
    rng = random.Random(lat)
    rows = []
    for _ in range(700):
        y = min(90.0, lat + rng.uniform(-0.006, 0.006))
        x = lon + rng.uniform(-0.006, 0.006) / max(0.001, math.cos(math.radians(y)))
        rows.append((rng.choice("ab"), y, (x + 180) % 360 - 180, rng.randrange(2000)))
    want = _brute_force(rows)
    assert 0 < want["a"][1] < want["a"][0]
    assert _followers(spark, rows) == want


def test_limits_of_time_and_distance(spark):
    degree = math.pi * EARTH_RADIUS / 180
    rows = [("same moment", 1.0, 1.0, 5), ("same moment", 1.0, 1.0, 5), ("window", 1.0, 1.0, 0), ("window", 1.0, 1.0, 14), ("late", 1.0, 1.0, 0),
            ("late", 1.0, 1.0, 15), ("near", 1.0, 1.0, 0), ("near", 1.0 + 199.9 / degree, 1.0, 1), ("far", 1.0, 1.0, 0),
            ("far", 1.0 + 200.1 / degree, 1.0, 1), ("two earlier", 1.0, 1.0, 0), ("two earlier", 1.0, 1.0, 1), ("two earlier", 1.0, 1.0, 2)]
    assert _followers(spark, rows) == {"same moment": (2, 0), "window": (2, 1), "late": (2, 0), "near": (2, 1), "far": (2, 0), "two earlier": (3, 2)}


def test_a_busy_place_does_not_form_all_pairs(spark):
    """200,000 events within one cell: all pairs of a period would be billions of rows."""
    busy = spark.range(200_000).selectExpr("'x' AS kind", "34.05 + (id % 1000) * 1e-7 AS lat", "-118.2 + (id % 777) * 1e-7 AS lon", "id % 14000 AS at")
    row = followers(busy, "kind", "lat", "lon", "at", REACH, WINDOW).first()
    assert (row.events, row.following) == (200_000, 200_000 - 15)


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_near_repeats_match_reference_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    want = duck_rows(base, near_repeats.NEAR_REPEAT_SHARE_SQL)
    assert sum(r[2] for r in want)
    assert_same(spark_rows(near_repeats.near_repeat_share(spark, base)), want)
