"""Thinned trip lines against a plain recursive loop."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from roadtrace.operators.map_lines import thinned_trip_lines
from roadtrace.plans.point_table import trip_map_job
from roadtrace.schemas import TRIPS

START = datetime(2024, 1, 1, 23, 50)


def plain_thinning(points: list[tuple[float, float]]) -> list[tuple[float, float]]:
    lat0, lon0 = points[0]
    flat = [(111320 * math.cos(math.radians(lat0)) * ((lon - lon0 + 180) % 360 - 180), 111320 * lat) for lat, lon in points]

    def away(p, a, b):
        dx, dy = b[0] - a[0], b[1] - a[1]
        length = dx * dx + dy * dy
        t = min(1, max(0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / length)) if length else 0
        return math.dist(p, (a[0] + t * dx, a[1] + t * dy))

    def inner(a, b):
        found = max(((away(flat[i], flat[a], flat[b]), -i) for i in range(a + 1, b)), default=(0, 0))
        return inner(a, -found[1]) + [-found[1]] + inner(-found[1], b) if found[0] > 10 else []

    return [points[i] for i in sorted({0, len(points) - 1} | set(inner(0, len(points) - 1)))]


@pytest.fixture(scope="module")
def drives():
    """Wandering drives over midnight, one across the date line, a circle, a standing car and a single position."""
    draw = random.Random(5)
    found = {}
    for trip, lon in ((1, 10.0), (2, 179.9995), (None, -93.0)):
        lat, found[trip] = 44.0, []
        for _ in range(150):
            lat, lon = round(lat + draw.gauss(1e-4, 1e-4), 6), round(lon + draw.gauss(1e-4, 1e-4), 6)
            found[trip].append((lat, lon if lon <= 180 else round(lon - 360, 6)))
    found[3] = [(round(50 + math.sin(n / 20 * math.pi) / 100, 6), round(8 + math.cos(n / 20 * math.pi) / 100, 6)) for n in range(41)]
    found[4] = [(1.5, 2.5)] * 5
    found[5] = [(1.5, 2.5)]
    return found


def as_trips(spark, drives):
    rows = [(n, trip, 1, Decimal(str(lat)), Decimal(str(lon)), 1.0, 2.0, START + timedelta(seconds=10 * (n // 2)), START)
            for trip, points in drives.items() for n, (lat, lon) in enumerate(points)]
    rows += [(900, 1, 1, None, Decimal(3), 1.0, 2.0, START, START), (901, 6, 1, Decimal(0), Decimal(3), 1.0, 2.0, START, START)]
    return spark.createDataFrame(rows, TRIPS)


@pytest.mark.parametrize("part_rows", [30, 1 << 16])
def test_lines_equal_a_plain_loop(spark, drives, part_rows):
    got = {r.tripId: r for r in thinned_trip_lines(as_trips(spark, drives), part_rows=part_rows).collect()}
    assert set(got) == set(drives)
    for trip, points in drives.items():
        want = plain_thinning(points)
        assert (got[trip].positions, got[trip].kept) == (len(points), len(want))
        if len(points) > 1:
            assert json.loads(got[trip].tripLine)["coordinates"] == [[lon, lat] for lat, lon in want]
    assert got[5].tripLine is None


def test_map_is_written_as_features(spark, drives, tmp_path):
    as_trips(spark, drives).write.parquet(str(tmp_path / "trips.parquet"))
    lines = {r.tripId: r.tripLine for r in trip_map_job(spark, str(tmp_path), str(tmp_path / "map")).collect()}
    features = [json.loads(r.value) for r in spark.read.text(str(tmp_path / "map")).collect()]
    assert {f["properties"]["tripId"]: f["geometry"] for f in features} == {k: v and json.loads(v) for k, v in lines.items()}
    assert thinned_trip_lines(spark.createDataFrame([], TRIPS)).count() == 0
