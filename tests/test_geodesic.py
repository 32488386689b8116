"""Known distances, and the geodesic columns against numerical integration."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from roadtrace.functions.geodesic import with_geodesic_m
from tests.geodesy import geodesic_m_numpy

# (lat1, lon1, lat2, lon2, metres): Newport to Cleveland, across the 180th meridian, equal points.
GOLDEN = [
    (41.49008, -71.312796, 41.499498, -81.695391, 866455.43),
    (0.0, 179.95, 0.0, -179.95, 11131.949),
    (10.0, -10.0, 10.0, -10.0, 0.0),
    # Nearly or quite opposite points; the first two lengths are published test values for this ellipsoid.
    (-30.0, 0.0, 29.9, 179.8, 19989832.82761),
    (0.0, 0.0, 0.5, 179.5, 19936288.579),
    (0.0, 0.0, 0.0, 180.0, 20003931.4586),
    (90.0, 0.0, -90.0, 30.0, 20003931.4586),
    (0.0, 0.0, 1.5, 179.95, 19838003.1975),
]


def test_golden_distances_columns(spark):
    df = spark.createDataFrame([g[:4] for g in GOLDEN], "a double, b double, c double, d double")
    got = [r.m for r in with_geodesic_m(df, "a", "b", "c", "d", "m").collect()]
    for value, (*_, expected) in zip(got, GOLDEN):
        assert math.isclose(value, expected, rel_tol=1e-6, abs_tol=1e-6)
    assert math.floor(got[0]) == 866455


def test_golden_distances_numpy():
    arr = np.array(GOLDEN)
    got = geodesic_m_numpy(arr[:, 0], arr[:, 1], arr[:, 2], arr[:, 3])
    assert np.allclose(got, arr[:, 4], rtol=1e-6, atol=1e-6)


def test_still_example_mean():
    got = geodesic_m_numpy([0.0, 0.0], [0.1, 0.0], [0.0, 0.0], [0.0, 0.0])
    assert math.isclose(got.mean(), 5565.974539663679, rel_tol=1e-6)


def test_null_coordinates_give_null(spark):
    df = spark.createDataFrame([(None, 1.0, 2.0, 3.0)], "a double, b double, c double, d double")
    assert with_geodesic_m(df, "a", "b", "c", "d", "m").first().m is None


def test_columns_match_integration(spark):
    rng = np.random.default_rng(7)
    lat1 = rng.uniform(-80, 80, 200)
    lon1 = rng.uniform(-180, 180, 200)
    lat2 = lat1 + rng.normal(0, 0.01, 200)
    lon2 = lon1 + rng.normal(0, 0.01, 200)
    rows = [tuple(map(float, r)) for r in zip(lat1, lon1, lat2, lon2)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    cols = np.array([r.m for r in with_geodesic_m(df, "a", "b", "c", "d", "m").collect()])
    assert np.allclose(cols, geodesic_m_numpy(lat1, lon1, lat2, lon2), rtol=1e-7, atol=1e-6)


def test_every_pair_has_a_distance(spark):
    rng = np.random.default_rng(11)
    lat, lon = rng.uniform(-90, 90, 300), rng.uniform(-180, 180, 300)
    lat2, lon2 = -lat + rng.normal(0, 0.4, 300), lon + 180 + rng.normal(0, 0.4, 300)
    rows = [tuple(map(float, r)) for r in zip(lat, lon, lat2, lon2)]
    both = spark.createDataFrame(rows + [(c, d, a, b) for a, b, c, d in rows], "a double, b double, c double, d double")
    got = np.array([r.m for r in with_geodesic_m(both, "a", "b", "c", "d", "m").collect()], dtype="float64")
    assert np.allclose(got[:300], geodesic_m_numpy(lat, lon, lat2, lon2), rtol=1e-9)
    assert np.allclose(got[:300], got[300:], rtol=1e-9)


latitudes = st.floats(min_value=-89.9, max_value=89.9, allow_nan=False)
longitudes = st.floats(min_value=-180.0, max_value=180.0, allow_nan=False)


@settings(max_examples=200, deadline=None)
@given(latitudes, longitudes, latitudes, longitudes)
def test_distance_is_symmetric_and_bounded(lat1, lon1, lat2, lon2):
    there = geodesic_m_numpy([lat1], [lon1], [lat2], [lon2])[0]
    back = geodesic_m_numpy([lat2], [lon2], [lat1], [lon1])[0]
    assert there >= 0 and there <= 20_004_000
    assert math.isclose(there, back, rel_tol=1e-9, abs_tol=1e-6)


@settings(max_examples=100, deadline=None)
@given(latitudes, longitudes)
def test_distance_to_itself_is_zero(lat, lon):
    assert geodesic_m_numpy([lat], [lon], [lat], [lon])[0] == 0.0
