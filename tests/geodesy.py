"""Geodesic lengths by numerical integration, as a slow but independent check of the library's."""

from __future__ import annotations

import numpy as np

A, FLAT = 6378137.0, 1 / 298.257223563
B = A * (1 - FLAT)
NODES, WEIGHTS = np.polynomial.legendre.leggauss(40)


def geodesic_m_numpy(lat1, lon1, lat2, lon2) -> np.ndarray:
    """Metres between positions in degrees (NaN where one is missing).

    The azimuth at the first point is found by bisection: the longitude that
    a geodesic has reached at the second latitude rises with it.
    """
    lat1, lon1, lat2, lon2 = (np.atleast_1d(np.asarray(x, dtype="float64")) for x in (lat1, lon1, lat2, lon2))
    if len(lat1) > 5000:
        parts = np.array_split(np.arange(len(lat1)), len(lat1) // 5000 + 1)
        return np.concatenate([geodesic_m_numpy(lat1[p], lon1[p], lat2[p], lon2[p]) for p in parts])
    beta = np.arctan((1 - FLAT) * np.tan(np.radians(np.stack([lat1, lat2]))))
    swap = np.abs(beta[0]) < np.abs(beta[1])
    first, second = np.where(swap, beta[1], beta[0]), np.where(swap, beta[0], beta[1])
    second = np.where(first > 0, -second, second)
    s1, c1, s2, c2 = -np.abs(np.sin(first)), np.cos(first), np.sin(second), np.cos(second)
    turn = np.radians(lon2 - lon1)
    goal = np.arctan2(np.abs(np.sin(turn)), np.cos(turn))

    def follow(azimuth):
        sin, cos = np.sin(azimuth), np.cos(azimuth)
        equator = sin * c1
        start = np.arctan2(s1, cos * c1)
        end = np.arctan2(s2, np.sqrt(np.maximum(0, (cos * c1) ** 2 + c2**2 - c1**2)))
        k2 = (A * A - B * B) / (B * B) * (cos**2 + (sin * s1) ** 2)
        half = (end - start) / 2
        root = np.sqrt(1 + k2 * np.sin((end + start) / 2 + half * NODES[:, None]) ** 2)
        bend = half * (WEIGHTS[:, None] * (2 - FLAT) / (1 + (1 - FLAT) * root)).sum(axis=0)
        longitude = np.arctan2(equator * np.sin(end), np.cos(end)) - np.arctan2(equator * np.sin(start), np.cos(start))
        return longitude - FLAT * equator * bend, B * half * (WEIGHTS[:, None] * root).sum(axis=0)

    low, high = np.zeros_like(goal), np.full_like(goal, np.pi)
    for _ in range(55):
        middle = (low + high) / 2
        short = follow(middle)[0] < goal
        low, high = np.where(short, middle, low), np.where(short, high, middle)
    metres = np.where((s1 > -1e-9) & (goal <= (1 - FLAT) * np.pi), A * goal, follow((low + high) / 2)[1])
    return np.where((lat1 == lat2) & (lon1 == lon2), 0.0, np.where(np.isnan(goal), np.nan, metres))
