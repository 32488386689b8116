"""Joined summaries of stretches against a plain loop over the whole track."""

from __future__ import annotations

import numpy as np
import pytest

from roadtrace.functions.geodesic import geodesic_m
from roadtrace.operators.track_summary import Summary, join_all, summarise, trip_ends
from tests.geodesy import geodesic_m_numpy


def test_geodesic_of_arrays():
    rng = np.random.default_rng(1)
    lat1, lat2 = rng.uniform(-90, 90, (2, 3000))
    lon1, lon2 = rng.uniform(-180, 180, (2, 3000))
    near = slice(0, 1500)
    lat2[near], lon2[near] = lat1[near] + rng.normal(0, 1e-4, 1500), lon1[near] + rng.normal(0, 1e-4, 1500)
    opposite = slice(2900, 3000)
    lat2[opposite], lon2[opposite] = -lat1[opposite] + rng.normal(0, 0.1, 100), lon1[opposite] + 180 + rng.normal(0, 0.1, 100)
    assert np.allclose(geodesic_m(lat1, lon1, lat2, lon2), geodesic_m_numpy(lat1, lon1, lat2, lon2), rtol=1e-7, atol=1e-6)
    assert geodesic_m(np.array([41.49008]), np.array([-71.312796]), np.array([41.499498]), np.array([-81.695391]))[0] == pytest.approx(866455.43, abs=0.01)


def _reports(rng, size):
    """Made-up reports that stand still, creep or drive, with repeats and offline stretches."""
    speed = np.repeat(rng.choice([0.0, 1e-7, 1e-3], size=size // 7 + 1, p=[0.3, 0.4, 0.3]), 7)[:size]
    lat = 10 + np.cumsum(speed * rng.integers(0, 2, size))
    online = np.repeat(rng.random(size // 5 + 1) < 0.6, 5)[:size]
    return np.arange(size) * 3 + 1, lat, np.full(size, 5.0), np.arange(size) * 10, online


def _loop(seq, lat, lon, time, online, n):
    """Trip number of every clean point, one after another."""
    clean = [i for i in range(len(lat)) if i == 0 or lat[i] != lat[i - 1]]
    steps = [0.0, *geodesic_m_numpy(lat[clean[:-1]], lon[clean[:-1]], lat[clean[1:]], lon[clean[1:]])] if len(clean) > 1 else [0.0]
    trips, trip, due = {}, 0, n
    for number, i in enumerate(clean, start=1):
        trips[int(seq[i])] = trip
        if number >= due and online[i]:
            trip += np.mean(steps[number - n + 1:number]) < 0.1
            due = number + n
    return trips, clean, steps


@pytest.mark.parametrize("n", [2, 5, 12])
def test_any_split_gives_the_same_trips(n):
    rng = np.random.default_rng(n)
    trips_seen = 0
    for _ in range(150):
        columns = _reports(rng, int(rng.integers(1, 160 + 20 * n)))
        seq, lat, lon, time, online = columns
        trips, clean, steps = _loop(*columns, n)
        borders = [0, *sorted(set(rng.integers(1, len(seq) + 1, rng.integers(0, 12)).tolist()) - {len(seq)}), len(seq)]
        parts = []
        for a, b in zip(borders, borders[1:]):
            own = [column[a:b] for column in columns]
            kept = np.concatenate([[True], own[1][1:] != own[1][:-1]])
            parts.append(Summary.unpack(summarise(*own, kept, n, 0.1).pack()))
        # From the left, and as a tree.
        halves = [join_all(parts[i:i + 3], n, 0.1) for i in range(0, len(parts), 3)]
        got, before = {}, None
        for part, a, b in zip(parts, borders, borders[1:]):
            ended, ends, repeat = trip_ends(before, part, n, 0.1)
            for s in part.seqs.tolist():
                if s != repeat:
                    got[s] = ended + sum(end < s for end in ends)
            before = join_all([before, part], n, 0.1) if before else part
        assert got == trips
        for whole in (before, join_all(halves, n, 0.1)):
            now, track = whole.whole.effects[n - 1], whole.whole
            last = trips[int(seq[clean[-1]])]
            own = [k for k, i in enumerate(clean) if trips[int(seq[i])] == last]
            assert track.count == len(clean) and now["still"] == last and track.end_time == time[clean[-1]]
            assert (track.count - max(int(now["first"]), 1) + 1) == len(own)
            assert (now["since"] if now["first"] else track.times[0]) == time[clean[own[0]]]
            assert np.isclose(now["metres"] if now["first"] else track.metres, sum(steps[k] for k in own[1:]), atol=1e-6)
            if len(clean) >= n:
                assert np.isclose(track.tail[0], sum(steps[len(clean) - n + 1:]), atol=1e-6)
        trips_seen += last
    assert trips_seen > 50
