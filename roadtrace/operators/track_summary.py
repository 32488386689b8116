"""Summaries of stretches of a device's track that can be joined in order.

Where a device's trips begin depends on all its points: every standstill check
follows the one before it, and a late point moves all later ones.  A summary
says what a stretch of points does for each number of points that may still be
missing until the next check.  Two summaries in a row make the summary of both,
so a tree of them gives a device's trips, and a late point changes only its own
stretch and the path above it.

Two things reach over the border between stretches:

* The first point is dropped if it repeats the position before it.  A summary
  therefore has two variants, with and without its first point.
* A check among the first ``n - 1`` points looks back over the border.  It
  stays open until the points before are known; there is one at most, because
  checks are ``n`` points apart.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import reduce

import numpy as np

from roadtrace.functions.geodesic import geodesic_m

# What a stretch does for every number of points missing until the next check.
EFFECTS = np.dtype([
    ("missing", "i4"),   # points missing after the stretch
    ("still", "i4"),     # still checks before the last point
    ("ends", "?"),       # whether a still check at the last point ends the trip there
    ("open", "i4"),      # number of the point with the open check, 0 if none
    ("first", "i4"),     # number of the first point of the last trip that begins here, 0 if none
    ("since", "i8"),     # its time
    ("metres", "f8"),    # driven from it to the last point
])


@dataclass
class Variant:
    """One way to read a stretch: a row of :data:`EFFECTS` per number of missing points.

    ``head`` holds the metres from the first point to each of the first ``n``,
    ``times`` their times, ``tail`` the metres from each of the last ``n``
    points to the last.  ``stills`` has the numbers of the points with still
    checks (0: none); only single stretches have it.
    """

    count: int
    begin: tuple[float, float]
    effects: np.ndarray
    head: np.ndarray
    times: np.ndarray
    tail: np.ndarray
    metres: float
    end_time: int
    stills: np.ndarray | None = None


@dataclass
class Summary:
    """A stretch of reports: its first and last position, and the variants with and without the first point."""

    first: tuple[float, float]
    last: tuple[float, float]
    whole: Variant
    rest: Variant
    seqs: np.ndarray | None = field(default=None)

    def pack(self) -> bytes:
        return zlib.compress(pickle.dumps(self, protocol=5), 1)

    @staticmethod
    def unpack(data: bytes) -> Summary:
        return pickle.loads(zlib.decompress(data))


def _variant(lat: np.ndarray, lon: np.ndarray, time: np.ndarray, online: np.ndarray, steps: np.ndarray, n: int,
             threshold_m: float) -> Variant:
    """Read the points one after another, for all numbers of missing points at once; ``steps`` are the metres between them."""
    count = len(lat)
    effects = np.zeros(n, dtype=EFFECTS)
    if not count:
        effects["missing"] = np.arange(n)
        none = np.zeros(0)
        return Variant(0, (np.nan, np.nan), effects, none, none.astype("i8"), none, 0.0, 0, np.zeros((n, 0), "i4"))
    driven = np.concatenate([[0.0], np.cumsum(steps)])
    places = np.flatnonzero(online) + 1
    due, stills = np.arange(n) + 1, []
    while len(places):
        at = np.searchsorted(places, due)
        hit = at < len(places)
        if not hit.any():
            break
        check = places[np.minimum(at, len(places) - 1)]
        effects["open"] = np.where(hit & (check < n), check, effects["open"])
        mean = (driven[check - 1] - driven[np.maximum(check - n, 0)]) / (n - 1)
        still = hit & (check >= n) & (mean < threshold_m)
        stills.append(np.where(still, check, 0))
        effects["ends"] |= still & (check == count)
        new = still & (check < count)
        effects["still"] += new
        effects["first"] = np.where(new, check + 1, effects["first"])
        due = np.where(hit, check + n, due)
    effects["missing"] = np.maximum(due - count - 1, 0)
    begun = effects["first"] > 0
    effects["since"][begun] = time[effects["first"][begun] - 1]
    effects["metres"][begun] = driven[-1] - driven[effects["first"][begun] - 1]
    return Variant(count, (float(lat[0]), float(lon[0])), effects, driven[:n], time[:n].astype("i8"), driven[-1] - driven[-n:],
                   float(driven[-1]), int(time[-1]), np.array(stills, dtype="i4").reshape(-1, n).T)


def summarise(seq: np.ndarray, lat: np.ndarray, lon: np.ndarray, time: np.ndarray, online: np.ndarray, kept: np.ndarray, n: int,
              threshold_m: float) -> Summary:
    """The summary of one stretch of reports in order; ``kept`` is false for repeats of the position before."""
    columns = [column[kept] for column in (lat, lon, time, online)]
    y, x = columns[:2]
    columns.append(geodesic_m(y[:-1], x[:-1], y[1:], x[1:]))
    return Summary((float(lat[0]), float(lon[0])), (float(lat[-1]), float(lon[-1])), _variant(*columns, n, threshold_m),
                   _variant(*[column[1:] for column in columns], n, threshold_m), seq[kept])


def _chain(a: Variant, last: tuple[float, float], b: Variant, n: int, threshold_m: float) -> Variant:
    """Points of ``a``, whose last position is ``last``, then those of ``b``."""
    if not b.count:
        return a
    if not a.count:
        return b
    gap = float(geodesic_m(*(np.array([x]) for x in (*last, *b.begin)))[0])
    one, two = a.effects, b.effects[a.effects["missing"]]
    # The open check of the second part, now that the points before it are known.
    at = two["open"]
    known = (at > 0) & (a.count + at >= n)
    back = np.minimum(np.where(known, n - at, 1), len(a.tail))
    mean = (a.tail[len(a.tail) - back] + gap + b.head[np.maximum(at, 1) - 1]) / (n - 1)
    still = known & (mean < threshold_m)
    two["ends"] |= still & (at == b.count)
    new = still & (at < b.count)
    two["still"] += new
    earliest = new & (two["first"] == 0)
    # The point after an open check is among the first n, because the check is not the last of these.
    follows = np.minimum(at, len(b.head) - 1)
    two["since"] = np.where(earliest, b.times[follows], two["since"])
    two["metres"] = np.where(earliest, b.metres - b.head[follows], two["metres"])
    two["first"] = np.where(earliest, at + 1, two["first"])
    own = two["first"] > 0
    # A still check at the last point of the first part lets a trip begin with the second part.
    begins = ~own & one["ends"]
    earlier = ~own & ~begins & (one["first"] > 0)
    out = two.copy()
    out["still"] = one["still"] + one["ends"] + two["still"]
    out["open"] = np.where(one["open"] > 0, one["open"], np.where((at > 0) & ~known, a.count + at, 0))
    out["first"] = np.select([own, begins, earlier], [a.count + two["first"], a.count + 1, one["first"]], 0)
    out["since"] = np.select([own, begins, earlier], [two["since"], b.times[0], one["since"]], 0)
    out["metres"] = np.select([own, begins, earlier], [two["metres"], b.metres, one["metres"] + gap + b.metres], 0.0)
    return Variant(a.count + b.count, a.begin, out, np.concatenate([a.head, a.metres + gap + b.head])[:n],
                   np.concatenate([a.times, b.times])[:n], np.concatenate([a.tail + gap + b.metres, b.tail])[-n:],
                   a.metres + gap + b.metres, b.end_time)


def join(a: Summary, b: Summary, n: int, threshold_m: float) -> Summary:
    """The summary of two stretches in a row."""
    second = b.rest if a.last == b.first else b.whole
    return Summary(a.first, b.last, _chain(a.whole, a.last, second, n, threshold_m), _chain(a.rest, a.last, second, n, threshold_m))


def join_all(parts: Iterable[Summary], n: int, threshold_m: float) -> Summary:
    return reduce(lambda a, b: join(a, b, n, threshold_m), parts)


def trip_ends(before: Summary | None, part: Summary, n: int, threshold_m: float) -> tuple[int, list[int], int | None]:
    """How a single stretch splits into trips, given all before it.

    Returns the number of trips that ended before it, the ``seq`` of each point
    that ends a trip here, and the ``seq`` of its first point if that repeats the position before.
    """
    if before is None:
        missing, ended, variant = n - 1, 0, part.whole
    else:
        start = before.whole.effects[n - 1]
        missing, ended = int(start["missing"]), int(start["still"]) + int(start["ends"])
        variant = part.rest if before.last == part.first else part.whole
    dropped = variant is part.rest
    seqs = part.seqs[1:] if dropped else part.seqs
    stills = variant.stills[missing]
    ends = stills[stills > 0].tolist()
    if before is not None and variant.count and (open_check := int(variant.effects["open"][missing])):
        both = _chain(before.whole, before.last, variant, n, threshold_m).effects[n - 1]
        if int(both["still"]) + int(both["ends"]) > ended + len(ends):
            ends = [open_check, *ends]
    return ended, [int(seqs[number - 1]) for number in ends], int(part.seqs[0]) if dropped else None
