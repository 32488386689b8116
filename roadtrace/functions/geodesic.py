"""Ellipsoidal (WGS-84) geodesic distance as Spark column expressions.

Vincenty's inverse method (1975) is unrolled into a fixed number of
iterations.  Each iteration is its own projection, so Catalyst keeps the
expression tree small and the whole computation stays in generated JVM
code.  The result agrees with a full geodesic solver to well under a
millimetre.  For nearly antipodal points the iteration does not settle; only
such rows take a slower way, which always does: bisection on the azimuth at
the first point, following each geodesic by numerical integration.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS-84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A

ITERATIONS = 7
# Longitude-term change (radians) still allowed in the last iteration.
CONVERGENCE_RAD = 1e-9


def with_geodesic_m(df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str, out: str,
                    iterations: int = ITERATIONS) -> DataFrame:
    """Add column ``out``: metres between (lat1, lon1) and (lat2, lon2), altitude ignored.

    Null only when a coordinate is null.
    """
    a, f, b = WGS84_A, WGS84_F, WGS84_B
    c = F.col
    rad = math.pi / 180.0
    names = ("L", "su1", "cu1", "su2", "cu2", "lam", "prev", "ss", "cs", "sg", "sa", "c2a", "c2m")
    tmp = [f"__g_{name}" for name in names]
    gL, su1, cu1, su2, cu2, lam, prev, ss, cs, sg, sa, c2a, c2m = tmp

    u1 = F.atan((1 - f) * F.tan(c(lat1).cast("double") * rad))
    u2 = F.atan((1 - f) * F.tan(c(lat2).cast("double") * rad))
    turn = (c(lon2).cast("double") - c(lon1).cast("double")) / 360.0
    df = df.withColumns({
        gL: (turn - F.rint(turn)) * (2 * math.pi),
        su1: F.sin(u1), cu1: F.cos(u1), su2: F.sin(u2), cu2: F.cos(u2),
    }).withColumns({lam: c(gL), prev: F.lit(None).cast("double")})

    def sigma_terms():
        sin_l, cos_l = F.sin(c(lam)), F.cos(c(lam))
        sin_s = F.sqrt((c(cu2) * sin_l) ** 2 + (c(cu1) * c(su2) - c(su1) * c(cu2) * cos_l) ** 2)
        cos_s = c(su1) * c(su2) + c(cu1) * c(cu2) * cos_l
        return {ss: sin_s, cs: cos_s}

    def alpha_terms():
        sin_a = F.coalesce(F.try_divide(c(cu1) * c(cu2) * F.sin(c(lam)), c(ss)), F.lit(0.0))
        return {sg: F.atan2(c(ss), c(cs)), sa: sin_a, c2a: 1 - sin_a * sin_a}

    def cos2sm():
        return {c2m: F.coalesce(F.try_divide(c(cs) * c(c2a) - 2 * c(su1) * c(su2), c(c2a)), F.lit(0.0))}

    for _ in range(iterations):
        df = df.withColumns(sigma_terms())
        df = df.withColumns(alpha_terms())
        df = df.withColumns(cos2sm())
        cc = f / 16 * c(c2a) * (4 + f * (4 - 3 * c(c2a)))
        new_lam = c(gL) + (1 - cc) * f * c(sa) * (
            c(sg) + cc * c(ss) * (c(c2m) + cc * c(cs) * (-1 + 2 * c(c2m) * c(c2m))))
        df = df.withColumns({prev: c(lam), lam: new_lam})

    df = df.withColumns(sigma_terms())
    df = df.withColumns(alpha_terms())
    df = df.withColumns(cos2sm())
    u_sq = c(c2a) * (a * a - b * b) / (b * b)
    big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    d_sigma = big_b * c(ss) * (c(c2m) + big_b / 4 * (
        c(cs) * (-1 + 2 * c(c2m) * c(c2m))
        - big_b / 6 * c(c2m) * (-3 + 4 * c(ss) * c(ss)) * (-3 + 4 * c(c2m) * c(c2m))))
    dist = b * big_a * (c(sg) - d_sigma)
    settled = (F.abs(c(lam) - c(prev)) <= CONVERGENCE_RAD) & (F.abs(c(lam)) <= math.pi)
    df = df.withColumn(out, F.when((c(ss) == 0) & (c(cs) > 0), F.lit(0.0)).when(settled, dist)
                       .when(c(gL).isNotNull() & c(su1).isNotNull() & c(su2).isNotNull(),
                             _by_bisection(c(su1), c(cu1), c(su2), c(cu2), F.abs(c(gL)))))
    return df.drop(*tmp)


def _with(values: Column, body) -> Column:
    """``body`` of a struct that is computed once."""
    return F.element_at(F.transform(F.array(values), body), 1)


def _by_bisection(su1: Column, cu1: Column, su2: Column, cu2: Column, turn: Column) -> Column:
    """Metres from the sines and cosines of both reduced latitudes and the angle between the meridians.

    Seen from the point farther from the equator, turned to the south, the
    longitude at which a geodesic reaches the other latitude rises with its
    azimuth from 0 to a half turn.
    """
    nodes = F.array(*[F.struct(F.lit(float(x)).alias("x"), F.lit(float(w)).alias("w"))
                      for x, w in zip(*np.polynomial.legendre.leggauss(16))])
    swap = F.abs(su1) < F.abs(su2)
    far, near = F.when(swap, su2).otherwise(su1), F.when(swap, su1).otherwise(su2)
    ends = F.struct((-F.abs(far)).alias("s1"), F.when(swap, cu2).otherwise(cu1).alias("c1"),
                    F.when(far > 0, -near).otherwise(near).alias("s2"), F.when(swap, cu1).otherwise(cu2).alias("c2"))

    def follow(e: Column, azimuth: Column) -> Column:
        """Longitude and metres at which the geodesic of this azimuth reaches the second latitude."""
        across, along = F.sin(azimuth) * e["c1"], F.cos(azimuth) * e["c1"]
        path = F.struct(across.alias("across"), (-F.atan2(-e["s1"], along)).alias("start"),
                        F.atan2(e["s2"], F.sqrt(F.greatest(F.lit(0.0), along ** 2 + e["c2"] ** 2 - e["c1"] ** 2))).alias("end"),
                        ((WGS84_A ** 2 / WGS84_B ** 2 - 1) * (1 - across ** 2)).alias("k2"))

        def integrate(p: Column) -> Column:
            half, middle = (p["end"] - p["start"]) / 2, (p["end"] + p["start"]) / 2

            def add(total: Column, node: Column) -> Column:
                root = F.sqrt(1 + p["k2"] * F.sin(middle + half * node["x"]) ** 2)
                return F.struct((total["metres"] + node["w"] * root).alias("metres"),
                                (total["bend"] + node["w"] * (2 - WGS84_F) / (1 + (1 - WGS84_F) * root)).alias("bend"))

            def angle(at: str) -> Column:
                return F.atan2(p["across"] * F.sin(p[at]), F.cos(p[at]))

            return F.aggregate(nodes, F.struct(F.lit(0.0).alias("metres"), F.lit(0.0).alias("bend")), add, lambda total: F.struct(
                (angle("end") - angle("start") - WGS84_F * p["across"] * half * total["bend"]).alias("longitude"),
                (WGS84_B * half * total["metres"]).alias("metres")))

        return _with(path, integrate)

    def search(e: Column) -> Column:
        def halve(state: Column, _: Column) -> Column:
            middle = (state["low"] + state["high"]) / 2
            short = follow(e, middle)["longitude"] < turn
            return _with(F.struct(middle.alias("middle"), short.alias("short")), lambda s: F.struct(
                F.when(s["short"], s["middle"]).otherwise(state["low"]).alias("low"),
                F.when(s["short"], state["high"]).otherwise(s["middle"]).alias("high")))

        return F.aggregate(F.sequence(F.lit(1), F.lit(52)), F.struct(F.lit(0.0).alias("low"), F.lit(math.pi).alias("high")), halve,
                           lambda state: follow(e, (state["low"] + state["high"]) / 2)["metres"])

    return _with(ends, search)


def geodesic_m(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    """Metres between positions in degrees, for arrays inside a task; the same two methods as :func:`with_geodesic_m`."""
    u1, u2 = (np.arctan((1 - WGS84_F) * np.tan(np.radians(lat))) for lat in (lat1, lat2))
    turn = (lon2 - lon1) / 360.0
    angle = (turn - np.rint(turn)) * 2 * math.pi
    s1, c1, s2, c2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    lam, before = angle, np.full_like(angle, np.inf)
    for step in range(ITERATIONS + 1):
        sin_s = np.hypot(c2 * np.sin(lam), c1 * s2 - s1 * c2 * np.cos(lam))
        cos_s = s1 * s2 + c1 * c2 * np.cos(lam)
        sigma = np.arctan2(sin_s, cos_s)
        sin_a = np.divide(c1 * c2 * np.sin(lam), sin_s, out=np.zeros_like(sin_s), where=sin_s != 0)
        cos2_a = 1 - sin_a**2
        middle = np.divide(cos_s * cos2_a - 2 * s1 * s2, cos2_a, out=np.zeros_like(sin_s), where=cos2_a != 0)
        if step == ITERATIONS:
            break
        c = WGS84_F / 16 * cos2_a * (4 + WGS84_F * (4 - 3 * cos2_a))
        before, lam = lam, angle + (1 - c) * WGS84_F * sin_a * (sigma + c * sin_s * (middle + c * cos_s * (2 * middle**2 - 1)))
    u = cos2_a * (WGS84_A**2 / WGS84_B**2 - 1)
    a = 1 + u / 16384 * (4096 + u * (-768 + u * (320 - 175 * u)))
    b = u / 1024 * (256 + u * (-128 + u * (74 - 47 * u)))
    bend = b * sin_s * (middle + b / 4 * (cos_s * (2 * middle**2 - 1) - b / 6 * middle * (4 * sin_s**2 - 3) * (4 * middle**2 - 3)))
    metres = np.where((sin_s == 0) & (cos_s > 0), 0.0, WGS84_B * a * (sigma - bend))
    far = np.flatnonzero(~((np.abs(lam - before) <= CONVERGENCE_RAD) & (np.abs(lam) <= math.pi)))
    if len(far):
        metres[far] = _bisected_m(s1[far], c1[far], s2[far], c2[far], np.abs(angle[far]))
    return metres


def _bisected_m(s1: np.ndarray, c1: np.ndarray, s2: np.ndarray, c2: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """:func:`_by_bisection` for arrays."""
    swap = np.abs(s1) < np.abs(s2)
    far, near = np.where(swap, s2, s1), np.where(swap, s1, s2)
    far_cos, near_cos = np.where(swap, c2, c1), np.where(swap, c1, c2)
    near, far = np.where(far > 0, -near, near), -np.abs(far)
    nodes, weights = (x[:, None] for x in np.polynomial.legendre.leggauss(16))

    def follow(azimuth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        across, along = np.sin(azimuth) * far_cos, np.cos(azimuth) * far_cos
        start = -np.arctan2(-far, along)
        end = np.arctan2(near, np.sqrt(np.maximum(0.0, along**2 + near_cos**2 - far_cos**2)))
        half = (end - start) / 2
        root = np.sqrt(1 + (WGS84_A**2 / WGS84_B**2 - 1) * (1 - across**2) * np.sin((end + start) / 2 + half * nodes) ** 2)
        bend = (weights * (2 - WGS84_F) / (1 + (1 - WGS84_F) * root)).sum(axis=0)
        longitude = np.arctan2(across * np.sin(end), np.cos(end)) - np.arctan2(across * np.sin(start), np.cos(start))
        return longitude - WGS84_F * across * half * bend, WGS84_B * half * (weights * root).sum(axis=0)

    low, high = np.zeros_like(turn), np.full_like(turn, math.pi)
    for _ in range(52):
        middle = (low + high) / 2
        short = follow(middle)[0] < turn
        low, high = np.where(short, middle, low), np.where(short, high, middle)
    return follow((low + high) / 2)[1]
