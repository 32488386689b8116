"""Trip lines for maps, thinned to the positions that shape them (the Douglas-Peucker rule).

A line is cut at the position farthest from the straight segment between its
ends, and both parts are treated alike until nothing lies far away.  Long
parts are cut in rounds: one aggregation finds the farthest position of all
of them, so that no trip has to fit into one task.  Parts of at most
``PART_ROWS`` positions are finished in one go.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtrace.operators.trips import SECONDS_PER_DAY, geojson_day_pieces, trip_lines_from_pieces
from roadtrace.session import ship_package, written_copy

METRES_PER_DEGREE = 111_320.0
PART_ROWS = 1 << 16


def thinned_trip_lines(trips: DataFrame, tolerance_m: float = 10.0, part_rows: int = PART_ROWS) -> DataFrame:
    """Per trip: ``positions``, how many are ``kept``, and those as a GeoJSON ``tripLine`` in (ts, id) order.

    Rows with a missing or zero coordinate are no positions; repeated rows
    count as often as they are stored.  A trip with one position has no line.
    The number of rounds is the depth of the cuts in parts over ``part_rows``.
    """
    ship_package(trips.sparkSession)
    points = written_copy(_numbered(trips), "positions")
    columns = ["tripId", "id", "ts", "lat", "lon", "speed", "positions"]
    kept = [points.where("n = 1 OR n = positions").select(columns)]
    parts = []
    inner = points.where("n > 1 AND n < positions")
    while True:
        parts.append(inner.where(F.col("end_n") - F.col("start_n") <= part_rows))
        long = inner.where(F.col("end_n") - F.col("start_n") > part_rows)
        if long.isEmpty():
            break
        cut = written_copy(_cut_at_farthest(long, tolerance_m), "cut")
        kept.append(cut.where("n = far_n").select(columns))
        inner = cut.where("n <> far_n").select(_moved_ends(points.columns))

    def finish(part: pa.Table) -> pa.Table:
        part = part.sort_by("n")
        first = {name: part.column(name)[0].as_py() for name in ("start_x", "start_y", "end_x", "end_y")}
        x = np.concatenate([[first["start_x"]], part.column("x").to_numpy(), [first["end_x"]]])
        y = np.concatenate([[first["start_y"]], part.column("y").to_numpy(), [first["end_y"]]])
        return part.filter(pa.array(shaping_positions(x, y, tolerance_m)[1:-1])).select(columns)

    rest = reduce(DataFrame.unionByName, parts)
    kept.append(rest.groupBy("tripId", "start_n").applyInArrow(finish, points.select(columns).schema))
    lines = trip_lines_from_pieces(geojson_day_pieces(reduce(DataFrame.unionByName, kept), ("tripId", "positions")), ("tripId", "positions"))
    return lines.select("tripId", "positions", F.col("points").alias("kept"), "tripLine")


def shaping_positions(x: np.ndarray, y: np.ndarray, tolerance: float) -> np.ndarray:
    """Which positions of one line stay; the first and the last always do."""
    stays = np.zeros(len(x), dtype=bool)
    stays[[0, -1]] = True
    open_parts = [(0, len(x) - 1)]
    while open_parts:
        a, b = open_parts.pop()
        if b - a < 2:
            continue
        dx, dy, px, py = x[b] - x[a], y[b] - y[a], x[a + 1:b] - x[a], y[a + 1:b] - y[a]
        length = dx * dx + dy * dy
        along = np.clip((px * dx + py * dy) / length, 0.0, 1.0) if length > 0 else 0.0
        away = np.sqrt((px - along * dx) ** 2 + (py - along * dy) ** 2)
        far = int(np.argmax(away))
        if away[far] > tolerance:
            far += a + 1
            stays[far] = True
            open_parts += [(a, far), (far, b)]
    return stays


def _numbered(trips: DataFrame) -> DataFrame:
    """Positions with their number ``n`` in the trip, planar metres, and the trip's ends as the ends of its first part.

    Rows are numbered within a day of a trip; the days' counts are summed up on one row per day.
    """
    valid = trips.where("lat <> 0 AND lon <> 0").select(
        "tripId", "id", "ts", "lat", "lon", "speed", F.floor(F.unix_seconds("ts") / SECONDS_PER_DAY).alias("day"))
    place = F.struct("ts", "id", "lat", "lon")
    days = valid.groupBy("tripId", "day").agg(F.count(F.lit(1)).alias("rows"), F.min(place).alias("first"), F.max(place).alias("last"))
    trip = Window.partitionBy("tripId")
    before = trip.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(F.col("tripId").alias("of_trip"), F.col("day").alias("of_day"), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("earlier"),
                       F.sum("rows").over(trip).alias("positions"), F.min("first").over(trip).alias("first"), F.max("last").over(trip).alias("last"))
    in_day = F.row_number().over(Window.partitionBy("tripId", "day").orderBy("ts", "id", "lat", "lon"))
    same_day = F.col("tripId").eqNullSafe(F.col("of_trip")) & F.col("day").eqNullSafe(F.col("of_day"))
    rows = valid.withColumn("in_day", in_day).join(days, same_day)

    def x(lon: str) -> Column:
        east = F.col(lon).cast("double") - F.col("first.lon").cast("double")
        short_way = F.when(east > 180, east - 360).when(east < -180, east + 360).otherwise(east)
        return METRES_PER_DEGREE * F.cos(F.radians(F.col("first.lat").cast("double"))) * short_way

    def y(lat: str) -> Column:
        return METRES_PER_DEGREE * F.col(lat).cast("double")

    return rows.select("tripId", "id", "ts", "lat", "lon", "speed", "positions", (F.col("earlier") + F.col("in_day")).alias("n"),
                       x("lon").alias("x"), y("lat").alias("y"),
                       F.lit(1).cast("bigint").alias("start_n"), x("first.lon").alias("start_x"), y("first.lat").alias("start_y"),
                       F.col("positions").alias("end_n"), x("last.lon").alias("end_x"), y("last.lat").alias("end_y"))


def _cut_at_farthest(parts: DataFrame, tolerance_m: float) -> DataFrame:
    """The rows of all parts that have a position too far away, with the farthest one, the earliest of several."""
    dx, dy = F.col("end_x") - F.col("start_x"), F.col("end_y") - F.col("start_y")
    px, py = F.col("x") - F.col("start_x"), F.col("y") - F.col("start_y")
    along = F.coalesce(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.try_divide(px * dx + py * dy, dx * dx + dy * dy))), F.lit(0.0))
    across = (px - along * dx, py - along * dy)
    away = F.sqrt(across[0] * across[0] + across[1] * across[1])
    far = (parts.groupBy(F.col("tripId").alias("of_trip"), F.col("start_n").alias("of_part"))
           .agg(F.max(F.struct(away.alias("away"), (-F.col("n")).alias("back"), "x", "y")).alias("far"))
           .where(F.col("far.away") > tolerance_m)
           .select("of_trip", "of_part", (-F.col("far.back")).alias("far_n"), F.col("far.x").alias("far_x"), F.col("far.y").alias("far_y")))
    return parts.join(far, F.col("tripId").eqNullSafe(F.col("of_trip")) & (F.col("start_n") == F.col("of_part"))).drop("of_trip", "of_part")


def _moved_ends(columns: list[str]) -> list[Column]:
    """The columns of a row after the cut: the farthest position is now the start or the end of its part."""
    late = F.col("n") > F.col("far_n")
    moved = {f"{end}_{value}": F.when(late if end == "start" else ~late, F.col(f"far_{value}")).otherwise(F.col(f"{end}_{value}"))
             for end in ("start", "end") for value in ("n", "x", "y")}
    return [moved[name].alias(name) if name in moved else F.col(name) for name in columns]
