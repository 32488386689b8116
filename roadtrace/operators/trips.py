"""Operators on the backend point table (``trips``: one row per stored point).

A trip can be very long (an always-on vehicle), so per-trip text is built
in two levels: ordered pieces per (trip, day of ``ts``), then the pieces of
a trip joined in day order.  Counts, means and extremes use ordinary
partial aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POINT_COLUMNS = ("tripId", "userId", "lat", "lon", "altitude", "speed", "ts")
SECONDS_PER_DAY = 86_400
# The latitude at which the square Web Mercator map ends.
MERCATOR_LIMIT = 85.05112878


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(SECONDS_PER_DAY)).cast("int"))


def trip_stats(trips: DataFrame) -> DataFrame:
    """Per trip: mean speed over rows, row count, first and last fix time."""
    return trips.groupBy("tripId").agg(
        F.avg("speed").alias("averageSpeed"),
        F.count(F.lit(1)).alias("points"),
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
    )


def _day_pieces(trips: DataFrame, piece: Column, keys: Sequence[str] = ("tripId",)) -> DataFrame:
    """Per (trip, UTC day): drawable rows' pieces in (ts, id) order, plus partial statistics.

    Rows without both coordinates are counted but not drawn.  This is the
    first of two levels; a trip's day pieces are joined in day order after.
    """
    drawable = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    day = F.floor(F.unix_seconds("ts") / F.lit(SECONDS_PER_DAY)).cast("long")
    ordered = F.array_sort(F.collect_list(F.when(drawable, F.struct("ts", "id", piece.alias("p")))))
    return (trips.groupBy(*keys, day.alias("__day"))
            .agg(F.array_join(F.transform(ordered, lambda x: x["p"]), ",").alias("__text"),
                 F.count(F.when(drawable, F.lit(1))).alias("__drawn"),
                 F.sum("speed").alias("__speed_sum"), F.count("speed").alias("__speed_n"),
                 F.count(F.lit(1)).alias("__rows"), F.min("ts").alias("__start"), F.max("ts").alias("__end")))


def _per_trip(pieces: DataFrame, keys: Sequence[str] = ("tripId",)) -> DataFrame:
    """Second level: join a trip's non-empty day pieces in day order and merge the statistics."""
    texts = F.array_sort(F.collect_list(F.when(F.col("__drawn") > 0, F.struct("__day", "__text"))))
    return pieces.groupBy(*keys).agg(
        F.array_join(F.transform(texts, lambda x: x["__text"]), ",").alias("text"),
        F.sum("__drawn").alias("pieces"),
        F.try_divide(F.sum("__speed_sum"), F.sum("__speed_n").cast("double")).alias("averageSpeed"),
        F.sum("__rows").cast("long").alias("points"),
        F.min("__start").alias("start_ts"), F.max("__end").alias("end_ts"))


def plain_decimal(c: str) -> Column:
    """Text of a position in plain notation (``0.00000000``, never ``0E-8``), whatever the session's ANSI mode."""
    return F.format_number(F.col(c), 8)


def trip_wkt(trips: DataFrame) -> DataFrame:
    """Per trip: ``LINESTRING(lon lat,...)`` in (ts, id) order; null below 2 positions."""
    pair = F.concat(plain_decimal("lon"), F.lit(" "), plain_decimal("lat"))
    lines = _per_trip(_day_pieces(trips, pair))
    wkt = F.when(F.col("pieces") >= 2, F.concat(F.lit("LINESTRING("), F.col("text"), F.lit(")")))
    return lines.select("tripId", wkt.alias("wkt"))


def geojson_day_pieces(trips: DataFrame, keys: Sequence[str] = ("tripId",)) -> DataFrame:
    """First level of the trip-lines view: per (trip, UTC day), ``[lon,lat]`` pairs and statistics."""
    pair = F.concat(F.lit("["), plain_decimal("lon"), F.lit(","), plain_decimal("lat"), F.lit("]"))
    return _day_pieces(trips, pair, keys)


def trip_lines_from_pieces(pieces: DataFrame, keys: Sequence[str] = ("tripId",)) -> DataFrame:
    """Second level of the trip-lines view, from :func:`geojson_day_pieces`."""
    lines = _per_trip(pieces, keys)
    line = F.when(F.col("pieces") >= 2, F.concat(
        F.lit('{"type":"LineString","coordinates":['), F.col("text"), F.lit("]}")))
    return lines.select(*keys, line.alias("tripLine"), "averageSpeed", "points", "start_ts", "end_ts")


def trip_lines(trips: DataFrame) -> DataFrame:
    """The trip-lines view: GeoJSON path, mean speed, point count, first and last time.

    One scan: the statistics travel with the per-day pieces of the path.
    """
    return trip_lines_from_pieces(geojson_day_pieces(trips))


def trip_lines_view(trips: DataFrame, name: str = "tripLines") -> DataFrame:
    """Register :func:`trip_lines` as a temporary view ``name`` (replacing it) and return it."""
    view = trip_lines(trips)
    view.createOrReplaceTempView(name)
    return view.sparkSession.table(name)


def valid_points(trips: DataFrame) -> DataFrame:
    """Rows with both coordinates present and non-zero: id, lat, lon (double), speed, ts."""
    ok = F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.col("lat") != 0) & (F.col("lon") != 0)
    return trips.where(ok).select(
        "id", F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon"), "speed", "ts")


def valid_points_by_day(trips: DataFrame) -> DataFrame:
    """Per UTC day: valid rows as stored and the number of distinct devices among them."""
    ok = F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.col("lat") != 0) & (F.col("lon") != 0)
    return (trips.where(ok).groupBy(utc_date("ts").alias("dt"))
            .agg(F.count(F.lit(1)).alias("valid_points"), F.count_distinct("userId").alias("devices")))


def top_speed_by_day(trips: DataFrame) -> DataFrame:
    """Per UTC day of ``ts``: the maximum of speed x 2.237 (miles per hour)."""
    return (trips.groupBy(utc_date("ts").alias("dt"))
            .agg(F.max(F.col("speed") * F.lit(2.237)).alias("speed_mph")))


def duplicate_delivery_by_trip(trips: DataFrame) -> DataFrame:
    """Per trip: rows stored, distinct points (null equals null) and the surplus."""
    point = F.struct(*POINT_COLUMNS)
    return (trips.groupBy("tripId")
            .agg(F.count(F.lit(1)).alias("stored_rows"), F.count_distinct(point).alias("distinct_points"))
            .withColumn("extra_rows", F.col("stored_rows") - F.col("distinct_points")))


def dedupe_trip_points(trips: DataFrame) -> DataFrame:
    """One stored row per distinct point: the one with the smallest id, all columns unchanged."""
    cols = trips.columns
    rest = [c for c in cols if c not in POINT_COLUMNS]
    # One value per column keeps fixed-width buffers, so Spark can hash-aggregate.
    kept = [F.min("id").alias("id") if c == "id" else F.min_by(c, "id").alias(c) for c in rest]
    return trips.groupBy(*POINT_COLUMNS).agg(*kept).select(cols)


def trip_line_changes(trips: DataFrame) -> DataFrame:
    """Per UTC hour of loading, the trip line of every trip that got rows in that hour, as it stood at the hour's end.

    The piece of a line for one day of driving changes only in the hours that
    load rows of that day.  Each version of a piece is made once and serves all
    hours until the next, so a long trip is not drawn anew for each of them.
    """
    day = F.floor(F.unix_seconds("ts") / F.lit(SECONDS_PER_DAY)).cast("long")
    rows = trips.withColumns({"hour": F.date_trunc("hour", "updated_at"), "day": day})
    loads = rows.select(F.col("tripId").alias("trip"), F.col("day").alias("of_day"), F.col("hour").alias("version")).distinct()
    versions = rows.join(loads, (F.col("tripId") == F.col("trip")) & (F.col("day") == F.col("of_day")) & (F.col("hour") <= F.col("version")))
    pieces = geojson_day_pieces(versions.drop("hour"), ("tripId", "version"))
    following = F.lead("version").over(Window.partitionBy("tripId", "__day").orderBy("version"))
    pieces = pieces.withColumn("until", following)
    hours = loads.select("trip", F.col("version").alias("hour")).distinct()
    valid = (F.col("version") <= F.col("hour")) & (F.col("until").isNull() | (F.col("hour") < F.col("until")))
    return trip_lines_from_pieces(pieces.join(hours, (F.col("tripId") == F.col("trip")) & valid), ("hour", "tripId"))


def map_tiles(trips: DataFrame, zooms: int = 17) -> DataFrame:
    """Per Web Mercator tile of the first ``zooms`` zoom levels: distinct points, trips and mean speed.

    Points are first counted per trip in the smallest tiles; each of these lies
    in one tile of every wider level.
    """
    deepest = zooms - 1
    points = dedupe_trip_points(trips).where(f"lat <> 0 AND lon <> 0 AND abs(lat) < {MERCATOR_LIMIT}")
    lat, lon = F.radians(F.col("lat").cast("double")), F.col("lon").cast("double")
    lon = F.when(lon == 180, -180.0).otherwise(lon)
    x = F.floor(F.lit(float(1 << deepest)) * (lon + 180) / 360)
    y = F.floor(F.lit(float(1 << deepest)) * (1 - F.asinh(F.tan(lat)) / math.pi) / 2)
    smallest = (points.groupBy(x.alias("x"), y.alias("y"), "tripId")
                .agg(F.count(F.lit(1)).alias("points"), F.sum("speed").alias("speed"), F.count("speed").alias("speeds")))
    wider = smallest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(deepest))))
    tile = [F.col("zoom"), *[F.expr(f"shiftright({axis}, {deepest} - zoom)").alias(axis) for axis in "xy"]]
    per_trip = wider.groupBy(*tile, "tripId").agg(*[F.sum(name).alias(name) for name in ("points", "speed", "speeds")])
    return per_trip.groupBy("zoom", "x", "y").agg(
        F.sum("points").alias("points"), F.count(F.lit(1)).alias("trips"),
        F.try_divide(F.sum("speed"), F.sum("speeds").cast("double")).alias("averageSpeed"))


# Expected-result SQL (DuckDB dialect) over views named after the tables; the tests
# compare each query above with it.

TRIP_STATS_SQL = """
SELECT tripId, AVG(speed) AS averageSpeed, COUNT(*) AS points, MIN(ts) AS start_ts, MAX(ts) AS end_ts
FROM trips GROUP BY tripId
"""

TRIP_WKT_SQL = """
WITH lines AS (
  SELECT tripId, COUNT(*) AS n,
         string_agg(CAST(lon AS VARCHAR) || ' ' || CAST(lat AS VARCHAR), ',' ORDER BY ts, id) AS pairs
  FROM trips WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY tripId)
SELECT t.tripId, CASE WHEN l.n >= 2 THEN 'LINESTRING(' || l.pairs || ')' END AS wkt
FROM (SELECT DISTINCT tripId FROM trips) t LEFT JOIN lines l USING (tripId)
"""

TRIP_LINES_SQL = """
WITH lines AS (
  SELECT tripId, COUNT(*) AS n,
         string_agg('[' || CAST(lon AS VARCHAR) || ',' || CAST(lat AS VARCHAR) || ']', ',' ORDER BY ts, id) AS pairs
  FROM trips WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY tripId),
stats AS (
  SELECT tripId, AVG(speed) AS averageSpeed, COUNT(*) AS points, MIN(ts) AS start_ts, MAX(ts) AS end_ts
  FROM trips GROUP BY tripId)
SELECT s.tripId,
       CASE WHEN l.n >= 2 THEN '{"type":"LineString","coordinates":[' || l.pairs || ']}' END AS tripLine,
       s.averageSpeed, s.points, s.start_ts, s.end_ts
FROM stats s LEFT JOIN lines l USING (tripId)
"""

TOP_SPEED_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS dt, MAX(speed * 2.237) AS speed_mph
FROM trips GROUP BY 1
"""

VALID_POINTS_SQL = """
SELECT id, CAST(lat AS DOUBLE) AS lat, CAST(lon AS DOUBLE) AS lon, speed, ts
FROM trips WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0
"""

VALID_POINTS_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS dt, COUNT(*) AS valid_points, COUNT(DISTINCT userId) AS devices
FROM trips WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0 GROUP BY 1
"""

DUPLICATE_DELIVERY_BY_TRIP_SQL = """
WITH stored AS (SELECT tripId, COUNT(*) AS stored_rows FROM trips GROUP BY tripId),
distinct_points AS (
  SELECT tripId, COUNT(*) AS distinct_points
  FROM (SELECT DISTINCT tripId, userId, lat, lon, altitude, speed, ts FROM trips) GROUP BY tripId)
SELECT tripId, stored_rows, distinct_points, stored_rows - distinct_points AS extra_rows
FROM stored JOIN distinct_points USING (tripId)
"""

DEDUPE_TRIP_POINTS_SQL = """
SELECT id, tripId, userId, lat, lon, altitude, speed, ts, updated_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY tripId, userId, lat, lon, altitude, speed, ts ORDER BY id) AS rn
  FROM trips) WHERE rn = 1
"""

TRIP_LINE_CHANGES_SQL = """
WITH loaded AS (SELECT *, date_trunc('hour', timezone('UTC', updated_at)) AS load_hour FROM trips),
hours AS (SELECT DISTINCT tripId, load_hour AS hour FROM loaded),
seen AS (SELECT h.hour, l.* FROM hours h JOIN loaded l ON l.tripId = h.tripId AND l.load_hour <= h.hour)
SELECT hour, tripId,
       CASE WHEN COUNT(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) >= 2 THEN '{"type":"LineString","coordinates":['
         || string_agg('[' || CAST(lon AS VARCHAR) || ',' || CAST(lat AS VARCHAR) || ']', ',' ORDER BY ts, id)
            FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) || ']}' END AS tripLine,
       AVG(speed) AS averageSpeed, COUNT(*) AS points, MIN(ts) AS start_ts, MAX(ts) AS end_ts
FROM seen GROUP BY hour, tripId
"""

MAP_TILES_SQL = """
WITH points AS (SELECT DISTINCT tripId, userId, lat, lon, altitude, speed, ts FROM trips
                WHERE lat <> 0 AND lon <> 0 AND abs(lat) < 85.05112878),
placed AS (
  SELECT z.zoom, tripId, speed,
         floor(pow(2, z.zoom) * ((CASE WHEN lon = 180 THEN -180 ELSE CAST(lon AS DOUBLE) END) + 180) / 360) AS x,
         floor(pow(2, z.zoom) * (1 - asinh(tan(radians(CAST(lat AS DOUBLE)))) / pi()) / 2) AS y
  FROM points, (SELECT unnest(range(17)) AS zoom) z)
SELECT CAST(zoom AS INTEGER) AS zoom, CAST(x AS BIGINT) AS x, CAST(y AS BIGINT) AS y, COUNT(*) AS points,
       COUNT(DISTINCT tripId) AS trips, AVG(speed) AS averageSpeed
FROM placed GROUP BY ALL
"""
