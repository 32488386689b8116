"""Jobs over the backend point table (``trips``) and the legacy table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtrace.operators import map_lines, movement, reports, trips as trip_ops
from roadtrace.session import work_folder, written_copy
from roadtrace.sources.tables import read_if_present, read_table, trips_table
from roadtrace.sources.wire import encode_points

TRIP_LINES_VIEW = "tripLines"
NEWEST_LINES_VIEW = "newestTripLines"


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trips")


def trip_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per trip: mean speed over rows, row count, first and last fix time."""
    return trip_ops.trip_stats(_trips(spark, folder))


def trip_wkt_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per trip: its path as a WKT LINESTRING of longitude-latitude pairs in time order."""
    return trip_ops.trip_wkt(_trips(spark, folder))


def publish_trip_lines(spark: SparkSession, folder: str, view_name: str = TRIP_LINES_VIEW) -> DataFrame:
    """Scan the point table with its fixed schema and (re)register the trip-lines view."""
    return trip_ops.trip_lines_view(_trips(spark, folder), view_name)


def publish_trip_line_changes(spark: SparkSession, folder: str, output: str | None = None,
                              view_name: str = NEWEST_LINES_VIEW) -> DataFrame:
    """Append the trips that changed, hour by hour, and register the newest line of every trip as a view.

    Hours that the output holds already are left as they are, so a run should
    follow the end of an hour.  Returns all hours.
    """
    target = output or work_folder(spark, "trip-line-changes")
    changes = trip_ops.trip_line_changes(_trips(spark, folder))
    published = read_if_present(spark, target, changes.schema)
    last = published.agg(F.max("hour")).first()[0]
    (changes.where(F.col("hour") > last) if last else changes).write.mode("append").parquet(target)
    feed = spark.read.schema(changes.schema).parquet(target)
    rest = [name for name in feed.columns if name != "tripId"]
    newest = feed.groupBy("tripId").agg(F.max_by(F.struct(*rest), "hour").alias("newest"))
    newest.select("tripId", "newest.*").createOrReplaceTempView(view_name)
    return feed


def trip_map_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Thin the path of every trip for drawing, and write one GeoJSON feature per trip and line to ``output``."""
    lines = written_copy(map_lines.thinned_trip_lines(_trips(spark, folder)), "map-lines")
    feature = F.format_string('{"type":"Feature","properties":{"tripId":%s,"positions":%s},"geometry":%s}',
                              F.coalesce(F.col("tripId").cast("string"), F.lit("null")), F.col("positions").cast("string"),
                              F.coalesce("tripLine", F.lit("null")))
    lines.select(feature.alias("value")).write.text(output or work_folder(spark, "trip-map"))
    return lines


def map_tiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """How often the fleet was in every map tile, on how many trips and how fast."""
    return trip_ops.map_tiles(_trips(spark, folder))


def top_speed_by_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: the top speed in miles per hour over all devices."""
    return trip_ops.top_speed_by_day(_trips(spark, folder))


def valid_points_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored points with usable coordinates, with speed and fix time."""
    return trip_ops.valid_points(_trips(spark, folder))


def valid_points_by_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: stored points with usable coordinates and the devices they come from."""
    return trip_ops.valid_points_by_day(_trips(spark, folder))


def step_distances_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored point: geodesic metres from the previous point of its trip."""
    return movement.trip_steps(_trips(spark, folder)).select("id", "tripId", "step_m")


def movement_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored trip: whether the mean geodesic step reaches 0.1 m."""
    return movement.movement_check(_trips(spark, folder))


def trip_distance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored trip: driven metres between consecutive usable points."""
    return movement.trip_distance(_trips(spark, folder))


def duplicate_delivery_by_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored trip: rows stored against distinct points (at-least-once inflation)."""
    return trip_ops.duplicate_delivery_by_trip(_trips(spark, folder))


def dedupe_trip_points_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the merged point table (one row per distinct point) and return it as written."""
    target = output or work_folder(spark, "trips-deduplicated")
    trip_ops.dedupe_trip_points(_trips(spark, folder)).write.parquet(target)
    return trips_table(spark, target)


def encode_points_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored points as queue messages keyed by device, in the backend JSON form."""
    return encode_points(_trips(spark, folder))


def legacy_valid_points_report(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy table: points with usable coordinates, times as local clock time."""
    return reports.legacy_valid_points(read_table(spark, folder, "legacy_points"))


def legacy_top_speed_report(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy table: the top speed in miles per hour per local calendar day."""
    return reports.legacy_top_speed_by_day(read_table(spark, folder, "legacy_points"))
