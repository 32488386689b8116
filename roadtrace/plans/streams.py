"""Streaming jobs over the stored tables, each run until everything available is processed.

Every job reads its table as a file stream, keeps its checkpoint and output
in a fresh folder below ``spark.checkpoint.dir``, and returns the output
table as it stands after the run.  Calling the same runner again with the
same folders resumes from the checkpoint and adds nothing twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtrace.operators.cleaning import TRIP_KEYS
from roadtrace.plans.tracks import append_to_spool, captured_points
from roadtrace.schemas import (
    FIX_REPORTS, LIVE_POSITIONS, MESSAGES, SPOOL_MESSAGES, SPOOL_RECORDS, TOP_SPEED, TRIP_LINES, TRIPS,
)
from roadtrace.session import work_folder
from roadtrace.sources.tables import read_if_present
from roadtrace.streaming import ingest, spool_drain, stateful, trip_tree, views
from roadtrace.streaming.runner import drain, file_stream, read_batches, read_latest_batch, table_glob


@dataclass(frozen=True)
class StreamFolders:
    """Where one streaming job keeps its checkpoint and its output."""
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def side_output(self) -> str:
        return f"{self.root}/side-output"

    @classmethod
    def new(cls, spark: SparkSession, purpose: str) -> StreamFolders:
        return cls(work_folder(spark, purpose))


def ingest_queue_to_trips_run(spark: SparkSession, source: str, folders: StreamFolders,
                              max_files_per_trigger: int | None = None, console: bool = True) -> DataFrame:
    """Ingest messages landed under ``source`` into the point table kept in ``folders``."""
    messages = file_stream(spark, source, MESSAGES, max_files_per_trigger)
    ingest.ingest_messages(messages, folders.output, folders.side_output, folders.checkpoint, console=console)
    return read_batches(spark, folders.output, TRIPS)


def ingest_queue_to_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the landed queue messages into point-table rows (rejects are quarantined)."""
    return ingest_queue_to_trips_run(spark, table_glob(folder, "messages"), StreamFolders.new(spark, "ingest"))


def drain_spool_to_queue_run(spark: SparkSession, source: str, folders: StreamFolders,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the spool files under ``source`` into the queue folder kept in ``folders``."""
    spool = file_stream(spark, source, SPOOL_RECORDS, max_files_per_trigger)
    spool_drain.drain_spool(spool, folders.output, folders.checkpoint)
    return read_if_present(spark, folders.output, SPOOL_MESSAGES)


def drain_spool_to_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Forward the whole spool to the queue folder; a second drain would add nothing."""
    return drain_spool_to_queue_run(spark, table_glob(folder, "spool_records"), StreamFolders.new(spark, "drain"))


def stream_top_speed_by_day_run(spark: SparkSession, source: str, folders: StreamFolders,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the daily top speed of the point-table files under ``source``."""
    views.top_speed_by_day_stream(file_stream(spark, source, TRIPS, max_files_per_trigger),
                                  folders.output, folders.checkpoint)
    return read_latest_batch(spark, folders.output, TOP_SPEED)


def stream_top_speed_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The daily top speed kept up to date while the point table is streamed."""
    return stream_top_speed_by_day_run(spark, table_glob(folder, "trips"), StreamFolders.new(spark, "top-speed"))


def stream_trip_lines_run(spark: SparkSession, source: str, folders: StreamFolders,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the trip-lines view of the point-table files under ``source``."""
    views.trip_lines_stream(file_stream(spark, source, TRIPS, max_files_per_trigger),
                            folders.output, folders.checkpoint)
    return read_latest_batch(spark, folders.output, TRIP_LINES)


def stream_trip_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The trip-lines view kept up to date while the point table is streamed."""
    return stream_trip_lines_run(spark, table_glob(folder, "trips"), StreamFolders.new(spark, "trip-lines"))


def stream_clean_reports_run(spark: SparkSession, source: str, folders: StreamFolders, keys=TRIP_KEYS,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream raw reports through the cleaning chain; returns the current clean points."""
    reports = file_stream(spark, source, FIX_REPORTS, max_files_per_trigger)
    changelog = stateful.stream_clean_reports(reports, keys)
    drain(changelog.writeStream.format("parquet").option("path", folders.output), folders.checkpoint)
    published = read_if_present(spark, folders.output, stateful.changelog_schema(keys))
    return stateful.settled_points(published, keys)


def stream_clean_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning chain run on the raw reports as a stream."""
    return stream_clean_reports_run(spark, table_glob(folder, "fix_reports"), StreamFolders.new(spark, "clean"))


def stream_assign_trips_run(spark: SparkSession, source: str, folders: StreamFolders,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each device's clean points and their trips up to date from a stream of raw reports.

    A late point can move every later standstill check of its device.  The
    stream's state holds a tree of track summaries, so that such a point costs
    the work on its own stretch and the path above it.
    """
    trip_tree.track_trips(file_stream(spark, source, FIX_REPORTS, max_files_per_trigger), folders.root)
    return trip_tree.tracked_points(spark, folders.root).select("user_id", "seq", "trip_no", "trip_id")


def stream_assign_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Per-device cleaning run on the raw reports as a stream, and the trips of its points."""
    return stream_assign_trips_run(spark, table_glob(folder, "fix_reports"), StreamFolders.new(spark, "trips"))


def live_trips_run(spark: SparkSession, source: str, folders: StreamFolders,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the board of current trips up to date from the raw reports under ``source``."""
    trip_tree.track_trips(file_stream(spark, source, FIX_REPORTS, max_files_per_trigger), folders.root)
    return trip_tree.live_board(spark, folders.root)


def live_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The trip each vehicle is on: since when, how far it went, where it is and whether it moves."""
    return live_trips_run(spark, table_glob(folder, "fix_reports"), StreamFolders.new(spark, "live-trips"))


def live_positions_run(spark: SparkSession, source: str, folders: StreamFolders,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each vehicle's latest position from the messages landed under ``source``."""
    views.live_positions_stream(file_stream(spark, source, MESSAGES, max_files_per_trigger), folders.output, folders.checkpoint)
    return read_latest_batch(spark, folders.output, LIVE_POSITIONS)


def live_positions(spark: SparkSession, folder: str) -> DataFrame:
    """The latest known position of every vehicle, kept up to date while messages arrive."""
    return live_positions_run(spark, table_glob(folder, "messages"), StreamFolders.new(spark, "positions"))


def deliver_reports_run(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """From raw reports to the point table through spool and queue, all kept below ``root``.

    Each stage adds only what it has not passed on yet, so the flow can stop
    anywhere and run again.
    """
    spool, queue, table = f"{root}/spool", StreamFolders(f"{root}/queue"), StreamFolders(f"{root}/table")
    append_to_spool(captured_points(spark, folder, f"{root}/capture"), spool)
    drain_spool_to_queue_run(spark, spool, queue)
    landed = file_stream(spark, queue.output, SPOOL_MESSAGES).select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), F.lit("points").alias("topic"),
        F.lit(0).alias("partition"), F.col("spool_seq").alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"))
    ingest.ingest_messages(landed, table.output, table.side_output, table.checkpoint, console=True)
    return read_batches(spark, table.output, TRIPS)


def deliver_reports_to_point_table(spark: SparkSession, folder: str) -> DataFrame:
    """The whole system in one flow: clean, split trips, spool, forward, decode and store."""
    return deliver_reports_run(spark, folder, work_folder(spark, "delivery"))


def ingest_from_kafka(spark: SparkSession, servers: str, topic: str, group_id: str, folders: StreamFolders, *,
                      jdbc: dict | None = None, console: bool = True, continuous: bool = True, started=None) -> None:
    """The backend job on a live topic: subscribe, decode, append point rows (and JDBC rows).

    Runs a micro-batch every 200 ms until the query, which ``started``
    receives, is stopped; with ``continuous=False`` it processes what is
    available and returns.
    Needs Spark's Kafka connector on the classpath.
    """
    from roadtrace.sources.connectors import read_kafka

    messages = read_kafka(spark, servers, topic, group_id)
    ingest.ingest_messages(messages, folders.output, folders.side_output, folders.checkpoint, console=console, jdbc=jdbc,
                           continuous=continuous, started=started)


def drain_spool_to_kafka(spark: SparkSession, spool_location: str, servers: str, topic: str,
                         folders: StreamFolders) -> None:
    """Forward the spool folder to a Kafka topic; a batch commits only after its publish succeeded."""
    from roadtrace.sources.connectors import write_kafka

    spool = file_stream(spark, spool_location, SPOOL_RECORDS)
    spool_drain.drain_spool(spool, folders.output, folders.checkpoint,
                            publish=lambda messages, batch_id: write_kafka(messages, servers, topic))
