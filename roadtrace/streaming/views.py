"""Live views: trip lines and daily top speed of the growing point table, and each vehicle's position.

All are streaming aggregations without a watermark, so a row that arrives
hours after its fix time still counts.  The aggregation state is kept in the
checkpoint and the whole current view is written after each micro-batch;
readers take the newest (:func:`roadtrace.streaming.runner.read_latest_batch`),
and older ones are left for whoever owns the folder to expire.
Trip lines keep their state per (trip, UTC day), so one long trip is spread
over many state keys; each micro-batch joins a trip's day pieces in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtrace.operators.trips import geojson_day_pieces, trip_lines_from_pieces, utc_date
from roadtrace.operators.points import epoch_seconds_to_ts
from roadtrace.sources.wire import POSITION_COLUMNS, decode_points
from roadtrace.streaming.runner import drain, write_batch


def _new_version(target: str):
    def each_batch(view: DataFrame, batch_id: int) -> None:
        write_batch(view, target, batch_id)
    return each_batch


def top_speed_by_day_stream(trips_stream: DataFrame, view_output: str, checkpoint: str) -> None:
    """Keep the daily top speed (mph) of the streamed point table in ``view_output``."""
    view = (trips_stream.groupBy(utc_date("ts").alias("dt"))
            .agg(F.max(F.col("speed") * F.lit(2.237)).alias("speed_mph")))
    drain(view.writeStream.outputMode("complete").foreachBatch(_new_version(view_output)), checkpoint)


def trip_lines_stream(trips_stream: DataFrame, view_output: str, checkpoint: str) -> None:
    """Keep the trip-lines view of the streamed point table in ``view_output``.

    The per-(trip, day) pieces are the streaming aggregation; each micro-batch
    joins every trip's pieces, exactly as the batch view does.
    """
    pieces = geojson_day_pieces(trips_stream)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(trip_lines_from_pieces(batch), view_output, batch_id)

    drain(pieces.writeStream.outputMode("complete").foreachBatch(each_batch), checkpoint)


def live_positions_stream(messages: DataFrame, view_output: str, checkpoint: str) -> None:
    """Keep each vehicle's latest position from a stream of point messages.

    The point with the highest timestamp counts, then the latest broker time,
    topic, partition and offset, so late backlogs never replace a newer
    position and the order of arrival does not matter.
    """
    points = decode_points(messages.withColumnRenamed("timestamp", "broker_time"), (*POSITION_COLUMNS, "broker_time"))
    ts = epoch_seconds_to_ts(F.col("timestamp"))
    usable = points.withColumn("ts", ts).where("ts IS NOT NULL AND lat <> 0 AND lon <> 0")
    rank = F.struct("timestamp", "broker_time", "topic", "partition", "offset")
    view = usable.groupBy("userId").agg(F.max_by(F.struct("tripId", "lat", "lon", "altitude", "speed", "ts"), rank).alias("latest"))
    drain(view.select("userId", "latest.*").writeStream.outputMode("complete").foreachBatch(_new_version(view_output)), checkpoint)
