"""Backend ingest: queue messages to point-table rows, continuously.

One source, decoded per micro-batch; accepted points become point-table
rows, rejected messages go to a quarantine table, and decoded points can
also be printed to the console or appended over JDBC.  Rows get an ``id``
that is unique and rises with load order: the micro-batch id in the high
bits and the row's position inside the batch below.  Re-sent payloads are
kept (delivery is at least once).  A 10 s watermark is declared on the
message time, as the stream's event-time declaration, and nothing downstream
depends on it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadtrace.operators.points import epoch_seconds_to_ts
from roadtrace.schemas import POSITION_DECIMAL, TRIPS
from roadtrace.sources.connectors import JDBC_FLUSH_INTERVAL, write_jdbc
from roadtrace.sources.wire import POSITION_COLUMNS, decode_messages
from roadtrace.streaming.runner import RESTART_DELAY_S, RESTARTS, run_to_completion, write_batch

WATERMARK_DELAY = "10 seconds"
BATCH_ID_SHIFT = 33


def with_arrival_watermark(messages: DataFrame, delay: str = WATERMARK_DELAY, column: str = "timestamp") -> DataFrame:
    """Declare ``delay`` of out-of-orderness on the message time."""
    return messages.withColumn(column, F.col(column).cast("timestamp")).withWatermark(column, delay)


def batch_row_ids(df: DataFrame, batch_id: int) -> DataFrame:
    """Add ``id``: ``batch_id << 33`` plus the row's 1-based position in the batch.

    That leaves room for 2**30 batches, some six years of one every 200 ms.

    Positions come from per-partition row counts and their running sum (one
    small row per partition), so no task sees more than its own partition.
    ``df`` must be persisted so that both passes see the same rows.
    """
    tagged = df.withColumns({"__p": F.spark_partition_id(), "__m": F.monotonically_increasing_id()})
    counts = tagged.groupBy("__p").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__p", F.sum("__n").over(earlier).alias("__o"))
    position = F.coalesce(F.col("__o"), F.lit(0)) + (F.col("__m") - F.shiftleft(F.col("__p").cast("long"), 33)) + 1
    return (tagged.join(F.broadcast(offsets), "__p", "left")
            .withColumn("id", F.lit(batch_id << BATCH_ID_SHIFT).cast("long") + position)
            .drop("__p", "__m", "__o"))


def _decimal_position(name: str) -> Column:
    return F.try_variant_get(F.col(f"__v.`{name}`"), "$", str(POSITION_DECIMAL.simpleString()))


def decoded_batch(batch: DataFrame) -> DataFrame:
    """Every message of one batch with its point; rejected ones have a ``reason`` and their ``payload``."""
    decoded = decode_messages(batch)
    ts = epoch_seconds_to_ts(F.col("timestamp"))
    reason = F.coalesce(F.col("__problem"), F.when(ts.isNull(), F.lit("timestamp outside years 1-9999")))
    payload = F.when(F.col("reason").isNotNull(), F.make_valid_utf8(F.col("value").cast("string")))
    return decoded.withColumn("reason", reason).select(
        *POSITION_COLUMNS, "tripId", "userId",
        _decimal_position("lat").alias("lat"), _decimal_position("lon").alias("lon"),
        "altitude", "speed", ts.alias("ts"), F.current_timestamp().alias("updated_at"), payload.alias("payload"), "reason")


def print_points(points: DataFrame) -> None:
    """Print every row on the console of the executor that holds it."""
    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                print(*batch.column(0).to_pylist(), sep="\n")
        yield from ()

    line = F.concat_ws("\t", *[F.coalesce(F.col(name).cast("string"), F.lit("None")) for name in points.columns])
    points.select(line.alias("line")).mapInArrow(show, "line string").write.format("noop").mode("overwrite").save()


def ingest_messages(messages: DataFrame, trips_output: str, rejects_output: str, checkpoint: str, *,
                    console: bool = False, jdbc: dict | None = None, continuous: bool = False,
                    started: Callable[[StreamingQuery], None] | None = None, restarts: int = RESTARTS,
                    restart_delay_s: float = RESTART_DELAY_S) -> None:
    """Ingest messages; resumable from ``checkpoint`` without loss.

    By default everything available is processed and the call returns.  With
    ``continuous=True`` it runs a micro-batch every 200 ms (the JDBC flush
    interval) and returns once the query is stopped; ``started`` receives the
    query each time it starts.  Either way a failed query is restarted up to
    ``restarts`` times.  ``console`` prints every stored point.  ``jdbc``
    (``url``, ``table``, optional ``properties``) also appends the rows over
    JDBC, in statement batches of 100 with 5 retries, at least once.
    """
    watermarked = with_arrival_watermark(messages)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = decoded_batch(batch).persist()
        try:
            rejects = decoded.where(F.col("reason").isNotNull())
            write_batch(rejects.select(*POSITION_COLUMNS, "payload", "reason"), rejects_output, batch_id)
            rows = batch_row_ids(decoded.where(F.col("reason").isNull()), batch_id).select(TRIPS.fieldNames())
            write_batch(rows, trips_output, batch_id)
            if console:
                print_points(rows)
            if jdbc:
                write_jdbc(rows.drop("id"), jdbc["url"], jdbc["table"], jdbc.get("properties"))
        finally:
            decoded.unpersist()

    writer = watermarked.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=JDBC_FLUSH_INTERVAL) if continuous else writer.trigger(availableNow=True)

    def start() -> StreamingQuery:
        query = writer.start()
        if started:
            started(query)
        return query

    run_to_completion(start, restarts, restart_delay_s)
