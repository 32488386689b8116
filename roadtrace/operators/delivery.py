"""Delivery bookkeeping: upload batches, forwarding attempts and the offline spool.

A client buffers clean points and writes them to its spool in batches of
``buffer_size + 1``; a final short batch is never flushed.  A forwarding
attempt reads every point of its device that is spooled and not cleared;
only an attempt that sent everything it read clears them, so points of a
partly failed attempt are sent again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtrace.operators.sequence import SEQ_BUCKET_WIDTH, number_rows

DEFAULT_BUFFER_SIZE = 10


def batch_points(points: DataFrame, keys: Sequence[str] = ("user_id", "trip_id"),
                 buffer_size: int = DEFAULT_BUFFER_SIZE, bucket_width: int = SEQ_BUCKET_WIDTH) -> DataFrame:
    """Every point with its ``batch_no`` (batches of ``buffer_size + 1`` per key in ``seq`` order)
    and ``complete``: whether its batch is full, i.e. would have been flushed."""
    size = buffer_size + 1
    numbered = number_rows(points, keys, "seq", "__n", width=bucket_width)
    batched = numbered.withColumn("batch_no", ((F.col("__n") - 1) / F.lit(size)).cast("long")).drop("__n")
    members = Window.partitionBy(*keys, "batch_no")
    return batched.withColumn("complete", F.count(F.lit(1)).over(members) == F.lit(size))


def upload_batches(points: DataFrame, keys: Sequence[str] = ("user_id", "trip_id"),
                   buffer_size: int = DEFAULT_BUFFER_SIZE, bucket_width: int = SEQ_BUCKET_WIDTH) -> DataFrame:
    """One row per batch of ``buffer_size + 1`` points per key in ``seq`` order.

    ``points, first_seq, last_seq`` describe the batch; ``complete`` is false
    only for a key's final short batch.
    """
    size = buffer_size + 1
    numbered = number_rows(points, keys, "seq", "__n", width=bucket_width)
    return (numbered.withColumn("batch_no", ((F.col("__n") - 1) / F.lit(size)).cast("long"))
            .groupBy(*keys, "batch_no")
            .agg(F.count(F.lit(1)).alias("points"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
            .withColumn("complete", F.col("points") == F.lit(size)))


def spool_append(batch_rows: DataFrame, location: str) -> None:
    """Append points (``user_id, spool_seq, spooled_at, payload``) to the spool folder."""
    batch_rows.write.mode("append").parquet(location)


def reconcile_delivery(send_log: DataFrame) -> DataFrame:
    """Per attempt: points read and sent, and the verdict ``clear`` or ``retain``."""
    return (send_log.groupBy("attempt_id")
            .agg(F.any_value("user_id").alias("user_id"), F.count(F.lit(1)).alias("read_count"),
                 F.count_if(F.col("sent")).alias("sent_count"))
            .withColumn("verdict", F.when((F.col("sent_count") == F.col("read_count")) & (F.col("read_count") > 0),
                                          F.lit("clear")).otherwise(F.lit("retain"))))


def cleared_points(send_log: DataFrame) -> DataFrame:
    """Distinct ``user_id, spool_seq`` read by an attempt whose verdict is ``clear``."""
    clear = reconcile_delivery(send_log).where(F.col("verdict") == "clear").select("attempt_id")
    return send_log.join(clear, "attempt_id", "left_semi").select("user_id", "spool_seq").distinct()


def spool_backlog(spool_records: DataFrame, send_log: DataFrame) -> DataFrame:
    """Spooled points not yet cleared by any attempt: ``user_id, spool_seq, spooled_at``."""
    points = spool_records.select("user_id", "spool_seq", "spooled_at").distinct()  # copies are identical
    return points.join(cleared_points(send_log), ["user_id", "spool_seq"], "left_anti")


def clear_spool(spool_records: DataFrame, send_log: DataFrame) -> DataFrame:
    """Spooled points read by an attempt that sent all it read, with the first such attempt and its time."""
    clear = (reconcile_delivery(send_log).where(F.col("verdict") == "clear")
             .join(send_log.groupBy("attempt_id").agg(F.max("attempted_at").alias("cleared_at")), "attempt_id").select("attempt_id", "cleared_at"))
    first = F.min(F.struct("cleared_at", "attempt_id")).alias("first")
    cleared = send_log.select("attempt_id", "user_id", "spool_seq").join(clear, "attempt_id").groupBy("user_id", "spool_seq").agg(first)
    points = spool_records.select("user_id", "spool_seq", "spooled_at", "payload").distinct()  # copies are identical
    return points.join(cleared, ["user_id", "spool_seq"]).select(
        "user_id", "spool_seq", "spooled_at", "payload", "first.attempt_id", "first.cleared_at")


def resent_spool_points(send_log: DataFrame) -> DataFrame:
    """Points sent in two or more distinct attempts, with the first and last send time."""
    sent = send_log.where(F.col("sent"))
    return (sent.groupBy("user_id", "spool_seq")
            .agg(F.count_distinct("attempt_id").alias("times_sent"),
                 F.min("attempted_at").alias("first_sent_at"), F.max("attempted_at").alias("last_sent_at"))
            .where(F.col("times_sent") >= 2))


# Expected-result SQL (DuckDB dialect) over views named after the tables.

RECONCILE_DELIVERY_SQL = """
SELECT attempt_id, ANY_VALUE(user_id) AS user_id, COUNT(*) AS read_count,
       COUNT(*) FILTER (WHERE sent) AS sent_count,
       CASE WHEN COUNT(*) FILTER (WHERE sent) = COUNT(*) AND COUNT(*) > 0 THEN 'clear' ELSE 'retain' END AS verdict
FROM send_log GROUP BY attempt_id
"""

CLEAR_SPOOL_SQL = """
WITH clear AS (
  SELECT attempt_id, MAX(attempted_at) AS cleared_at FROM send_log GROUP BY attempt_id
  HAVING COUNT(*) FILTER (WHERE sent) = COUNT(*)),
ranked AS (
  SELECT l.user_id, l.spool_seq, c.attempt_id, c.cleared_at,
         ROW_NUMBER() OVER (PARTITION BY l.user_id, l.spool_seq ORDER BY c.cleared_at, c.attempt_id) AS n
  FROM send_log l JOIN clear c USING (attempt_id))
SELECT p.user_id, p.spool_seq, p.spooled_at, p.payload, r.attempt_id, r.cleared_at
FROM (SELECT DISTINCT user_id, spool_seq, spooled_at, payload FROM spool_records) p
JOIN ranked r ON r.user_id = p.user_id AND r.spool_seq = p.spool_seq AND r.n = 1
"""

RESENT_SPOOL_POINTS_SQL = """
SELECT user_id, spool_seq, COUNT(DISTINCT attempt_id) AS times_sent,
       MIN(attempted_at) AS first_sent_at, MAX(attempted_at) AS last_sent_at
FROM send_log WHERE sent GROUP BY user_id, spool_seq HAVING COUNT(DISTINCT attempt_id) >= 2
"""

SPOOL_BACKLOG_SQL = """
WITH clear AS (
  SELECT attempt_id FROM send_log GROUP BY attempt_id
  HAVING COUNT(*) FILTER (WHERE sent) = COUNT(*) AND COUNT(*) > 0),
cleared AS (SELECT DISTINCT user_id, spool_seq FROM send_log WHERE attempt_id IN (SELECT attempt_id FROM clear)),
points AS (SELECT DISTINCT user_id, spool_seq, spooled_at FROM spool_records)
SELECT p.user_id, p.spool_seq, p.spooled_at FROM points p
WHERE NOT EXISTS (SELECT 1 FROM cleared c WHERE c.user_id = p.user_id AND c.spool_seq = p.spool_seq)
"""


def offline_stretches(points: DataFrame, bucket_width: int = SEQ_BUCKET_WIDTH) -> DataFrame:
    """Runs of consecutive clean points of a device gathered out of network reach.

    ``points`` are clean points keyed by device (``user_id, seq, timestamp,
    online``).  A stretch is identified by the number of online points before
    it (a running total per device and seq bucket).  One row per stretch:
    first and last seq, points, and the seconds between its first and last fix.
    """
    from roadtrace.operators.sequence import SEQ_BUCKET_COLUMN, bucket_of, running_total

    if SEQ_BUCKET_COLUMN in points.columns and bucket_width == SEQ_BUCKET_WIDTH:
        rows, bucket = points, SEQ_BUCKET_COLUMN  # the producer's partitioning: no new shuffle
    else:
        rows, bucket = points.withColumn("__b", bucket_of("seq", bucket_width)), "__b"
    counted = running_total(rows, ["user_id"], bucket, "seq", F.col("online").cast("int"), "__run")
    return (counted.where(~F.col("online"))
            .groupBy("user_id", "__run")
            .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                 F.count(F.lit(1)).alias("points"),
                 (F.max("timestamp") - F.min("timestamp")).alias("seconds"))
            .drop("__run"))
