"""Clean points to rows of the backend point table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtrace.schemas import POSITION_DECIMAL

# Largest epoch second Spark can hold as a timestamp (9999-12-31T23:59:59Z).
MAX_EPOCH_SECOND = 253402300799
MIN_EPOCH_SECOND = -62135596800


def epoch_seconds_to_ts(seconds: Column) -> Column:
    """Timestamp of epoch seconds; null outside years 1-9999 (e.g. milliseconds sent by mistake)."""
    ok = (seconds <= F.lit(MAX_EPOCH_SECOND)) & (seconds >= F.lit(MIN_EPOCH_SECOND))
    return F.when(ok, F.timestamp_seconds(F.when(ok, seconds)))


def to_trip_rows(points: DataFrame, *, id_col: str = "seq", loaded_at: Column | None = None) -> DataFrame:
    """Point-table rows: positions rounded half away from zero to 8 decimals, ``ts`` from epoch seconds.

    ``id`` is taken from ``id_col`` (the source position), ``updated_at`` is
    ``loaded_at`` or the current time.
    """
    return points.select(
        F.col(id_col).cast("long").alias("id"),
        F.col("trip_id").alias("tripId"), F.col("user_id").alias("userId"),
        F.col("lat").try_cast(POSITION_DECIMAL).alias("lat"),
        F.col("lon").try_cast(POSITION_DECIMAL).alias("lon"),
        F.col("altitude"), F.col("speed"),
        epoch_seconds_to_ts(F.col("timestamp")).alias("ts"),
        (loaded_at if loaded_at is not None else F.current_timestamp()).alias("updated_at"),
    )
