"""Jobs over queue messages (``messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadtrace.sources.tables import read_table
from roadtrace.sources.wire import decode_points, decode_rejects


def decode_points_job(spark: SparkSession, folder: str) -> DataFrame:
    """Queue messages decoded into points; every other message is rejected."""
    return decode_points(read_table(spark, folder, "messages"))


def decode_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Queue messages that cannot be decoded, with payload text and reason."""
    return decode_rejects(read_table(spark, folder, "messages"))
