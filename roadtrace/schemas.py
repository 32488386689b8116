"""Declared schemas of every table the jobs read and write.

Nothing is inferred: each source is read with its schema, so a change in
the data is an error rather than a silent new column type.
"""

from pyspark.sql.types import (
    BinaryType, BooleanType, DateType, DecimalType, DoubleType,
    IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


POSITION_DECIMAL = DecimalType(11, 8)

# Raw receiver reports with the collector's envelope (one row per report).
FIX_REPORTS = _schema(
    ("user_id", LongType()), ("seq", LongType()), ("trip_id", LongType()),
    ("received_at", TimestampType()), ("online", BooleanType()),
    ("report_class", StringType()), ("mode", LongType()), ("fix_time", StringType()),
    ("lat", DoubleType()), ("lon", DoubleType()), ("alt", DoubleType()), ("speed", DoubleType()),
)

# Uploaded JSON-lines receiver logs, one row per text line.
REPORT_LINES = _schema(("path", StringType()), ("line_no", LongType()), ("line", StringType()))

# Recorded NMEA 0183 sentences.
NMEA_LINES = _schema(
    ("user_id", LongType()), ("seq", LongType()), ("received_at", TimestampType()), ("line", StringType()),
)

# Messages as delivered by the queue's Spark source.
MESSAGES = _schema(
    ("key", BinaryType()), ("value", BinaryType()), ("topic", StringType()),
    ("partition", IntegerType()), ("offset", LongType()), ("timestamp", TimestampType()),
    ("timestampType", IntegerType()),
)

# The backend point table: one row per stored point.
TRIPS = _schema(
    ("id", LongType()), ("tripId", LongType()), ("userId", LongType()),
    ("lat", POSITION_DECIMAL), ("lon", POSITION_DECIMAL), ("altitude", DoubleType()),
    ("speed", DoubleType()), ("ts", TimestampType()), ("updated_at", TimestampType()),
)

# The older keyless point table.
LEGACY_POINTS = _schema(("lat", DoubleType()), ("long", DoubleType()), ("speed", DoubleType()), ("ts", StringType()))

# Points held on vehicles while offline.
SPOOL_RECORDS = _schema(
    ("user_id", LongType()), ("spool_seq", LongType()), ("spooled_at", TimestampType()), ("payload", StringType()),
)

# One row per spooled point read during a forwarding attempt.
SEND_LOG = _schema(
    ("attempt_id", LongType()), ("user_id", LongType()), ("spool_seq", LongType()),
    ("attempted_at", TimestampType()), ("sent", BooleanType()),
)

TABLES = {
    "fix_reports": FIX_REPORTS,
    "report_lines": REPORT_LINES,
    "nmea_lines": NMEA_LINES,
    "messages": MESSAGES,
    "trips": TRIPS,
    "legacy_points": LEGACY_POINTS,
    "spool_records": SPOOL_RECORDS,
    "send_log": SEND_LOG,
}

# Trip lines view.
TRIP_LINES = _schema(
    ("tripId", LongType()), ("tripLine", StringType()), ("averageSpeed", DoubleType()),
    ("points", LongType()), ("start_ts", TimestampType()), ("end_ts", TimestampType()),
)

TOP_SPEED = _schema(("dt", DateType()), ("speed_mph", DoubleType()))

# Clean points with their trip and their queue message.
CAPTURED_POINTS = _schema(
    ("user_id", LongType()), ("seq", LongType()), ("trip_no", LongType()), ("trip_id", LongType()),
    ("lat", DoubleType()), ("lon", DoubleType()), ("altitude", DoubleType()), ("speed", DoubleType()),
    ("timestamp", LongType()), ("key", StringType()), ("value", StringType()),
)

# The same as published run after run; a withdrawn point turned out to repeat the one before.
PUBLISHED_POINTS = StructType(CAPTURED_POINTS.fields + _schema(("withdrawn", BooleanType()), ("run", LongType())).fields)

# Each vehicle's latest position.
LIVE_POSITIONS = _schema(
    ("userId", LongType()), ("tripId", LongType()), ("lat", DoubleType()), ("lon", DoubleType()),
    ("altitude", DoubleType()), ("speed", DoubleType()), ("ts", TimestampType()),
)

# Spooled points with the forwarding attempt that cleared them.
CLEARED_POINTS = _schema(
    ("user_id", LongType()), ("spool_seq", LongType()), ("spooled_at", TimestampType()), ("payload", StringType()),
    ("attempt_id", LongType()), ("cleared_at", TimestampType()),
)

# Spooled points as keyed messages.
SPOOL_MESSAGES = _schema(
    ("user_id", LongType()), ("spool_seq", LongType()), ("key", StringType()), ("value", StringType()),
)
