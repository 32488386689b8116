"""Recorded NMEA 0183 sentences to receiver reports.

A sentence is valid when it is ``$``, a body without ``*``, ``*``, then two
hex digits equal to the XOR of the body's bytes (computed per Arrow batch
with NumPy; Spark has no byte-wise XOR over a string).  Invalid lines are
quarantined.  Per device, valid lines in ``seq`` order form fix groups:
each ``GPGGA`` opens a group that holds the first following ``GPGSA`` and
``GPRMC`` before the next ``GPGGA``.  A group becomes one report: mode from
GSA, altitude from GGA, and time, position, speed and receive time from RMC.

The group number is a running count of GGA lines per device, computed per
seq bucket with the earlier buckets' counts added, so a long log is never
held by one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from roadtrace.operators.sequence import SEQ_BUCKET_WIDTH, bucket_of, running_total
from roadtrace.session import ship_package

SENTENCE = r"^\$([^*]*)\*([0-9A-Fa-f]{2})\z"
KNOTS_TO_MPS = 1852.0 / 3600.0


@F.pandas_udf(IntegerType())
def xor_of_bytes(bodies: pd.Series) -> pd.Series:
    """XOR of each text's UTF-8 bytes, for a whole Arrow batch at once (NumPy ``reduceat``)."""
    encoded = [b.encode("utf-8") if isinstance(b, str) else b"" for b in bodies]
    lengths = np.fromiter((len(b) for b in encoded), dtype=np.int64, count=len(encoded))
    data = np.frombuffer(b"".join(encoded), dtype=np.uint8)
    out = np.zeros(len(encoded), dtype=np.int32)
    filled = lengths > 0
    if filled.any():
        starts = (np.cumsum(lengths) - lengths)[filled]
        out[filled] = np.bitwise_xor.reduceat(data, starts)
    return pd.Series(out)


def check_sentences(lines: DataFrame) -> DataFrame:
    """Distinct (user_id, seq) lines with ``body`` and ``problem`` (null when valid)."""
    ship_package(lines.sparkSession)
    df = lines.distinct()  # rows sharing (user_id, seq) are exact copies; distinct hash-aggregates
    line = F.col("line")
    body = F.regexp_extract(line, SENTENCE, 1)
    given = F.conv(F.regexp_extract(line, SENTENCE, 2), 16, 10).cast("int")
    problem = (F.when(line.isNull() | (F.trim(line) == ""), F.lit("empty line"))
               .when(~line.startswith("$"), F.lit("no leading $"))
               .when(~line.contains("*"), F.lit("no checksum marker (cut off?)"))
               .when(~line.rlike(SENTENCE), F.lit("malformed checksum field or cut-off line"))
               .when(xor_of_bytes(body) != given, F.lit("checksum mismatch")))
    return df.withColumns({"body": body, "problem": problem})


def rejected_sentences(checked: DataFrame) -> DataFrame:
    """Quarantine rows from :func:`check_sentences` output."""
    return checked.where(F.col("problem").isNotNull()).select("user_id", "seq", "line",
                                                              F.col("problem").alias("reason"))


def nmea_line_rejects(lines: DataFrame) -> DataFrame:
    """One row per distinct (user_id, seq) whose line is not a valid sentence."""
    return rejected_sentences(check_sentences(lines))


def _field(body: Column, i: int) -> Column:
    value = F.get(F.split(body, ","), i)
    return F.when(value != "", value)


def _degrees(value: Column, hemisphere: Column, negative: str, degree_digits: int) -> Column:
    deg = F.substring(value, 1, degree_digits).try_cast("double")
    minutes = F.substring(value, degree_digits + 1, 64).try_cast("double")
    signed = (deg + minutes / 60.0) * F.when(hemisphere == negative, F.lit(-1.0)).otherwise(F.lit(1.0))
    return F.when(value.isNotNull() & hemisphere.isNotNull(), signed)


def _fix_time(date: Column, time: Column) -> Column:
    ok = date.rlike(r"^[0-9]{6}$") & time.rlike(r"^[0-9]{6}(\.[0-9]+)?$")
    text = F.concat(F.lit("20"), F.substring(date, 5, 2), F.lit("-"), F.substring(date, 3, 2), F.lit("-"),
                    F.substring(date, 1, 2), F.lit("T"), F.substring(time, 1, 2), F.lit(":"),
                    F.substring(time, 3, 2), F.lit(":"), F.substring(time, 5, 64), F.lit("Z"))
    return F.when(ok, text.try_cast("timestamp"))


def nmea_to_reports(lines: DataFrame, bucket_width: int = SEQ_BUCKET_WIDTH) -> DataFrame:
    """One report per GGA group: ``user_id, seq, received_at, report_class, mode, fix_time,
    lat, lon, alt, speed``."""
    return reports_from_checked(check_sentences(lines), bucket_width)


def reports_from_checked(checked: DataFrame, bucket_width: int = SEQ_BUCKET_WIDTH) -> DataFrame:
    """Fix-group reports from :func:`check_sentences` output."""
    valid = checked.where(F.col("problem").isNull())
    kind = F.substring(F.col("body"), 1, 5)
    valid = valid.withColumns({"kind": kind, "__b": bucket_of("seq", bucket_width)})
    grouped = running_total(valid, ["user_id"], "__b", "seq", (F.col("kind") == "GPGGA").cast("int"), "group_no")
    grouped = grouped.where((F.col("group_no") > 0) & F.col("kind").isin("GPGGA", "GPGSA", "GPRMC"))
    body = F.col("body")

    def of(kind: str, value: Column) -> Column:
        return F.when(F.col("kind") == kind, value)

    # Fields are parsed per line, so the group aggregates below are over numbers and hash-aggregate.
    fields = grouped.select(
        "user_id", "group_no", "seq", "kind",
        of("GPGGA", _field(body, 9).try_cast("double")).alias("alt"),
        of("GPGSA", _field(body, 2).try_cast("bigint")).alias("mode"),
        of("GPRMC", _fix_time(_field(body, 9), _field(body, 1))).alias("fix_time"),
        of("GPRMC", _degrees(_field(body, 3), _field(body, 4), "S", 2)).alias("lat"),
        of("GPRMC", _degrees(_field(body, 5), _field(body, 6), "W", 3)).alias("lon"),
        of("GPRMC", _field(body, 7).try_cast("double") * F.lit(KNOTS_TO_MPS)).alias("speed"),
        of("GPRMC", F.col("received_at")).alias("received_at"),
    )

    def first(kind: str, what: str) -> Column:
        return F.min_by(F.col(what), of(kind, F.col("seq")))

    groups = fields.groupBy("user_id", "group_no").agg(
        F.min(of("GPGGA", F.col("seq"))).alias("seq"),
        first("GPGGA", "alt").alias("alt"),
        first("GPGSA", "mode").alias("mode"),
        first("GPRMC", "fix_time").alias("fix_time"),
        first("GPRMC", "lat").alias("lat"),
        first("GPRMC", "lon").alias("lon"),
        first("GPRMC", "speed").alias("speed"),
        first("GPRMC", "received_at").alias("received_at"),
    )
    return groups.select("user_id", "seq", "received_at", F.lit("TPV").alias("report_class"), "mode",
                         "fix_time", "lat", "lon", "alt", "speed")
