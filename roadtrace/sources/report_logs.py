"""Uploaded JSON-lines receiver logs to typed reports with their envelope.

Each text line must hold a JSON object with a string ``class`` and integer
``user_id`` and ``seq``.  Every other known key that is present and not
null must have its JSON type (``mode``/``trip_id`` integers, ``time``/
``received_at`` strings, ``lat``/``lon``/``alt``/``speed`` numbers, ``online``
boolean); ``received_at`` must also be an ISO-8601 date-time.  Unknown keys
are ignored.  Lines failing any of this are quarantined with a reason
instead of stopping the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtrace.functions.jsontypes import (
    BOOLEAN, INTEGER, NUMBER, STRING, has_type, parse_variant_fields, typed_value, with_token_types,
)
from roadtrace.functions.once import with_columns_once
from roadtrace.functions.timeparse import iso_instant

REPORT_KEYS = {
    "class": STRING, "user_id": INTEGER, "seq": INTEGER, "received_at": STRING, "online": BOOLEAN,
    "trip_id": INTEGER, "mode": INTEGER, "time": STRING, "lat": NUMBER, "lon": NUMBER, "alt": NUMBER,
    "speed": NUMBER,
}
REQUIRED_KEYS = ("class", "user_id", "seq")
OUTPUT_NAMES = {"class": "report_class", "time": "fix_time"}
REPORT_COLUMNS = ("path", "line_no", "user_id", "seq", "received_at", "online", "trip_id", "report_class", "mode",
                  "fix_time", "lat", "lon", "alt", "speed")


def read_log_lines(spark: SparkSession, location: str, streaming: bool = False) -> DataFrame:
    """Text lines of uploaded log files as ``path, line_no, line``.

    Line numbers come from each file's own order (the file is read whole and
    split on newlines), so they are stable across reruns.  Uploads are
    day-chunk files of bounded size, so one task per file is enough.
    """
    reader = spark.readStream if streaming else spark.read
    files = reader.text(location, wholetext=True)
    # A line break at the very end closes the last line and opens no further one.
    lines = files.select(F.input_file_name().alias("path"),
                         F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n")).alias("pos", "line"))
    return lines.select("path", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def check_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines with their parse (``__v``, token types) and ``__problem`` (null when loadable)."""
    return _checked_lines(lines)


def loaded_reports(checked: DataFrame) -> DataFrame:
    """Typed reports from :func:`check_lines` output."""
    df = checked.where(F.col("__problem").isNull())
    cols = {OUTPUT_NAMES.get(k, k): typed_value(F.col(f"__v.`{k}`"), w) for k, w in REPORT_KEYS.items()}
    cols["received_at"] = F.col("__received")
    return df.select("path", "line_no", *[cols[c].alias(c) for c in REPORT_COLUMNS[2:]])


def rejected_lines(checked: DataFrame) -> DataFrame:
    """Quarantine rows from :func:`check_lines` output."""
    return checked.where(F.col("__problem").isNotNull()).select("path", "line_no", "line",
                                                               F.col("__problem").alias("reason"))


def read_reports(spark: SparkSession, location: str, streaming: bool = False) -> DataFrame:
    """Raw receiver reports from uploaded JSON-lines logs under ``location`` (batch or stream).

    Bad lines are skipped, never stopping the run; use :func:`report_line_rejects`
    on :func:`read_log_lines` to keep them.
    """
    lines = read_log_lines(spark, location, streaming)
    checked = _checked_lines(lines, dedupe=not streaming)
    return loaded_reports(checked)


def _checked_lines(lines: DataFrame, dedupe: bool = True) -> DataFrame:
    # Rows sharing (path, line_no) are exact copies: distinct hash-aggregates them away.
    distinct = lines.select("path", "line_no", "line").distinct() if dedupe else lines
    text = F.col("line")
    df = with_columns_once(distinct, {"__v": parse_variant_fields(text, REPORT_KEYS)})
    df = with_token_types(df, REPORT_KEYS)
    df = with_columns_once(df, {"__received": iso_instant(typed_value(F.col("__v.received_at"), STRING))})
    problem = F.when(text.isNull() | (F.trim(text) == ""), F.lit("empty line"))
    no_key = F.lit(True)
    for key in REPORT_KEYS:
        no_key = no_key & F.col(f"__k_{key}").isNull()
    problem = problem.when(F.col("__v").isNull() | no_key, F.lit("not a JSON object, malformed, or no known keys"))
    for key, wanted in REPORT_KEYS.items():
        kind = F.col(f"__k_{key}")
        absent = kind.isNull() | (kind == "null")
        if key in REQUIRED_KEYS:
            problem = problem.when(absent, F.lit(f"missing {key}"))
        problem = problem.when(~absent & ~has_type(kind, wanted),
                               F.concat(F.lit(f"{key} is "), kind, F.lit(f", expected {wanted}")))
    problem = problem.when((F.col("__k_received_at") == "string") & F.col("__received").isNull(),
                           F.lit("received_at is not an ISO-8601 date-time"))
    return df.withColumn("__problem", problem)


def load_report_logs(lines: DataFrame) -> DataFrame:
    """One typed report per loadable distinct (path, line_no)."""
    return loaded_reports(check_lines(lines))


def report_line_rejects(lines: DataFrame) -> DataFrame:
    """One row per distinct (path, line_no) that cannot be loaded: the line and why."""
    return rejected_lines(check_lines(lines))


