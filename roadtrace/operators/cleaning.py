"""The cleaning chain: raw receiver reports to clean points.

Rules, checked in this order for each distinct report (copies of a
``(user_id, seq)`` count once):

1. ``class``  - the report class is exactly ``TPV``;
2. ``time``   - the fix time is a valid ISO-8601 date-time (no offset = UTC);
3. ``mode``   - the fix mode (null read as 0) is above 1;
4. ``stale``  - received less than ``max_drift_s`` after the fix, to the
   microsecond (future fixes pass, a null receive time skips the test);
5. ``empty``  - after null position, altitude and speed become 0.0, neither
   latitude nor longitude is 0 (only when ``drop_empty``);
6. ``repeat`` - the position differs from that of the previous report of
   its key (device, or device and trip) that passed rules 1-5.

Rules 1-5 look at one row.  Rule 6 depends on order: it is evaluated per
(key, seq bucket), with the last passing position of the previous bucket
carried in as a leading row, so one busy device never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from roadtrace.functions.once import with_columns_once
from roadtrace.functions.timeparse import epoch_seconds_floor, iso_instant, micros_between
from roadtrace.operators.sequence import SEQ_BUCKET_COLUMN, SEQ_BUCKET_WIDTH, bucket_of, carry_rows

DEFAULT_MAX_DRIFT_S = 5.0
REASONS = ("class", "time", "mode", "stale", "empty", "repeat")
DEVICE_KEYS = ("user_id",)
TRIP_KEYS = ("user_id", "trip_id")


def _fix_instant(reports: DataFrame) -> Column:
    if isinstance(reports.schema["fix_time"].dataType, StringType):
        return iso_instant("fix_time")
    return F.col("fix_time").cast("timestamp")


# The chain's steps one by one.  ``clean_reports`` applies the same rules in
# one pass; these are for callers composing their own chain with ``transform``.

def keep_position_reports(reports: DataFrame) -> DataFrame:
    """Rule 1: keep reports whose class is exactly ``TPV``."""
    return reports.where(F.coalesce(F.col("report_class") == F.lit("TPV"), F.lit(False)))


def parse_fix_time(reports: DataFrame) -> DataFrame:
    """Rule 2: add ``fix_ts`` from the ISO-8601 fix time; reports without a valid time are dropped."""
    return with_columns_once(reports, {"fix_ts": _fix_instant(reports)}).where(F.col("fix_ts").isNotNull())


def require_fix(reports: DataFrame) -> DataFrame:
    """Rule 3: keep reports whose fix mode (null read as 0) is above 1."""
    return reports.where(F.coalesce(F.col("mode"), F.lit(0)) > 1)


def drop_stale(reports: DataFrame, max_drift_s: float = DEFAULT_MAX_DRIFT_S) -> DataFrame:
    """Rule 4: drop reports received ``max_drift_s`` or more after the fix (needs ``fix_ts``)."""
    drift_us = int(round(max_drift_s * 1_000_000))
    return reports.where(~F.coalesce(micros_between("received_at", "fix_ts") >= drift_us, F.lit(False)))


def fill_and_drop_empty(reports: DataFrame, drop_empty: bool = True) -> DataFrame:
    """Rule 5: null position, altitude and speed become 0.0; optionally drop zero latitude or longitude."""
    filled = reports.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in ("lat", "lon", "alt", "speed")})
    return filled.where((F.col("lat") != 0) & (F.col("lon") != 0)) if drop_empty else filled


def drop_repeated_positions(reports: DataFrame, keys: Sequence[str] = TRIP_KEYS,
                            bucket_width: int = SEQ_BUCKET_WIDTH) -> DataFrame:
    """Rule 6: drop a report whose (lat, lon) equals that of the previous report of its key.

    Apply it to reports that passed rules 1-5 (copies of a ``(user_id, seq)``
    count once).  Works per (key, seq bucket) with the previous bucket's last
    position carried in.
    """
    keys = list(keys)
    df = reports.withColumns({"__b": bucket_of("seq", bucket_width), "__carry": F.lit(False)})
    carries = carry_rows(df, keys, "__b", "seq", F.lit(True), ["lat", "lon"]).withColumn("__carry", F.lit(True))
    rows = df.unionByName(carries, allowMissingColumns=True)
    w = Window.partitionBy(*keys, "__b").orderBy(F.col("seq").asc_nulls_first())
    rows = rows.withColumn("__copy", F.coalesce(F.lag("seq").over(w) == F.col("seq"), F.lit(False)))
    rows = rows.where(~F.col("__copy")).withColumns({"__plat": F.lag("lat").over(w), "__plon": F.lag("lon").over(w)})
    repeat = F.coalesce((F.col("__plat") == F.col("lat")) & (F.col("__plon") == F.col("lon")), F.lit(False))
    return rows.where(~F.col("__carry") & ~repeat).drop("__b", "__carry", "__copy", "__plat", "__plon")


def to_points(reports: DataFrame, keys: Sequence[str] = TRIP_KEYS) -> DataFrame:
    """The point columns of cleaned reports: altitude from ``alt``, whole-second ``timestamp``."""
    cols = [F.col(k) for k in keys] + [
        F.col("seq"), F.col("lat"), F.col("lon"), F.col("alt").alias("altitude"), F.col("speed"),
        epoch_seconds_floor("fix_ts").alias("timestamp"), F.coalesce(F.col("online"), F.lit(True)).alias("online")]
    return reports.select(*cols)


def local_checks(reports: DataFrame, max_drift_s: float = DEFAULT_MAX_DRIFT_S, drop_empty: bool = True) -> DataFrame:
    """Rules 1-5 on each row: adds ``fix_ts``, defaulted values and ``local_reason``."""
    drift_us = int(round(max_drift_s * 1_000_000))
    # The parse feeds several rules; evaluate it once per row.
    df = with_columns_once(reports, {"fix_ts": _fix_instant(reports)})
    df = df.withColumns({
        "lat0": F.coalesce(F.col("lat"), F.lit(0.0)),
        "lon0": F.coalesce(F.col("lon"), F.lit(0.0)),
        "alt0": F.coalesce(F.col("alt"), F.lit(0.0)),
        "speed0": F.coalesce(F.col("speed"), F.lit(0.0)),
    })
    reason = (F.when(~F.coalesce(F.col("report_class") == F.lit("TPV"), F.lit(False)), F.lit("class"))
              .when(F.col("fix_ts").isNull(), F.lit("time"))
              .when(F.coalesce(F.col("mode"), F.lit(0)) <= 1, F.lit("mode"))
              .when(micros_between("received_at", "fix_ts") >= drift_us, F.lit("stale")))
    if drop_empty:
        reason = reason.when((F.col("lat0") == 0) | (F.col("lon0") == 0), F.lit("empty"))
    return df.withColumn("local_reason", reason)


def annotate_reports(reports: DataFrame, keys: Sequence[str] = TRIP_KEYS, *,
                     max_drift_s: float = DEFAULT_MAX_DRIFT_S, drop_empty: bool = True,
                     keep_rejected: bool = True, bucket_width: int = SEQ_BUCKET_WIDTH) -> DataFrame:
    """Every distinct report with ``reason``: null when kept, else the first failing rule.

    With ``keep_rejected=False`` rows failing rules 1-5 are dropped before
    the ordered step, which is all that the kept points need.
    """
    keys = list(keys)
    df = local_checks(reports, max_drift_s, drop_empty)
    if not keep_rejected:
        df = df.where(F.col("local_reason").isNull())
    df = df.withColumns({"__b": bucket_of("seq", bucket_width), "__carry": F.lit(False)})
    passing = F.col("local_reason").isNull()
    carries = (carry_rows(df, keys, "__b", "seq", passing, ["lat0", "lon0"])
               .withColumn("__carry", F.lit(True)))
    rows = df.unionByName(carries, allowMissingColumns=True)

    w = Window.partitionBy(*keys, "__b").orderBy(F.col("seq").asc_nulls_first())
    rows = rows.withColumn("__copy", F.coalesce(F.lag("seq").over(w) == F.col("seq"), F.lit(False)))
    rows = rows.where(~F.col("__copy"))
    prev = F.last(F.when(passing, F.struct("lat0", "lon0")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("__prev", prev).where(~F.col("__carry"))
    repeat = passing & F.col("__prev").isNotNull() & (F.col("__prev.lat0") == F.col("lat0")) & (
        F.col("__prev.lon0") == F.col("lon0"))
    return (rows.withColumn("reason", F.coalesce(F.col("local_reason"), F.when(repeat, F.lit("repeat"))))
            .drop("__carry", "__copy", "__prev"))


def _as_points(annotated: DataFrame, with_trip: bool, keep_bucket: bool = False) -> DataFrame:
    cols = [F.col("user_id")]
    if with_trip:
        cols.append(F.col("trip_id"))
    cols += [
        F.col("seq"), F.col("lat0").alias("lat"), F.col("lon0").alias("lon"),
        F.col("alt0").alias("altitude"), F.col("speed0").alias("speed"),
        epoch_seconds_floor("fix_ts").alias("timestamp"),
        F.coalesce(F.col("online"), F.lit(True)).alias("online"),
    ]
    if keep_bucket:
        cols.append(F.col("__b").alias(SEQ_BUCKET_COLUMN))
    return annotated.where(F.col("reason").isNull()).select(*cols)


def clean_reports(reports: DataFrame, *, keys: Sequence[str] = TRIP_KEYS, max_drift_s: float = DEFAULT_MAX_DRIFT_S,
                  drop_empty: bool = True, bucket_width: int = SEQ_BUCKET_WIDTH,
                  keep_bucket: bool = False) -> DataFrame:
    """Clean points: one row per kept report.

    Columns ``user_id, [trip_id,] seq, lat, lon, altitude, speed, timestamp,
    online``; ``trip_id`` is present when it is part of ``keys``.
    ``timestamp`` is the fix time in whole epoch seconds (rounded down) and a
    null ``online`` reads as true.  ``keep_bucket`` also returns the seq
    bucket the rows are partitioned by, so that a following numbering step
    reuses the partitioning instead of shuffling again.
    """
    annotated = annotate_reports(reports, keys, max_drift_s=max_drift_s, drop_empty=drop_empty,
                                 keep_rejected=False, bucket_width=bucket_width)
    return _as_points(annotated, "trip_id" in keys, keep_bucket)


def clean_reports_by_device(reports: DataFrame, **kwargs) -> DataFrame:
    """Clean points keyed by device alone, ignoring the client's trip ids."""
    return clean_reports(reports, keys=DEVICE_KEYS, **kwargs)


def drop_reasons(reports: DataFrame, *, keys: Sequence[str] = TRIP_KEYS, max_drift_s: float = DEFAULT_MAX_DRIFT_S,
                 drop_empty: bool = True, bucket_width: int = SEQ_BUCKET_WIDTH) -> DataFrame:
    """One row per distinct report the chain drops: ``user_id, seq, reason``."""
    annotated = annotate_reports(reports, keys, max_drift_s=max_drift_s, drop_empty=drop_empty,
                                 keep_rejected=True, bucket_width=bucket_width)
    return annotated.where(F.col("reason").isNotNull()).select("user_id", "seq", "reason")


# Expected-result SQL (DuckDB dialect) over a view ``fix_reports``: the cleaning chain
# with plain windows over each whole key.
_ANNOTATED_SQL = """
WITH d AS (SELECT DISTINCT * FROM fix_reports),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(fix_time,
        '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
      THEN TRY_CAST(CASE WHEN regexp_matches(fix_time, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN fix_time
                         ELSE fix_time || 'Z' END AS TIMESTAMPTZ) END AS fix_ts,
    COALESCE(lat, 0.0) AS lat0, COALESCE(lon, 0.0) AS lon0, COALESCE(alt, 0.0) AS alt0,
    COALESCE(speed, 0.0) AS speed0
  FROM d),
r AS (
  SELECT *, CASE WHEN report_class IS DISTINCT FROM 'TPV' THEN 'class'
                 WHEN fix_ts IS NULL THEN 'time'
                 WHEN COALESCE(mode, 0) <= 1 THEN 'mode'
                 WHEN epoch_us(received_at) - epoch_us(fix_ts) >= 5000000 THEN 'stale'
                 {empty_rule} END AS local_reason
  FROM p),
k AS (
  SELECT *, LAG(lat0) OVER w AS plat, LAG(lon0) OVER w AS plon
  FROM r WHERE local_reason IS NULL WINDOW w AS (PARTITION BY {keys} ORDER BY seq)),
annotated AS (
  SELECT user_id, trip_id, seq, lat0, lon0, alt0, speed0, fix_ts, online,
         CASE WHEN plat IS NOT NULL AND plat = lat0 AND plon = lon0 THEN 'repeat' END AS reason FROM k
  UNION ALL
  SELECT user_id, trip_id, seq, lat0, lon0, alt0, speed0, fix_ts, online, local_reason FROM r
  WHERE local_reason IS NOT NULL)
"""
_EMPTY_RULE = "WHEN lat0 = 0 OR lon0 = 0 THEN 'empty'"


def _annotated_sql(empty_rule: str, keys: str) -> str:
    return _ANNOTATED_SQL.replace("{empty_rule}", empty_rule).replace("{keys}", keys)
_POINT_COLUMNS_SQL = """lat0 AS lat, lon0 AS lon, alt0 AS altitude, speed0 AS speed,
  CAST(floor(epoch_us(fix_ts) / 1000000) AS BIGINT) AS timestamp, COALESCE(online, true) AS online"""

CLEAN_REPORTS_SQL = _annotated_sql(_EMPTY_RULE, "user_id, trip_id") + f"""
SELECT user_id, trip_id, seq, {_POINT_COLUMNS_SQL} FROM annotated WHERE reason IS NULL
"""

CLEAN_REPORTS_KEEP_ZEROS_SQL = _annotated_sql("", "user_id, trip_id") + f"""
SELECT user_id, trip_id, seq, {_POINT_COLUMNS_SQL} FROM annotated WHERE reason IS NULL
"""

CLEAN_REPORTS_BY_DEVICE_SQL = _annotated_sql(_EMPTY_RULE, "user_id") + f"""
SELECT user_id, seq, {_POINT_COLUMNS_SQL} FROM annotated WHERE reason IS NULL
"""

REPORT_DROP_REASONS_SQL = _annotated_sql(_EMPTY_RULE, "user_id, trip_id") + """
SELECT user_id, seq, reason FROM annotated WHERE reason IS NOT NULL
"""

UPLOAD_BATCHES_SQL = _annotated_sql(_EMPTY_RULE, "user_id, trip_id") + """,
numbered AS (
  SELECT user_id, trip_id, seq, ROW_NUMBER() OVER (PARTITION BY user_id, trip_id ORDER BY seq) AS n
  FROM annotated WHERE reason IS NULL)
SELECT user_id, trip_id, CAST(floor((n - 1) / 11) AS BIGINT) AS batch_no, COUNT(*) AS points,
       MIN(seq) AS first_seq, MAX(seq) AS last_seq, COUNT(*) = 11 AS complete
FROM numbered GROUP BY user_id, trip_id, 3
"""
