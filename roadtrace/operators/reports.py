"""Reports on the older keyless point table (``lat, long, speed, ts`` text).

Its times are ISO-8601 text in local clock time, with or without an offset;
the reports keep the clock time written in the text and drop the offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtrace.functions.timeparse import iso_local_clock

MPH_PER_MPS = 2.237


def legacy_trips(legacy: DataFrame, require_time: bool = False) -> DataFrame:
    """The legacy shape normalised: ``lat, lon, speed, ts`` (local clock time, null if unreadable).

    With ``require_time`` rows whose time is null, blank or unreadable are dropped.
    """
    rows = legacy.select("lat", F.col("long").alias("lon"), "speed", iso_local_clock("ts").alias("ts"))
    return rows.where(F.col("ts").isNotNull()) if require_time else rows


def legacy_valid_points(legacy: DataFrame) -> DataFrame:
    """Rows with usable coordinates: ``lat, lon, speed, ts`` (local clock time, null if unreadable)."""
    rows = legacy_trips(legacy)
    return rows.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.col("lat") != 0) & (F.col("lon") != 0))


def legacy_top_speed_by_day(legacy: DataFrame) -> DataFrame:
    """Per local calendar day written in ``ts``: the maximum of speed x 2.237."""
    return (legacy_trips(legacy, require_time=True)
            .groupBy(F.to_date("ts").alias("dt"))
            .agg(F.max(F.col("speed") * F.lit(MPH_PER_MPS)).alias("speed_mph"))
            .select("speed_mph", "dt"))


# Expected-result SQL (DuckDB dialect) over a view ``legacy_points``.
_LEGACY_LOCAL_TS = """CASE WHEN regexp_full_match(ts,
    '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
  THEN TRY_CAST(regexp_replace(ts, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) END"""

LEGACY_VALID_POINTS_SQL = f"""
SELECT lat, long AS lon, speed, {_LEGACY_LOCAL_TS} AS ts
FROM legacy_points WHERE lat IS NOT NULL AND long IS NOT NULL AND lat <> 0 AND long <> 0
"""

LEGACY_TOP_SPEED_SQL = f"""
SELECT MAX(speed * 2.237) AS speed_mph, CAST({_LEGACY_LOCAL_TS} AS DATE) AS dt
FROM legacy_points WHERE ts IS NOT NULL AND trim(ts, ' ') <> '' AND {_LEGACY_LOCAL_TS} IS NOT NULL
GROUP BY 2
"""
