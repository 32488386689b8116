"""The cleaning chain on a live stream (``applyInPandasWithState``).

Whether a report repeats the previous position depends on the report before
it, which may arrive later.  The stream therefore keeps, per key and bucket
of consecutive ``seq`` values, the bucket's passing reports with the decision
last published for each.  New rows are merged in ``seq`` order, and every row
whose decision is new or changed is published with a rising ``version``.

The first row of a bucket is settled when the result is read, from the last
position of the bucket before (:func:`settled_points`).  No row is ever too
late, no watermark is used, and a busy device is spread over as many state
entries as it has buckets; each holds at most the bucket's rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, DoubleType, LongType, StructField, StructType

from roadtrace.functions.timeparse import epoch_seconds_floor
from roadtrace.operators.cleaning import DEFAULT_MAX_DRIFT_S, TRIP_KEYS, local_checks
from roadtrace.operators.sequence import bucket_of
from roadtrace.operators.track_summary import summarise
from roadtrace.session import ship_package

BUCKET_WIDTH = 1024

VALUES = StructType([
    StructField("seq", LongType()), StructField("lat", DoubleType()), StructField("lon", DoubleType()),
    StructField("altitude", DoubleType()), StructField("speed", DoubleType()), StructField("timestamp", LongType()),
    StructField("online", BooleanType())])
STATE = StructType([StructField("version", LongType()), StructField("kept", ArrayType(BooleanType())),
                    *[StructField(f.name, ArrayType(f.dataType)) for f in VALUES.fields]])


def point_schema(keys: Sequence[str]) -> StructType:
    """The columns of clean points: the keys, then the point."""
    return StructType([StructField(k, LongType()) for k in keys] + VALUES.fields)


def changelog_schema(keys: Sequence[str], summaries: bool = False) -> StructType:
    """One row per new or changed decision; with ``summaries``, one row of each change carries that of the whole bucket."""
    return StructType(point_schema(keys).fields + [
        StructField("bucket", LongType()), StructField("kept", BooleanType()), StructField("version", LongType()),
        *([StructField("summary", BinaryType())] if summaries else [])])


def _update_bucket(keys: list[str], summary: tuple[int, float] | None):
    kinds = {"seq": "int64", "lat": "float64", "lon": "float64", "altitude": "float64", "speed": "float64", "timestamp": "int64",
             "online": "bool"}
    fields = changelog_schema(keys, bool(summary)).fieldNames()

    def run(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        version, kept, *held = state.get if state.exists else (0, [], *[[] for _ in kinds])
        parts = [[np.array(column, dtype=kind)] for column, kind in zip(held, kinds.values())]
        for batch in batches:
            for part, (name, kind) in zip(parts, kinds.items()):
                part.append(batch[name].astype(kind).to_numpy())
        columns = [np.concatenate(part) for part in parts]
        # In order of seq; of copies, the one that came first.
        places = np.unique(columns[0], return_index=True)[1]
        known = len(kept)
        if len(places) == known:
            return
        rows = {name: column[places] for name, column in zip(kinds, columns)}
        lat, lon = rows["lat"], rows["lon"]
        now = np.ones(len(places), dtype=bool)
        now[1:] = (lat[1:] != lat[:-1]) | (lon[1:] != lon[:-1])
        before = np.array(kept, dtype=bool)[places[places < known]]
        changed = np.ones(len(places), dtype=bool)
        changed[places < known] = before != now[places < known]
        version += 1
        state.update((version, now.tolist(), *[column.tolist() for column in rows.values()]))
        count = int(changed.sum())
        out = {name: column[changed] for name, column in rows.items()} | {"kept": now[changed], "version": np.full(count, version)}
        out |= {name: pd.array([value] * count, dtype="Int64") for name, value in zip([*keys, "bucket"], key)}
        if summary:
            packed = summarise(*[rows[name] for name in ("seq", "lat", "lon", "timestamp", "online")], now, *summary).pack()
            out["summary"] = [packed, *[None] * (count - 1)]
        yield pd.DataFrame({name: out[name] for name in fields})

    return run


def stream_clean_reports(reports: DataFrame, keys: Sequence[str] = TRIP_KEYS, *, max_drift_s: float = DEFAULT_MAX_DRIFT_S,
                         drop_empty: bool = True, bucket_width: int = BUCKET_WIDTH,
                         summary: tuple[int, float] | None = None) -> DataFrame:
    """The cleaning chain on a stream of raw reports, as a changelog for :func:`settled_points`.

    ``summary`` (points per standstill check, threshold in metres) adds the
    summary of each changed bucket, from which trips are found.
    """
    keys = list(keys)
    ship_package(reports.sparkSession)
    passing = local_checks(reports, max_drift_s, drop_empty).where(F.col("local_reason").isNull())
    rows = passing.select(*keys, "seq", F.col("lat0").alias("lat"), F.col("lon0").alias("lon"), F.col("alt0").alias("altitude"),
                          F.col("speed0").alias("speed"), epoch_seconds_floor("fix_ts").alias("timestamp"),
                          F.coalesce(F.col("online"), F.lit(True)).alias("online"), bucket_of("seq", bucket_width).alias("bucket"))
    return rows.groupBy(*keys, "bucket").applyInPandasWithState(
        _update_bucket(keys, summary), changelog_schema(keys, bool(summary)), STATE, "append", GroupStateTimeout.NoTimeout)


def settled_points(changelog: DataFrame, keys: Sequence[str] = TRIP_KEYS) -> DataFrame:
    """The clean points that a changelog stands for; equal to the batch chain over the same reports."""
    keys = list(keys)
    newest = Window.partitionBy(*keys, "bucket", "seq").orderBy(F.desc("version"))
    rows = changelog.withColumn("__turn", F.row_number().over(newest)).where("__turn = 1")
    ends = rows.groupBy(*keys, "bucket").agg(
        F.min("seq").alias("__first"), F.max_by("lat", "seq").alias("__lat"), F.max_by("lon", "seq").alias("__lon"))
    earlier = Window.partitionBy(*keys).orderBy("bucket")
    ends = ends.withColumns({"__lat": F.lag("__lat").over(earlier), "__lon": F.lag("__lon").over(earlier)})
    same_bucket = F.lit(True)
    for name in [*keys, "bucket"]:
        same_bucket &= F.col(f"r.{name}").eqNullSafe(F.col(f"e.{name}"))
    joined = rows.alias("r").join(ends.alias("e"), same_bucket)
    repeat = ((F.col("r.seq") == F.col("__first")) & (F.col("r.lat") == F.col("__lat")) & (F.col("r.lon") == F.col("__lon")))
    return (joined.where(F.col("r.kept") & ~F.coalesce(repeat, F.lit(False)))
            .select(*[F.col(f"r.{name}") for name in point_schema(keys).fieldNames()]))
