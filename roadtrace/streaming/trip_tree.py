"""Trips on a live stream, from a tree of track summaries in stream state.

The cleaning stream keeps each device's points in buckets of consecutive
``seq`` values and publishes a summary of every bucket that changes
(:mod:`roadtrace.operators.track_summary`).  Further streams join the summaries
of neighbouring buckets, then of neighbouring groups, up to one summary per
device.  A late point so costs the work on its own bucket and on the path above
it, and each level is a stream with a checkpoint of its own.

The device's summary tells its current trip.  The trip of any point follows from
the summaries before its bucket, found from the top of the tree down.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from roadtrace.operators.cleaning import DEVICE_KEYS
from roadtrace.operators.movement import MOVEMENT_THRESHOLD_M, STANDSTILL_POINTS
from roadtrace.operators.track_summary import Summary, join, join_all, trip_ends
from roadtrace.sources.tables import is_present, read_if_present
from roadtrace.streaming import stateful
from roadtrace.streaming.runner import drain

#: Nodes of a level that share a parent, as a power of two, and the levels between buckets and devices.
FAN_OUT_BITS = 5
LEVELS = 2

NODE = StructType([StructField("user_id", LongType()), StructField("node", LongType()), StructField("version", LongType()),
                   StructField("summary", BinaryType())])
NODE_STATE = StructType([StructField("version", LongType()), StructField("nodes", ArrayType(LongType())),
                         StructField("versions", ArrayType(LongType())), StructField("summaries", ArrayType(BinaryType()))])
CURRENT_TRIPS = ("user_id bigint, trip_no bigint, started_at bigint, points bigint, distance_m double, moving boolean, "
                 "timestamp bigint, lat double, lon double")


def _parent(level: int):
    """The node above; all nodes of the last level belong to the device's one root."""
    return F.shiftright("node", FAN_OUT_BITS) if level < LEVELS else F.lit(0).cast("bigint")


def _update_node(n: int, threshold_m: float):
    def run(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        version, *columns = state.get if state.exists else (0, [], [], [])
        held = {node: (made, bytes(summary)) for node, made, summary in zip(*columns)}
        for batch in batches:
            for node, made, summary in zip(batch["node"], batch["version"], batch["summary"]):
                if node not in held or held[node][0] < made:
                    held[int(node)] = int(made), bytes(summary)
        nodes = sorted(held)
        state.update((version + 1, nodes, [held[node][0] for node in nodes], [held[node][1] for node in nodes]))
        joined = join_all((Summary.unpack(held[node][1]) for node in nodes), n, threshold_m)
        yield pd.DataFrame({"user_id": [key[0]], "node": [key[1]], "version": [version + 1], "summary": [joined.pack()]})

    return run


def _level_folder(root: str, level: int) -> str:
    return f"{root}/level-{level}" if level else f"{root}/points"


def _level_schema(level: int) -> StructType:
    return NODE if level else stateful.changelog_schema(DEVICE_KEYS, summaries=True)


def _published(spark: SparkSession, root: str, level: int) -> DataFrame:
    return read_if_present(spark, _level_folder(root, level), _level_schema(level))


def track_trips(reports: DataFrame, root: str, n: int = STANDSTILL_POINTS, threshold_m: float = MOVEMENT_THRESHOLD_M) -> None:
    """Bring the tree below ``root`` up to date with a stream of raw reports, which may arrive in any order."""
    spark = reports.sparkSession
    changes = stateful.stream_clean_reports(reports, DEVICE_KEYS, summary=(n, threshold_m))
    drain(changes.writeStream.format("parquet").option("path", _level_folder(root, 0)), f"{root}/checkpoints/0")
    for level in range(LEVELS + 1):
        if not is_present(spark, _level_folder(root, level)):
            return  # no report has arrived yet
        nodes = spark.readStream.schema(_level_schema(level)).parquet(_level_folder(root, level)).where("summary IS NOT NULL")
        nodes = nodes.withColumnRenamed("bucket", "node") if level == 0 else nodes
        grouped = nodes.select("user_id", _parent(level).alias("parent"), "node", "version", "summary").groupBy("user_id", "parent")
        joined = grouped.applyInPandasWithState(_update_node(n, threshold_m), NODE, NODE_STATE, "append", GroupStateTimeout.NoTimeout)
        drain(joined.writeStream.format("parquet").option("path", _level_folder(root, level + 1)), f"{root}/checkpoints/{level + 1}")


def _newest(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy("user_id", "node").agg(F.max_by("summary", "version").alias("summary"))


def _walk(n: int, threshold_m: float, last: bool):
    """Go through the nodes under one parent in order, with all that lies before each."""
    def run(nodes: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("node")
        start = nodes["before"].iloc[0]
        before = Summary.unpack(start) if start is not None else None
        out = []
        for user, node, packed in zip(nodes["user_id"], nodes["node"], nodes["summary"]):
            part = Summary.unpack(packed)
            out.append((user, node, *(trip_ends(before, part, n, threshold_m) if last else [before.pack() if before else None])))
            before = join(before, part, n, threshold_m) if before else part
        return pd.DataFrame(out, columns=["user_id", "node", *(["ended", "ends", "repeat"] if last else ["before"])])

    return run


def tracked_points(spark: SparkSession, root: str, n: int = STANDSTILL_POINTS, threshold_m: float = MOVEMENT_THRESHOLD_M) -> DataFrame:
    """All clean points known so far, with ``trip_no`` and ``trip_id``.

    Only summaries are walked through; a point's trip is the number of trips
    that ended before its bucket and, in it, before the point.
    """
    before = None
    for level in range(LEVELS, -1, -1):
        rows = _published(spark, root, level)
        rows = rows if level else rows.where("summary IS NOT NULL").withColumnRenamed("bucket", "node")
        nodes = _newest(rows).withColumn("parent", _parent(level))
        if before is None:
            nodes = nodes.withColumn("before", F.lit(None).cast("binary"))
        else:
            nodes = nodes.join(before.withColumnRenamed("node", "parent"), ["user_id", "parent"])
        schema = "user_id bigint, node bigint, " + ("before binary" if level else "ended bigint, ends array<bigint>, repeat bigint")
        before = nodes.groupBy("user_id", "parent").applyInPandas(_walk(n, threshold_m, level == 0), schema)
    names = stateful.point_schema(DEVICE_KEYS).fieldNames()
    changes = _published(spark, root, 0)
    newest = F.max_by(F.struct("kept", *[name for name in names if name not in ("user_id", "seq")]), "version").alias("newest")
    points = changes.groupBy("user_id", "bucket", "seq").agg(newest).select("user_id", "bucket", "seq", "newest.*").where("kept")
    placed = points.join(before.withColumnRenamed("node", "bucket"), ["user_id", "bucket"]).where(~F.col("seq").eqNullSafe(F.col("repeat")))
    trip_no = F.col("ended") + F.size(F.filter("ends", lambda end: end < F.col("seq")))
    placed = placed.withColumn("trip_no", trip_no.cast("bigint"))
    trip_id = F.xxhash64("user_id", "trip_no").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    return placed.select(*names, "trip_no", trip_id.alias("trip_id"))


def live_board(spark: SparkSession, root: str, n: int = STANDSTILL_POINTS) -> DataFrame:
    """The trip that holds each device's last point, from the device's summary alone."""
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for user, packed in zip(batch["user_id"], batch["summary"]):
                summary = Summary.unpack(packed)
                track, now = summary.whole, summary.whole.effects[n - 1]
                begun = int(now["first"])
                out.append((user, int(now["still"]), int(now["since"]) if begun else int(track.times[0]),
                            track.count - max(begun, 1) + 1, float(now["metres"]) if begun else track.metres,
                            float(track.tail[0]) / (n - 1) >= MOVEMENT_THRESHOLD_M if track.count >= n else None, track.end_time, *summary.last))
            names = ["user_id", "trip_no", "started_at", "points", "distance_m", "moving", "timestamp", "lat", "lon"]
            yield pd.DataFrame(out, columns=names).astype({"moving": "boolean"})

    board = _newest(_published(spark, root, LEVELS + 1)).select("user_id", "summary").mapInPandas(describe, CURRENT_TRIPS)
    return board.select("user_id", "trip_no", F.timestamp_seconds("started_at").alias("started_at"), "points", "distance_m", "moving",
                        F.timestamp_seconds("timestamp").alias("ts"), "lat", "lon")
