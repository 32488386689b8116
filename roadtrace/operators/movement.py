"""Distances, movement tests, standstill checks and trips derived from them.

Stored trips (``trips`` table): a step is the geodesic from the previous row
of the same trip in (ts, id) order.  Rows are processed per (trip, UTC day)
with the previous day's last row carried in, so a long trip is spread over
many tasks.

Device tracks (clean points keyed by device): points are numbered densely
per device (``point_no``) and cut into chunks of consecutive numbers.  The
mean step over the latest ``n`` points is a difference of short running
sums inside each chunk, which sees the previous chunk's last ``n - 1``
points as a halo.

Standstill checks follow a sequential rule: the first check is at the first
online point numbered ``n`` or more, each later one at the first online
point at least ``n`` above the previous check.  The position of the next
check depends only on the previous one, so each chunk is summarised as a
table "required position on entry -> required position on exit, checks
made" for all ``n`` possible entries (NumPy inside ``applyInPandas``).
The tables are composed per block of chunks, then per device, which yields
every chunk's actual entry; a last pass marks the checks inside each chunk.
No step holds a whole device in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, LongType, StructField, StructType,
)

from roadtrace.functions.geodesic import with_geodesic_m
from roadtrace.session import ship_package
from roadtrace.operators.sequence import (
    POINT_CHUNK_SIZE, SEQ_BUCKET_COLUMN, SEQ_BUCKET_WIDTH, bucket_of, carry_rows, number_rows, running_total,
    with_halo,
)

STANDSTILL_POINTS = 300
MOVEMENT_THRESHOLD_M = 0.1
CHUNKS_PER_BLOCK = 512
SECONDS_PER_DAY = 86_400
# Running sums of steps restart every this many points (at least n).
STEP_BLOCK = 512


# --------------------------------------------------------------------------- stored trips

def _day_order_key(bucket_seconds: int = SECONDS_PER_DAY):
    """(ts, id) order inside a time bucket as one decimal, so the carry summary can hash-aggregate.

    Microseconds into the bucket (at most 11 digits for a day) above the id
    shifted to be non-negative (20 digits).
    """
    micros_of_day = F.unix_micros("ts") - F.col("__day") * F.lit(bucket_seconds * 1_000_000)
    id_part = F.col("id").cast("decimal(20,0)") + F.expr("CAST('9223372036854775808' AS DECIMAL(20,0))")
    return (micros_of_day.cast("decimal(38,0)") * F.expr("CAST('100000000000000000000' AS DECIMAL(38,0))")
            + id_part).cast("decimal(38,0)")


def trip_steps(trips: DataFrame, bucket_seconds: int = SECONDS_PER_DAY) -> DataFrame:
    """``id, tripId, ts, step_m``: metres from the previous row of the trip in (ts, id) order.

    Null for a trip's first row and when this or the previous row lacks a
    coordinate.  Positions are the stored decimals.  Rows are processed per
    (trip, time bucket of ``bucket_seconds``, a UTC day by default), with the
    previous bucket's last row carried in; at one fix per second a bucket
    holds at most 86,400 rows of a trip.
    """
    if bucket_seconds > SECONDS_PER_DAY:
        raise ValueError("buckets longer than a day would overflow the ordering key")
    rows = trips.select(
        "id", "tripId", "ts",
        F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon"),
        F.floor(F.unix_seconds("ts") / F.lit(bucket_seconds)).cast("long").alias("__day"),
    ).withColumn("__carry", F.lit(False))
    carries = carry_rows(rows, ["tripId"], "__day", _day_order_key(bucket_seconds), F.lit(True), ["lat", "lon"])
    both = rows.unionByName(carries.withColumn("__carry", F.lit(True)), allowMissingColumns=True)
    w = Window.partitionBy("tripId", "__day").orderBy(F.col("__carry").desc(), "ts", "id")
    both = both.withColumns({"__plat": F.lag("lat").over(w), "__plon": F.lag("lon").over(w)}).where(~F.col("__carry"))
    both = with_geodesic_m(both, "__plat", "__plon", "lat", "lon", "step_m")
    return both.select("id", "tripId", "ts", "step_m")


def movement_check(trips: DataFrame, threshold_m: float = MOVEMENT_THRESHOLD_M) -> DataFrame:
    """Per trip: number of steps, their mean, and whether the mean reaches ``threshold_m``."""
    steps = trip_steps(trips)
    return (steps.groupBy("tripId")
            .agg(F.count("step_m").alias("steps"), F.avg("step_m").alias("mean_step_m"))
            .withColumn("moving", F.col("mean_step_m") >= F.lit(threshold_m)))


def trip_distance(trips: DataFrame) -> DataFrame:
    """Per trip with a usable point: points, driven metres between them, first and last time."""
    ok = F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.col("lat") != 0) & (F.col("lon") != 0)
    return (trip_steps(trips.where(ok)).groupBy("tripId")
            .agg(F.count(F.lit(1)).alias("valid_points"),
                 F.coalesce(F.sum("step_m"), F.lit(0.0)).alias("distance_m"),
                 F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts")))


# --------------------------------------------------------------------------- device tracks

def number_points(points: DataFrame, bucket_width: int = SEQ_BUCKET_WIDTH) -> DataFrame:
    """Add ``point_no``: 1, 2, 3, ... per device in ``seq`` order (drops a passed-along seq bucket)."""
    numbered = number_rows(points, ["user_id"], "seq", "point_no", width=bucket_width)
    return numbered.drop(SEQ_BUCKET_COLUMN)


def rolling_movement(points: DataFrame, n: int = STANDSTILL_POINTS, threshold_m: float = MOVEMENT_THRESHOLD_M,
                     chunk_size: int = POINT_CHUNK_SIZE) -> DataFrame:
    """Per point: mean step over the latest ``n`` points (``n - 1`` steps) and ``moving``.

    ``points`` needs ``user_id, seq, point_no, lat, lon`` (``point_no`` dense
    per device).  Output keeps the input columns and adds ``chunk``,
    ``step_m``, ``mean_step_m`` (null below point ``n``) and ``moving``.

    The window sum is a difference of running sums that restart every
    ``block`` points (``block >= n``), so a window spans at most two blocks
    and the running sums stay small: rounding stays far below the distance
    tolerance, and every row costs O(1) instead of ``n`` additions.
    """
    if n < 2:
        raise ValueError("n must be at least 2")
    block = max(STEP_BLOCK, n)
    rows = with_halo(points, "point_no", "chunk", n - 1, chunk_size)
    w = Window.partitionBy("user_id", "chunk").orderBy("point_no")
    rows = rows.withColumns({"__plat": F.lag("lat").over(w), "__plon": F.lag("lon").over(w)})
    rows = with_geodesic_m(rows, "__plat", "__plon", "lat", "lon", "step_m")
    rows = rows.withColumns({"__blk": ((F.col("point_no") - 1) / F.lit(block)).cast("long"),
                             "__x": F.coalesce(F.col("step_m"), F.lit(0.0)),
                             "__c": F.col("step_m").isNotNull().cast("long")})
    in_block = Window.partitionBy("user_id", "chunk", "__blk").orderBy("point_no")
    upto = in_block.rowsBetween(Window.unboundedPreceding, 0)
    whole = in_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumns({"__s": F.sum("__x").over(upto), "__k": F.sum("__c").over(upto),
                             "__ts": F.sum("__x").over(whole), "__tk": F.sum("__c").over(whole)})
    back = n - 1
    lag = {name: F.lag(name, back).over(w) for name in ("__s", "__k", "__ts", "__tk", "__blk")}
    same = lag["__blk"] == F.col("__blk")
    window_sum = F.when(same, F.col("__s") - lag["__s"]).otherwise(lag["__ts"] - lag["__s"] + F.col("__s"))
    window_n = F.when(same, F.col("__k") - lag["__k"]).otherwise(lag["__tk"] - lag["__k"] + F.col("__k"))
    mean = F.try_divide(window_sum, window_n.cast("double"))
    rows = rows.withColumn("mean_step_m", F.when(F.col("point_no") >= n, mean))
    return (rows.where(~F.col("__halo"))
            .withColumn("moving", F.col("mean_step_m") >= F.lit(threshold_m))
            .drop("__plat", "__plon", "__blk", "__x", "__c", "__s", "__k", "__ts", "__tk", "__halo"))


def _transition_schema():
    return StructType([
        StructField("user_id", LongType()), StructField("chunk", LongType()),
        StructField("exits", ArrayType(LongType())), StructField("counts", ArrayType(LongType())),
    ])


def _chunk_transitions(n: int, chunk_size: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        chunk = int(pdf["chunk"].iloc[0])
        start = chunk * chunk_size + 1
        next_start = start + chunk_size
        online = np.sort(pdf.loc[pdf["online"].fillna(True).astype(bool), "point_no"].to_numpy(dtype=np.int64))
        q = start + np.arange(n, dtype=np.int64)
        count = np.zeros(n, dtype=np.int64)
        while len(online):
            idx = np.searchsorted(online, q, side="left")
            has = idx < len(online)
            if not has.any():
                break
            hit = online[np.minimum(idx, len(online) - 1)]
            count += has
            q = np.where(has, hit + n, q)
        exits = np.maximum(q, next_start) - next_start
        return pd.DataFrame({"user_id": [pdf["user_id"].iloc[0]], "chunk": [chunk],
                             "exits": [exits.tolist()], "counts": [count.tolist()]})
    return run


def _compose_blocks(n: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("chunk")
        exits = np.arange(n, dtype=np.int64)
        counts = np.zeros(n, dtype=np.int64)
        for ex, ct in zip(pdf["exits"], pdf["counts"]):
            ex, ct = np.asarray(ex, dtype=np.int64), np.asarray(ct, dtype=np.int64)
            counts = counts + ct[exits]
            exits = ex[exits]
        return pd.DataFrame({"user_id": [pdf["user_id"].iloc[0]], "block": [int(pdf["block"].iloc[0])],
                             "exits": [exits.tolist()], "counts": [counts.tolist()]})
    return run


def _fold_entries(group_col: str, entry_col: str | None, n: int):
    """Walk summaries in order from a known entry; emit each one's entry and checks before it."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(group_col)
        if entry_col is None:
            state, before = n - 1, 0  # chunk 0 starts at point 1; the first check needs point n
        else:
            state, before = int(pdf[entry_col].iloc[0]), int(pdf["checks_before"].iloc[0])
        entries, befores = [], []
        for ex, ct in zip(pdf["exits"], pdf["counts"]):
            entries.append(state)
            befores.append(before)
            before += int(ct[state])
            state = int(ex[state])
        return pd.DataFrame({"user_id": pdf["user_id"].to_numpy(), group_col: pdf[group_col].to_numpy(),
                             "entry": entries, "checks_before": befores})
    return run


def _mark_checks(n: int, chunk_size: int, threshold_m: float, passed: list[str]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("point_no").reset_index(drop=True)
        chunk = int(pdf["chunk"].iloc[0])
        start = chunk * chunk_size + 1
        q = start + int(pdf["entry"].iloc[0])
        number = int(pdf["checks_before"].iloc[0])
        point_no = pdf["point_no"].to_numpy(dtype=np.int64)
        online = point_no[pdf["online"].fillna(True).astype(bool).to_numpy()]
        check_no = np.zeros(len(pdf), dtype=np.int64)
        while len(online):
            idx = int(np.searchsorted(online, q, side="left"))
            if idx >= len(online):
                break
            hit = int(online[idx])
            number += 1
            check_no[hit - int(point_no[0])] = number  # point numbers are dense inside a chunk
            q = hit + n
        mean = pdf["mean_step_m"].to_numpy(dtype="float64", na_value=np.nan)
        is_check = check_no > 0
        out = pdf[passed].copy()
        out["check_no"] = pd.array(np.where(is_check, check_no, 0), dtype="Int64")
        out.loc[~is_check, "check_no"] = pd.NA
        out["still"] = pd.array(is_check & (mean < threshold_m), dtype="boolean")
        out.loc[~is_check, "still"] = pd.NA
        return out
    return run


CHECK_COLUMNS = [StructField("check_no", LongType()), StructField("still", BooleanType())]
# Point columns carried through the checks pass when present, so trips need no join back.
CARRIED_COLUMNS = ("lat", "lon", "altitude", "speed", "timestamp", "step_m")


def mark_standstill_checks(movement: DataFrame, n: int = STANDSTILL_POINTS, threshold_m: float = MOVEMENT_THRESHOLD_M,
                           chunk_size: int = POINT_CHUNK_SIZE, chunks_per_block: int = CHUNKS_PER_BLOCK) -> DataFrame:
    """Every point with ``check_no`` and ``still`` set where the client makes a check.

    ``movement`` is the output of :func:`rolling_movement` with ``online``.
    """
    if chunk_size < n:
        raise ValueError("chunk_size must be at least n")
    ship_package(movement.sparkSession)
    flags = movement.select("user_id", "chunk", "point_no", "online")
    transitions = flags.groupBy("user_id", "chunk").applyInPandas(_chunk_transitions(n, chunk_size),
                                                                   _transition_schema())
    transitions = transitions.withColumn("block", (F.col("chunk") / F.lit(chunks_per_block)).cast("long"))
    block_schema = StructType([StructField("user_id", LongType()), StructField("block", LongType()),
                               StructField("exits", ArrayType(LongType())),
                               StructField("counts", ArrayType(LongType()))])
    blocks = transitions.groupBy("user_id", "block").applyInPandas(_compose_blocks(n), block_schema)
    def entry_schema(col: str) -> StructType:
        return StructType([StructField("user_id", LongType()), StructField(col, LongType()),
                           StructField("entry", LongType()), StructField("checks_before", LongType())])
    block_entries = blocks.groupBy("user_id").applyInPandas(_fold_entries("block", None, n), entry_schema("block"))
    chunk_entries = (transitions.join(block_entries, ["user_id", "block"])
                     .groupBy("user_id", "block")
                     .applyInPandas(_fold_entries("chunk", "entry", n), entry_schema("chunk")))
    passed = ["user_id", "chunk", "seq", "point_no", "online", "mean_step_m"] + [
        c for c in CARRIED_COLUMNS if c in movement.columns]
    schema = StructType([movement.schema[c] for c in passed] + CHECK_COLUMNS)
    marked = (movement.select(*passed)
              .join(chunk_entries, ["user_id", "chunk"])
              .groupBy("user_id", "chunk")
              .applyInPandas(_mark_checks(n, chunk_size, threshold_m, passed), schema))
    return marked


def standstill_checks(marked: DataFrame) -> DataFrame:
    """The check rows of :func:`mark_standstill_checks`."""
    return (marked.where(F.col("check_no").isNotNull())
            .select("user_id", "check_no", "seq", "point_no", "mean_step_m", "still"))


def assign_trips(marked: DataFrame) -> DataFrame:
    """Per point: ``trip_no`` (still checks strictly before it) and a stable ``trip_id``.

    The point columns carried by :func:`mark_standstill_checks` are kept.
    """
    counted = running_total(marked, ["user_id"], "chunk", "point_no",
                            F.coalesce(F.col("still"), F.lit(False)).cast("int"), "trip_no", inclusive=False)
    trip_id = F.xxhash64("user_id", "trip_no").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    carried = [c for c in CARRIED_COLUMNS if c in marked.columns]
    return counted.select("user_id", "seq", "trip_no", trip_id.alias("trip_id"), "point_no", *carried)


def parkings(movement: DataFrame, n: int = STANDSTILL_POINTS) -> DataFrame:
    """Longest runs of points over which a device stood still.

    ``movement`` is :func:`rolling_movement` output for windows of ``n``
    points, read more than once.  A point whose mean step is below the
    threshold makes itself and the ``n - 1`` points before it parked.  Runs are
    first found inside each chunk, then joined across chunks.
    """
    still = movement.where(~F.col("moving")).select("user_id", "chunk", "point_no")

    def runs(rows: DataFrame, part: list[str], first: str, last: str) -> DataFrame:
        order = Window.partitionBy(*part).orderBy(first)
        apart = F.coalesce(F.col(first) - F.lag(last).over(order) > n, F.lit(True))
        numbered = rows.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(order))
        return numbered.groupBy(*part, "run").agg(F.min(first).alias("first_still"), F.max(last).alias("last_no"))

    joined = runs(runs(still, ["user_id", "chunk"], "point_no", "point_no"), ["user_id"], "first_still", "last_no")
    ends = joined.select("user_id", (F.col("first_still") - (n - 1)).alias("first_no"), "last_no")
    points = movement.select("user_id", "point_no", "seq", "timestamp", "lat", "lon")
    first = points.select("user_id", F.col("point_no").alias("first_no"), F.col("seq").alias("first_seq"),
                          F.timestamp_seconds("timestamp").alias("from_ts"))
    last = points.select("user_id", F.col("point_no").alias("last_no"), F.col("seq").alias("last_seq"),
                         F.timestamp_seconds("timestamp").alias("to_ts"), "lat", "lon")
    return (ends.join(first, ["user_id", "first_no"]).join(last, ["user_id", "last_no"])
            .select("user_id", "first_seq", "last_seq", (F.col("last_no") - F.col("first_no") + 1).alias("points"),
                    "from_ts", "to_ts", "lat", "lon"))


def device_daily_distance(movement: DataFrame) -> DataFrame:
    """Per device and UTC day of the fix: clean points and driven metres.

    ``movement`` is :func:`rolling_movement` output; each step counts on the
    day of the point it ends at, so a drive past midnight is split there.
    """
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / F.lit(SECONDS_PER_DAY)).cast("int"))
    return (movement.groupBy("user_id", day.alias("dt"))
            .agg(F.count(F.lit(1)).alias("points"), F.coalesce(F.sum("step_m"), F.lit(0.0)).alias("distance_m")))


def derived_trip_summary(trips: DataFrame) -> DataFrame:
    """Per derived trip: points, first and last fix time, driven metres and mean speed.

    ``trips`` is :func:`assign_trips` output with the carried point columns.
    The step into a trip's first point comes from the previous trip and is
    not counted.
    """
    return (trips.groupBy("user_id", "trip_no", "trip_id")
            .agg(F.count(F.lit(1)).alias("points"),
                 F.timestamp_seconds(F.min("timestamp")).alias("start_ts"),
                 F.timestamp_seconds(F.max("timestamp")).alias("end_ts"),
                 (F.coalesce(F.sum("step_m"), F.lit(0.0))
                  - F.coalesce(F.min_by("step_m", "point_no"), F.lit(0.0))).alias("distance_m"),
                 F.avg("speed").alias("mean_speed")))


def movement_by_keys(points: DataFrame, keys=("user_id",), threshold_m: float = MOVEMENT_THRESHOLD_M,
                     bucket_width: int = SEQ_BUCKET_WIDTH) -> DataFrame:
    """Per group of ``keys``: steps between consecutive points in ``seq`` order, their mean,
    and ``moving`` when the mean reaches ``threshold_m`` (null below two points).

    Works per (keys, seq bucket) with the previous bucket's last point carried in.
    """
    keys = list(keys)
    rows = points.select(*keys, "seq", "lat", "lon").withColumns(
        {"__b": bucket_of("seq", bucket_width), "__carry": F.lit(False)})
    carries = carry_rows(rows, keys, "__b", "seq", F.lit(True), ["lat", "lon"]).withColumn("__carry", F.lit(True))
    both = rows.unionByName(carries, allowMissingColumns=True)
    w = Window.partitionBy(*keys, "__b").orderBy(F.col("seq").asc_nulls_first())
    both = both.withColumns({"__plat": F.lag("lat").over(w), "__plon": F.lag("lon").over(w)}).where(~F.col("__carry"))
    steps = with_geodesic_m(both, "__plat", "__plon", "lat", "lon", "step_m")
    return (steps.groupBy(*keys)
            .agg(F.count("step_m").alias("steps"), F.avg("step_m").alias("mean_step_m"))
            .withColumn("moving", F.col("mean_step_m") >= F.lit(threshold_m)))
