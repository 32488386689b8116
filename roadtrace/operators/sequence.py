"""Order-dependent operators that stay parallel inside one busy device.

A vehicle's points form one long sequence ordered by ``seq``.  A plain
``Window.partitionBy(device)`` would put a whole device into a single task,
and one always-on vehicle can hold a large share of all rows.  The helpers
here split every device into buckets of consecutive ``seq`` values (or of
consecutive point numbers) and connect neighbouring buckets through small
per-bucket summaries:

* ``bucket_of`` names the bucket of a row; partitioning by (device, bucket)
  keeps each task bounded whatever the device's size.
* ``carry_rows`` gives each bucket the last qualifying row of the previous
  non-empty bucket, so a ``lag`` or running ``last`` sees across the edge.
* ``number_rows`` numbers a device's rows densely (1, 2, 3, ...) from
  per-bucket counts and their running sum.
* ``with_halo`` copies the last rows of each point-number chunk into the
  next chunk, so a window over the latest N rows is exact at chunk edges.

The summaries hold one row per bucket, so they stay small next to the data
(buckets are about a million rows wide) and are joined or unioned back
without a broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one device per bucket of consecutive seq values.
SEQ_BUCKET_WIDTH = 1 << 20
# Name of a seq-bucket column a producer may pass along with its rows.
SEQ_BUCKET_COLUMN = "seq_bucket"
# Consecutive point numbers per chunk for windows over the latest N points.
POINT_CHUNK_SIZE = 1 << 20


def bucket_of(order_col: str, width: int) -> Column:
    """Bucket number of an integer ordering column (floor division, exact for any long)."""
    c = F.col(order_col).cast("long")
    if width & (width - 1) == 0:
        return F.shiftright(c, width.bit_length() - 1)  # arithmetic shift: floor for negatives too
    return ((c - F.pmod(c, F.lit(width))) / F.lit(width)).cast("long")


def carry_rows(df: DataFrame, keys: Sequence[str], bucket: str, order_col,
               qualifies: Column, values: Sequence[str]) -> DataFrame:
    """For each bucket, the last qualifying row of the previous non-empty bucket.

    Returns ``keys + [bucket] + values``: one row per bucket that has a
    qualifying row before it, holding that row's ``values``.  ``bucket`` is
    the bucket that receives the carry.  Work is one partial aggregation over
    the data and a window over the per-bucket summary.
    """
    keys = list(keys)
    order = F.col(order_col) if isinstance(order_col, str) else order_col
    # One max_by per value keeps fixed-width buffers, so Spark can hash-aggregate.
    last = (df.where(qualifies)
            .groupBy(*keys, bucket)
            .agg(*[F.max_by(F.col(v), order).alias(v) for v in values]))
    following = Window.partitionBy(*keys).orderBy(bucket)
    return (last.withColumn("__next", F.lead(bucket).over(following))
            .where(F.col("__next").isNotNull())
            .select(*keys, F.col("__next").alias(bucket), *values))


def number_rows(df: DataFrame, keys: Sequence[str], order_col: str, out: str,
                width: int = SEQ_BUCKET_WIDTH) -> DataFrame:
    """Add ``out``: 1, 2, 3, ... in ``order_col`` order within ``keys``.

    ``order_col`` must be unique within ``keys``.  Each row is numbered
    inside its bucket; the per-bucket counts are summed over earlier
    buckets (a window over the small summary) and joined back by bucket.
    """
    keys = list(keys)
    if SEQ_BUCKET_COLUMN in df.columns and order_col == "seq" and width == SEQ_BUCKET_WIDTH:
        b = SEQ_BUCKET_COLUMN  # already partitioned by it: no new shuffle
    else:
        b = "__nb"
        df = df.withColumn(b, bucket_of(order_col, width))
    local = df.withColumn("__local", F.row_number().over(Window.partitionBy(*keys, b).orderBy(order_col)))
    counts = df.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, b, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    joined = join_on_keys(local, offsets, [*keys, b])
    return joined.withColumn(out, (F.col("__offset") + F.col("__local")).cast("long")).drop("__local", "__offset", b)


# Keys that are never null: the device id and the bucket columns these helpers derive.
NEVER_NULL_KEYS = ("user_id", "seq_bucket", "__nb", "chunk")


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys``; keys that may be null (a client's trip id) match null to null.

    Never-null keys use plain equality, so a side already partitioned by
    them keeps its partitioning and is not shuffled again.
    """
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k] == renamed[f"__r_{k}"] if k in NEVER_NULL_KEYS else left[k].eqNullSafe(renamed[f"__r_{k}"])
            for k in keys]
    return left.join(renamed, on=cond, how="inner").drop(*[f"__r_{k}" for k in keys])


def chunk_of(number_col: str, size: int) -> Column:
    """Chunk of a 1-based dense point number."""
    if size & (size - 1) == 0:
        return F.shiftright(F.col(number_col) - 1, size.bit_length() - 1)
    return ((F.col(number_col) - 1) / F.lit(size)).cast("long")


def with_halo(df: DataFrame, number_col: str, chunk: str, halo: int, size: int = POINT_CHUNK_SIZE) -> DataFrame:
    """Add ``chunk`` and copy each chunk's last ``halo`` rows into the next chunk.

    Copies carry ``__halo = true``; drop them after the window.  A window
    partitioned by (keys, chunk) and ordered by ``number_col`` then sees the
    ``halo`` rows before each chunk's first row.
    """
    if halo > size:
        raise ValueError("the halo must not exceed the chunk size")
    own = chunk_of(number_col, size)
    in_tail = F.pmod(F.col(number_col) - 1, F.lit(size)) >= size - halo
    # One pass: a tail row is emitted twice, into its own chunk and as a halo row of the next.
    copies = F.when(in_tail, F.array(F.struct(own.alias("c"), F.lit(False).alias("h")),
                                     F.struct((own + 1).alias("c"), F.lit(True).alias("h")))
                    ).otherwise(F.array(F.struct(own.alias("c"), F.lit(False).alias("h"))))
    return (df.withColumn("__copy", F.explode(copies))
            .withColumn(chunk, F.col("__copy.c")).withColumn("__halo", F.col("__copy.h")).drop("__copy"))


def running_total(df: DataFrame, keys: Sequence[str], bucket: str, order_col: str, value: Column, out: str,
                  inclusive: bool = True) -> DataFrame:
    """Add ``out``: the sum of ``value`` over earlier rows of ``keys`` (and this row when inclusive).

    Rows are summed inside each (keys, bucket) in ``order_col`` order; the
    bucket totals are summed over earlier buckets on the small per-bucket
    summary and joined back.  ``bucket`` must grow with ``order_col``.
    """
    keys = list(keys)
    df = df.withColumn("__v", value.cast("long"))
    frame = Window.partitionBy(*keys, bucket).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    local = df.withColumn("__local", F.coalesce(F.sum("__v").over(frame), F.lit(0)))
    totals = df.groupBy(*keys, bucket).agg(F.sum("__v").alias("__t"))
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, bucket, F.coalesce(F.sum("__t").over(earlier), F.lit(0)).alias("__offset"))
    return (join_on_keys(local, offsets, [*keys, bucket])
            .withColumn(out, (F.col("__offset") + F.col("__local")).cast("long"))
            .drop("__v", "__local", "__offset"))
