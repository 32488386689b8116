"""Shuffle a corpus that fits no single memory and write it as shards of equal row counts.

Two passes: the first scatters the rows into buckets of bounded size by a
seeded hash, the second shuffles each bucket in memory (Fisher-Yates) and
writes it.  The buckets in order form one random order of all rows, which is
cut into shards whose row counts differ by one at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadtrace.session import ship_package, written_copy

BUCKET_BYTES = 32 << 20
#: What a row without text takes, about.
ROW_BYTES = 64


def write_shards(docs: DataFrame, folder: str, shards: int, key: str = "doc_id", text: str = "text", seed: int = 7,
                 bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``docs`` in random order below ``folder``, one sub-folder ``shard=<n>`` each, and return the shards.

    Key and text spread the rows over the buckets.  Rows equal in both share
    one, unless they would fill an eighth of it; then each goes its own way.
    The same rows, seed and bucket size give the same shards, if with so many
    equal rows the input's partitions are the same too.  The result has the input's columns, ``slot`` (the row's
    place in its shard, gapless from 0) and ``shard``; input columns of these
    names are replaced.  Null keys and texts are kept like any other.  An
    empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    docs = docs.select([F.col(f"`{c}`") for c in kept])
    measured = docs.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length(F.col(f"`{text}`"))).alias("bytes")).first()
    total, buckets = measured["rows"], max(1, -(-(measured["bytes"] or 0) // bucket_bytes))

    content = F.xxhash64(F.lit(seed), F.col(f"`{key}`"), F.col(f"`{text}`"))
    docs = _number_frequent(docs, content, text, bucket_bytes // 8)
    order = F.when(F.col("__number").isNull(), content).otherwise(F.xxhash64(content, "__number"))
    bucket = F.pmod(F.shiftright(order, 20), F.lit(buckets))
    counts = docs.groupBy(bucket.alias("__bucket")).count()
    # One row per bucket: some 20 bytes for each 32 MB of text.
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__offset"))

    schema = T.StructType(docs.select([F.col(f"`{c}`") for c in kept]).schema.fields + [T.StructField("slot", T.LongType()), T.StructField("shard", T.IntegerType())])

    def shuffle_bucket(rows: pa.Table) -> pa.Table:
        places = np.argsort(rows["__order"].to_numpy(), kind="stable")
        np.random.default_rng([seed, rows["__bucket"][0].as_py()]).shuffle(places)
        position = rows["__offset"][0].as_py() + np.arange(len(places))
        shard = position * shards // total
        slot = position + (-shard * total) // shards
        return (rows.select(kept).take(pa.array(places))
                .append_column("slot", pa.array(slot, pa.int64())).append_column("shard", pa.array(shard, pa.int32())))

    scattered = docs.withColumns({"__order": order, "__bucket": bucket}).join(F.broadcast(offsets), "__bucket")
    scattered.groupBy("__bucket").applyInArrow(shuffle_bucket, schema).write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(schema).parquet(folder)


def _number_frequent(docs: DataFrame, content: Column, text: str, most_bytes: int) -> DataFrame:
    """Add ``__number``, different for all rows of equal content that take over ``most_bytes`` together, and null for others.

    The numbered rows are written down, since each pass must see the same numbers.
    """
    size = F.coalesce(F.octet_length(F.col(f"`{text}`")), F.lit(0)) + ROW_BYTES
    # A few rows for each bucket at most, as every one stands for an eighth of a bucket.
    frequent = (docs.groupBy(content.alias("__content")).agg(F.count(F.lit(1)).alias("rows"), F.sum(size).alias("bytes"))
                .where((F.col("rows") > 1) & (F.col("bytes") > most_bytes)).select("__content"))
    frequent = written_copy(frequent, "frequent")
    if frequent.isEmpty():
        return docs.withColumn("__number", F.lit(None).cast("bigint"))
    marked = docs.withColumn("__content", content)
    numbered = marked.join(F.broadcast(frequent), "__content", "left_semi").withColumn("__number", F.monotonically_increasing_id())
    others = marked.join(F.broadcast(frequent), "__content", "left_anti").withColumn("__number", F.lit(None).cast("bigint"))
    return others.unionByName(written_copy(numbered, "numbered")).drop("__content")
