"""Message queue (Kafka) and JDBC connectors.

The Kafka source and sink need Spark's Kafka connector on the classpath;
without it these functions raise when the query starts.  Every other job
can read the same columns from a folder of landed messages instead.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

JDBC_BATCH_ROWS = 100
JDBC_RETRIES = 5
JDBC_FLUSH_INTERVAL = "200 milliseconds"


def read_kafka(spark: SparkSession, servers: str, topic: str, group_id: str) -> DataFrame:
    """Subscribe to one topic; the checkpoint holds committed offsets, else start at the earliest.

    Offsets that the queue no longer has fail the query rather than being skipped.
    """
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("groupIdPrefix", group_id)
            .load())


def write_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish ``key, value`` messages (text or bytes) to ``topic``."""
    (messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def write_jdbc(rows: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
               batch_rows: int = JDBC_BATCH_ROWS, retries: int = JDBC_RETRIES, pause_s: float = 1.0) -> None:
    """Append rows over JDBC in statement batches of ``batch_rows``, retrying a failed write ``retries`` times.

    Delivery is at least once: a retried write may insert rows twice.  Leave
    out an auto-increment ``id`` column so the database assigns it.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_rows))
    for attempt in range(retries + 1):
        try:
            rows.write.mode("append").jdbc(url, table, properties=props)
            return
        except Exception:
            if attempt == retries:
                raise
            time.sleep(pause_s)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 1) -> DataFrame:
    """Scan a JDBC table, split into ``partitions`` ranges of ``partition_column`` when given."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)
