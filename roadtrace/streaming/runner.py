"""Running streaming queries to completion, with restarts and idempotent sinks."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

RESTARTS = 3
RESTART_DELAY_S = 10.0


def table_glob(folder: str, name: str) -> str:
    """A glob that matches exactly ``<folder>/<name>.parquet`` (a file or a folder of parts).

    File streams need a directory or a glob; the one-character class keeps
    the pattern from matching any other table.
    """
    sep = "" if folder.endswith("/") else "/"
    return f"{folder}{sep}[{name[0]}]{name[1:]}.parquet"


def file_stream(spark: SparkSession, location: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files appended under ``location`` as a stream (oldest first)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(location)


def run_to_completion(start: Callable[[], StreamingQuery], restarts: int = RESTARTS,
                      delay_s: float = RESTART_DELAY_S) -> None:
    """Start a query and wait until it ends; on failure restart it up to ``restarts`` times.

    Each restart resumes from the query's checkpoint, so nothing is lost and
    committed micro-batches are not repeated.
    """
    for attempt in range(restarts + 1):
        query = start()
        try:
            query.awaitTermination()
            return
        except Exception:
            if attempt == restarts:
                raise
            time.sleep(delay_s)


def drain(writer: DataStreamWriter, checkpoint: str, restarts: int = RESTARTS,
          delay_s: float = RESTART_DELAY_S) -> None:
    """Process everything available now, in micro-batches, then stop."""
    run_to_completion(lambda: writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start(),
                      restarts, delay_s)


RECORDS = "_recorded"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def recorded_batches(spark: SparkSession, base: str) -> dict[int, str]:
    """The folder that counts for each micro-batch written below ``base``."""
    root, fs = _hadoop_path(spark, f"{base.rstrip('/')}/{RECORDS}")
    if not fs.exists(root):
        return {}
    records, files = [], fs.listFiles(root, True)
    while files.hasNext():
        record = files.next().getPath()
        records.append((int(record.getParent().getName()), record.getName()))
    return {batch: f"{base.rstrip('/')}/batch={batch}/{attempt}" for batch, attempt in sorted(records, reverse=True)}


def is_recorded(spark: SparkSession, base: str, batch_id: int) -> bool:
    """Whether a micro-batch counts already; looks at its own record only, however many came before."""
    record, fs = _hadoop_path(spark, f"{base.rstrip('/')}/{RECORDS}/{batch_id}")
    return fs.exists(record) and len(fs.listStatus(record)) > 0


def write_batch(df: DataFrame, base: str, batch_id: int) -> None:
    """Write one micro-batch so that it counts exactly once, deleting nothing.

    Every attempt writes to a folder of its own.  Once it is complete, an
    empty file that names it is created in ``base/_recorded/<batch>``, in one step
    on any file system.  Readers take one recorded attempt per batch, so what
    an interrupted attempt left behind is never read, and a batch replayed
    after it was recorded is skipped.
    """
    spark = df.sparkSession
    if is_recorded(spark, base, batch_id):
        return
    attempt = uuid.uuid4().hex
    df.write.parquet(f"{base.rstrip('/')}/batch={batch_id}/{attempt}")
    record_batch(spark, base, batch_id, attempt)


def record_batch(spark: SparkSession, base: str, batch_id: int, attempt: str) -> None:
    """Make a finished attempt the one that counts for its batch."""
    record, fs = _hadoop_path(spark, f"{base.rstrip('/')}/{RECORDS}/{batch_id}/{attempt}")
    fs.mkdirs(record.getParent())
    fs.createNewFile(record)


def read_batches(spark: SparkSession, base: str, schema: StructType) -> DataFrame:
    """All recorded micro-batches below ``base``; no rows if there are none."""
    return _read(spark, list(recorded_batches(spark, base).values()), schema)


def read_latest_batch(spark: SparkSession, base: str, schema: StructType) -> DataFrame:
    """The recorded micro-batch with the highest number, for views that are written whole each time."""
    found = recorded_batches(spark, base)
    return _read(spark, [found[max(found)]] if found else [], schema)


def _read(spark: SparkSession, folders: list[str], schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
