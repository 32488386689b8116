"""Spark session defaults and the shared working folder.

All jobs run with the session time zone pinned to UTC, so that calendar
days and ISO text without an offset are read the same on every cluster.
Multi-pass jobs cut their lineage with ``DataFrame.checkpoint()`` into the
folder named by ``spark.checkpoint.dir``; streaming jobs keep their
checkpoints and sink tables below the same folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "roadtrace", **conf: str) -> SparkSession:
    """Create (or return) a session with the settings every job relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Per-device stream state off the JVM heap, in the checkpoint's RocksDB files.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        # Remove lineage-cut copies once nothing refers to them any more.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh folder of its own, because a
    machine-local folder is useless to executors on other hosts.
    """
    folder = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not folder:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="roadtrace-")
        spark.conf.set(CHECKPOINT_CONF, folder)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(folder, "rdd"))
    return folder


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique sub-folder of the shared folder for one run of a job."""
    base = shared_folder(spark)
    sep = "" if base.endswith("/") else "/"
    return f"{base}{sep}{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` in the shared folder and continue from the copy.

    Used where a multi-pass plan reads the same intermediate several times:
    the copy survives lost executors and spares recomputing the input.  The
    rows are persisted first, so writing the checkpoint does not compute the
    plan a second time; the cache is released once the copy exists.
    """
    from pyspark import StorageLevel

    shared_folder(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    copy = held.checkpoint(eager=True)
    held.unpersist()
    return copy


def written_copy(df, purpose: str):
    """Write ``df`` as Parquet in the shared folder and continue from the table.

    For results that several later steps read: each of them reads only the
    columns it needs, and nothing is held in executors' memory.
    """
    folder = work_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``roadtrace`` importable in Python workers (once per SparkContext).

    Operators that run Python on executors (``applyInPandas`` and the
    stateful stream operators) pickle functions of this package by
    reference, so executors need the package itself.  On a cluster it is
    shipped with the job (``spark-submit --py-files roadtrace.zip``); a
    local-mode session gets it zipped and added with ``addPyFile`` here.
    """
    import zipfile

    sc = spark.sparkContext
    marker = sc.applicationId
    if marker in _SHIPPED or not (sc.master or "").startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="roadtrace-code-"), "roadtrace.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(marker)
