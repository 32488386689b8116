"""Jobs over the offline spool and the forwarding log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadtrace.operators.cleaning import clean_reports_by_device
from roadtrace.operators.delivery import clear_spool, offline_stretches, reconcile_delivery, resent_spool_points, spool_backlog
from roadtrace.schemas import CLEARED_POINTS
from roadtrace.session import work_folder, written_copy
from roadtrace.sources.tables import read_if_present, read_table


def reconcile_delivery_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per forwarding attempt: points read and sent, and whether the spool is cleared."""
    return reconcile_delivery(read_table(spark, folder, "send_log")).select(
        "attempt_id", "user_id", "read_count", "sent_count", "verdict")


def spool_backlog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Spooled points not yet cleared by a successful forwarding attempt."""
    return spool_backlog(read_table(spark, folder, "spool_records"), read_table(spark, folder, "send_log"))


def clear_spool_job(spark: SparkSession, folder: str, archive: str | None = None, active: str | None = None) -> DataFrame:
    """Archive every spooled point whose forwarding succeeded and write what is left as the new active spool.

    The archive is complete before the new spool is written, so a run that is
    cut off loses no point; a further run archives only what is not there yet.
    ``active`` must be a new folder; the old spool is left to its owner.
    """
    spool, log = read_table(spark, folder, "spool_records"), read_table(spark, folder, "send_log")
    archive = archive or work_folder(spark, "spool-archive")
    held = read_if_present(spark, archive, CLEARED_POINTS)
    clear_spool(spool, log).join(held, ["user_id", "spool_seq"], "left_anti").write.mode("append").parquet(archive)
    cleared = spark.read.schema(CLEARED_POINTS).parquet(archive)
    spool.join(cleared, ["user_id", "spool_seq"], "left_anti").write.parquet(active or work_folder(spark, "active-spool"))
    return cleared


def resent_spool_points_job(spark: SparkSession, folder: str) -> DataFrame:
    """Spooled points sent in two or more attempts."""
    return resent_spool_points(read_table(spark, folder, "send_log"))


def offline_stretches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per device, the stretches of clean points gathered offline (what the spool has to hold)."""
    points = clean_reports_by_device(read_table(spark, folder, "fix_reports")).select("user_id", "seq", "timestamp", "online")
    return offline_stretches(written_copy(points, "clean-points"))
