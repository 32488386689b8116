"""Jobs over raw receiver reports (``fix_reports``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadtrace.operators.cleaning import clean_reports, clean_reports_by_device, drop_reasons
from roadtrace.operators.delivery import upload_batches
from roadtrace.session import written_copy
from roadtrace.sources.tables import read_table


def clean_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean points keyed by device and client trip id."""
    return clean_reports(read_table(spark, folder, "fix_reports"))


def clean_reports_by_device_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean points keyed by device alone (input to standstill checks and trip splitting)."""
    return clean_reports_by_device(read_table(spark, folder, "fix_reports"))


def clean_reports_keep_zeros_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean points with the zero-position filter switched off."""
    return clean_reports(read_table(spark, folder, "fix_reports"), drop_empty=False)


def report_drop_reasons_job(spark: SparkSession, folder: str) -> DataFrame:
    """For each dropped report, the first cleaning rule that drops it."""
    return drop_reasons(read_table(spark, folder, "fix_reports"))


def upload_batches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Upload batches of 11 clean points per (device, trip)."""
    points = written_copy(clean_reports(read_table(spark, folder, "fix_reports")).select("user_id", "trip_id", "seq"), "clean-points")
    return upload_batches(points).select("user_id", "trip_id", "batch_no", "points", "first_seq", "last_seq",
                                         "complete")
