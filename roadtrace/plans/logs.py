"""Jobs over uploaded JSON-lines logs and recorded NMEA logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtrace.operators.cleaning import DEVICE_KEYS, clean_reports
from roadtrace.session import cut_lineage, work_folder, written_copy
from roadtrace.sources import nmea, report_logs
from roadtrace.sources.tables import read_table


def load_report_logs_job(spark: SparkSession, folder: str, output: str | None = None,
                         rejects_output: str | None = None) -> DataFrame:
    """Load log lines into typed reports, quarantine the rest, and write both as tables."""
    lines = read_table(spark, folder, "report_lines")
    target = output or work_folder(spark, "reports")
    quarantine = rejects_output or work_folder(spark, "report-line-rejects")
    checked = cut_lineage(report_logs.check_lines(lines))  # parse once, write both tables from it
    report_logs.rejected_lines(checked).write.parquet(quarantine)
    report_logs.loaded_reports(checked).write.parquet(target)
    return spark.read.parquet(target)


def report_line_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded log lines that cannot be loaded as reports, with file, line and reason."""
    return report_logs.report_line_rejects(read_table(spark, folder, "report_lines"))


def nmea_to_reports_job(spark: SparkSession, folder: str, rejects_output: str | None = None) -> DataFrame:
    """Assemble reports from NMEA fix groups; invalid lines go to a quarantine table."""
    lines = read_table(spark, folder, "nmea_lines")
    quarantine = rejects_output or work_folder(spark, "nmea-line-rejects")
    checked = written_copy(nmea.check_sentences(lines), "nmea-checked")  # check once, for the quarantine and the reports
    nmea.rejected_sentences(checked).write.parquet(quarantine)
    return nmea.reports_from_checked(checked)


def nmea_line_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded NMEA lines that are not valid sentences, with device, position and reason."""
    return nmea.nmea_line_rejects(read_table(spark, folder, "nmea_lines"))


def replay_nmea_to_points(spark: SparkSession, folder: str, rejects_output: str | None = None) -> DataFrame:
    """NMEA logs to clean points, cleaned per device exactly like live reports."""
    reports = written_copy(nmea_to_reports_job(spark, folder, rejects_output), "nmea-reports")  # cleaning reads them twice
    points = clean_reports(reports.withColumn("online", F.lit(True)), keys=DEVICE_KEYS)
    return points.select("user_id", "seq", "lat", "lon", "altitude", "speed", "timestamp")
