"""The whole batch flow from raw reports to trip lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtrace.operators.cleaning import clean_reports
from roadtrace.operators.points import to_trip_rows
from roadtrace.operators.trips import trip_lines_view
from roadtrace.session import work_folder
from roadtrace.sources.tables import read_table, trips_table

TRIP_LINES_VIEW = "tripLines"


def reports_to_trip_lines(spark: SparkSession, folder: str, point_table: str | None = None,
                          view_name: str = TRIP_LINES_VIEW) -> DataFrame:
    """Raw reports -> clean points -> point-table rows (written) -> trip-lines view.

    Uses the trip ids the clients gave; points without one are left out.
    ``seq`` serves as the row id, so the line order (ts, then id) is stable.
    """
    points = clean_reports(read_table(spark, folder, "fix_reports")).where(F.col("trip_id").isNotNull())
    target = point_table or work_folder(spark, "trips")
    to_trip_rows(points, id_col="seq").write.parquet(target)
    return trip_lines_view(trips_table(spark, target), view_name)
