"""Run one job over a folder of tables and write its result as Parquet.

    python -m roadtrace JOB INPUT_FOLDER OUTPUT_FOLDER [--master local[8]]
    python -m roadtrace --list
"""

from __future__ import annotations

import argparse
import sys

from roadtrace.plans import cleaning, flows, logs, point_table, queue, spool, streams, tracks
from roadtrace.session import build_session

JOBS = {
    "clean_reports": cleaning.clean_reports_job,
    "clean_reports_by_device": cleaning.clean_reports_by_device_job,
    "clean_reports_keep_zeros": cleaning.clean_reports_keep_zeros_job,
    "report_drop_reasons": cleaning.report_drop_reasons_job,
    "upload_batches": cleaning.upload_batches_job,
    "nmea_to_reports": logs.nmea_to_reports_job,
    "nmea_line_rejects": logs.nmea_line_rejects_job,
    "replay_nmea_to_points": logs.replay_nmea_to_points,
    "load_report_logs": logs.load_report_logs_job,
    "report_line_rejects": logs.report_line_rejects_job,
    "decode_points": queue.decode_points_job,
    "decode_rejects": queue.decode_rejects_job,
    "encode_points": point_table.encode_points_job,
    "reconcile_delivery": spool.reconcile_delivery_job,
    "spool_backlog": spool.spool_backlog_job,
    "clear_spool": spool.clear_spool_job,
    "resent_spool_points": spool.resent_spool_points_job,
    "offline_stretches": spool.offline_stretches_job,
    "rolling_movement": tracks.rolling_movement_job,
    "standstill_checks": tracks.standstill_checks_job,
    "assign_trips": tracks.assign_trips_job,
    "capture_reports_to_queue": tracks.capture_reports_to_queue,
    "device_daily_distance": tracks.device_daily_distance_job,
    "derived_trip_summary": tracks.derived_trip_summary_job,
    "publish_trip_lines": point_table.publish_trip_lines,
    "reports_to_trip_lines": flows.reports_to_trip_lines,
    "trip_line_changes": point_table.publish_trip_line_changes,
    "map_tiles": point_table.map_tiles_job,
    "trip_stats": point_table.trip_stats_job,
    "trip_wkt": point_table.trip_wkt_job,
    "top_speed_by_day": point_table.top_speed_by_day_job,
    "valid_points": point_table.valid_points_job,
    "valid_points_by_day": point_table.valid_points_by_day_job,
    "step_distances": point_table.step_distances_job,
    "movement_check": point_table.movement_check_job,
    "trip_distance": point_table.trip_distance_job,
    "duplicate_delivery_by_trip": point_table.duplicate_delivery_by_trip_job,
    "dedupe_trip_points": point_table.dedupe_trip_points_job,
    "legacy_valid_points_report": point_table.legacy_valid_points_report,
    "legacy_top_speed_report": point_table.legacy_top_speed_report,
    "ingest_queue_to_trips": streams.ingest_queue_to_trips,
    "drain_spool_to_queue": streams.drain_spool_to_queue,
    "stream_trip_lines": streams.stream_trip_lines,
    "stream_top_speed_by_day": streams.stream_top_speed_by_day,
    "stream_clean_reports": streams.stream_clean_reports,
    "stream_assign_trips": streams.stream_assign_trips,
    "live_trips": streams.live_trips,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m roadtrace", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--master", default=None, help="Spark master; default: from spark-submit or the environment")
    if argv is None:
        argv = sys.argv[1:]
    if argv == ["--list"]:
        print("\n".join(sorted(JOBS)))
        return 0
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    JOBS[args.job](spark, args.input).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
