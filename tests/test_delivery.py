"""Forwarding attempts, backlog and re-sent points."""

from __future__ import annotations

from datetime import datetime

from roadtrace.operators.delivery import reconcile_delivery, resent_spool_points, spool_backlog
from roadtrace.schemas import SEND_LOG, SPOOL_RECORDS

T = datetime(2024, 1, 1, 12, 0, 0)


def _log(spark, rows):
    return spark.createDataFrame([(a, u, s, T.replace(minute=a), sent) for a, u, s, sent in rows], SEND_LOG)


def test_verdicts(spark):
    log = _log(spark, [(1, 9, 1, True), (1, 9, 2, True), (1, 9, 3, True),
                       (2, 8, 1, True), (2, 8, 2, False), (2, 8, 3, True)])
    got = {r.attempt_id: (r.read_count, r.sent_count, r.verdict) for r in reconcile_delivery(log).collect()}
    assert got == {1: (3, 3, "clear"), 2: (3, 2, "retain")}


def test_backlog_and_resent_points(spark):
    log = _log(spark, [(1, 8, 1, True), (1, 8, 2, False), (2, 8, 1, True), (2, 8, 2, True)])
    spool = spark.createDataFrame([(8, s, T, "{}") for s in (1, 2, 2, 3)], SPOOL_RECORDS)
    assert sorted((r.user_id, r.spool_seq) for r in spool_backlog(spool, log).collect()) == [(8, 3)]
    resent = resent_spool_points(log).collect()
    assert [(r.spool_seq, r.times_sent) for r in resent] == [(1, 2)]


def test_empty_spool_has_no_attempts(spark):
    log = _log(spark, [])
    assert reconcile_delivery(log).count() == 0


def test_offline_stretches_match_a_loop(spark, sf001):
    from roadtrace.operators.cleaning import clean_reports_by_device
    from roadtrace.operators.delivery import offline_stretches
    from roadtrace.sources.tables import read_table

    points = clean_reports_by_device(read_table(spark, sf001, "fix_reports"))
    expected = []
    for uid, group in points.toPandas().sort_values(["user_id", "seq"]).groupby("user_id"):
        run = []
        for row in list(group.itertuples()) + [None]:
            if row is not None and not row.online:
                run.append(row)
            elif run:
                expected.append((uid, run[0].seq, run[-1].seq, len(run), run[-1].timestamp - run[0].timestamp))
                run = []
    for width in (1 << 20, 16):
        got = sorted(tuple(r) for r in offline_stretches(points, bucket_width=width)
                     .select("user_id", "first_seq", "last_seq", "points", "seconds").collect())
        assert got == sorted(expected) and len(expected) > 0
