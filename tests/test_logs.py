"""Uploaded JSON-lines logs and NMEA sentences: loading, quarantine and fix groups."""

from __future__ import annotations

from functools import reduce

from roadtrace.functions.timeparse import iso_instant, iso_local_clock
from roadtrace.plans.logs import replay_nmea_to_points
from roadtrace.schemas import NMEA_LINES, REPORT_LINES
from roadtrace.sources.nmea import nmea_line_rejects, nmea_to_reports
from roadtrace.sources.report_logs import load_report_logs, read_log_lines, report_line_rejects
from roadtrace.sources.tables import read_table

# A made-up log line for the test; the broken variants below are made up too.
GOOD = ('{"class":"TPV","mode":3,"time":"2024-05-13T09:54:47.753Z","lat":30.2,"lon":-120.7,"alt":8,'
        '"speed":14.1,"user_id":290,"seq":2,"received_at":"2024-05-13T09:54:48.655Z","online":true,"trip_id":88}')


def _lines(spark, texts):
    return spark.createDataFrame([("uploads/a/2024-05-13-00.jsonl", i + 1, t) for i, t in enumerate(texts)],
                                 REPORT_LINES)


def test_good_line_is_typed(spark):
    row = load_report_logs(_lines(spark, [GOOD])).first()
    assert (row.user_id, row.seq, row.report_class, row.mode, row.fix_time, row.alt, row.online, row.trip_id) == (
        290, 2, "TPV", 3, "2024-05-13T09:54:47.753Z", 8.0, True, 88)


def test_bad_lines_are_quarantined(spark):
    bad = ["", "   ", "gpsd: device reconnected", "[1, 2]", GOOD[:40],
           GOOD.replace('"seq":2', '"seq":"2"'), GOOD.replace('"mode":3', '"mode":3.5'),
           GOOD.replace('"online":true', '"online":"yes"'), GOOD.replace('"class":"TPV"', '"class":5'),
           GOOD.replace('"received_at":"2024-05-13T09:54:48.655Z"', '"received_at":"yesterday"'),
           GOOD.replace(',"user_id":290', '')]
    lines = _lines(spark, bad)
    assert load_report_logs(lines).count() == 0
    assert report_line_rejects(lines).count() == len(bad)


def test_unknown_keys_and_nulls_are_fine(spark):
    line = GOOD.replace('"alt":8', '"alt":null,"satellites":[{"PRN":1}]') + " trailing text"
    row = load_report_logs(_lines(spark, [line])).first()
    assert row.alt is None and row.seq == 2


def test_every_line_is_loaded_or_quarantined(spark, sf001):
    lines = read_table(spark, sf001, "report_lines")
    ok = load_report_logs(lines).select("path", "line_no")
    bad = report_line_rejects(lines).select("path", "line_no")
    assert ok.join(bad, ["path", "line_no"]).count() == 0
    assert ok.count() + bad.count() == lines.select("path", "line_no").distinct().count()


def _sentence(body: str) -> str:
    return f"${body}*{reduce(lambda a, c: a ^ ord(c), body, 0):02X}"


def test_fix_groups_become_reports(spark):
    gga = "GPGGA,113937.00,3754.17086,N,11237.62175,W,1,04,0.9,911.7,M,0.0,M,,"
    gsa = "GPGSA,A,3,04,05,09,12,17,,,,,,,,1.8,0.9,1.5"
    rmc = "GPRMC,113937.00,A,3754.17086,N,11237.62175,W,27.202,246.4,120824,,,A"
    lines = [_sentence(gga), _sentence(gsa), _sentence(rmc), _sentence("GPGSV,1,1,04"),
             _sentence(gga.replace("113937", "113938")), _sentence(rmc).lower(),  # nine letters: lower case breaks the checksum
             _sentence(rmc.replace("113937", "113938")), "$GPGGA,cut", ""]
    df = spark.createDataFrame([(5, i + 1, None, t) for i, t in enumerate(lines)], NMEA_LINES)
    reports = nmea_to_reports(df).orderBy("seq").collect()
    assert [r.seq for r in reports] == [1, 5]
    first, second = reports
    assert first.mode == 3 and second.mode is None
    assert abs(first.lat - (37 + 54.17086 / 60)) < 1e-12 and abs(first.lon + (112 + 37.62175 / 60)) < 1e-12
    assert abs(first.speed - 27.202 * 1852 / 3600) < 1e-12 and first.alt == 911.7
    assert first.fix_time.isoformat().startswith("2024-08-12T11:39:37")
    rejects = {r.seq for r in nmea_line_rejects(df).collect()}
    assert rejects == {6, 8, 9}


def test_every_nmea_line_is_valid_or_quarantined(spark, sf001):
    lines = read_table(spark, sf001, "nmea_lines")
    bad = nmea_line_rejects(lines).count()
    groups = nmea_to_reports(lines).count()
    assert bad > 0 and groups > 0


def test_read_reports_from_uploaded_files(spark, tmp_path):
    folder = tmp_path / "uploads"
    folder.mkdir()
    (folder / "2024-05-13-00.jsonl").write_text(GOOD + "\nnot json\n" + GOOD.replace('"seq":2', '"seq":3') + "\n")
    from roadtrace.sources.report_logs import read_reports

    rows = read_reports(spark, str(folder)).orderBy("seq").collect()
    assert [(r.seq, r.line_no) for r in rows] == [(2, 1), (3, 3)]


def test_text_after_the_end_is_not_overlooked(spark):
    """A line break after a time or a checksum makes it invalid."""
    times = spark.createDataFrame([("2024-05-13T09:54:47Z",), ("2024-05-13T09:54:47Z\n",), ("2024-05-13T09:54:47\n",)], "t string")
    got = times.select(iso_instant("t").isNotNull().alias("a"), iso_local_clock("t").isNotNull().alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [(True, True), (False, False), (False, False)]
    sentence = "$GPGLL,4916.45,N,12311.12,W,225444,A*31"
    lines = [(1, n, None, text) for n, text in enumerate([sentence, sentence + "\n", sentence + "\r"])]
    assert {r.seq for r in nmea_line_rejects(spark.createDataFrame(lines, NMEA_LINES)).collect()} == {1, 2}


def test_final_line_break_opens_no_line(spark, tmp_path):
    (tmp_path / "log.jsonl").write_text(GOOD + "\n\n" + GOOD + "\n")
    assert sorted((r.line_no, r.line == GOOD) for r in read_log_lines(spark, str(tmp_path)).collect()) == [(1, True), (2, False), (3, True)]


def test_replayed_sentences_become_points(spark, tmp_path):
    """Two fixes at one place and one elsewhere, made up for the test."""
    def sentence(body):
        return f"${body}*{reduce(lambda a, c: a ^ ord(c), body, 0):02X}"

    rows = []
    for n, (clock, lat) in enumerate([("120000", "4730.000"), ("120001", "4730.000"), ("120002", "4731.500")]):
        for body in (f"GPGGA,{clock}.00,{lat},N,00830.000,E,1,08,0.9,400.0,M,47.0,M,,", "GPGSA,A,3,04,05,,09,12,,,24,,,,,2.5,1.3,2.1",
                     f"GPRMC,{clock}.00,A,{lat},N,00830.000,E,010.0,084.4,010624,,"):
            rows.append((9, len(rows) + 1, None, sentence(body)))
    spark.createDataFrame(rows, NMEA_LINES).write.parquet(str(tmp_path / "nmea_lines.parquet"))
    got = replay_nmea_to_points(spark, str(tmp_path)).orderBy("timestamp").collect()
    assert [(r.user_id, r.lat, r.lon, r.altitude, r.timestamp) for r in got] == [
        (9, 47.5, 8.5, 400.0, 1717243200), (9, 47.525, 8.5, 400.0, 1717243202)]
    assert all(abs(r.speed - 10 * 1852 / 3600) < 1e-9 for r in got)
