"""Point messages: golden JSON, rejected payloads and the decode/encode laws."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from roadtrace.schemas import MESSAGES
from roadtrace.sources.tables import read_table
from roadtrace.sources.wire import decode_points, decode_rejects, encode_points

# Made-up messages for the test, in the backend and the client JSON forms.
BACKEND = ('{"tripId":5150,"userId":187723572702975,"lat":47.25,"lon":-8.5,"altitude":412.5,"speed":13.75,'
           '"timestamp":1714557600}')
CLIENT = ('{"py/object": "fleet.Position", "tripId": 77, "lat": -33.125, "lon": 151.0625, '
          '"altitude": 0, "speed": 0, "timestamp": 1717236000, "userId": 20015998343868}')


def _messages(spark, payloads):
    rows = [(b"1", p if isinstance(p, bytes) or p is None else p.encode(), "points", 0, i, None, 0)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGES)


def test_golden_payloads_decode(spark):
    got = decode_points(_messages(spark, [BACKEND, CLIENT])).orderBy("offset").collect()
    assert (got[0].tripId, got[0].userId, got[0].lat, got[0].lon, got[0].timestamp) == (
        5150, 187723572702975, 47.25, -8.5, 1714557600)
    assert (got[1].tripId, got[1].userId, got[1].altitude, got[1].speed) == (77, 20015998343868, 0.0, 0.0)


# Made-up broken payloads for the test: each one must be rejected.
BAD = {
    "missing field": '{"tripId":1,"userId":2,"lat":1.0,"lon":2.0,"altitude":0.0,"speed":0.0}',
    "null field": '{"tripId":1,"userId":2,"lat":null,"lon":2.0,"altitude":0.0,"speed":0.0,"timestamp":3}',
    "quoted number": '{"tripId":"1","userId":2,"lat":1.0,"lon":2.0,"altitude":0.0,"speed":0.0,"timestamp":3}',
    "float id": '{"tripId":1.5,"userId":2,"lat":1.0,"lon":2.0,"altitude":0.0,"speed":0.0,"timestamp":3}',
    "nan": '{"tripId":1,"userId":2,"lat":NaN,"lon":2.0,"altitude":0.0,"speed":0.0,"timestamp":3}',
    "array": '[{"tripId":1,"userId":2,"lat":1.0,"lon":2.0,"altitude":0.0,"speed":0.0,"timestamp":3}]',
    "empty": "",
    "plain text": "hello queue",
    "cut off": '{"tripId":1,"userId":2,"lat":1.0,"lon":2.0,"alt',
    "invalid utf-8": b"\xff\xfe{",
}


@pytest.mark.parametrize("case", sorted(BAD))
def test_bad_payloads_are_rejected(spark, case):
    messages = _messages(spark, [BAD[case]])
    assert decode_points(messages).count() == 0
    rejects = decode_rejects(messages).collect()
    assert len(rejects) == 1 and rejects[0].reason


def test_trailing_text_and_second_object_are_ignored(spark):
    got = decode_points(_messages(spark, [BACKEND + " trailing", BACKEND + BACKEND])).collect()
    assert len(got) == 2


def test_every_message_is_decoded_or_rejected(spark, sf001):
    messages = read_table(spark, sf001, "messages")
    ok = decode_points(messages).select("topic", "partition", "offset")
    bad = decode_rejects(messages).select("topic", "partition", "offset")
    assert ok.join(bad, ["topic", "partition", "offset"]).count() == 0
    assert ok.count() + bad.count() == messages.count()


def test_encode_then_decode_returns_the_points(spark, sf0001):
    trips = read_table(spark, sf0001, "trips")
    encoded = encode_points(trips)
    as_messages = encoded.select("key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                                 F.col("id").alias("offset"), F.current_timestamp().alias("timestamp"),
                                 F.lit(0).alias("timestampType"))
    decoded = decode_points(as_messages).withColumnRenamed("offset", "id")
    expected = (trips.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("altitude").isNotNull()
                            & F.col("speed").isNotNull())
                .select("id", "tripId", "userId", F.col("lat").cast("double").alias("lat"),
                        F.col("lon").cast("double").alias("lon"), "altitude", "speed",
                        F.unix_seconds("ts").alias("timestamp")))
    got = decoded.select(*expected.columns)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    first = json.loads(encoded.first().value.decode())
    assert list(first) == ["tripId", "userId", "lat", "lon", "altitude", "speed", "timestamp"]


def test_other_record_types_decode_with_their_fields(spark):
    fields = {"userId": "integer", "online": "boolean", "note": "string"}
    messages = _messages(spark, ['{"userId": 7, "online": true, "note": "ok"}', '{"userId": 7, "online": "yes"}'])
    got = decode_points(messages, fields=fields).collect()
    assert [(r.userId, r.online, r.note) for r in got] == [(7, True, "ok")]
    assert decode_rejects(messages, fields=fields).count() == 1
