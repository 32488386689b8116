"""Queue messages: point <-> keyed JSON message.

A point on the wire is a JSON object with the seven fields ``tripId,
userId, lat, lon, altitude, speed, timestamp``; ``timestamp`` is epoch
seconds and passes through unchanged.  The message key is the device id
as decimal text.  Decoding accepts the backend form and the client form
(extra keys such as ``py/object`` and any key order) and rejects every
message that lacks a field, has a null, or has a value of the wrong JSON
type.  ``decode_points`` and ``decode_rejects`` split the input exactly.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtrace.functions.once import with_columns_once
from roadtrace.functions.jsontypes import (
    INTEGER, NUMBER, has_type, parse_variant_fields, typed_value, with_token_types,
)

POINT_FIELDS = {
    "tripId": INTEGER, "userId": INTEGER, "lat": NUMBER, "lon": NUMBER,
    "altitude": NUMBER, "speed": NUMBER, "timestamp": INTEGER,
}
POSITION_COLUMNS = ("topic", "partition", "offset")


def _checked(messages: DataFrame, text: Column, fields: Mapping[str, str] = POINT_FIELDS) -> DataFrame:
    df = with_columns_once(messages, {"__v": parse_variant_fields(text, fields)})
    df = with_token_types(df, fields)
    kinds = {name: F.col(f"__k_{name}") for name in fields}
    problem = F.when(text.isNull() | (F.trim(text) == ""), F.lit("empty payload"))
    problem = problem.when(F.col("__v").isNull(), F.lit("not a JSON object"))
    no_field = F.lit(True)
    for n in fields:
        no_field = no_field & kinds[n].isNull()
    problem = problem.when(no_field, F.lit("malformed JSON, not an object, or no point fields"))
    for name, wanted in fields.items():
        k = kinds[name]
        problem = (problem.when(k.isNull(), F.lit(f"missing {name}"))
                   .when(k == "null", F.lit(f"null {name}"))
                   .when(~has_type(k, wanted), F.concat(F.lit(f"{name} is "), k, F.lit(f", expected {wanted}"))))
    return df.withColumn("__problem", problem)


def decode_messages(messages: DataFrame, fields: Mapping[str, str] = POINT_FIELDS) -> DataFrame:
    """All messages with ``__problem`` (null when accepted) and the typed fields.

    ``fields`` maps each required key to its JSON kind (``integer``,
    ``number``, ``string``, ``boolean``); the point's seven fields by default.
    """
    text = F.col("value").cast("string")
    df = _checked(messages, text, fields)
    values = {name: typed_value(F.col(f"__v.`{name}`"), wanted) for name, wanted in fields.items()}
    return df.withColumns(values)


def decode_points(messages: DataFrame, keep: tuple[str, ...] = POSITION_COLUMNS,
                  fields: Mapping[str, str] = POINT_FIELDS) -> DataFrame:
    """One record per accepted message (a point by default), with the message's queue position."""
    df = decode_messages(messages, fields)
    return df.where(F.col("__problem").isNull()).select(*keep, *fields)


def decode_rejects(messages: DataFrame, keep: tuple[str, ...] = POSITION_COLUMNS,
                   fields: Mapping[str, str] = POINT_FIELDS) -> DataFrame:
    """One row per rejected message: queue position, payload text and reason."""
    df = _checked(messages, F.col("value").cast("string"), fields)
    payload = F.make_valid_utf8(F.col("value").cast("string"))
    return df.where(F.col("__problem").isNotNull()).select(*keep, payload.alias("payload"),
                                                             F.col("__problem").alias("reason"))


def point_json(trip_id: Column, user_id: Column, lat: Column, lon: Column, altitude: Column, speed: Column,
               timestamp: Column) -> Column:
    """Compact backend JSON of a point, keys in wire order."""
    return F.to_json(F.struct(trip_id.alias("tripId"), user_id.alias("userId"), lat.alias("lat"),
                              lon.alias("lon"), altitude.alias("altitude"), speed.alias("speed"),
                              timestamp.alias("timestamp")))


def encode_points(trips: DataFrame) -> DataFrame:
    """Stored points as messages: ``id, key, value`` (UTF-8 bytes); rows with a null value are skipped."""
    complete = trips.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                           & F.col("altitude").isNotNull() & F.col("speed").isNotNull())
    value = point_json(F.col("tripId"), F.col("userId"), F.col("lat"), F.col("lon"), F.col("altitude"),
                       F.col("speed"), F.unix_seconds("ts"))
    return complete.select("id", F.col("userId").cast("string").cast("binary").alias("key"),
                           value.cast("binary").alias("value"))


def points_to_messages(points: DataFrame) -> DataFrame:
    """Clean points (snake_case) to ``key, value`` text columns, keyed by device."""
    value = point_json(F.col("trip_id"), F.col("user_id"), F.col("lat"), F.col("lon"), F.col("altitude"),
                       F.col("speed"), F.col("timestamp"))
    return points.withColumns({"key": F.col("user_id").cast("string"), "value": value})
