"""Strict ISO-8601 date-time parsing as Spark column expressions.

Accepted form: ``YYYY-MM-DDThh:mm:ss``, an optional fraction, then an
optional ``Z`` or ``+hh:mm`` / ``-hh:mm`` offset.  Anything else, including
impossible dates and hours, parses to null rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` is the very end: ``$`` would also match before a final line break.  Hours 00-23, minutes and seconds 00-59; the calendar date is checked by the cast.
ISO_DATE_TIME = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
                 r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z")
ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_instant(text) -> Column:
    """The instant written in ``text``; text without an offset is UTC."""
    text = _col(text)
    zoned = F.when(text.rlike(ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATE_TIME), zoned.try_cast("timestamp"))


def iso_local_clock(text) -> Column:
    """The local clock time written in ``text``, any offset dropped (timestamp_ntz)."""
    text = _col(text)
    local = F.regexp_replace(text, ZONE_SUFFIX, "")
    return F.when(text.rlike(ISO_DATE_TIME), local.try_cast("timestamp_ntz"))


def epoch_seconds_floor(ts) -> Column:
    """Whole epoch seconds of a timestamp, rounded down (Spark floors, also before 1970)."""
    return F.unix_seconds(_col(ts))


def micros_between(later, earlier) -> Column:
    """``later - earlier`` in microseconds."""
    return F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
