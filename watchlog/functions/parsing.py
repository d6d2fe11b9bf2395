"""Typing of the raw text fields: usage, event time, local time and hour of day.

All functions take and return Columns and stay inside Spark's generated code;
nothing here depends on the session time zone or on ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import LOCAL_OFFSET_MINUTES

# A plain decimal number: optional sign, digits with optional fraction (or a
# fraction alone), optional exponent, nothing around it.
USAGE_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Event time text: date, 'T' or one space, time, optional fraction of 1-9
# digits, optional 'Z' or +HH:MM / -HH:MM offset.
EVENT_TIME_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})"
    r"(\.[0-9]{1,9})?(Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])?\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_usage(value: Column | str) -> Column:
    """Usage text to double; null for anything that is not a plain number.

    ``try_cast`` alone would accept surrounding spaces, ``NaN``, ``Infinity``
    and suffixes such as ``1d``, so the text is checked against a strict number
    pattern first.
    """
    v = _col(value)
    return F.when(v.rlike(USAGE_NUMBER_PATTERN), v.try_cast("double")).cast("double")


def parse_event_time(ts: Column | str) -> Column:
    """Event time text to a UTC ``timestamp_ntz``; null when the text is not a valid time.

    Text without a suffix, or with ``Z``, is UTC; an offset is converted to UTC.
    Fractions keep microseconds and further digits are cut.  The date and time
    must be real (no month 13, no hour 24).
    """
    t = _col(ts)
    # Once the strict pattern matched, every part sits at a fixed place: date in
    # characters 1-10, time in 12-19, then an optional fraction and suffix.
    matched = t.rlike(EVENT_TIME_PATTERN)
    base = F.concat(F.substring(t, 1, 10), F.lit(" "), F.substring(t, 12, 8)).try_cast("timestamp_ntz")
    fraction = F.when(F.substring(t, 20, 1) == ".", F.regexp_extract(t, r"^.{19}\.([0-9]{1,6})", 1))
    micros = F.coalesce(F.rpad(fraction, 6, "0").cast("int"), F.lit(0))
    sign = F.substring(t, -6, 1)
    offset_minutes = F.when(
        sign.isin("+", "-"),
        (F.substring(t, -5, 2).cast("int") * 60 + F.substring(t, -2, 2).cast("int"))
        * F.when(sign == "-", F.lit(-1)).otherwise(F.lit(1)),
    ).otherwise(F.lit(0))
    utc = F.timestamp_add("MINUTE", -offset_minutes, F.timestamp_add("MICROSECOND", micros, base))
    return F.when(matched, utc)


def shift_to_local_time(event_time: Column | str, offset_minutes: int = LOCAL_OFFSET_MINUTES) -> Column:
    """UTC time to viewers' local time by a fixed offset; no calendar rules apply."""
    return F.timestamp_add("MINUTE", F.lit(offset_minutes), _col(event_time))


def hour_segment(local_time: Column | str) -> Column:
    """Hour of day, 0-23, of a local time."""
    return F.hour(_col(local_time)).cast("int")


def local_hour_of(ts_text: Column | str, offset_minutes: int = LOCAL_OFFSET_MINUTES) -> Column:
    """Local hour of day straight from the raw time text."""
    return hour_segment(shift_to_local_time(parse_event_time(ts_text), offset_minutes))
