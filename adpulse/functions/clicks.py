"""Expressions for the click wire format and its time labels.

A wire line is ``<event epoch ms> <area> <city> <userid> <adid>`` with
single spaces.  Trailing spaces are dropped, the rest is split at every
single space (so a doubled space yields an empty field), and fields after
the fifth are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000

# An optional minus sign and ASCII digits, the whole field.
_INTEGER_FIELD = r"\A-?[0-9]+\z"

# Day numbers that render as yyyy-MM-dd (years 1 to 9999).
_MIN_UNIX_DAY = -719_162
_MAX_UNIX_DAY = 2_932_896


def wire_fields(value: Column) -> Column:
    """The line split at single spaces after dropping trailing spaces."""
    return F.split(F.rtrim(value), " ", -1)


def event_ms(fields: Column) -> Column:
    """Field 1 as a 64-bit integer, or null when it is not a plain integer
    or does not fit."""
    first = F.get(fields, 0)
    return F.when(first.rlike(_INTEGER_FIELD), first.try_cast("bigint"))


def reject_reason(value: Column) -> Column:
    """Why a wire line cannot be parsed: 'null', 'short', 'bad_time', or
    null for a valid line."""
    fields = wire_fields(value)
    return (F.when(value.isNull(), F.lit("null"))
            .when(F.size(fields) < 5, F.lit("short"))
            .when(event_ms(fields).isNull(), F.lit("bad_time")))


def is_valid(value: Column) -> Column:
    """True when the line has at least five fields and an integer time."""
    fields = wire_fields(value)
    return value.isNotNull() & (F.size(fields) >= 5) & event_ms(fields).isNotNull()


def parsed_columns(value: Column) -> list[Column]:
    """ts_ms, area, city, userid and adid taken from a wire line."""
    fields = wire_fields(value)
    return [
        event_ms(fields).alias("ts_ms"),
        F.get(fields, 1).alias("area"),
        F.get(fields, 2).alias("city"),
        F.get(fields, 3).alias("userid"),
        F.get(fields, 4).alias("adid"),
    ]


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, truncated."""
    return F.unix_millis(ts.cast("timestamp"))


def utc_day(ms: Column) -> Column:
    """The UTC calendar date of epoch milliseconds as yyyy-MM-dd.

    Computed from the day number, so it does not depend on the session
    time zone.
    """
    day = F.floor(ms / F.lit(MS_PER_DAY))
    return F.when(day.between(_MIN_UNIX_DAY, _MAX_UNIX_DAY),
                  F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"))


def utc_minute_label(ms: Column) -> Column:
    """The UTC hour and minute of epoch milliseconds as HH:mm, no date.

    Milliseconds are truncated toward the start of the minute.
    """
    minute_of_day = F.floor(F.pmod(ms, F.lit(MS_PER_DAY)) / F.lit(MS_PER_MINUTE))
    return F.concat(F.lpad((minute_of_day / 60).cast("int").cast("string"), 2, "0"),
                    F.lit(":"),
                    F.lpad(F.pmod(minute_of_day, F.lit(60)).cast("string"), 2, "0"))


# Epoch milliseconds that render as timestamps (years 1 to 9999).
_MIN_MS = _MIN_UNIX_DAY * MS_PER_DAY
_MAX_MS = (_MAX_UNIX_DAY + 1) * MS_PER_DAY - 1


def floor_to(ms: Column, unit_ms: int) -> Column:
    """Epoch milliseconds rounded down to a multiple of ``unit_ms``, in
    exact integer arithmetic."""
    return ms - F.pmod(ms, F.lit(unit_ms))


def period_start(ms: Column, unit_ms: int) -> Column:
    """The start of the ``unit_ms`` period holding epoch milliseconds ``ms``
    as a timestamp, or null outside years 1-9999 (an event time may be any
    64-bit integer); the range is checked before any arithmetic."""
    return F.when(ms.between(_MIN_MS, _MAX_MS), F.timestamp_millis(floor_to(ms, unit_ms)))


def arrival_batch(arrival_ms: Column, batch_ms: int) -> Column:
    """The arrival batch number: floor(arrival_ms / batch_ms)."""
    return F.floor(arrival_ms / F.lit(batch_ms)).cast("bigint")
