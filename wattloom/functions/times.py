"""Date and time column expressions.

These operate on epoch microseconds, so they are independent of the session and system time zones.
An *instant* is a ``timestamp``; a *wall-clock* time is a ``timestamp_ntz``.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    format_string,
    from_utc_timestamp,
    lit,
    overlay,
    pmod,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_timestamp,
    when,
)

from wattloom.domain import DAY, HOUR, LOCAL_ZONE, NIGHT_LENGTH, NIGHT_START, TimeWindow
from wattloom.functions.columns import ColumnLike, all_of, as_column, map_lookup

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_ISO_DATETIME_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?+"
_ISO_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_ISO_SEPARATORS = {5: b"-", 8: b"-", 11: b"T", 14: b":", 17: b":"}
# UTC, plus the standard and daylight saving offsets of the market's states.
_COMMON_OFFSET_MINUTES = {
    "+10:00": 600,
    "+00:00": 0,
    "Z": 0,
    "": 0,
    "+11:00": 660,
    "+09:30": 570,
    "+10:30": 630,
}


def to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def instant(dt: datetime) -> Column:
    """Return a timestamp literal; ``dt`` must be timezone-aware."""
    return timestamp_micros(lit(to_microseconds(dt - _EPOCH)))


def _parse_timestamp_general(text: Column) -> Column:
    with_offset = when(
        text.rlike(rf"{_ISO_DATETIME_PATTERN}{_ISO_OFFSET_PATTERN}\z"), text
    ).when(text.rlike(rf"{_ISO_DATETIME_PATTERN}\z"), concat(text, lit("Z")))
    return with_offset.try_cast("timestamp")


def _parse_timestamp_fast(text: Column) -> Column:
    """Parse whole-second timestamps with common offsets without a regex or zone lookup; return null otherwise.

    The cast validates the digits and the date but accepts other field widths, so those are checked separately.
    """
    raw = text.cast("binary")
    has_iso_layout = all_of(
        raw.substr(pos, 1) == separator for pos, separator in _ISO_SEPARATORS.items()
    )
    seconds = unix_timestamp(raw.substr(1, 19).cast("string").try_cast("timestamp_ntz"))
    offset = map_lookup(raw.substr(20, 7).cast("string"), _COMMON_OFFSET_MINUTES)
    return when(
        has_iso_layout & raw.substr(19, 1).between(b"0", b"9"),
        timestamp_seconds(seconds - 60 * offset),
    )


def parse_instant(text: ColumnLike) -> Column:
    """Parse a strict ISO-8601 timestamp, assuming UTC if it has no offset. Return null for invalid input."""
    return coalesce(
        _parse_timestamp_fast(as_column(text)),
        _parse_timestamp_general(as_column(text)),
    )


def within(time: ColumnLike, window: TimeWindow) -> Column:
    time = as_column(time)
    return (time >= instant(window.start)) & (time < instant(window.end))


def shift_timestamp(time: ColumnLike, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(time) + to_microseconds(offset))


def elapsed(start: ColumnLike, end: ColumnLike, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` as a fractional number of units."""
    return (unix_micros(end) - unix_micros(start)) / to_microseconds(unit)


def period_offset_micros(time: ColumnLike, period: timedelta) -> Column:
    """Return the microseconds since the start of the epoch-aligned period."""
    return pmod(unix_micros(time), lit(to_microseconds(period)))


def period_start(time: ColumnLike, period: timedelta) -> Column:
    return timestamp_micros(unix_micros(time) - period_offset_micros(time, period))


def period_index(time: ColumnLike, period: timedelta) -> Column:
    """Return the number of whole periods since the epoch."""
    return call_function(
        "div",
        unix_micros(time) - period_offset_micros(time, period),
        lit(to_microseconds(period)),
    )


def slot_of_day(time: ColumnLike, slot_duration: timedelta) -> Column:
    """Return the zero-based index of the timestamp's slot within the UTC day."""
    return (period_offset_micros(time, DAY) / to_microseconds(slot_duration)).cast(
        "int"
    )


def utc_date(time: ColumnLike) -> Column:
    return date_from_unix_date(period_index(time, DAY))


def to_utc_ntz(time: ColumnLike) -> Column:
    return timestamp_add(
        "MICROSECOND", unix_micros(time), expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def to_local(time: ColumnLike) -> Column:
    """Shift a timestamp by the local UTC offset so that the UTC helpers return local wall-clock values."""
    return from_utc_timestamp(time, LOCAL_ZONE)


def local_clock(time: ColumnLike) -> Column:
    return to_utc_ntz(to_local(time))


def local_date(time: ColumnLike) -> Column:
    return utc_date(to_local(time))


def local_hour(time: ColumnLike) -> Column:
    return slot_of_day(to_local(time), HOUR)


def night_index(time: ColumnLike) -> Column:
    """Return the local date on which the most recent night began, as days since the epoch."""
    return period_index(shift_timestamp(to_local(time), -NIGHT_START), DAY)


def is_night(time: ColumnLike) -> Column:
    return period_offset_micros(
        shift_timestamp(to_local(time), -NIGHT_START), DAY
    ) < to_microseconds(NIGHT_LENGTH)


def format_iso_seconds(time: ColumnLike) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS`` in UTC."""
    return overlay(substring(to_utc_ntz(time).cast("string"), 1, 19), lit("T"), 11)


def iso_text(time: ColumnLike) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS+00:00``, including six-digit microseconds if non-zero."""
    micros = period_offset_micros(time, timedelta(seconds=1))
    fraction = when(micros == 0, "").otherwise(format_string(".%06d", micros))
    return concat(format_iso_seconds(time), fraction, lit("+00:00"))
