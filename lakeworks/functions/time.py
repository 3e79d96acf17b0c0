"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed seconds from ``start`` to ``end`` (fractional, may be negative)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / 1_000_000


def duration_hours(start: Column | str, end: Column | str) -> Column:
    """Elapsed hours: the difference in seconds divided by 3600."""
    return seconds_between(start, end) / 3600


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Elapsed minutes: the difference in seconds divided by 60."""
    return seconds_between(start, end) / 60


def truncate(unit: str, c: Column | str) -> Column:
    """A time without zone truncated to ``unit`` ('hour', 'day', 'month', ...), still without zone.

    ``date_trunc`` returns a zoned timestamp; truncating in the session zone
    and converting back in the same zone keeps the wall-clock value.
    """
    return F.date_trunc(unit, _col(c)).cast("timestamp_ntz")


def micros_to_wallclock(c: Column | str) -> Column:
    """Microseconds since the epoch as a time without zone (the UTC wall clock)."""
    return F.timestamp_add("MICROSECOND", _col(c), _epoch())


def millis_to_instant(c: Column | str) -> Column:
    """Milliseconds since the epoch as an instant."""
    return F.timestamp_millis(_col(c))


def utc_wallclock(c: Column | str) -> Column:
    """An instant as its UTC wall-clock time, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c).cast("timestamp")), _epoch())


def format_utc(c: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """An instant printed as UTC text."""
    return F.date_format(utc_wallclock(c), fmt)


def format_epoch(seconds: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Epoch seconds printed as UTC text."""
    return F.date_format(F.timestamp_add("SECOND", _col(seconds), _epoch()), fmt)


def day_start(day: str) -> Column:
    return F.lit(day).cast("date").cast("timestamp_ntz")


def in_day(c: Column | str, day: str) -> Column:
    """``c`` lies in ``[day 00:00, day+1 00:00)``: a bare range the Parquet scan can push down."""
    start = F.lit(f"{day} 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{_next_day(day)} 00:00:00").cast("timestamp_ntz")
    return (_col(c) >= start) & (_col(c) < end)


def _next_day(day: str) -> str:
    import datetime as _dt

    return (_dt.date.fromisoformat(day) + _dt.timedelta(days=1)).isoformat()


def parse_timestamp(c: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss", strict: bool = False) -> Column:
    """Text to a time without zone; unparsable text is null unless ``strict``.

    The lenient form parses in the session zone and converts back in the same
    zone, which returns the text's own wall-clock time.
    """
    if strict:
        return F.to_timestamp_ntz(_col(c), F.lit(fmt))
    return F.try_to_timestamp(_col(c), F.lit(fmt)).cast("timestamp_ntz")


def date_parts(c: Column | str) -> dict[str, Column]:
    """Calendar date, day of month and truncations to hour, day and month."""
    return {
        "date": F.to_date(_col(c)), "day_of_month": F.dayofmonth(_col(c)),
        "hour_start": truncate("hour", c), "day_start": truncate("day", c),
        "month_start": truncate("month", c),
    }
