"""UTC time arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Options for `to_json` and `from_json` that preserve microsecond timestamp precision.
EXACT_JSON_TIME = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // MICROSECOND


def to_duration_string(duration: timedelta) -> str:
    """Format `duration` as an interval string for Spark windows, watermarks and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def instant(dt: datetime | None) -> Column:
    """Return `dt` as a timestamp literal."""
    return F.lit(dt and as_utc(dt)).cast("timestamp")


def floor_datetime(dt: datetime, interval: timedelta) -> datetime:
    """Round `dt` down to the start of its epoch-aligned window of length `interval`."""
    return EPOCH + (as_utc(dt) - EPOCH) // interval * interval


def floor_time(ts: Column | str, interval: timedelta) -> Column:
    """Round `ts` down to the start of its epoch-aligned window of length `interval`."""
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(interval)))
    )


def shift_time(ts: Column | str, offset: timedelta) -> Column:
    """Shift `ts` by `offset`, which may be negative."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(offset))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from `start` to `end`, including the fractional part."""
    return micros_between(start, end) / to_micros(SECOND)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from `start` to `end` after truncating both to whole seconds."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of `ts`."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / (DAY // SECOND)).cast("int")
    )


def in_range(ts_col: str, start: datetime | None, end: datetime | None) -> Column:
    """Build the predicate `start <= ts_col < end`. A bound of None leaves that side unbounded."""
    after_start = F.col(ts_col) >= instant(start) if start else F.lit(True)
    return after_start & (F.col(ts_col) < instant(end)) if end else after_start


def get_time_bounds(
    df: DataFrame, ts_col: str = "ts"
) -> tuple[datetime | None, datetime | None]:
    """Return the minimum and maximum of `ts_col` in UTC, or `(None, None)` if `df` is empty."""
    bounds = df.agg(F.unix_micros(F.min(ts_col)), F.unix_micros(F.max(ts_col))).first()
    min_ts, max_ts = (
        None if bound is None else EPOCH + bound * MICROSECOND for bound in bounds
    )
    return min_ts, max_ts
