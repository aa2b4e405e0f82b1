"""Time helpers that give the same result whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_wall_clock(ts: Column, zone: str) -> Column:
    """The wall-clock time of instant ``ts`` in ``zone``, as ``timestamp_ntz``."""
    return F.convert_timezone(None, F.lit(zone), ts.cast("timestamp_ntz"))


def local_text(ts: Column, zone: str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format instant ``ts`` as local text of ``zone`` (daylight saving applied)."""
    return F.date_format(local_wall_clock(ts, zone), pattern)


#: A date and time of ISO 8601 with its offset from UTC.
ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"


def utc_floor(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts`` (UTC aligned)."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)) * F.lit(seconds))


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_text(ts: Column, pattern: str) -> Column:
    """Format ``ts`` in UTC."""
    return local_text(ts, "UTC", pattern)


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to timestamp; values out of the timestamp range give null."""
    in_range = ms.between(F.lit(-62135596800000), F.lit(253402300799999))
    return F.when(in_range, F.timestamp_millis(ms))


def seconds_to_timestamp(s: Column) -> Column:
    in_range = s.between(F.lit(-62135596800), F.lit(253402300799))
    return F.when(in_range, F.timestamp_seconds(s))


def micros_to_timestamp(us: Column) -> Column:
    in_range = us.between(F.lit(-62135596800000000), F.lit(253402300799999999))
    return F.when(in_range, F.timestamp_micros(us))
