"""Calendar fields, elapsed time and zone conversion as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English weekday names, Monday first (Spark's weekday(): Monday = 0).
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def calendar_fields(ts: Column | str, prefix: str = "") -> dict[str, Column]:
    """Date, year, month, hour, day of year and weekday (Monday = 0) of a timestamp."""
    t = _c(ts)
    return {
        f"{prefix}txn_date" if prefix == "" else f"{prefix}date": F.to_date(t),
        f"{prefix}year": F.year(t),
        f"{prefix}month": F.month(t),
        f"{prefix}hour": F.hour(t),
        f"{prefix}day_of_year": F.dayofyear(t),
        f"{prefix}weekday": F.weekday(t),
    }


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Fractional days from ``start`` to ``end`` (timestamps), negative when reversed."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)) / F.lit(86400e6)


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Fractional hours between two zone-less times, whatever the session's time zone and its summer time."""
    seconds = (_c(end) - _c(start)).cast("interval second").cast("decimal(18,6)")
    return seconds.cast("double") / 3600


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Whole calendar days from date ``start`` to date ``end``."""
    return F.datediff(_c(end), _c(start))


def localize(ts_utc: Column | str, zone: Column | str) -> Column:
    """Wall-clock time in each row's own zone, from a zone-less UTC time."""
    z = _c(zone)
    return F.convert_timezone(F.lit("UTC"), z, _c(ts_utc))


def normalize_weekday(col: Column | str) -> Column:
    """Trim a weekday name and capitalize it (' monday ' -> 'Monday')."""
    return F.initcap(F.lower(F.trim(_c(col))))
