"""Time expressions: post event time, calendar buckets, zones and archive slots.

The session zone is UTC (see ``mentionflow.config``), so ``date_trunc`` cuts
UTC periods.  Truncation in another zone moves the instant to that zone's wall
clock, truncates, and moves it back.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Post times look like "Sat Nov 05 03:26:06 +0000 2016".  Spark refuses the
# day-of-week letter when parsing, so the day name is checked by pattern and the
# rest parsed; names match in any case and the offset is applied.
POST_TIME_FORMAT = "MMM d HH:mm:ss Z yyyy"
DAY_NAME_PREFIX = r"(?i)^(mon|tue|wed|thu|fri|sat|sun) "

# Bar times are wall-clock "yyyy-MM-dd H:m:s" with one or two digits for the
# clock fields.
BAR_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{1,2}:\d{1,2}:\d{1,2}$"
BAR_TIME_FORMAT = "yyyy-MM-dd H:m:s"

PACIFIC = "America/Los_Angeles"
EASTERN = "America/New_York"

# Calendar grains and the date_trunc unit for each.
GRAIN_UNITS = {
    "second": "second",
    "minute": "minute",
    "hour": "hour",
    "day": "day",
    "week": "week",
    "month": "month",
    "year": "year",
}

# Calendar parts reported for each grain (ISO week reports year-of-week and week).
GRAIN_PARTS = {
    "year": ["year"],
    "month": ["year", "month"],
    "day": ["year", "month", "day"],
    "hour": ["year", "month", "day", "hour"],
    "minute": ["year", "month", "day", "hour", "minute"],
    "second": ["year", "month", "day", "hour", "minute", "second"],
}


def check_grain(grain: str) -> str:
    if grain not in GRAIN_UNITS:
        raise ValueError(f"unknown grain {grain!r}; expected one of {sorted(GRAIN_UNITS)}")
    return grain


def post_time(created_at: Column) -> Column:
    """UTC instant of a post's created_at, or null when it does not parse."""
    parsed = F.try_to_timestamp(F.substr(created_at, F.lit(5)), F.lit(POST_TIME_FORMAT))
    return F.when(created_at.rlike(DAY_NAME_PREFIX), parsed)


def bucket_start(ts: Column, grain: str) -> Column:
    """Start of the UTC calendar period holding ``ts``; weeks start on Monday."""
    return F.date_trunc(GRAIN_UNITS[check_grain(grain)], ts)


def bucket_start_in_zone(ts: Column, grain: str, zone: str) -> Column:
    """Start, as an instant, of the calendar period of ``zone`` holding ``ts``."""
    local = F.from_utc_timestamp(ts, zone)
    start = F.date_trunc(GRAIN_UNITS[check_grain(grain)], local)
    if grain in ("second", "minute", "hour"):  # the hour that clocks repeat has two starts
        return ts - (local - start)
    return F.to_utc_timestamp(start, zone)


def calendar_parts(bucket: Column, grain: str) -> dict[str, Column]:
    """Integer parts of a bucket start as far as the grain reaches; finer parts null."""
    extract = {
        "year": F.year,
        "month": F.month,
        "day": F.dayofmonth,
        "hour": F.hour,
        "minute": F.minute,
        "second": F.second,
    }
    filled = GRAIN_PARTS[grain]
    return {
        name: (fn(bucket) if name in filled else F.lit(None)).cast("int")
        for name, fn in extract.items()
    }


def iso_week_year(ts: Column) -> Column:
    """ISO week-numbering year: 2025-12-29 belongs to 2026."""
    return F.extract(F.lit("YEAROFWEEK"), ts).cast("int")


def iso_week(ts: Column) -> Column:
    return F.weekofyear(ts).cast("int")


def wall_clock_to_utc(text: Column, fmt: str, zone: str) -> Column:
    """Instant of a wall-clock string read in ``zone`` (null when it does not parse).

    An ambiguous hour takes the earlier instant; a missing hour shifts forward.
    """
    return F.to_utc_timestamp(F.try_to_timestamp(text, F.lit(fmt)), zone)


def utc_to_wall_clock(ts: Column, zone: str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Wall-clock text of an instant in ``zone``."""
    return F.date_format(F.from_utc_timestamp(ts, zone), fmt)


def bar_time(text: Column, zone: str = PACIFIC) -> Column:
    """Instant of a bar time, or null unless it is a real 'yyyy-MM-dd H:m:s' time."""
    return F.when(
        text.rlike(BAR_TIME_SHAPE), wall_clock_to_utc(text, BAR_TIME_FORMAT, zone)
    )


def time_slot(ts: Column, minutes: int) -> Column:
    """Archive slot label: the hour plus floor(minute / n) * n, as yyyyMMddHHmmss.

    ``minutes`` = 0 labels the day as yyyy-MM-dd.
    """
    if minutes == 0:
        return F.date_format(ts, "yyyy-MM-dd")
    if minutes <= 0 or minutes > 60:
        raise ValueError("slot minutes must be 0 (daily) or in 1..60")
    floored = F.date_trunc("hour", ts) + F.make_dt_interval(
        mins=(F.floor(F.minute(ts) / minutes) * minutes).cast("int")
    )
    return F.date_format(floored, "yyyyMMddHHmmss")
