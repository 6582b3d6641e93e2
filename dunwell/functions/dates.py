"""Local time and calendar labels.

Stored times are UTC (timestamp_ntz). Reports show local time, a fixed offset
from UTC (no daylight saving). Everything here stays on timestamp_ntz, so the
results do not depend on the Spark session time zone.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from dunwell.functions.text import col

SENTINEL_DATE = date(1900, 1, 1)
EPOCH = datetime(1970, 1, 1)


def ntz(value: datetime | str) -> Column:
    """A timestamp_ntz literal (a bare datetime literal would be zoned)."""
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def shift_hours(ts: str | Column, hours: int) -> Column:
    return col(ts) + F.expr(f"INTERVAL {int(hours)} HOURS")


def local_ts(ts: str | Column, offset_hours: int) -> Column:
    return shift_hours(ts, offset_hours)


def local_date(ts: str | Column, offset_hours: int) -> Column:
    return F.to_date(local_ts(ts, offset_hours))


def month_start(d: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col(d)), "month")


def in_utc_range(ts: str | Column, start: datetime, end: datetime) -> Column:
    """start <= ts < end on the stored column, so Parquet can skip row groups."""
    c = col(ts)
    return (c >= ntz(start)) & (c < ntz(end))


def in_local_period(ts: str | Column, cfg) -> Column:
    """Local date of ts within [start_date, end_date], written on the raw column.

    Shifting the column would hide the bounds from the Parquet reader; shifting
    the bounds instead gives the same rows and is pushed down to the scan.
    """
    return in_utc_range(ts, cfg.period_start_utc, cfg.period_end_utc)


def floor_minutes(ts: str | Column, minutes: int) -> Column:
    """The time rounded down to a multiple of so many minutes since the epoch."""
    us = F.timestamp_diff("MICROSECOND", ntz(EPOCH), col(ts))
    return F.timestamp_add("MICROSECOND", us - F.pmod(us, F.lit(minutes * 60_000_000)), ntz(EPOCH))


def hour_bucket(local: str | Column) -> Column:
    """'hh:00 to hh+1:00' for the local hour; a NULL time falls into '23:00 to 24:00'."""
    h = F.coalesce(F.hour(col(local)), F.lit(23))
    return F.format_string("%02d:00 to %02d:00", h, h + 1)


def week_of_month(d: str | Column) -> Column:
    """Days 1-7 'Week 1', 8-14 'Week 2', 15-21 'Week 3', anything else (NULL too) 'Week 4'."""
    day = F.dayofmonth(col(d))
    return (
        F.when(day <= 7, "Week 1").when(day <= 14, "Week 2").when(day <= 21, "Week 3").otherwise("Week 4")
    )


def _floor_second_micros(ts: Column) -> Column:
    """Microseconds since the epoch, rounded down to a whole second (exact integer)."""
    us = F.timestamp_diff("MICROSECOND", ntz(EPOCH), ts)
    return us - F.pmod(us, F.lit(1_000_000))


def seconds_crossed(start: str | Column, end: str | Column) -> Column:
    """Whole-second boundaries crossed from start to end (signed): 0.9 s -> 1.1 s is 1.

    Differs from a truncated difference, which would give 0 there. The division
    is of an exact multiple of 10^6, so the double result is an exact integer.
    """
    diff = _floor_second_micros(col(end)) - _floor_second_micros(col(start))
    return (diff / F.lit(1_000_000)).cast("long")


def previous_business_day(now_utc: datetime, offset_hours: int) -> Column:
    """Local yesterday of the clock; Sunday steps back to Friday, Saturday to Friday."""
    back = shift_hours(ntz(now_utc), offset_hours - 24)
    dow = F.dayofweek(back)
    return F.to_date(F.when(dow == 1, F.date_sub(back, 2)).when(dow == 7, F.date_sub(back, 1)).otherwise(F.to_date(back)))
