"""Calendar attributes of a date, as the date dimension and reports use them."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_literal(value: datetime | str) -> Column:
    """A zone-less timestamp literal (``lit(datetime)`` would carry a zone)."""
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value: date | str) -> Column:
    text = value.isoformat() if isinstance(value, date) else value
    return F.lit(text).cast("date")


def date_key(d: Column) -> Column:
    """The date as the integer yyyymmdd."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_of_week(d: Column) -> Column:
    """Sunday = 1 to Saturday = 7."""
    return F.dayofweek(d)


def day_name(d: Column) -> Column:
    """Full English day name, e.g. 'Sunday'."""
    return F.date_format(d, "EEEE")


def month_name(d: Column) -> Column:
    """Full English month name, e.g. 'October'."""
    return F.date_format(d, "MMMM")


def is_weekend(d: Column) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(d).isin(1, 7)


def plus_hours(ts: Column, hours: int) -> Column:
    return ts + F.make_dt_interval(F.lit(0), F.lit(hours))


def plus_days(ts: Column, days: int) -> Column:
    """``ts`` plus whole days, keeping the time of day."""
    return ts + F.make_dt_interval(F.lit(days))
