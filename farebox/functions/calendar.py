"""Calendar parts of a pickup time, taken as stored (no time-zone shift).

Two weekday numberings are in use on purpose: the views count Sunday as 1
(1 Sunday .. 7 Saturday), the model features count Monday as 0 (0 Monday ..
6 Sunday).  Week numbers start on Sunday; days before the year's first
Sunday are week 0, so a year spans weeks 0-53.  Spark's ``weekofyear`` is
ISO-8601 and differs from this on most days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _c(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trip_date(ts: ColumnLike) -> Column:
    return F.to_date(_c(ts))


def year_of(ts: ColumnLike) -> Column:
    return F.year(_c(ts)).cast("long")


def month_of(ts: ColumnLike) -> Column:
    return F.month(_c(ts)).cast("long")


def day_of_month(ts: ColumnLike) -> Column:
    return F.dayofmonth(_c(ts)).cast("long")


def hour_of(ts: ColumnLike) -> Column:
    return F.hour(_c(ts)).cast("long")


def weekday_sunday1(ts: ColumnLike) -> Column:
    """1 Sunday .. 7 Saturday."""
    return F.dayofweek(_c(ts)).cast("long")


def weekday_monday0(ts: ColumnLike) -> Column:
    """0 Monday .. 6 Sunday."""
    return F.weekday(_c(ts)).cast("long")


def sunday_week(ts: ColumnLike) -> Column:
    """Sunday-based week of the year, 0-53: floor((day_of_year + 7 - weekday) / 7)."""
    c = _c(ts)
    return ((F.dayofyear(c) + F.lit(7) - F.dayofweek(c)) / F.lit(7)).cast("long")


def season(month: ColumnLike) -> Column:
    """Meteorological season of a month number."""
    m = _c(month)
    return (
        F.when(m.isin(12, 1, 2), F.lit("Winter"))
        .when(m.isin(3, 4, 5), F.lit("Spring"))
        .when(m.isin(6, 7, 8), F.lit("Summer"))
        .when(m.isin(9, 10, 11), F.lit("Fall"))
    )


def quarter_label(d: ColumnLike) -> Column:
    """'2024Q4' style label of a date's year and quarter."""
    c = _c(d)
    return F.concat(F.year(c).cast("string"), F.lit("Q"), F.quarter(c).cast("string"))


def month_end(d: ColumnLike) -> Column:
    return F.last_day(_c(d))


def whole_minutes(start: ColumnLike, end: ColumnLike) -> Column:
    """Whole minutes from start to end, truncated toward zero (negative kept)."""
    return F.timestamp_diff("MINUTE", _c(start), _c(end)).cast("long")


def fractional_minutes(start: ColumnLike, end: ColumnLike) -> Column:
    """Minutes from start to end with the fraction kept (negative kept)."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)).cast("double") / F.lit(60_000_000.0)
