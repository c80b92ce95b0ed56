"""Row filters over trips.

``clean`` is the quality rule that turns the raw table into the clean one;
the others pick the subsets the views, reports and models work on.  All are
plain predicates, so Catalyst pushes them into the Parquet scan where the
format allows (comparisons on stored columns and timestamp ranges).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_clean() -> Column:
    """Positive riders, distance and total, and a payment code other than 6.

    A NULL in any of the four columns fails the test.
    """
    return (
        (F.col("passenger_count") > 0)
        & (F.col("trip_distance") > 0)
        & (F.col("total_amount") > 0)
        & (F.col("payment_type") != 6)
    )


def clean(trips: DataFrame) -> DataFrame:
    """Keep only valid trips; nothing else (dates, durations, repeats) is checked."""
    return trips.where(is_clean())


def current_year() -> int:
    return dt.date.today().year


def _at(moment: dt.datetime) -> Column:
    """A wall-clock time as stored, whatever the time zone of this machine.

    Built from text: a Python datetime would first become a moment in the
    machine's own zone.
    """
    return F.lit(moment.isoformat(" ")).cast("timestamp_ntz")


def _year_start(year: int) -> Column:
    return _at(dt.datetime(year, 1, 1))


def pickup_years(trips: DataFrame, first: int, last: int) -> DataFrame:
    """Trips picked up in calendar years ``first`` to ``last`` inclusive.

    Written as a timestamp range, not ``year(ts) between``, so the bounds
    reach the Parquet scan and prune row groups.
    """
    ts = F.col("tpep_pickup_datetime")
    return trips.where((ts >= _year_start(first)) & (ts < _year_start(last + 1)))


def year_window(view: DataFrame, first: int = 2020, last: int | None = None, column: str = "year") -> DataFrame:
    """View rows whose year lies in [first, last] (last defaults to this year)."""
    last = current_year() if last is None else last
    return view.where(F.col(column).between(first, last))


def card_trips(trips: DataFrame) -> DataFrame:
    """Card trips: the only ones whose tips are recorded."""
    return trips.where(F.col("payment_type") == 1)


def model_subset(trips: DataFrame, as_of_year: int | None = None, since: dt.datetime = dt.datetime(2024, 11, 1),
                 first_year: int = 2024, payment_types=(1, 2)) -> DataFrame:
    """Recent card and cash trips for the model table.

    Pickup at or after ``since``, pickup year between ``first_year`` and
    ``as_of_year``, and a payment code in ``payment_types``.  Applied to
    clean trips.
    """
    last = current_year() if as_of_year is None else as_of_year
    ts = F.col("tpep_pickup_datetime")
    lower = max(since, dt.datetime(first_year, 1, 1))
    return trips.where(
        (ts >= _at(lower))
        & (ts < _year_start(last + 1))
        & F.col("payment_type").isin(*payment_types)
    )


def drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``keys``, as grouping in pandas does."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def day_type_filter(view: DataFrame, day_type: str, weekend_days=(1, 7), column: str = "weekday") -> DataFrame:
    """'all' rows, 'weekends' (weekday in ``weekend_days``) or 'weekdays' (the rest)."""
    if day_type == "all":
        return view
    is_weekend = F.col(column).isin(*weekend_days)
    if day_type == "weekends":
        return view.where(is_weekend)
    if day_type == "weekdays":
        return view.where(~is_weekend)
    raise ValueError(f"unknown day type {day_type!r}")
