"""Report tables behind the four dashboards, rolled up from the views.

Every function takes a view DataFrame and returns a lazy DataFrame; nothing
is collected.  Unless a report says otherwise, only view rows whose year
lies in [2020, as_of_year] count (``as_of_year`` defaults to the current
year) and rows with a NULL in the report's own group keys are dropped, as
pandas grouping does.

Means here are unweighted means of view rows, not of trips.  Where the
view values are whole cents (rounded means, percentages with two
decimals) they are summed as exact cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import calendar as cal
from farebox.functions.money import cents
from farebox.operators.cleaning import day_type_filter, drop_null_keys, year_window

WEEKDAY_NUMBERS = [1, 2, 3, 4, 5, 6, 7]


def _windowed(view: DataFrame, keys: list[str], as_of_year: int | None, window: bool = True) -> DataFrame:
    v = year_window(view, 2020, as_of_year) if window else view
    return drop_null_keys(v, keys)


def _sum_long(col: str, alias: str | None = None):
    return F.sum(col).cast("long").alias(alias or col)


def _mean_cents(col: str, alias: str | None = None):
    """Unrounded mean of two-decimal values, exact: sum of cents / (n * 100)."""
    c = cents(col)
    return (F.sum(c).cast("double") / (F.count(c) * F.lit(100)).cast("double")).alias(alias or col)


def _sum_cents(col: str, alias: str | None = None):
    return (F.sum(cents(col)).cast("double") / F.lit(100.0)).alias(alias or col)


def _share_of_all(total_col: str = "total_trips"):
    """100 * value / sum over all rows.  Used only on a handful of aggregated rows
    (one per category), so the unpartitioned window is tiny."""
    return F.lit(100.0) * F.col(total_col) / F.sum(total_col).over(Window.partitionBy())


# demand: from demand_over_time

def daily_demand(view: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Trips per pickup date."""
    return _windowed(view, ["trip_date"], as_of_year).select("trip_date", "total_trips")


def weekly_demand(view: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Trips per Sunday-based week number, years pooled."""
    return _windowed(view, ["week"], as_of_year).groupBy("week").agg(_sum_long("total_trips"))


def monthly_demand(view: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Trips per calendar month, years pooled."""
    return _windowed(view, ["month"], as_of_year).groupBy("month").agg(_sum_long("total_trips"))


def quarterly_demand(view: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Trips per calendar quarter of each year, labelled like '2024Q4'."""
    v = _windowed(view, ["trip_date"], as_of_year)
    return v.groupBy(cal.quarter_label("trip_date").alias("quarter")).agg(_sum_long("total_trips"))


# peak hours: from peak_hours_by_zone

def borough_hourly_demand(view: DataFrame) -> DataFrame:
    """No year window: the view has no year."""
    v = _windowed(view, ["Borough", "pickup_hour"], None, window=False)
    return v.groupBy("Borough", "pickup_hour").agg(_sum_long("total_trips"))


def hour_borough_pivot(view: DataFrame, boroughs: list[str]) -> DataFrame:
    """Trips as hour rows by borough columns; empty cells stay NULL.

    ``boroughs`` are the pivot columns (the zone table's boroughs): naming
    them avoids a distinct pass over the data to find them.
    """
    v = _windowed(view, ["Borough", "pickup_hour"], None, window=False)
    return v.groupBy("pickup_hour").pivot("Borough", boroughs).agg(F.sum("total_trips").cast("long"))


# zone pairs: from popular_pickup_dropoff, trip_volume_by_borough

def monthly_trip_trend(view: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Trips per year and month, dated by the first of the month."""
    v = _windowed(view, ["year", "month"], as_of_year)
    agg = v.groupBy("year", "month").agg(_sum_long("total_trips"))
    return agg.select(
        "year", "month", F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.lit(1)).alias("date"),
        "total_trips",
    )


def top_pickup_zones(view: DataFrame, as_of_year: int | None = None, k: int = 10) -> DataFrame:
    """The ``k`` pickup zone names with most trips; ties broken by name.  A top-k
    report: the limit is the feature, planned as a distributed take-ordered."""
    v = _windowed(view, ["pickup_zone"], as_of_year)
    agg = v.groupBy("pickup_zone").agg(_sum_long("total_trips"))
    return agg.orderBy(F.col("total_trips").desc(), F.col("pickup_zone").asc()).limit(k)


def borough_weekday_pivot(view: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Trips as pickup-borough rows by weekday columns '1' (Sunday) to '7'; NULL where none."""
    v = _windowed(view, ["pickup_borough", "weekday"], as_of_year)
    return v.groupBy("pickup_borough").pivot("weekday", WEEKDAY_NUMBERS).agg(F.sum("total_trips").cast("long"))


def borough_volume(view: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Trips per pickup borough, largest first."""
    v = _windowed(view, ["pickup_borough"], as_of_year)
    return v.groupBy("pickup_borough").agg(_sum_long("total_trips")).orderBy(F.col("total_trips").desc())


def borough_daily_trend(view: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Trips per date and pickup borough."""
    v = _windowed(view, ["trip_date", "pickup_borough"], as_of_year)
    return v.groupBy("trip_date", "pickup_borough").agg(_sum_long("total_trips"))


# distance: from avg_trip_distance_analysis

def daily_avg_distance(view: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Unweighted mean of the view's distance means per date, unrounded."""
    v = _windowed(view, ["trip_date"], as_of_year)
    return v.groupBy("trip_date").agg(F.avg("avg_trip_distance").alias("avg_trip_distance"))


# passengers: from passenger_trends_by_season

def passenger_share(view: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Trips and percentage of all trips per passenger category."""
    v = _windowed(view, ["passenger_category"], as_of_year)
    agg = v.groupBy("passenger_category").agg(_sum_long("total_trips"))
    return agg.select("passenger_category", "total_trips", _share_of_all().alias("percentage"))


def season_passenger_share(view: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Trips per season and category plus a subtotal row per season (category
    NULL), each as a percentage of all trips in the window; no grand total."""
    v = _windowed(view, ["season", "passenger_category"], as_of_year)
    rolled = v.rollup("season", "passenger_category").agg(
        _sum_long("total_trips"), F.grouping_id().alias("_level")
    )
    grand = F.max(F.when(F.col("_level") == 3, F.col("total_trips"))).over(Window.partitionBy())
    return rolled.select(
        "season", "passenger_category", "total_trips",
        (F.lit(100.0) * F.col("total_trips") / grand).alias("percentage"), "_level",
    ).where(F.col("_level") != 3).drop("_level")


def daily_passenger_mix(view: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Trips per date and passenger category, the view's rows."""
    v = _windowed(view, ["trip_date", "passenger_category"], as_of_year)
    return v.select("trip_date", "passenger_category", "total_trips")


# revenue: from total_fare_revenue_over_time

REVENUE_COMPONENTS = ["fare_revenue", "tip_revenue", "tolls_revenue", "congestion_revenue"]


def daily_revenue_components(view: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Fare, tip, toll and congestion revenue per date in long form; NULL amounts kept."""
    v = _windowed(view, ["trip_date"], as_of_year)
    return v.select("trip_date", *REVENUE_COMPONENTS).unpivot(
        ["trip_date"], REVENUE_COMPONENTS, "component", "amount"
    )


def monthly_revenue(view: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Monthly sums; a month whose values are all NULL sums to 0."""
    v = _windowed(view, ["year", "month"], as_of_year)
    agg = v.groupBy("year", "month").agg(
        *[F.coalesce(F.sum(cents(c)), F.lit(0)).alias(c) for c in REVENUE_COMPONENTS]
    )
    return agg.select(
        "year", "month",
        F.format_string("%04d-%02d", F.col("year"), F.col("month")).alias("year_month"),
        *[(F.col(c).cast("double") / F.lit(100.0)).alias(c) for c in REVENUE_COMPONENTS],
    )


GRANULARITIES = ("day", "week", "month", "year")
DAY_TYPES = ("all", "weekends", "weekdays")


def revenue_by_granularity(view: DataFrame, as_of_year: int | None = None, weekend_days=(1, 7)) -> DataFrame:
    """Total revenue by day, week, month or year, for all days, weekends or
    weekdays: the twelve series in one aggregation.

    Each view row is tagged with its day types ('all' and one of the other
    two) and its four periods, then summed once.  ``weekend_days`` uses 1
    Sunday .. 7 Saturday: the default ``(1, 7)`` is Saturday and Sunday;
    ``(5, 6)`` would select Thursday and Friday.
    """
    v = _windowed(view, ["trip_date"], as_of_year)
    is_weekend = F.col("weekday").isin(*weekend_days)
    day_types = F.array(F.lit("all"), F.when(is_weekend, F.lit("weekends")).otherwise(F.lit("weekdays")))
    def period(g, p):
        return F.named_struct(F.lit("g"), F.lit(g), F.lit("p"), p)

    periods = F.array(
        period("day", F.date_format("trip_date", "yyyy-MM-dd")),
        period("week", F.col("week").cast("string")),
        period("month", F.col("month").cast("string")),
        period("year", F.col("year").cast("string")),
    )
    tagged = v.select(
        F.explode(day_types).alias("day_type"), periods.alias("_ps"), cents("total_revenue").alias("_c")
    ).select("day_type", F.explode("_ps").alias("gp"), "_c")
    agg = tagged.groupBy(F.col("gp.g").alias("granularity"), "day_type", F.col("gp.p").alias("period")).agg(
        (F.coalesce(F.sum("_c"), F.lit(0)).cast("double") / F.lit(100.0)).alias("total_revenue")
    )
    return agg


def revenue_series(view: DataFrame, granularity: str, day_type: str, as_of_year: int | None = None,
                   weekend_days=(1, 7)) -> DataFrame:
    """One of the twelve series: total revenue per period, in order, for one granularity and day type."""
    keys = {"day": "trip_date", "week": "week", "month": "month", "year": "year"}
    if granularity not in keys:
        raise ValueError(f"unknown granularity {granularity!r}")
    v = day_type_filter(_windowed(view, ["trip_date"], as_of_year), day_type, weekend_days)
    series = v.groupBy(F.col(keys[granularity]).alias("_key")).agg(
        (F.coalesce(F.sum(cents("total_revenue")), F.lit(0)).cast("double") / F.lit(100.0)).alias("total_revenue")
    )
    return series.orderBy("_key").select(F.col("_key").cast("string").alias("period"), "total_revenue")


# fares: from avg_fare_analysis

def borough_pair_fare(view: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Sum and unweighted mean of the view's mean fares per borough pair."""
    v = _windowed(view, ["pickup_borough", "dropoff_borough"], as_of_year)
    return v.groupBy("pickup_borough", "dropoff_borough").agg(
        _sum_cents("avg_fare_per_trip", "sum_avg_fare_per_trip"),
        _mean_cents("avg_fare_per_trip", "mean_avg_fare_per_trip"),
    )


def hourly_avg_fare(view: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Unweighted mean of the view's mean fares per pickup hour."""
    v = _windowed(view, ["pickup_hour"], as_of_year)
    return v.groupBy("pickup_hour").agg(_mean_cents("avg_fare_per_trip"))


def fare_vs_distance(view: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Per view row: mean distance, mean fare, trips and boroughs."""
    keys = ["trip_date", "pickup_hour", "pickup_borough", "dropoff_borough"]
    v = _windowed(view, keys, as_of_year)
    return v.select(*keys, "avg_trip_distance", "avg_fare_per_trip", "total_trips")


# payment: from payment_type_trends

def payment_share(view: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Share per labelled payment method; unlabelled codes are left out of the
    denominator.  ``is_largest`` flags every method tied for the most trips."""
    v = _windowed(view, ["payment_method"], as_of_year)
    agg = v.groupBy("payment_method").agg(_sum_long("total_trips"))
    everything = Window.partitionBy()
    return agg.select(
        "payment_method", "total_trips", _share_of_all().alias("percentage"),
        (F.col("total_trips") == F.max("total_trips").over(everything)).alias("is_largest"),
    )


def daily_payment_share(view: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Daily share of each labelled payment method, from the view."""
    v = _windowed(view, ["trip_date", "payment_method"], as_of_year)
    return v.select("trip_date", "payment_method", "payment_percentage")


# tips: from tipping_behavior_analysis

def monthly_tip_frequency(view: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Mean tip frequency per month, labelled by the month's last day, with
    every month between the first and the last present (NULL when empty).

    Each month is followed by the empty months up to the next one, so the
    view is read once.  The window runs over one row per month.
    """
    v = _windowed(view, ["trip_date"], as_of_year)
    monthly = v.groupBy(F.trunc("trip_date", "month").alias("_first")).agg(_mean_cents("tip_frequency_percentage"))
    following = F.lead("_first").over(Window.orderBy("_first"))
    last_empty = F.greatest(F.col("_first"), F.coalesce(F.add_months(following, -1), F.col("_first")))
    months = monthly.withColumn("_months", F.sequence("_first", last_empty, F.expr("INTERVAL 1 MONTH")))
    return months.select(F.explode("_months").alias("_month"), "_first", "tip_frequency_percentage").select(
        F.last_day("_month").alias("month_end"),
        F.when(F.col("_month") == F.col("_first"), F.col("tip_frequency_percentage")).alias("tip_frequency_percentage"),
    )


def tip_by_borough(view: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Unweighted mean of the view's tip percentages per pickup borough."""
    v = _windowed(view, ["pickup_borough"], as_of_year)
    return v.groupBy("pickup_borough").agg(_mean_cents("avg_tip_percentage"))


def tip_hour_borough_pivot(view: DataFrame, boroughs: list[str], as_of_year: int | None = None) -> DataFrame:
    """Mean tip percentage, pickup hour rows by pickup borough columns."""
    v = _windowed(view, ["pickup_hour", "pickup_borough"], as_of_year)
    c = cents("avg_tip_percentage")
    return v.groupBy("pickup_hour").pivot("pickup_borough", boroughs).agg(
        (F.sum(c).cast("double") / (F.count(c) * F.lit(100)).cast("double"))
    )


# charges: from additional_charges_revenue

CHARGES = ["total_MTA_tax", "total_congestion_surcharge", "total_airport_fees"]


def daily_charge_components(view: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Tax, congestion and airport totals per date in long form, NULL as 0."""
    v = _windowed(view, ["trip_date"], as_of_year)
    filled = v.select("trip_date", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in CHARGES])
    return filled.unpivot(["trip_date"], CHARGES, "charge", "amount")


# airports: from airport_trips_analysis

def airport_volume(view: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Trips per airport, largest first."""
    v = _windowed(view, ["airport"], as_of_year)
    return v.groupBy("airport").agg(_sum_long("total_trips")).orderBy(F.col("total_trips").desc())


def airport_daily_trend(view: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Trips per date and airport, the view's rows."""
    v = _windowed(view, ["trip_date", "airport"], as_of_year)
    return v.select("trip_date", "airport", "total_trips")


def airport_fare_vs_distance(view: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Per view row: mean distance and mean total of airport trips."""
    v = _windowed(view, ["trip_date", "airport"], as_of_year)
    return v.select("trip_date", "airport", "avg_distance", "avg_fare", "total_trips")


# rate codes: from rate_code_analysis

def rate_code_volume(view: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Trips per rate code description, largest first (codes sharing 'Unknown' merge)."""
    v = _windowed(view, ["rate_code_description"], as_of_year)
    return v.groupBy("rate_code_description").agg(_sum_long("total_trips")).orderBy(F.col("total_trips").desc())


def borough_rate_mix(view: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Trips per pickup borough and rate code description."""
    v = _windowed(view, ["pickup_borough", "rate_code_description"], as_of_year)
    return v.groupBy("pickup_borough", "rate_code_description").agg(_sum_long("total_trips"))


def rate_code_fare_distribution(view: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Box-plot statistics of the view's mean totals per rate description.

    Quartiles interpolate linearly between sorted values (position p*(n-1));
    whiskers are the most extreme values within 1.5 IQR of the quartiles,
    and outliers are counted.  The groups are view rows (months x boroughs x
    codes), so the exact percentile's per-group buffer stays small.
    """
    v = _windowed(view, ["rate_code_description"], as_of_year).where(F.col("avg_fare").isNotNull())
    stats = v.groupBy("rate_code_description").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("avg_fare", [0.25, 0.5, 0.75]).alias("_q"),
    ).select(
        "rate_code_description", "n",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
    )
    lo = F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))
    joined = v.select("rate_code_description", "avg_fare").join(stats, "rate_code_description")
    whiskers = joined.groupBy("rate_code_description").agg(
        F.min(F.when(F.col("avg_fare") >= lo, F.col("avg_fare"))).alias("lower_whisker"),
        F.max(F.when(F.col("avg_fare") <= hi, F.col("avg_fare"))).alias("upper_whisker"),
        F.count_if((F.col("avg_fare") < lo) | (F.col("avg_fare") > hi)).alias("outliers"),
    )
    return stats.join(whiskers, "rate_code_description").select(
        "rate_code_description", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


# duration: from trip_duration_analysis

def monthly_duration(view: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Unweighted mean of the view's hourly mean durations per year and month."""
    v = _windowed(view, ["year", "month"], as_of_year)
    return v.groupBy("year", "month").agg(_mean_cents("avg_trip_duration_min"))


def weekday_duration(view: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Mean duration per English day name, Monday first."""
    v = _windowed(view, ["year", "month", "day"], as_of_year)
    d = F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))
    dated = v.select(d.alias("_d"), "avg_trip_duration_min")
    agg = dated.groupBy(F.weekday("_d").alias("_order"), F.date_format("_d", "EEEE").alias("day_of_week")).agg(
        _mean_cents("avg_trip_duration_min")
    )
    return agg.orderBy("_order").drop("_order")


# report name -> (function, source view)
REPORTS = {
    "daily_demand": (daily_demand, "demand_over_time"),
    "weekly_demand": (weekly_demand, "demand_over_time"),
    "monthly_demand": (monthly_demand, "demand_over_time"),
    "quarterly_demand": (quarterly_demand, "demand_over_time"),
    "borough_hourly_demand": (borough_hourly_demand, "peak_hours_by_zone"),
    "monthly_trip_trend": (monthly_trip_trend, "popular_pickup_dropoff"),
    "top_pickup_zones": (top_pickup_zones, "popular_pickup_dropoff"),
    "borough_weekday_pivot": (borough_weekday_pivot, "popular_pickup_dropoff"),
    "daily_avg_distance": (daily_avg_distance, "avg_trip_distance_analysis"),
    "passenger_share": (passenger_share, "passenger_trends_by_season"),
    "season_passenger_share": (season_passenger_share, "passenger_trends_by_season"),
    "daily_passenger_mix": (daily_passenger_mix, "passenger_trends_by_season"),
    "daily_revenue_components": (daily_revenue_components, "total_fare_revenue_over_time"),
    "monthly_revenue": (monthly_revenue, "total_fare_revenue_over_time"),
    "revenue_by_granularity": (revenue_by_granularity, "total_fare_revenue_over_time"),
    "borough_pair_fare": (borough_pair_fare, "avg_fare_analysis"),
    "hourly_avg_fare": (hourly_avg_fare, "avg_fare_analysis"),
    "fare_vs_distance": (fare_vs_distance, "avg_fare_analysis"),
    "payment_share": (payment_share, "payment_type_trends"),
    "daily_payment_share": (daily_payment_share, "payment_type_trends"),
    "monthly_tip_frequency": (monthly_tip_frequency, "tipping_behavior_analysis"),
    "tip_by_borough": (tip_by_borough, "tipping_behavior_analysis"),
    "daily_charge_components": (daily_charge_components, "additional_charges_revenue"),
    "borough_volume": (borough_volume, "trip_volume_by_borough"),
    "borough_daily_trend": (borough_daily_trend, "trip_volume_by_borough"),
    "airport_volume": (airport_volume, "airport_trips_analysis"),
    "airport_daily_trend": (airport_daily_trend, "airport_trips_analysis"),
    "airport_fare_vs_distance": (airport_fare_vs_distance, "airport_trips_analysis"),
    "rate_code_volume": (rate_code_volume, "rate_code_analysis"),
    "borough_rate_mix": (borough_rate_mix, "rate_code_analysis"),
    "rate_code_fare_distribution": (rate_code_fare_distribution, "rate_code_analysis"),
    "monthly_duration": (monthly_duration, "trip_duration_analysis"),
    "weekday_duration": (weekday_duration, "trip_duration_analysis"),
}

# Reports that read view rows of every year (the peak-hours view has no year).
UNWINDOWED = {"borough_hourly_demand"}

# Pivot reports whose columns are the zone table's boroughs.
BOROUGH_PIVOTS = {
    "hour_borough_pivot": (hour_borough_pivot, "peak_hours_by_zone"),
    "tip_hour_borough_pivot": (tip_hour_borough_pivot, "tipping_behavior_analysis"),
}
