"""Dashboard jobs: each reads a tables folder and returns one view or report.

A tables folder holds ``trip_records.parquet`` (the raw trip table) and
``taxi_zones.parquet``.  Every job cleans the raw trips, computes its view
and, for a report, rolls the view up.  Reports that keep only years 2020 to
``as_of_year`` also pass that window to the trip scan as a pickup-time
range, so Parquet row groups outside it are skipped; the view keeps its own
year check, so the result is the same either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import audit
from farebox.operators import profile as P
from farebox.operators.cleaning import clean, current_year, pickup_years
from farebox.operators.zones import borough_names, join_pickup_zone
from farebox.plans import reports as R
from farebox.plans import views as V
from farebox.sources.tables import read_trips, read_zones

WINDOW_FIRST_YEAR = 2020


def clean_trips_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean(read_trips(spark, tables_dir))


def view_of(spark: SparkSession, tables_dir: str, name: str, years: tuple[int, int] | None = None) -> DataFrame:
    """The named view over the folder's clean trips, optionally limited to pickup years."""
    trips = clean_trips_of(spark, tables_dir)
    if years is not None:
        trips = pickup_years(trips, *years)
    _, needs_zones = V.VIEWS[name]
    zones = read_zones(spark, tables_dir) if needs_zones else None
    return V.build_view(name, trips, zones)


def view_job(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A view as presented: all clean trips, in the view's order."""
    df = view_of(spark, tables_dir, name)
    order = V.VIEW_ORDER.get(name)
    if not order:
        return df
    return df.orderBy(*[F.col(c).asc() if up else F.col(c).desc() for c, up in order])


# Reports that only sum a zone-pair view's trip counts over some of its keys:
# they read the counts at their own grain (plus the year, for the window)
# instead of the view's one row per date and zone pair.
COARSE_REPORTS = {
    "monthly_trip_trend": ["year", "month"],
    "top_pickup_zones": ["year", "pickup_zone"],
    "borough_weekday_pivot": ["year", "pickup_borough", "weekday"],
    "borough_volume": ["year", "pickup_borough"],
    "borough_daily_trend": ["year", "trip_date", "pickup_borough"],
}


def report_job(spark: SparkSession, tables_dir: str, name: str, as_of_year: int | None = None, **params) -> DataFrame:
    fn, view_name = R.REPORTS[name]
    if name in R.UNWINDOWED:
        return fn(view_of(spark, tables_dir, view_name), **params)
    last = current_year() if as_of_year is None else as_of_year
    if name in COARSE_REPORTS:
        trips = pickup_years(clean_trips_of(spark, tables_dir), WINDOW_FIRST_YEAR, last)
        view = V.zone_pair_counts(trips, read_zones(spark, tables_dir), COARSE_REPORTS[name])
    else:
        view = view_of(spark, tables_dir, view_name, years=(WINDOW_FIRST_YEAR, last))
    return fn(view, as_of_year=last, **params)


def revenue_series(spark: SparkSession, tables_dir: str, granularity: str = "day", day_type: str = "all",
                   as_of_year: int | None = None, weekend_days=(1, 7)) -> DataFrame:
    """Total revenue per day, week, month or year over all days, weekends or weekdays."""
    last = current_year() if as_of_year is None else as_of_year
    view = view_of(spark, tables_dir, "total_fare_revenue_over_time", years=(WINDOW_FIRST_YEAR, last))
    return R.revenue_series(view, granularity, day_type, last, weekend_days)


def zone_boroughs(spark: SparkSession, tables_dir: str) -> list[str]:
    """Distinct boroughs of the zone table (a few hundred rows at most), sorted;
    used as pivot columns."""
    return borough_names(read_zones(spark, tables_dir))


# ------------------------------------------------------------------ views

def demand_over_time(spark, tables_dir):
    return view_job(spark, tables_dir, "demand_over_time")


def peak_hours_by_zone(spark, tables_dir):
    return view_job(spark, tables_dir, "peak_hours_by_zone")


def popular_pickup_dropoff(spark, tables_dir):
    return view_job(spark, tables_dir, "popular_pickup_dropoff")


def avg_trip_distance_analysis(spark, tables_dir):
    return view_job(spark, tables_dir, "avg_trip_distance_analysis")


def passenger_trends_by_season(spark, tables_dir):
    return view_job(spark, tables_dir, "passenger_trends_by_season")


def total_fare_revenue_over_time(spark, tables_dir):
    return view_job(spark, tables_dir, "total_fare_revenue_over_time")


def avg_fare_analysis(spark, tables_dir):
    return view_job(spark, tables_dir, "avg_fare_analysis")


def payment_type_trends(spark, tables_dir):
    return view_job(spark, tables_dir, "payment_type_trends")


def tipping_behavior_analysis(spark, tables_dir):
    return view_job(spark, tables_dir, "tipping_behavior_analysis")


def additional_charges_revenue(spark, tables_dir):
    return view_job(spark, tables_dir, "additional_charges_revenue")


def trip_volume_by_borough(spark, tables_dir):
    return view_job(spark, tables_dir, "trip_volume_by_borough")


def airport_trips_analysis(spark, tables_dir):
    return view_job(spark, tables_dir, "airport_trips_analysis")


def rate_code_analysis(spark, tables_dir):
    return view_job(spark, tables_dir, "rate_code_analysis")


def trip_duration_analysis(spark, tables_dir):
    return view_job(spark, tables_dir, "trip_duration_analysis")


# ---------------------------------------------------------------- reports

def daily_demand(spark, tables_dir, as_of_year: int | None = None):
    return report_job(spark, tables_dir, "daily_demand", as_of_year)


def weekly_demand(spark, tables_dir, as_of_year: int | None = None):
    return report_job(spark, tables_dir, "weekly_demand", as_of_year)


def monthly_demand(spark, tables_dir, as_of_year: int | None = None):
    return report_job(spark, tables_dir, "monthly_demand", as_of_year)


def quarterly_demand(spark, tables_dir, as_of_year: int | None = None):
    return report_job(spark, tables_dir, "quarterly_demand", as_of_year)


def borough_hourly_demand(spark, tables_dir):
    return report_job(spark, tables_dir, "borough_hourly_demand")


def hour_borough_pivot(spark, tables_dir):
    return R.hour_borough_pivot(view_of(spark, tables_dir, "peak_hours_by_zone"), zone_boroughs(spark, tables_dir))


def monthly_trip_trend(spark, tables_dir, as_of_year: int | None = None):
    return report_job(spark, tables_dir, "monthly_trip_trend", as_of_year)


def top_pickup_zones(spark, tables_dir, as_of_year: int | None = None, k: int = 10):
    return report_job(spark, tables_dir, "top_pickup_zones", as_of_year, k=k)


def borough_weekday_pivot(spark, tables_dir, as_of_year: int | None = None):
    return report_job(spark, tables_dir, "borough_weekday_pivot", as_of_year)


def daily_avg_distance(spark, tables_dir, as_of_year: int | None = None):
    return report_job(spark, tables_dir, "daily_avg_distance", as_of_year)


def passenger_share(spark, tables_dir, as_of_year: int | None = None):
    return report_job(spark, tables_dir, "passenger_share", as_of_year)


def season_passenger_share(spark, tables_dir, as_of_year: int | None = None):
    return report_job(spark, tables_dir, "season_passenger_share", as_of_year)


def daily_passenger_mix(spark, tables_dir, as_of_year: int | None = None):
    return report_job(spark, tables_dir, "daily_passenger_mix", as_of_year)


def daily_revenue_components(spark, tables_dir, as_of_year: int | None = None):
    return report_job(spark, tables_dir, "daily_revenue_components", as_of_year)


def monthly_revenue(spark, tables_dir, as_of_year: int | None = None):
    return report_job(spark, tables_dir, "monthly_revenue", as_of_year)


def revenue_by_granularity(spark, tables_dir, as_of_year: int | None = None, weekend_days=(1, 7)):
    return report_job(spark, tables_dir, "revenue_by_granularity", as_of_year, weekend_days=weekend_days)


def borough_pair_fare(spark, tables_dir, as_of_year: int | None = None):
    return report_job(spark, tables_dir, "borough_pair_fare", as_of_year)


def hourly_avg_fare(spark, tables_dir, as_of_year: int | None = None):
    return report_job(spark, tables_dir, "hourly_avg_fare", as_of_year)


def fare_vs_distance(spark, tables_dir, as_of_year: int | None = None):
    return report_job(spark, tables_dir, "fare_vs_distance", as_of_year)


def payment_share(spark, tables_dir, as_of_year: int | None = None):
    return report_job(spark, tables_dir, "payment_share", as_of_year)


def daily_payment_share(spark, tables_dir, as_of_year: int | None = None):
    return report_job(spark, tables_dir, "daily_payment_share", as_of_year)


def monthly_tip_frequency(spark, tables_dir, as_of_year: int | None = None):
    return report_job(spark, tables_dir, "monthly_tip_frequency", as_of_year)


def tip_by_borough(spark, tables_dir, as_of_year: int | None = None):
    return report_job(spark, tables_dir, "tip_by_borough", as_of_year)


def tip_hour_borough_pivot(spark, tables_dir, as_of_year: int | None = None):
    last = current_year() if as_of_year is None else as_of_year
    view = view_of(spark, tables_dir, "tipping_behavior_analysis", years=(WINDOW_FIRST_YEAR, last))
    return R.tip_hour_borough_pivot(view, zone_boroughs(spark, tables_dir), as_of_year=last)


def daily_charge_components(spark, tables_dir, as_of_year: int | None = None):
    return report_job(spark, tables_dir, "daily_charge_components", as_of_year)


def borough_volume(spark, tables_dir, as_of_year: int | None = None):
    return report_job(spark, tables_dir, "borough_volume", as_of_year)


def borough_daily_trend(spark, tables_dir, as_of_year: int | None = None):
    return report_job(spark, tables_dir, "borough_daily_trend", as_of_year)


def airport_volume(spark, tables_dir, as_of_year: int | None = None):
    return report_job(spark, tables_dir, "airport_volume", as_of_year)


def airport_daily_trend(spark, tables_dir, as_of_year: int | None = None):
    return report_job(spark, tables_dir, "airport_daily_trend", as_of_year)


def airport_fare_vs_distance(spark, tables_dir, as_of_year: int | None = None):
    return report_job(spark, tables_dir, "airport_fare_vs_distance", as_of_year)


def rate_code_volume(spark, tables_dir, as_of_year: int | None = None):
    return report_job(spark, tables_dir, "rate_code_volume", as_of_year)


def borough_rate_mix(spark, tables_dir, as_of_year: int | None = None):
    return report_job(spark, tables_dir, "borough_rate_mix", as_of_year)


def rate_code_fare_distribution(spark, tables_dir, as_of_year: int | None = None):
    return report_job(spark, tables_dir, "rate_code_fare_distribution", as_of_year)


def monthly_duration(spark, tables_dir, as_of_year: int | None = None):
    return report_job(spark, tables_dir, "monthly_duration", as_of_year)


def weekday_duration(spark, tables_dir, as_of_year: int | None = None):
    return report_job(spark, tables_dir, "weekday_duration", as_of_year)


# ------------------------------------------------------- profiles, quantiles

def null_counts(spark, tables_dir):
    """NULLs per column of the raw trip table."""
    return P.null_counts(read_trips(spark, tables_dir))


def table_profile(spark, tables_dir):
    """Type, filled values and row count of each raw trip table column."""
    return P.table_profile(read_trips(spark, tables_dir))


def value_shares(spark, tables_dir):
    """Share of each year among the daily demand view's rows (all years)."""
    return P.value_shares(view_of(spark, tables_dir, "demand_over_time"), "year")


def audit_source_files(spark, tables_dir):
    """Rows, repeats and faults of every loaded monthly file."""
    return audit.audit_source_files(read_trips(spark, tables_dir), read_zones(spark, tables_dir))


def fare_quantiles_approx(spark, tables_dir, accuracy: int = 10_000):
    """Approximate quartiles of the trip total per pickup borough over all clean trips.

    ``percentile_approx`` keeps a bounded summary per group and merges
    partial summaries across the shuffle, so a borough holding a third of
    all trips costs no more memory than a small one.  Rank error is at
    most 1/accuracy of the group size; returned values are actual totals.
    """
    zoned = join_pickup_zone(clean_trips_of(spark, tables_dir), read_zones(spark, tables_dir))
    q = F.percentile_approx("total_amount", [0.25, 0.5, 0.75], accuracy)
    return zoned.groupBy("pickup_borough").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q")).select(
        "pickup_borough", "trips", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
    )


# -------------------------------------------------------- scans and publishing

def scan_trips_parquet(spark, tables_dir):
    """The raw trip table as stored, schema taken from the files."""
    return read_trips(spark, tables_dir)


def publish_views(spark, tables_dir):
    """Register every view over the folder's clean trips under its name, then
    read each back through SQL by that name: one row per view with its row count."""
    from functools import reduce

    V.publish_views(clean_trips_of(spark, tables_dir), read_zones(spark, tables_dir))
    counts = [
        spark.sql(f"SELECT '{name}' AS view_name, count(*) AS view_rows FROM `{name}`") for name in V.VIEWS
    ]
    return reduce(DataFrame.unionByName, counts)
