"""Hand-computed report cases on small made-up trips."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F
from farebox.plans import jobs
from farebox.plans import reports as R
from farebox.plans import views as V
from farebox.schema import TRIP_SCHEMA

ZONES = [(1, "Airfield", "Newark Airport", "EWR"), (2, "Eastmarch", "JFK Airport", "Airports"),
         (3, "Eastmarch", "LaGuardia Airport", "Airports"), (4, "Harborview", "Beacon Square", "Core Zone"),
         (5, "Northbank", "Beacon Square", "Outer Zone")]


def trip(pickup, fare=10.0, total=15.0, pay=1, tip=0.0, pu=4, do=4, riders=1.0, dist=2.0, minutes=10,
         mta=0.5, cong=2.5, air=0.0):
    drop = pickup + dt.timedelta(minutes=minutes)
    return (2, pickup, drop, riders, dist, 1.0, "N", pu, do, pay, fare, 0.0, mta, tip, 0.0, 1.0, total, cong, air,
            "yellow_tripdata_2024-01.parquet")


def frame(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def zones(spark):
    return spark.createDataFrame(ZONES, "LocationID long, Borough string, Zone string, service_zone string")


def test_weekend_days_choose_the_series(spark):
    # one trip of total 1..7 on each day Sunday 2024-01-07 .. Saturday 2024-01-13
    days = [dt.datetime(2024, 1, 7 + i, 12) for i in range(7)]
    trips = frame(spark, [trip(d, total=float(i + 1)) for i, d in enumerate(days)])
    view = V.total_fare_revenue_over_time(trips)

    def weekend_total(days_):
        out = R.revenue_by_granularity(view, 2025, weekend_days=days_)
        return out.where("granularity = 'year' AND day_type = 'weekends'").first()["total_revenue"]

    assert weekend_total((1, 7)) == 1.0 + 7.0  # Sunday and Saturday
    assert weekend_total((5, 6)) == 5.0 + 6.0  # Thursday and Friday
    everything = R.revenue_by_granularity(view, 2025).where("day_type = 'all' AND granularity = 'week'")
    assert [(r["period"], r["total_revenue"]) for r in everything.collect()] == [("1", 28.0)]


def test_unknown_dropoff_counts_in_pickup_views_only(spark):
    trips = frame(spark, [trip(dt.datetime(2024, 3, 1, 9), do=99), trip(dt.datetime(2024, 3, 1, 9))])
    assert V.demand_over_time(trips).first()["total_trips"] == 2
    assert V.peak_hours_by_zone(trips, zones(spark)).first()["total_trips"] == 2
    assert V.popular_pickup_dropoff(trips, zones(spark)).first()["total_trips"] == 1


def test_shared_zone_names_merge(spark):
    trips = frame(spark, [trip(dt.datetime(2024, 3, 1, 9), pu=4), trip(dt.datetime(2024, 3, 1, 9), pu=5)])
    rows = V.peak_hours_by_zone(trips, zones(spark)).collect()
    # same name in two boroughs: two rows in the view, one name in the top zones
    assert len(rows) == 2
    top = R.top_pickup_zones(V.popular_pickup_dropoff(trips, zones(spark)), 2025).collect()
    assert [(r["pickup_zone"], r["total_trips"]) for r in top] == [("Beacon Square", 2)]


def test_airport_between_two_airports_counts_once(spark):
    trips = frame(spark, [trip(dt.datetime(2024, 3, 1, 9), pu=3, do=2, total=40.0)])
    rows = V.airport_trips_analysis(trips, zones(spark)).collect()
    assert [(r["airport"], r["total_trips"], r["avg_fare"]) for r in rows] == [("JFK Airport", 1, 40.0)]


def test_means_of_view_rows_are_unweighted(spark):
    # same hour on two days: one fare of 10, then three fares of 20 -> 15, not 17.5
    rows = [trip(dt.datetime(2024, 3, 1, 9), fare=10.0)] + [trip(dt.datetime(2024, 3, 2, 9), fare=20.0)] * 3
    view = V.avg_fare_analysis(frame(spark, rows), zones(spark))
    out = R.hourly_avg_fare(view, 2025).collect()
    assert [(r["pickup_hour"], r["avg_fare_per_trip"]) for r in out] == [(9, 15.0)]


def test_null_charge_drops_the_row_from_the_combined_total(spark):
    rows = [trip(dt.datetime(2024, 3, 1, 9), mta=0.5, cong=2.5, air=None),
            trip(dt.datetime(2024, 3, 1, 10), mta=0.5, cong=2.5, air=1.75)]
    r = V.additional_charges_revenue(frame(spark, rows)).first()
    assert (r["total_MTA_tax"], r["total_congestion_surcharge"], r["total_airport_fees"]) == (1.0, 5.0, 1.75)
    assert (r["total_additional_revenue"], r["avg_additional_charge_per_trip"]) == (4.75, 4.75)


def test_unlabelled_payment_codes_keep_rows_but_leave_the_share(spark):
    rows = [trip(dt.datetime(2024, 3, 1, 9), pay=0), trip(dt.datetime(2024, 3, 1, 10), pay=1)]
    view = V.payment_type_trends(frame(spark, rows))
    got = sorted((r["payment_method"] or "", r["payment_percentage"]) for r in view.collect())
    assert got == [("", 50.0), ("Credit Card", 50.0)]
    share = R.payment_share(view, 2025).collect()
    assert [(r["payment_method"], r["percentage"], r["is_largest"]) for r in share] == [("Credit Card", 100.0, True)]


def test_tip_frequency_months_include_gaps(spark):
    rows = [trip(dt.datetime(2024, 1, 15, 9), tip=1.0), trip(dt.datetime(2024, 3, 15, 9), tip=0.0)]
    view = V.tipping_behavior_analysis(frame(spark, rows), zones(spark))
    out = R.monthly_tip_frequency(view, 2025).orderBy("month_end").collect()
    assert [(r["month_end"], r["tip_frequency_percentage"]) for r in out] == [
        (dt.date(2024, 1, 31), 100.0), (dt.date(2024, 2, 29), None), (dt.date(2024, 3, 31), 0.0)]


def test_year_window_drops_early_and_future_years(spark):
    rows = [trip(dt.datetime(2019, 12, 31, 9)), trip(dt.datetime(2024, 6, 1, 9)), trip(dt.datetime(2031, 1, 1, 9))]
    view = V.demand_over_time(frame(spark, rows))
    assert [r["trip_date"] for r in R.daily_demand(view, 2025).collect()] == [dt.date(2024, 6, 1)]
    assert R.monthly_demand(view, 2031).agg(F.sum("total_trips")).first()[0] == 2


def test_time_bounds_ignore_the_time_zone_of_the_machine(spark, monkeypatch):
    from farebox.operators.cleaning import model_subset, pickup_years

    trips = frame(spark, [trip(dt.datetime(2024, 11, 1, 1)), trip(dt.datetime(2020, 1, 1, 1))])
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert model_subset(trips, 2025).count() == 1
        assert pickup_years(trips, 2020, 2024).count() == 2
    finally:
        monkeypatch.undo()
        time.tzset()


def test_revenue_series_is_in_order_of_the_period(spark):
    trips = frame(spark, [trip(dt.datetime(2024, 3, 4), total=1.0), trip(dt.datetime(2024, 1, 9), total=2.0),
                          trip(dt.datetime(2023, 1, 3), total=4.0), trip(dt.datetime(2024, 3, 9), total=8.0)])
    view = V.total_fare_revenue_over_time(trips)

    def series(*args, **params):
        return [tuple(r) for r in R.revenue_series(view, *args, as_of_year=2025, **params).collect()]

    assert series("week", "all") == [("1", 6.0), ("9", 9.0)]
    assert series("day", "weekdays") == [("2023-01-03", 4.0), ("2024-01-09", 2.0), ("2024-03-04", 1.0)]
    assert series("year", "weekends") == [("2024", 8.0)]
    assert series("month", "weekends", weekend_days=(2,)) == [("3", 1.0)]
    for wrong in (("hour", "all"), ("day", "holidays")):
        with pytest.raises(ValueError):
            R.revenue_series(view, *wrong, as_of_year=2025)


def test_airport_trips_by_hand(spark):
    day, later = dt.datetime(2024, 5, 1, 8), dt.datetime(2024, 5, 2, 8)
    trips = frame(spark, [
        trip(day, pu=2, do=4, total=10.0, dist=1.0), trip(day, pu=4, do=2, total=11.01, dist=2.0),
        trip(day, pu=3, do=2, total=30.0, dist=9.0),  # both ends are airports: the first in order counts
        trip(day, pu=1, do=4, total=50.0, dist=17.0), trip(later, pu=5, do=3, total=7.0, dist=3.0),
        trip(day, pu=4, do=5, total=99.0), trip(day, pu=2, do=99, total=99.0),  # no airport; unknown zone
    ])
    rows = {(str(r.trip_date), r.airport): r for r in V.airport_trips_analysis(trips, zones(spark)).collect()}
    assert {k: r.total_trips for k, r in rows.items()} == {
        ("2024-05-01", "JFK Airport"): 3, ("2024-05-01", "Newark Airport"): 1, ("2024-05-02", "LaGuardia Airport"): 1}
    jfk = rows["2024-05-01", "JFK Airport"]
    assert (jfk.year, jfk.month, jfk.avg_fare, jfk.avg_distance) == (2024, 5, 17.0, 4.0)
    view = V.airport_trips_analysis(trips, zones(spark))
    assert {r.airport: r.total_trips for r in R.airport_volume(view, 2025).collect()} == {
        "JFK Airport": 3, "Newark Airport": 1, "LaGuardia Airport": 1}
    assert R.airport_daily_trend(view, 2025).count() == 3 and R.airport_fare_vs_distance(view, 2025).count() == 3


def test_published_views_can_be_read_by_name(spark):
    trips = frame(spark, [trip(dt.datetime(2024, 5, 1, 8), pu=2), trip(dt.datetime(2024, 5, 1, 9), pay=2)])
    V.publish_views(trips, zones(spark))
    counts = {name: spark.table(name).count() for name in ("demand_over_time", "peak_hours_by_zone", "airport_trips_analysis")}
    assert counts == {"demand_over_time": 1, "peak_hours_by_zone": 2, "airport_trips_analysis": 1}


def test_riders_durations_and_distances_by_hand(spark):
    winter, summer = dt.datetime(2024, 1, 5, 8), dt.datetime(2024, 7, 5, 8, 59)
    trips = frame(spark, [trip(winter, riders=1.0, minutes=10, dist=1.0), trip(winter, riders=3.0, minutes=15, dist=4.0),
                          trip(summer, riders=2.0, minutes=7, dist=0.5), trip(summer, riders=1.0, minutes=8, dist=1.0, pu=5)])
    riders = {(r.season, r.passenger_category): r.total_trips for r in V.passenger_trends_by_season(trips).collect()}
    assert len(riders) == 4 and set(riders.values()) == {1} and {season for season, _ in riders} == {"Winter", "Summer"}
    durations = {tuple(r) for r in V.trip_duration_analysis(trips).collect()}
    assert durations == {(2024, 1, 5, 8, 12.5, 2), (2024, 7, 5, 8, 7.5, 2)}
    distances = {(str(r.trip_date), r.pickup_borough): (r.season, r.avg_trip_distance)
                 for r in V.avg_trip_distance_analysis(trips, zones(spark)).collect()}
    assert distances == {("2024-01-05", "Harborview"): ("Winter", 2.5), ("2024-07-05", "Harborview"): ("Summer", 0.5),
                         ("2024-07-05", "Northbank"): ("Summer", 1.0)}


def test_daily_distance_is_the_mean_of_the_views_means(spark):
    day = dt.datetime(2024, 7, 5, 8)
    trips = frame(spark, [trip(day, dist=1.0), trip(day, dist=4.0), trip(day, dist=1.0, pu=5), trip(dt.datetime(2026, 1, 1), dist=9.0)])
    rows = R.daily_avg_distance(V.avg_trip_distance_analysis(trips, zones(spark)), 2025).collect()
    assert [(str(r.trip_date), r.avg_trip_distance) for r in rows] == [("2024-07-05", 1.75)]


def test_rate_codes_by_hand(spark):
    day = dt.datetime(2024, 5, 1, 8)
    flat = trip(day, total=70.0, pu=2)
    trips = frame(spark, [trip(day, total=10.0), trip(day, total=10.01), (*flat[:5], 2.0, *flat[6:])])
    rows = {(r.pickup_borough, r.RateCodeID): (r.year, r.month, r.total_trips, r.avg_fare)
            for r in V.rate_code_analysis(trips, zones(spark)).collect()}
    assert rows == {("Harborview", 1.0): (2024, 5, 2, 10.01), ("Eastmarch", 2.0): (2024, 5, 1, 70.0)}


def test_pivots_by_hand(spark):
    day = dt.datetime(2024, 5, 1, 8)
    trips = frame(spark, [trip(day, tip=3.0), trip(day, tip=0.0), trip(day, pu=5, tip=1.5), trip(day.replace(hour=9), pu=5, pay=2)])
    boroughs = ["Eastmarch", "Harborview", "Northbank"]
    counts = R.hour_borough_pivot(V.peak_hours_by_zone(trips, zones(spark)), boroughs)
    assert {tuple(r) for r in counts.collect()} == {(8, None, 2, 1), (9, None, None, 1)}
    tips = R.tip_hour_borough_pivot(V.tipping_behavior_analysis(trips, zones(spark)), boroughs, 2025)
    assert [tuple(r) for r in tips.collect()] == [(8, None, 10.0, 10.0)]


@pytest.fixture
def folder(spark, tmp_path):
    """A tables folder with a few made-up trips on three days."""
    days = [dt.datetime(2024, 5, 3, 9), dt.datetime(2024, 5, 1, 8), dt.datetime(2023, 5, 2, 8)]
    rows = [trip(day, total=total) for day, total in zip(days, (30.0, 10.0, 20.0))] + [trip(days[1], total=40.0, pu=2)]
    frame(spark, rows).write.parquet(f"{tmp_path}/trip_records.parquet")
    zones(spark).write.parquet(f"{tmp_path}/taxi_zones.parquet")
    return str(tmp_path)


def test_fare_quartiles_by_hand(spark, folder):
    rows = {r.pickup_borough: tuple(r)[1:] for r in jobs.fare_quantiles_approx(spark, folder).collect()}
    assert rows == {"Harborview": (3, 10.0, 20.0, 30.0), "Eastmarch": (1, 40.0, 40.0, 40.0)}


def test_views_and_reports_come_in_order(spark, folder):
    assert [str(r.trip_date) for r in jobs.demand_over_time(spark, folder).collect()] == ["2023-05-02", "2024-05-01", "2024-05-03"]
    assert [r.total_trips for r in jobs.peak_hours_by_zone(spark, folder).collect()] == [2, 1, 1]
    assert [tuple(r) for r in jobs.borough_volume(spark, folder).collect()] == [("Harborview", 3), ("Eastmarch", 1)]
    assert [r.day_of_week for r in jobs.weekday_duration(spark, folder).collect()] == ["Tuesday", "Wednesday", "Friday"]


def test_reports_take_the_last_year_and_the_weekend(spark, folder):
    assert [r.total_trips for r in jobs.monthly_demand(spark, folder, as_of_year=2023).collect()] == [1]
    series = jobs.revenue_by_granularity(spark, folder, weekend_days=(6,)).where("granularity = 'year' AND day_type = 'weekends'")
    assert [(r.period, r.total_revenue) for r in series.collect()] == [("2024", 30.0)]
