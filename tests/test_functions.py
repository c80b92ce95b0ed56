"""Hand-computed cases for calendar parts, code labels and exact money arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farebox.functions import calendar as cal
from farebox.functions import codes
from farebox.functions.money import cents, round_half_away_ratio, rounded_mean, rounded_percentage


def _ts(spark, values):
    return spark.createDataFrame([(v,) for v in values], "ts timestamp_ntz")


def test_sunday_weeks(spark):
    days = [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 7), dt.datetime(2023, 1, 1), dt.datetime(2023, 12, 31)]
    got = [r[0] for r in _ts(spark, days).select(cal.sunday_week("ts")).collect()]
    assert got == [0, 1, 1, 53]


def test_sunday_weeks_match_strftime_over_years(spark):
    start = dt.date(2000, 1, 1)
    days = [dt.datetime.combine(start + dt.timedelta(days=i), dt.time()) for i in range(0, 11323, 3)]
    got = [r[0] for r in _ts(spark, days).select(cal.sunday_week("ts")).collect()]
    assert got == [int(d.strftime("%U")) for d in days]


def test_two_weekday_numberings(spark):
    sunday = _ts(spark, [dt.datetime(2024, 11, 3, 10, 0)])
    row = sunday.select(cal.weekday_sunday1("ts"), cal.weekday_monday0("ts")).first()
    assert tuple(row) == (1, 6)


def test_whole_and_fractional_minutes(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 0, 50), dt.datetime(2024, 1, 1, 0, 2, 10))], "a timestamp_ntz, b timestamp_ntz"
    )
    row = df.select(
        cal.whole_minutes("a", "b"), cal.whole_minutes("b", "a"), cal.fractional_minutes("a", "b")
    ).first()
    assert row[0] == 1 and row[1] == -1
    assert abs(row[2] - 80 / 60) < 1e-12


def test_season_and_quarter(spark):
    df = spark.createDataFrame([(m,) for m in range(1, 13)] + [(None,)], "m int")
    got = [r[0] for r in df.select(cal.season("m")).collect()]
    assert got[:12] == ["Winter", "Winter", "Spring", "Spring", "Spring", "Summer", "Summer", "Summer",
                        "Fall", "Fall", "Fall", "Winter"]
    assert got[12] is None
    q = spark.createDataFrame([(dt.date(2024, 11, 30),)], "d date").select(cal.quarter_label("d")).first()[0]
    assert q == "2024Q4"


def test_code_labels(spark):
    df = spark.createDataFrame([(c,) for c in [0, 1, 2, 3, 4, 5, 6, 99, None]], "c long")
    pay = [r[0] for r in df.select(codes.payment_method("c")).collect()]
    assert pay == [None, "Credit Card", "Cash", "No Charge", "Dispute", "Unknown", None, None, None]
    rate = [r[0] for r in df.select(codes.rate_code_description("c")).collect()]
    assert rate == ["Unknown", "Standard rate", "JFK", "Newark", "Nassau or Westchester", "Negotiated fare",
                    "Group ride", "Unknown", "Unknown"]


def test_airport_attribution_takes_first_listed(spark):
    df = spark.createDataFrame(
        [("LaGuardia Airport", "JFK Airport"), ("Newark Airport", "LaGuardia Airport"), ("Elsewhere", "Newark Airport")],
        "pu string, do string",
    )
    got = [r[0] for r in df.select(codes.airport_of("pu", "do")).collect()]
    assert got == ["JFK Airport", "LaGuardia Airport", "Newark Airport"]


def test_half_cent_means_round_away_from_zero(spark):
    # 1.00 and 1.01 average to 1.005, stored as 1.00499..., which must still round to 1.01
    df = spark.createDataFrame([(1.00,), (1.01,), (-1.00,), (-1.01,)], "x double")
    pos = df.where("x > 0").agg(F.sum(cents("x")).alias("s"), F.count("x").alias("n"))
    neg = df.where("x < 0").agg(F.sum(cents("x")).alias("s"), F.count("x").alias("n"))
    assert pos.select(rounded_mean(F.col("s"), F.col("n"))).first()[0] == 1.01
    assert neg.select(rounded_mean(F.col("s"), F.col("n"))).first()[0] == -1.01


def test_ratio_rounding_is_exact_for_large_values(spark):
    df = spark.createDataFrame([(10**15 + 1, 2), (5, 0), (7, 3)], "num long, den long")
    got = [r[0] for r in df.select(round_half_away_ratio(F.col("num"), F.col("den"))).collect()]
    assert got == [500000000000001, None, 2]


def test_percentage_two_decimals(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (1, 8)], "part long, whole long")
    got = [r[0] for r in df.select(rounded_percentage(F.col("part"), F.col("whole"))).collect()]
    assert got == [33.33, 66.67, 12.5]
