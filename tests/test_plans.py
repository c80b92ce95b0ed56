"""Plan shape: filters reach the scan, zones are broadcast, no Python in the views."""

from __future__ import annotations

import pytest

from farebox.plans import jobs
from farebox.plans.views import VIEWS


@pytest.mark.parametrize("name", list(VIEWS))
def test_views_stay_in_the_jvm_and_push_filters(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "GreaterThan(total_amount,0.0)" in text
    if VIEWS[name][1]:
        assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def _plan(spark, df) -> str:
    return df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


@pytest.mark.parametrize("name", ["demand_over_time", "total_fare_revenue_over_time", "passenger_trends_by_season",
                                  "additional_charges_revenue", "trip_duration_analysis", "airport_trips_analysis"])
def test_a_single_view_is_shuffled_once(spark, sf001, name):
    assert _plan(spark, getattr(jobs, name)(spark, sf001)).count("Arguments: hashpartitioning(") == 1


def test_card_filter_reaches_the_scan(spark, sf001):
    assert "EqualTo(payment_type,1)" in _plan(spark, jobs.tipping_behavior_analysis(spark, sf001))


def test_tip_frequency_reads_the_trips_once(spark, sf001):
    plan = _plan(spark, jobs.monthly_tip_frequency(spark, sf001))
    assert sum("tpep_pickup_datetime" in line for line in plan.splitlines() if line.startswith("ReadSchema")) == 1


def test_year_window_reaches_the_scan(spark, sf001):
    df = jobs.monthly_trip_trend(spark, sf001)
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2020-01-01T00:00)" in text


def test_scan_reads_only_needed_columns(spark, sf001):
    df = jobs.payment_type_trends(spark, sf001)
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    schema_line = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "fare_amount" not in schema_line and "source_file" not in schema_line
