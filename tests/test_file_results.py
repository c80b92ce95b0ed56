"""Dashboard tables and quartiles from results kept per trip file, against the same over all trips."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.cleaning import clean
from farebox.operators.zones import join_pickup_zone
from farebox.plans import dashboards, elt, quantiles
from farebox.plans.reports import BOROUGH_PIVOTS, REPORTS
from farebox.plans.views import VIEWS
from farebox.sources.raw_trips import RawTrips
from farebox.sources.tables import read_trips, read_zones
from farebox.sources.warehouse import Warehouse

AGAIN = "yellow_tripdata_2024-12.parquet"


@pytest.fixture
def files_read(monkeypatch):
    """The files whose trips are read, as one list per call that reads any."""
    calls, read = [], RawTrips.read

    def noted(self, source_files=None):
        if source_files != []:
            calls.append(source_files)
        return read(self, source_files)

    monkeypatch.setattr(RawTrips, "read", noted)
    return calls


def table_rows(table: DataFrame) -> Counter:
    """Rows and how often each occurs; means of means depend on the order of adding in their last digits."""
    return Counter(tuple(round(x, 9) if isinstance(x, float) else x for x in row) for row in table.collect())


def differing_tables(one: Warehouse, other: Warehouse) -> list[str]:
    names = [(dashboards.VIEW_NAMESPACE, n) for n in VIEWS] + [(dashboards.REPORT_NAMESPACE, n) for n in [*REPORTS, *BOROUGH_PIVOTS]]
    pairs = {name: (one.read(namespace, name), other.read(namespace, name)) for namespace, name in names}
    return [name for name, (a, b) in pairs.items() if a.columns != b.columns or table_rows(a) != table_rows(b)]


def test_refresh_after_a_load_equals_a_full_refresh(spark, sf001, files_read):
    trips, zones = read_trips(spark, sf001), read_zones(spark, sf001)
    late = F.col("source_file").isin(AGAIN, "yellow_tripdata_2024-11.parquet")
    warehouse, full = (Warehouse.fresh(spark, f"test-{name}") for name in ("files", "full"))
    elt.create_raw_table(warehouse, trips.where(~late | ((F.col("source_file") == AGAIN) & (F.col("VendorID") == 1))))
    dashboards.refresh_after_load(warehouse, zones)
    RawTrips(warehouse).add(trips.where(late))  # one new file, and one delivered again with more trips
    files_read.clear()
    summary = dashboards.refresh_after_load(warehouse, zones)
    assert {name for call in files_read for name in call} == {AGAIN, "yellow_tripdata_2024-11.parquet"}
    assert summary.count() == len(VIEWS) + len(REPORTS) + len(BOROUGH_PIVOTS)
    dashboards.refresh(full, clean(trips), zones)
    assert differing_tables(warehouse, full) == []


def test_quartiles_come_from_stored_sketches(spark, sf001, files_read):
    trips, zones = read_trips(spark, sf001), read_zones(spark, sf001)
    warehouse = Warehouse.fresh(spark, "test-sketches")
    assert quantiles.fare_quartiles(warehouse, zones).collect() == []
    elt.create_raw_table(warehouse, trips)
    got = {r["pickup_borough"]: r for r in quantiles.fare_quartiles(warehouse, zones).collect()}
    files_read.clear()
    from_march = quantiles.fare_quartiles(warehouse, zones, dt.date(2024, 3, 9), dt.date(2024, 4, 1), by_month=True).collect()
    assert files_read == []
    zoned = join_pickup_zone(clean(trips), zones).select("pickup_borough", "total_amount", F.trunc("tpep_pickup_datetime", "month").alias("month"))
    everything = zoned.toPandas()
    assert set(got) == set(everything["pickup_borough"])
    spring = everything[everything["month"].isin([dt.date(2024, 3, 1), dt.date(2024, 4, 1)])]
    assert {(r["month"], r["pickup_borough"]) for r in from_march} == set(zip(spring["month"], spring["pickup_borough"]))
    checked = [(got[b], rows) for b, rows in everything.groupby("pickup_borough")]
    checked += [(r, spring[(spring["month"] == r["month"]) & (spring["pickup_borough"] == r["pickup_borough"])]) for r in from_march]
    for row, rows in checked:
        totals, n = rows["total_amount"], len(rows)
        assert row["trips"] == n
        for name, q in quantiles.QUARTILES.items():
            below, upto = (totals < row[name]).sum(), (totals <= row[name]).sum()
            assert upto > below and below - max(1, 0.01 * n) <= q * n <= upto + max(1, 0.01 * n)


def test_a_changed_zone_lookup_and_a_stopped_run(spark, sf001, files_read, monkeypatch):
    trips, zones = read_trips(spark, sf001), read_zones(spark, sf001)
    warehouse = Warehouse.fresh(spark, "test-lookup")
    elt.create_raw_table(warehouse, trips.where(F.col("source_file") == AGAIN))
    replace = Warehouse.replace

    def stop(self, df, namespace, table, *rest):
        if table.endswith("_covered"):
            raise RuntimeError("stopped on purpose")
        return replace(self, df, namespace, table, *rest)

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(Warehouse, "replace", stop)
        quantiles.fare_quartiles(warehouse, zones)
    n = quantiles.fare_quartiles(warehouse, zones).agg(F.sum("trips")).first()[0]
    assert n == join_pickup_zone(clean(trips.where(F.col("source_file") == AGAIN)), zones).count()
    renamed = zones.withColumn("Borough", F.lit("Everywhere"))
    assert [(r["pickup_borough"], r["trips"]) for r in quantiles.fare_quartiles(warehouse, renamed).collect()] == [("Everywhere", n)]
