"""The raw table's ledger, files delivered again, and the daily table; all rows are made up."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from farebox.plans import daily, elt
from farebox.plans import views as V
from farebox.schema import DELIVERED_SCHEMA, TRIP_SCHEMA
from farebox.sources.raw_trips import RawTrips
from farebox.sources.warehouse import Warehouse

OLD, NEW = "yellow_tripdata_2024-12.parquet", "yellow_tripdata_2025-01.parquet"


def trips(spark, rows, key="source_file"):
    """Rows (file, pickup day, total) as clean trips."""
    values = {"passenger_count": 1.0, "trip_distance": 2.0, "payment_type": 1, "fare_amount": 5.0, "tip_amount": 0.1}
    out = spark.createDataFrame(rows, f"{key} string, day date, total double")
    columns = {f.name: F.lit(values.get(f.name)).cast(f.dataType) for f in DELIVERED_SCHEMA.fields}
    columns |= {"tpep_pickup_datetime": F.col("day").cast("timestamp_ntz"), "total_amount": F.col("total")}
    return out.select(*(c.alias(n) for n, c in columns.items()), key)


def listing(spark, *files):
    return spark.createDataFrame([(p, 1, dt.datetime(2025, 2, day)) for p, day in files], "path string, size_bytes long, modified_at timestamp")


def totals(frame):
    return sorted((r["source_file"], r["total_amount"]) for r in frame.collect())


DAY = dt.date(2024, 12, 30)


def test_the_latest_delivery_replaces_a_loaded_file(spark):
    warehouse = Warehouse.fresh(spark, "test-reload")
    elt.create_raw_table(warehouse, trips(spark, [(OLD, DAY, 1.0), (OLD, DAY, 1.0), ("other.parquet", DAY, 7.0)]))
    listed = listing(spark, (f"a/{OLD}", 3), (f"b/{OLD}", 5), (f"c/{OLD}", 5), (f"d/{OLD}", 9), (f"a/{NEW}", 5))
    landing = trips(spark, [(f"a/{OLD}", DAY, 2.0), (f"b/{OLD}", DAY, 3.0), (f"c/{OLD}", DAY, 4.0), (f"c/{OLD}", DAY, 4.0),
                            (f"a/{NEW}", DAY, 5.0), (f"unlisted/{OLD}", DAY, 6.0)], "file_path")
    want = [("other.parquet", 7.0), (OLD, 4.0), (OLD, 4.0)]
    assert totals(elt.reload_redelivered_files(warehouse, listed, [landing])) == want
    assert totals(elt.clean_table(warehouse)) == want == totals(spark.table("raw_yellowtrips.trips"))
    ledger = RawTrips(warehouse).files().collect()
    assert totals(elt.reload_redelivered_files(warehouse, listed, [landing])) == want
    assert RawTrips(warehouse).files().collect() == ledger


def test_a_stopped_load_changes_nothing(spark, monkeypatch):
    warehouse = Warehouse.fresh(spark, "test-stopped")
    elt.create_raw_table(warehouse, trips(spark, [(OLD, DAY, 1.0)]))
    replace = Warehouse.replace

    def stop(self, *args, **kwargs):
        raise RuntimeError("stopped on purpose")

    monkeypatch.setattr(Warehouse, "replace", stop)  # the new delivery is written, the ledger is not
    with pytest.raises(RuntimeError, match="on purpose"):
        RawTrips(warehouse).add(trips(spark, [(OLD, DAY, 2.0), (NEW, DAY, 3.0)]))
    monkeypatch.setattr(Warehouse, "replace", replace)
    assert totals(elt.raw_table(warehouse)) == [(OLD, 1.0)]
    RawTrips(warehouse).add(trips(spark, [(OLD, DAY, 2.0), (NEW, DAY, 3.0)]))
    assert totals(elt.raw_table(warehouse)) == [(OLD, 2.0), (NEW, 3.0)]


def test_loading_opens_no_file_loaded_before(spark):
    warehouse = Warehouse.fresh(spark, "test-unread")
    elt.create_raw_table(warehouse, trips(spark, [(OLD, DAY, 1.0)]))
    for file in Path(RawTrips(warehouse).folder.removeprefix("file:")).rglob("part-*"):
        file.write_bytes(b"unreadable")
    landing = trips(spark, [(f"a/{OLD}", DAY, 2.0), (f"a/{NEW}", DAY, 3.0)], "file_path")
    elt.incremental_load(warehouse, listing(spark, (f"a/{OLD}", 3), (f"a/{NEW}", 3)), [landing])
    assert RawTrips(warehouse).count() == 2
    assert totals(RawTrips(warehouse).read([NEW])) == [(NEW, 3.0)]


def view_of(warehouse):
    zones = warehouse.spark.createDataFrame([], "LocationID long, Borough string, Zone string, service_zone string")
    view = V.build_view("total_fare_revenue_over_time", elt.rebuild_clean_table(warehouse), zones)
    return sorted(map(tuple, view.where("trip_date IS NOT NULL").select("trip_date", *V.REVENUE_COLUMNS).collect()))


def test_only_changed_dates_are_refreshed(spark, monkeypatch):
    warehouse, late = Warehouse.fresh(spark, "test-daily"), dt.date(2024, 12, 31)
    elt.create_raw_table(warehouse, trips(spark, [(OLD, DAY, 1.1), (OLD, late, 2.2), ("gone.parquet", dt.date(2024, 5, 1), 9.0)]))
    assert daily.refresh_changed_dates(warehouse).count() == 3
    assert daily.refresh_changed_dates(warehouse).count() == 0
    RawTrips(warehouse).add(trips(spark, [(NEW, late, 3.3), (NEW, late, 3.3), (NEW, dt.date(2025, 1, 1), 4.4), (NEW, None, 5.0)]))
    replace = Warehouse.replace

    def stop(self, df, namespace, table, *args):
        if table == daily.COVERED:
            raise RuntimeError("stopped on purpose")
        return replace(self, df, namespace, table, *args)

    monkeypatch.setattr(Warehouse, "replace", stop)
    with pytest.raises(RuntimeError, match="on purpose"):
        daily.refresh_changed_dates(warehouse)
    monkeypatch.setattr(Warehouse, "replace", replace)
    changed = sorted(map(tuple, daily.refresh_changed_dates(warehouse).select("trip_date", "new_trips", "total_trips", "total_revenue").collect()))
    assert changed == [(late, 2, 3, 8.8), (dt.date(2025, 1, 1), 1, 1, 4.4)]
    # a month delivered again changes the dates of its old and its new trips
    RawTrips(warehouse).add(trips(spark, [("gone.parquet", dt.date(2024, 5, 2), 9.0)]))
    assert [r[0] for r in daily.refresh_changed_dates(warehouse).collect()] == [dt.date(2024, 5, 2)]
    stored = sorted(map(tuple, daily.daily_revenue(warehouse).select("trip_date", *V.REVENUE_COLUMNS).collect()))
    assert stored == view_of(warehouse) and len(stored) == 4


def test_an_empty_raw_table(spark):
    warehouse = Warehouse.fresh(spark, "test-none")
    assert elt.create_raw_table(warehouse, spark.createDataFrame([], TRIP_SCHEMA)).count() == 0
    assert daily.refresh_changed_dates(warehouse).count() == 0 == daily.daily_revenue(warehouse).count()
