"""Loading: conforming drifting layouts, finding new files, idempotent appends.

Rows, paths and listings here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from farebox.plans import elt
from farebox.schema import TRIP_COLUMNS, TRIP_SCHEMA
from farebox.sources import drift as D
from farebox.sources import landing as L
from farebox.sources.warehouse import Warehouse

T0 = dt.datetime(2025, 1, 5, 8, 0)
T1 = dt.datetime(2025, 1, 5, 8, 20)


def _current_layout(spark, rows):
    """Current layout: Airport_fee spelling and an extra column."""
    schema = (
        "file_path string, VendorID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, "
        "PULocationID long, DOLocationID long, payment_type long, fare_amount double, extra double, mta_tax double, "
        "tip_amount double, tolls_amount double, improvement_surcharge double, total_amount double, "
        "congestion_surcharge double, Airport_fee double, cbd_congestion_fee double"
    )
    return spark.createDataFrame(rows, schema)


def _legacy_layout(spark, rows):
    """Legacy layout: integer rider count and rate code."""
    schema = (
        "file_path string, VendorID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
        "passenger_count long, trip_distance double, RatecodeID long, store_and_fwd_flag string, "
        "PULocationID long, DOLocationID long, payment_type long, fare_amount double, extra double, mta_tax double, "
        "tip_amount double, tolls_amount double, improvement_surcharge double, total_amount double, "
        "congestion_surcharge double, airport_fee double"
    )
    return spark.createDataFrame(rows, schema)


def _row(path, riders=1.0, total=20.0, pay=1, extra_col=True):
    base = [path, 2, T0, T1, riders, 3.1, 1.0, "N", 10, 20, pay, 15.0, 1.0, 0.5, 3.0, 0.0, 1.0, total, 2.5, 0.0]
    return tuple(base + [0.75]) if extra_col else tuple(base)


def _legacy_row(path, riders=1):
    return (path, 1, T0, T1, riders, 2.0, 1, "N", 5, 6, 2, 9.0, 0.5, 0.5, 0.0, 0.0, 0.3, 10.8, 0.0, None)


def _listing(spark, paths):
    return spark.createDataFrame([(p, 100, dt.datetime(2025, 2, 1)) for p in paths],
                                 "path string, size_bytes long, modified_at timestamp")


def test_conform_matches_names_ignoring_case_and_casts(spark):
    cur = _current_layout(spark, [_row("landing/trips/yellow_tripdata_2025-01.parquet")])
    old = _legacy_layout(spark, [_legacy_row("landing/trips/2021/yellow_tripdata_2021-03.parquet", riders=3)])
    out = L.conform_all([cur, old])
    assert out.schema == TRIP_SCHEMA
    rows = sorted(out.collect(), key=lambda r: r["source_file"])
    assert [r["source_file"] for r in rows] == ["yellow_tripdata_2021-03.parquet", "yellow_tripdata_2025-01.parquet"]
    assert rows[0]["passenger_count"] == 3.0 and rows[0]["airport_fee"] is None
    assert rows[1]["airport_fee"] == 0.0


def test_conform_rejects_a_layout_missing_a_column(spark):
    cur = _current_layout(spark, [_row("a/b.parquet")]).drop("tip_amount")
    with pytest.raises(ValueError, match="tip_amount"):
        L.conform(cur)


def test_listing_filters_and_missing_months(spark):
    listing = _listing(spark, [
        "landing/trips/yellow_tripdata_2022-01.parquet",
        "landing/trips/sub/yellow_tripdata_2022-02.parquet",
        "landing/trips/other/yellow_tripdata_2022-02.parquet",
        "landing/trips/YELLOW_TRIPDATA_2022-03.PARQUET",
        "landing/trips/_SUCCESS",
        "landing/trips/.yellow_tripdata_2022-04.parquet.crc",
        "landing/trips/tmp/yellow_tripdata_2022-05.parquet.inprogress",
    ])
    names = sorted(r[0] for r in L.list_source_files(listing).collect())
    assert names == ["yellow_tripdata_2022-01.parquet", "yellow_tripdata_2022-02.parquet"]
    missing = sorted(r[0] for r in L.missing_months(listing, 2022, 2022).collect())
    assert missing == [f"yellow_tripdata_2022-{m:02d}.parquet" for m in range(3, 13)]


def test_schema_drift_reports_type_case_and_extra_columns(spark):
    cur = _current_layout(spark, [_row("landing/trips/yellow_tripdata_2025-01.parquet")])
    old = _legacy_layout(spark, [_legacy_row("landing/trips/2021/yellow_tripdata_2021-03.parquet")])
    found = D.layout_columns(cur).unionByName(D.layout_columns(old))
    got = sorted(tuple(r) for r in D.schema_drift(found).collect())
    assert got == [
        ("landing/trips/2021/yellow_tripdata_2021-03.parquet", "RatecodeID", "bigint", "double"),
        ("landing/trips/2021/yellow_tripdata_2021-03.parquet", "passenger_count", "bigint", "double"),
        ("landing/trips/yellow_tripdata_2025-01.parquet", "Airport_fee", "double", "double"),
        ("landing/trips/yellow_tripdata_2025-01.parquet", "cbd_congestion_fee", "double", None),
    ]


def test_incremental_load_appends_each_new_file_once(spark):
    warehouse = Warehouse.fresh(spark, "test-load")
    loaded = L.conform(_current_layout(spark, [_row("x/yellow_tripdata_2024-12.parquet")] * 2))
    elt.create_raw_table(warehouse, loaded)
    listing = _listing(spark, [
        "landing/trips/yellow_tripdata_2024-12.parquet",
        "landing/trips/redelivered/yellow_tripdata_2024-12.parquet",
        "landing/trips/yellow_tripdata_2025-01.parquet",
        "landing/trips/yellow_tripdata_2025-02.parquet",
        "landing/trips/2021/yellow_tripdata_2021-03.parquet",
        "landing/trips/_SUCCESS",
    ])
    current = _current_layout(spark, [
        _row("landing/trips/redelivered/yellow_tripdata_2024-12.parquet"),
        _row("landing/trips/yellow_tripdata_2025-01.parquet"),
        _row("landing/trips/yellow_tripdata_2025-01.parquet"),
        _row("landing/trips/yellow_tripdata_2025-01.parquet", riders=0.0),
        _row("landing/trips/not_listed/yellow_tripdata_2025-03.parquet"),
    ])
    legacy = _legacy_layout(spark, [_legacy_row("landing/trips/2021/yellow_tripdata_2021-03.parquet")])
    raw = elt.incremental_load(warehouse, listing, [current, legacy])
    counts = dict(raw.groupBy("source_file").count().collect())
    assert counts == {
        "yellow_tripdata_2024-12.parquet": 2,
        "yellow_tripdata_2025-01.parquet": 3,
        "yellow_tripdata_2021-03.parquet": 1,
    }
    again = elt.incremental_load(warehouse, listing, [current, legacy])
    assert again.count() == 6
    still_new = sorted(r[0] for r in L.new_source_files(listing, again).collect())
    assert still_new == ["yellow_tripdata_2025-02.parquet"]
    clean = elt.weekly_elt_run(warehouse, listing, [current, legacy])
    assert clean.count() == 5
    assert clean.columns == TRIP_COLUMNS
    assert warehouse.spark.sql("SELECT count(*) FROM transformed_data.cleaned_and_filtered").first()[0] == 5


def test_clean_rule_drops_nulls_zeros_and_voided(spark):
    rows = [
        _row("f.parquet"),
        _row("f.parquet", riders=0.0),
        _row("f.parquet", riders=None),
        _row("f.parquet", total=0.0),
        _row("f.parquet", total=-5.0),
        _row("f.parquet", pay=6),
        _row("f.parquet", pay=None),
        _row("f.parquet", pay=0),
    ]
    from farebox.operators.cleaning import clean

    out = clean(L.conform(_current_layout(spark, rows)))
    assert sorted(r["payment_type"] for r in out.collect()) == [0, 1]


def test_listing_a_real_folder_and_reading_footers(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    # made-up landing folder: one current file, one legacy file, a marker and a note
    (tmp_path / "trips" / "2021").mkdir(parents=True)
    pq.write_table(pa.table({"file_col": [1]}), tmp_path / "trips" / "yellow_tripdata_2025-01.parquet")
    pq.write_table(pa.table({"passenger_count": pa.array([1], pa.int64())}),
                   tmp_path / "trips" / "2021" / "yellow_tripdata_2021-01.parquet")
    (tmp_path / "trips" / "_SUCCESS").write_bytes(b"")
    (tmp_path / "trips" / "readme.txt").write_text("notes")
    listing = L.listing_of_folder(spark, str(tmp_path))
    # hidden objects (names starting with '_' or '.') are not listed
    assert listing.count() == 3
    names = sorted(r[0] for r in L.list_source_files(listing).collect())
    assert names == ["yellow_tripdata_2021-01.parquet", "yellow_tripdata_2025-01.parquet"]
    footers = L.footer_columns(spark, L.trip_files(listing)).collect()
    got = sorted((r["file_path"].rsplit("/", 1)[-1], r["column_name"], r["found_type"]) for r in footers)
    assert got == [("yellow_tripdata_2021-01.parquet", "passenger_count", "bigint"),
                   ("yellow_tripdata_2025-01.parquet", "file_col", "bigint")]
