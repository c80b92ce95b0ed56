"""The landing stream over a folder of made-up monthly files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farebox.plans import elt
from farebox.sources import landing as L
from farebox.sources.warehouse import Warehouse
from farebox.streaming.landing_stream import run_landing_stream

COLUMNS = [
    ("VendorID", pa.int64()), ("tpep_pickup_datetime", pa.timestamp("us")),
    ("tpep_dropoff_datetime", pa.timestamp("us")), ("passenger_count", pa.float64()),
    ("trip_distance", pa.float64()), ("RatecodeID", pa.float64()), ("store_and_fwd_flag", pa.string()),
    ("PULocationID", pa.int64()), ("DOLocationID", pa.int64()), ("payment_type", pa.int64()),
    ("fare_amount", pa.float64()), ("extra", pa.float64()), ("mta_tax", pa.float64()),
    ("tip_amount", pa.float64()), ("tolls_amount", pa.float64()), ("improvement_surcharge", pa.float64()),
    ("total_amount", pa.float64()), ("congestion_surcharge", pa.float64()), ("Airport_fee", pa.float64()),
]


def _write(path, n, riders=1.0, legacy=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    t0 = dt.datetime(2025, 1, 3, 9, 0)
    cols = {}
    for name, typ in COLUMNS:
        if name.startswith("tpep"):
            cols[name] = [t0 + dt.timedelta(minutes=i) for i in range(n)]
        elif name == "store_and_fwd_flag":
            cols[name] = ["N"] * n
        elif name == "passenger_count":
            cols[name] = [riders] * n
        else:
            cols[name] = [1] * n
    schema = pa.schema(COLUMNS)
    if legacy:
        schema = pa.schema([(n_, pa.int64() if n_ in ("passenger_count", "RatecodeID") else t) for n_, t in COLUMNS])
        cols["passenger_count"] = [int(riders)] * n
    pq.write_table(pa.table(cols, schema=schema), path)


def test_stream_loads_new_files_once_and_resumes(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    landing = os.path.join(root, "landing")
    _write(os.path.join(landing, "trips", "yellow_tripdata_2025-01.parquet"), 5)
    _write(os.path.join(landing, "trips", "2021", "yellow_tripdata_2021-01.parquet"), 3, riders=2.0, legacy=True)
    _write(os.path.join(landing, "trips", "yellow_tripdata_2024-12.parquet"), 4)
    with open(os.path.join(landing, "trips", "_SUCCESS"), "wb"):
        pass
    warehouse = Warehouse.fresh(spark, "test-stream")
    # the raw table already holds the 2024-12 file
    seed = L.conform(
        spark.read.parquet(os.path.join(landing, "trips", "yellow_tripdata_2024-12.parquet")).withColumn(
            "file_path", F.lit("x/yellow_tripdata_2024-12.parquet")
        )
    )
    elt.create_raw_table(warehouse, seed)

    clean = run_landing_stream(spark, landing, warehouse)
    assert clean.count() == 4 + 5 + 3
    assert elt.raw_table(warehouse).count() == 12

    # a second run sees nothing new
    again = run_landing_stream(spark, landing, warehouse)
    assert again.count() == 12 and elt.raw_table(warehouse).count() == 12

    # a file that lands later is picked up by the next run, and only it
    _write(os.path.join(landing, "trips", "yellow_tripdata_2025-02.parquet"), 2, riders=0.0)
    _write(os.path.join(landing, "trips", "yellow_tripdata_2025-03.parquet"), 6)
    later = run_landing_stream(spark, landing, warehouse)
    assert elt.raw_table(warehouse).count() == 20
    assert later.count() == 18


def test_replayed_batch_completes_the_clean_table(spark):
    """A batch whose raw write landed but whose clean update did not is completed on replay."""
    from farebox.sources.warehouse import CLEAN_NAMESPACE, CLEAN_TABLE
    from farebox.streaming.landing_stream import load_batch

    root = tempfile.mkdtemp(prefix="landing-")
    path = os.path.join(root, "landing", "trips", "yellow_tripdata_2025-01.parquet")
    _write(path, 4)
    warehouse = Warehouse.fresh(spark, "test-replay")
    seed = L.conform(spark.read.parquet(path).withColumn("file_path", F.lit("x/yellow_tripdata_2024-12.parquet")))
    elt.create_raw_table(warehouse, seed)
    elt.rebuild_clean_table(warehouse)
    batch = spark.createDataFrame([("file:" + path,)], "path string")
    # first attempt: the raw partition is written, then the run stops before the clean update
    elt.incremental_load(warehouse, batch.selectExpr("path", "0L AS size_bytes", "current_timestamp() AS modified_at"),
                         [spark.read.parquet(path).withColumn("file_path", F.lit("file:" + path))])
    assert warehouse.read(CLEAN_NAMESPACE, CLEAN_TABLE, elt.TRIP_SCHEMA).count() == 4
    # the replayed batch loads nothing new but completes the clean partition
    assert load_batch(warehouse, batch) == []
    assert elt.clean_table(warehouse).count() == 8


def test_batch_load_from_a_real_folder(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    landing = os.path.join(root, "landing")
    _write(os.path.join(landing, "trips", "yellow_tripdata_2025-01.parquet"), 5)
    _write(os.path.join(landing, "trips", "2021", "yellow_tripdata_2021-01.parquet"), 3, riders=2.0, legacy=True)
    _write(os.path.join(landing, "trips", "yellow_tripdata_2025-02.parquet"), 2, riders=0.0)
    warehouse = Warehouse.fresh(spark, "test-folder")
    elt.create_raw_table(warehouse, spark.createDataFrame([], elt.TRIP_SCHEMA))
    clean = elt.weekly_elt_run_from_folder(warehouse, landing)
    assert elt.raw_table(warehouse).count() == 10 and clean.count() == 8
    assert elt.incremental_load_from_folder(warehouse, landing).count() == 10


def _empty_warehouse(spark, label):
    warehouse = Warehouse.fresh(spark, label)
    elt.create_raw_table(warehouse, spark.createDataFrame([], elt.TRIP_SCHEMA))
    return warehouse


def test_files_with_one_base_name_load_alike_by_stream_and_by_batch(spark):
    landing = os.path.join(tempfile.mkdtemp(prefix="landing-"), "landing")
    _write(os.path.join(landing, "a", "yellow_tripdata_2025-01.parquet"), 5)
    _write(os.path.join(landing, "b", "yellow_tripdata_2025-01.parquet"), 3)
    batch = elt.weekly_elt_run_from_folder(_empty_warehouse(spark, "test-names-batch"), landing)
    stream = run_landing_stream(spark, landing, _empty_warehouse(spark, "test-names-stream"))
    assert batch.count() == stream.count() == 8


def test_file_names_are_stored_as_listed(spark):
    landing = os.path.join(tempfile.mkdtemp(prefix="landing-"), "landing")
    names = ["yellow_tripdata_2025-01 (1).parquet", "yellow+tripdata_50%25.parquet"]
    for name in names:
        _write(os.path.join(landing, name), 2)
    warehouse = _empty_warehouse(spark, "test-blank")
    assert elt.incremental_load_from_folder(warehouse, landing).count() == 4
    assert sorted(r[0] for r in elt.raw_table(warehouse).select("source_file").distinct().collect()) == sorted(names)
    assert elt.load_new_files(warehouse, L.listing_of_folder(spark, landing)) == []


def test_failed_rebuild_is_completed_by_the_next_run(spark):
    from farebox.streaming.landing_stream import load_batch

    landing = os.path.join(tempfile.mkdtemp(prefix="landing-"), "landing")
    path = os.path.join(landing, "yellow_tripdata_2025-01.parquet")
    _write(path, 4)
    warehouse = _empty_warehouse(spark, "test-failed")
    seed = L.conform(spark.read.parquet(path).withColumn("file_path", F.lit("x/yellow_tripdata_2024-12.parquet")))
    elt.create_raw_table(warehouse, seed)
    with pytest.raises(Exception, match="broken on purpose"):
        broken = elt.raw_table(warehouse).withColumn("VendorID", F.raise_error(F.lit("broken on purpose")).cast("long"))
        warehouse.replace(broken, elt.CLEAN_NAMESPACE, elt.CLEAN_TABLE, ["source_file"])
    assert not warehouse.has(elt.CLEAN_NAMESPACE, elt.CLEAN_TABLE)
    load_batch(warehouse, spark.createDataFrame([("file:" + path,)], "path string"))
    assert elt.clean_table(warehouse).count() == 8


def test_earlier_results_stay_readable(spark):
    warehouse = Warehouse.fresh(spark, "test-versions")
    first = warehouse.replace(spark.range(3), "test_versions", "numbers")
    second = warehouse.replace(spark.range(5), "test_versions", "numbers")
    assert (first.count(), second.count(), spark.table("test_versions.numbers").count()) == (3, 5, 5)
