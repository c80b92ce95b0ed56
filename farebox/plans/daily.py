"""The daily demand and revenue table, brought up to date for the dates that new files touch.

Sums per date are kept for every delivery of a file.  A refresh reads the
trips of files that have come since, adds their sums, and recomputes only
the dates these files, or the deliveries they replace, have trips on.  Other
dates keep their rows.

What the daily table covers is noted last.  A run that stops before that is
repeated in full by the next one, and since dates are recomputed from the
stored sums, none is doubled or lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import calendar as cal
from farebox.functions.money import cents
from farebox.operators.cleaning import clean
from farebox.plans.views import PICKUP, REVENUE_COLUMNS
from farebox.sources.raw_trips import RawTrips
from farebox.sources.warehouse import Warehouse

NAMESPACE = "daily_revenue"
SUMS, DAILY, COVERED, CHANGED = "file_sums", "daily", "covered_files", "changed_dates"
KEYS = ["delivery", "source_file"]
COVERED_SCHEMA = "delivery string, source_file string"
SUMS_SCHEMA = f"trip_date date, trips long, {', '.join(f'{name} long' for name in REVENUE_COLUMNS)}, {COVERED_SCHEMA}"
DAILY_SCHEMA = f"trip_date date, total_trips long, {', '.join(f'{name} double' for name in REVENUE_COLUMNS)}"


def _stored(warehouse: Warehouse, table: str, schema: str) -> DataFrame:
    if not warehouse.has(NAMESPACE, table):
        return warehouse.spark.createDataFrame([], schema)
    return warehouse.spark.read.schema(schema).parquet(warehouse.path(NAMESPACE, table))


def daily_revenue(warehouse: Warehouse) -> DataFrame:
    """The stored table: trips and revenue per pickup date."""
    return _stored(warehouse, DAILY, DAILY_SCHEMA)


def refresh_changed_dates(warehouse: Warehouse) -> DataFrame:
    """Bring the daily table up to date with the raw table; return the dates that new trips touch.

    Returns trip_date, new_trips, total_trips and the revenue sums of clean
    trips, exact to the cent.  Trips without a pickup time count nowhere.  A
    sum over only NULLs is NULL.  With nothing new the result is empty.
    """
    raw, spark = RawTrips(warehouse), warehouse.spark
    files, covered = raw.files().select(*KEYS), _stored(warehouse, COVERED, COVERED_SCHEMA)
    new = files.join(covered, KEYS, "left_anti").collect()
    gone = covered.join(files, KEYS, "left_anti").collect()
    names = spark.createDataFrame(new, COVERED_SCHEMA)
    if new:
        trips = clean(raw.read([row["source_file"] for row in new])).where(F.col(PICKUP).isNotNull())
        sums = trips.groupBy("source_file", cal.trip_date(PICKUP).alias("trip_date")).agg(
            F.count(F.lit(1)).alias("trips"), *(F.sum(cents(column)).alias(name) for name, column in REVENUE_COLUMNS.items())
        )
        found = sums.join(F.broadcast(names), "source_file").select("trip_date", "trips", *REVENUE_COLUMNS, *KEYS)
        warehouse.replace_partitions(found, NAMESPACE, SUMS, KEYS)
    sums = _stored(warehouse, SUMS, SUMS_SCHEMA)
    added = sums.join(names, KEYS, "left_semi").groupBy("trip_date").agg(F.sum("trips").alias("new_trips"))
    touched = sums.join(spark.createDataFrame([*new, *gone], COVERED_SCHEMA), KEYS, "left_semi").select("trip_date").distinct()
    totals = sums.join(files, KEYS, "left_semi").join(touched, "trip_date", "left_semi").groupBy("trip_date").agg(
        F.sum("trips").alias("total_trips"), *((F.sum(name).cast("double") / 100).alias(name) for name in REVENUE_COLUMNS)
    )
    changed = totals.join(added, "trip_date").select("trip_date", "new_trips", "total_trips", *REVENUE_COLUMNS)
    changed = warehouse.replace(changed, NAMESPACE, CHANGED)
    if new or gone:
        kept = daily_revenue(warehouse).join(touched, "trip_date", "left_anti")
        warehouse.replace(kept.unionByName(totals), NAMESPACE, DAILY)
        warehouse.replace(files, NAMESPACE, COVERED)
    return changed
