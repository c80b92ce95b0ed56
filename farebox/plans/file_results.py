"""Partial results kept per trip file, so that a result over all trips reads only new files.

A partial result is an aggregation of one file's clean trips that can be
merged with those of other files: counts, sums, or quantile sketches.  Each
is stored under the delivery of the file it was made from and under the zone
lookup it used.  So a month delivered again takes the place of the older
one, and a changed lookup makes every file new.

Which files a result covers is noted last.  A run that stops before that is
repeated by the next one, which overwrites the same partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.cleaning import clean
from farebox.sources.raw_trips import RawTrips
from farebox.sources.warehouse import Warehouse

NAMESPACE = "file_results"
#: What a stored part belongs to: the zone lookup, the delivery and the file.
PART = ["lookup", "delivery", "source_file"]
PART_SCHEMA = "lookup string, delivery string, source_file string"


def lookup_version(zones: DataFrame) -> str:
    """A short name for the zone lookup's rows, in any order."""
    digest, rows = zones.agg(F.sum(F.xxhash64(*zones.columns).cast("decimal(38,0)")), F.count(F.lit(1))).first()
    return f"z{rows}-{int(digest or 0) % (1 << 64):016x}"


def over_all_files(warehouse: Warehouse, zones: DataFrame, name: str, partial: Callable[[DataFrame], DataFrame],
                   lookup: str | None = None) -> DataFrame:
    """The parts of every loaded file, to be merged by the caller.

    ``partial`` turns clean trips into rows with a ``source_file`` column.
    It runs only over files without a stored part.  ``lookup`` saves
    computing :func:`lookup_version` again.
    """
    raw, spark = RawTrips(warehouse), warehouse.spark
    files = raw.files().select(F.lit(lookup or lookup_version(zones)).alias("lookup"), "delivery", "source_file")
    covered_table = f"{name}_covered"
    if warehouse.has(NAMESPACE, covered_table):
        covered = warehouse.read(NAMESPACE, covered_table, spark.createDataFrame([], PART_SCHEMA).schema)
        new = files.join(covered, PART, "left_anti").collect()
    else:
        new = files.collect()
    names = spark.createDataFrame(new, PART_SCHEMA)
    found = partial(clean(raw.read([row["source_file"] for row in new]))).join(F.broadcast(names), "source_file")
    if new or not warehouse.has(NAMESPACE, name):
        warehouse.replace_partitions(found, NAMESPACE, name, PART)
        warehouse.replace(files.coalesce(1), NAMESPACE, covered_table)
    parts = warehouse.read(NAMESPACE, name, found.schema)
    return parts.join(F.broadcast(files), PART, "left_semi").drop("lookup", "delivery")


def summed(parts: DataFrame) -> DataFrame:
    """Add up the measures of all files: ``total_trips`` and the columns whose names begin with an underscore."""
    measures = [c for c in parts.columns if c == "total_trips" or c.startswith("_")]
    keys = [c for c in parts.columns if c not in measures and c != "source_file"]
    return parts.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in measures))
