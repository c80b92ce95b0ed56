"""The weekly load: append new landing files to the raw table, rebuild the clean table.

The raw table keeps a ledger of loaded files (``farebox.sources.raw_trips``).
A load counts once the ledger names it, so

* a file is appended exactly once: the next run sees its name and skips it;
* an interrupted load leaves the table as it was, and a retried one adds
  nothing twice;
* loading reads and writes the new files only, never the rest of the table.

Which files are new, or have been delivered again, is decided from the
listing and the ledger; only their names reach the driver.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.cleaning import clean
from farebox.operators.zones import validate_zones
from farebox.schema import TRIP_SCHEMA, ZONE_SCHEMA
from farebox.sources import drift as D
from farebox.sources import landing as L
from farebox.sources.raw_trips import RawTrips
from farebox.sources.tables import read_table, read_trips, read_zones
from farebox.sources.warehouse import (
    CLEAN_NAMESPACE,
    CLEAN_TABLE,
    RAW_NAMESPACE,
    ZONE_TABLE,
    Warehouse,
)

log = logging.getLogger("farebox.elt")


def raw_table(warehouse: Warehouse) -> DataFrame:
    return RawTrips(warehouse).read()


def clean_table(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(CLEAN_NAMESPACE, CLEAN_TABLE, TRIP_SCHEMA)


def create_raw_table(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Make ``trips`` (raw schema) the whole raw table, one partition per source file."""
    RawTrips(warehouse).add(trips, replace_all=True)
    return raw_table(warehouse)


def _new_paths(warehouse: Warehouse, listing: DataFrame) -> tuple[list[str], dict[str, tuple]]:
    """Paths of the listed trip files that aren't loaded; for each name found once, its path and time."""
    files = listing if "modified_at" in listing.columns else listing.withColumn("modified_at", F.lit(None).cast("timestamp"))
    trip_files = L.trip_files(files).join(files.select("path", "modified_at"), "path")
    by_name: dict[str, list[tuple]] = {}
    for row in trip_files.join(RawTrips(warehouse).files().select("source_file"), "source_file", "left_anti").distinct().collect():
        by_name.setdefault(row["source_file"], []).append((row["path"], row["modified_at"]))
    return sorted(p for found in by_name.values() for p, _ in found), {name: found[0] for name, found in by_name.items() if len(found) == 1}


def incremental_load(warehouse: Warehouse, listing: DataFrame, landing_layouts: list[DataFrame]) -> DataFrame:
    """Append every listed trip file whose name is not loaded yet; return the raw table.

    ``landing_layouts`` are landing rows (``file_path`` plus the file's own
    columns), one DataFrame per delivery layout.  Rows are loaded only for
    listed paths whose base name is new.  With nothing new, nothing is
    written.  Errors propagate: a failed load must not look successful.
    """
    paths, origins = _new_paths(warehouse, listing)
    if not paths:
        log.info("No new files to load.")
    else:
        log.info("Loading %d new file(s): %s", len(paths), ", ".join(paths))
        RawTrips(warehouse).add(L.conform_all([df.where(F.col("file_path").isin(paths)) for df in landing_layouts]), origins)
    log.info("The raw table holds %d rows.", RawTrips(warehouse).count())
    return raw_table(warehouse)


def redelivered_files(warehouse: Warehouse, listing: DataFrame, delivered: DataFrame) -> dict[str, tuple]:
    """Loaded files that have been delivered again: each name with the path and time of its latest delivery.

    ``delivered`` has the paths (``file_path``) that hold rows.  Of several
    the latest modification counts, at a tie the last path.  A delivery that
    the raw table already holds is left out.
    """
    files = L.trip_files(listing).join(listing.select("path", "modified_at"), "path").join(delivered.select(F.col("file_path").alias("path")).distinct(), "path")
    latest = files.groupBy("source_file").agg(F.max(F.struct("modified_at", "path")).alias("latest"))
    loaded = RawTrips(warehouse).files().select("source_file", "path", "modified_at")
    same = F.col("path").eqNullSafe(F.col("latest.path")) & F.col("modified_at").eqNullSafe(F.col("latest.modified_at"))
    found = latest.join(loaded, "source_file").where(~same).select("source_file", "latest.path", "latest.modified_at").collect()
    return {name: (path, modified_at) for name, path, modified_at in found}


def reload_redelivered_files(warehouse: Warehouse, listing: DataFrame, landing_layouts: list[DataFrame]) -> DataFrame:
    """Replace the trips of every file delivered again, then rebuild the clean table; return the raw table.

    Arguments are those of :func:`incremental_load`.  Files that aren't loaded
    yet stay out.  The clean table is rebuilt in any case, which completes a
    run that stopped in between.
    """
    delivered = [df.select("file_path") for df in landing_layouts]
    origins = redelivered_files(warehouse, listing, reduce(DataFrame.unionByName, delivered))
    if origins:
        paths = [path for path, _ in origins.values()]
        log.info("Reloading %d file(s): %s", len(paths), ", ".join(sorted(paths)))
        RawTrips(warehouse).add(L.conform_all([df.where(F.col("file_path").isin(paths)) for df in landing_layouts]), origins)
    rebuild_clean_table(warehouse)
    return raw_table(warehouse)


def _read_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Rows of trip files in the raw schema.

    Footers are read on the executors and the files grouped by layout, so
    each layout is one vectorised Parquet read; mixing layouts in one read
    fails on type conflicts.
    """
    by_file: dict[str, list[tuple[str, str]]] = {}
    for row in L.footer_columns(spark, spark.createDataFrame([(p,) for p in paths], "path string")).collect():
        by_file.setdefault(row["file_path"], []).append((row["column_name"], row["found_type"]))
    layouts: dict[tuple, list[str]] = {}
    for path, columns in by_file.items():
        layouts.setdefault(tuple(sorted(columns)), []).append(path)
    return L.conform_all(L.read_landing_files(spark, layouts))


def load_new_files(warehouse: Warehouse, listing: DataFrame) -> list[str]:
    """Append the listed trip files (real files) whose names are not loaded; return their names.

    ``listing`` needs a ``path`` column.  A file without rows stays new.
    """
    paths, origins = _new_paths(warehouse, listing)
    if not paths:
        return []
    RawTrips(warehouse).add(_read_files(warehouse.spark, paths), origins)
    names = sorted({path.rsplit("/", 1)[-1] for path in paths})
    log.info("Loaded %d new file(s): %s", len(names), ", ".join(names))
    return names


def incremental_load_from_folder(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """``incremental_load`` over a real landing folder (listed at any depth); return the raw table."""
    load_new_files(warehouse, L.listing_of_folder(warehouse.spark, landing_dir))
    log.info("The raw table holds %d rows.", RawTrips(warehouse).count())
    return raw_table(warehouse)


def weekly_elt_run_from_folder(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """Load new files from a real landing folder, then rebuild the clean table; return it."""
    incremental_load_from_folder(warehouse, landing_dir)
    return rebuild_clean_table(warehouse)


def rebuild_clean_table(warehouse: Warehouse) -> DataFrame:
    """Replace the clean table in full from the raw table (namespace created if absent).

    Written partitioned by ``source_file`` like the raw table: each task
    reads one raw partition and writes the same one, so no shuffle.
    """
    return warehouse.replace(clean(raw_table(warehouse)), CLEAN_NAMESPACE, CLEAN_TABLE, ["source_file"])


def update_clean_table(warehouse: Warehouse, source_files: list[str]) -> None:
    """Add the clean rows of the given raw partitions to the clean table,
    replacing those partitions only (a re-run rewrites them)."""
    rows = clean(RawTrips(warehouse).read(source_files))
    warehouse.replace_partitions(rows, CLEAN_NAMESPACE, CLEAN_TABLE, ["source_file"])


def weekly_elt_run(warehouse: Warehouse, listing: DataFrame, landing_layouts: list[DataFrame]) -> DataFrame:
    """Load new files, then rebuild the clean table; return the clean table."""
    incremental_load(warehouse, listing, landing_layouts)
    return rebuild_clean_table(warehouse)


# ------------------------------------------------ jobs over a tables folder

def landing_layouts_of(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    """Landing rows of the current and the legacy layout."""
    return [read_table(spark, tables_dir, "landing_trips"), read_table(spark, tables_dir, "landing_trips_legacy")]


def listing_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_listing")


def list_source_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trip file names present in the landing folder."""
    return L.list_source_files(listing_of(spark, tables_dir))


def loaded_source_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File names already loaded into the raw trip table."""
    return L.loaded_source_files(read_trips(spark, tables_dir))


def new_source_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed trip file names not yet loaded."""
    return L.new_source_files(listing_of(spark, tables_dir), read_trips(spark, tables_dir))


def missing_months(spark: SparkSession, tables_dir: str, first_year: int = 2022, last_year: int | None = None):
    """Expected monthly files absent from the landing folder."""
    return L.missing_months(listing_of(spark, tables_dir), first_year, last_year)


def conform_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing row of either layout in the raw table's schema."""
    return L.conform_all(landing_layouts_of(spark, tables_dir))


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file, the columns whose name or type differ from the raw schema."""
    found = None
    for layout in landing_layouts_of(spark, tables_dir):
        cols = D.layout_columns(layout)
        found = cols if found is None else found.unionByName(cols)
    return D.schema_drift(found)


def load_zone_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the zone lookup (ids present and unique) and write it as the zone table."""
    zones = validate_zones(read_zones(spark, tables_dir))
    warehouse = Warehouse.for_tables(spark, tables_dir)
    return warehouse.replace(zones, RAW_NAMESPACE, ZONE_TABLE).select(*ZONE_SCHEMA.fieldNames())


def clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the clean table in full from the folder's raw trips; return it."""
    warehouse = Warehouse.for_tables(spark, tables_dir)
    return warehouse.replace(clean(read_trips(spark, tables_dir)), CLEAN_NAMESPACE, CLEAN_TABLE, ["source_file"])
