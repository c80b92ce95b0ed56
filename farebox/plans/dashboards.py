"""Refresh every dashboard table in one run.

Each view is computed once from the clean trips and written as a table;
twelve views are projections of three grain aggregations, each computed
once and checkpointed, and the other two are aggregated directly, so the
trips are scanned five times for fourteen views.
Every report is then rolled up from its view's *written* table, which is
small (one row per date and group), so reports never scan trips.

Views are independent jobs, as are reports, so they are submitted from a
few threads at once: Spark schedules their tasks side by side, which keeps
the cluster busy while a small job waits on its last task.

After a load, :func:`refresh_after_load` writes the same tables from
measures that are kept for every trip file, and scans only the new files.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.cleaning import clean, current_year
from farebox.operators.zones import borough_names
from farebox.plans import reports as R
from farebox.plans import views as V
from farebox.plans.file_results import lookup_version, over_all_files, summed
from farebox.sources.tables import read_trips, read_zones
from farebox.session import ensure_checkpoint_dir
from farebox.sources.warehouse import Warehouse

VIEW_NAMESPACE = "views_fordashboard"
REPORT_NAMESPACE = "dashboard_reports"


def refresh(warehouse: Warehouse, clean_trips: DataFrame, zones: DataFrame, as_of_year: int | None = None,
            weekend_days=(1, 7), parallel_jobs: int = 4) -> DataFrame:
    """Write all views and reports; return (namespace, table_name, rows) per table written."""
    shared = {name for _, _, projections in V.GRAINS.values() for name in projections}
    views = {grain: (lambda grain=grain: V.views_of_grain(grain, clean_trips, zones)) for grain in V.GRAINS}
    views |= {name: (lambda name=name: {name: V.build_view(name, clean_trips, zones)}) for name in V.VIEWS if name not in shared}
    return _write_tables(warehouse, views, zones, as_of_year, weekend_days, parallel_jobs)


def refresh_after_load(warehouse: Warehouse, zones: DataFrame, as_of_year: int | None = None,
                       weekend_days=(1, 7), parallel_jobs: int = 4) -> DataFrame:
    """The tables of :func:`refresh` over the warehouse's raw trips, reading only the files loaded since the last time.

    The measures behind the views are stored per trip file and added up.
    They are counts and whole cents, so adding them up loses nothing, and the
    tables equal those of a full refresh.
    """
    ensure_checkpoint_dir(warehouse.spark)
    lookup = lookup_version(zones)

    def views_of(grain: str) -> dict[str, DataFrame]:
        measures, needs_zones, projections = (V.GRAINS | V.SINGLE_GRAINS)[grain]
        inputs = (zones,) if needs_zones else ()
        parts = over_all_files(warehouse, zones, grain, lambda trips: measures(trips, *inputs, also=("source_file",)), lookup)
        total = summed(parts).checkpoint()
        return {name: project(total) for name, project in projections.items()}

    views = {grain: (lambda grain=grain: views_of(grain)) for grain in V.GRAINS | V.SINGLE_GRAINS}
    return _write_tables(warehouse, views, zones, as_of_year, weekend_days, parallel_jobs)


def _write_tables(warehouse: Warehouse, views: dict[str, Callable[[], dict[str, DataFrame]]], zones: DataFrame,
                  as_of_year: int | None, weekend_days, parallel_jobs: int) -> DataFrame:
    """Write the views that each function gives, and then the reports from the written views."""
    last = current_year() if as_of_year is None else as_of_year
    ensure_checkpoint_dir(warehouse.spark)
    warehouse.create_namespace(VIEW_NAMESPACE)
    warehouse.create_namespace(REPORT_NAMESPACE)

    def run_all(tasks: dict) -> dict:
        with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
            futures = {name: pool.submit(task) for name, task in tasks.items()}
            return {name: f.result() for name, f in futures.items()}

    def write(made: Callable[[], dict[str, DataFrame]]) -> dict[str, DataFrame]:
        return {name: warehouse.replace(view, VIEW_NAMESPACE, name) for name, view in made().items()}

    groups = run_all({key: (lambda made=made: write(made)) for key, made in views.items()})
    written = {name: view for group in groups.values() for name, view in group.items()}

    boroughs = borough_names(zones)

    def report(name: str) -> DataFrame:
        if name in R.BOROUGH_PIVOTS:
            fn, view_name = R.BOROUGH_PIVOTS[name]
            view = written[view_name]
            out = fn(view, boroughs) if name == "hour_borough_pivot" else fn(view, boroughs, as_of_year=last)
        else:
            fn, view_name = R.REPORTS[name]
            view = written[view_name]
            if name in R.UNWINDOWED:
                out = fn(view)
            elif name == "revenue_by_granularity":
                out = fn(view, as_of_year=last, weekend_days=weekend_days)
            else:
                out = fn(view, as_of_year=last)
        return warehouse.replace(out, REPORT_NAMESPACE, name)

    reports = run_all({name: (lambda name=name: report(name)) for name in list(R.REPORTS) + list(R.BOROUGH_PIVOTS)})
    counts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(ns).alias("namespace"), F.lit(name).alias("table_name"), "rows"
        )
        for ns, group in ((VIEW_NAMESPACE, written), (REPORT_NAMESPACE, reports))
        for name, df in group.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def refresh_dashboard_tables(spark: SparkSession, tables_dir: str, as_of_year: int | None = None) -> DataFrame:
    """Recompute every view and write every report table from the folder's trips."""
    warehouse = Warehouse.for_tables(spark, tables_dir)
    return refresh(warehouse, clean(read_trips(spark, tables_dir)), read_zones(spark, tables_dir), as_of_year)
