"""Quartiles of the trip total per borough and month from sketches kept per trip file.

A KLL sketch sums up any number of totals in a few kilobytes, and sketches
merge without losing accuracy.  So quartiles over any span of months come from the
stored sketches, and a refresh reads only the trips of new files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.zones import join_pickup_zone
from farebox.plans.file_results import over_all_files
from farebox.plans.views import PICKUP
from farebox.sources.warehouse import Warehouse

#: Size of a sketch; the rank of a returned total is off by about 0.2 % of the trips.
SKETCH_SIZE = 2000
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def total_sketches(warehouse: Warehouse, zones: DataFrame) -> DataFrame:
    """Sketches of the trip totals by pickup month, pickup borough and file: month, pickup_borough, source_file, trips, sketch."""

    def partial(trips: DataFrame) -> DataFrame:
        month = F.trunc(F.col(PICKUP), "month").alias("month")
        return join_pickup_zone(trips, zones).groupBy(month, "pickup_borough", "source_file").agg(
            F.count(F.lit(1)).alias("trips"), F.kll_sketch_agg_double("total_amount", F.lit(SKETCH_SIZE)).alias("sketch")
        )

    return over_all_files(warehouse, zones, "total_sketches", partial)


def fare_quartiles(warehouse: Warehouse, zones: DataFrame, first_month: dt.date | None = None, last_month: dt.date | None = None,
                   by_month: bool = False) -> DataFrame:
    """Trips and approximate quartiles of their totals per pickup borough, over the loaded clean trips.

    ``first_month`` and ``last_month`` (any day in them) bound the pickup
    months, both included; ``by_month`` gives a row per month.  Trips with an unknown pickup zone
    are left out.  Each quartile is the total of an actual trip.  Trips
    without a pickup time count only where no month is asked for.
    """
    sketches = total_sketches(warehouse, zones)
    if first_month is not None:
        sketches = sketches.where(F.col("month") >= F.lit(first_month.replace(day=1)))
    if last_month is not None:
        sketches = sketches.where(F.col("month") <= F.lit(last_month))
    if by_month:
        sketches = sketches.where(F.col("month").isNotNull())
    keys = ["month", "pickup_borough"] if by_month else ["pickup_borough"]
    merged = sketches.groupBy(*keys).agg(F.sum("trips").alias("trips"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("_all"))
    return merged.select(*keys, "trips", *(F.kll_sketch_get_quantile_double("_all", F.lit(q)).alias(name) for name, q in QUARTILES.items()))
