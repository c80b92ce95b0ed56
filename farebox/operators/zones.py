"""Zone lookup: validation and the joins of trips to zone names.

The lookup is a small dimension (a few hundred zones).  It is broadcast
only after its size is checked against ``max_broadcast_rows``; a larger
table falls back to an ordinary join that the planner (and AQE at run
time) sizes for itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 100_000


def validate_zones(zones: DataFrame) -> DataFrame:
    """Fail unless every LocationID is present and unique; return the four columns."""
    z = zones.select(
        F.col("LocationID").cast("long").alias("LocationID"),
        F.col("Borough").cast("string").alias("Borough"),
        F.col("Zone").cast("string").alias("Zone"),
        F.col("service_zone").cast("string").alias("service_zone"),
    )
    stats = z.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("LocationID").isNull()).alias("null_ids"),
        F.count_distinct("LocationID").alias("ids"),
    ).first()
    if stats["null_ids"]:
        raise ValueError(f"zone lookup has {stats['null_ids']} rows without a LocationID")
    if stats["ids"] != stats["rows"]:
        raise ValueError(f"zone lookup repeats LocationID: {stats['rows']} rows, {stats['ids']} distinct ids")
    return z


_CHECKED: dict[tuple[str, int, int], bool] = {}


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows.

    Reads at most ``max_rows + 1`` rows, so the check stays cheap even when
    the table turns out to be large.  The answer is remembered for the
    session per plan (by its semantic hash), so a lookup read by many jobs
    is counted once.
    """
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), max_rows)
    if key not in _CHECKED:
        _CHECKED[key] = df.limit(max_rows + 1).count() <= max_rows
    return _CHECKED[key]


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, checked: DataFrame | None = None) -> DataFrame:
    """``broadcast(df)`` when it (or ``checked``, a table it is projected
    from) has at most ``max_rows`` rows, else ``df``."""
    return F.broadcast(df) if fits_broadcast(checked if checked is not None else df, max_rows) else df


def join_pickup_zone(trips: DataFrame, zones: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add ``pickup_borough`` and ``pickup_zone``; trips with an unknown pickup id drop out."""
    z = small_side(
        zones.select(
            F.col("LocationID").alias("_pu_id"),
            F.col("Borough").alias("pickup_borough"),
            F.col("Zone").alias("pickup_zone"),
        ),
        max_rows,
        zones,
    )
    return trips.join(z, trips["PULocationID"] == z["_pu_id"], "inner").drop("_pu_id")


def join_both_zones(trips: DataFrame, zones: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add pickup and drop-off borough and zone; an unknown id at either end drops the trip."""
    with_pu = join_pickup_zone(trips, zones, max_rows)
    z = small_side(
        zones.select(
            F.col("LocationID").alias("_do_id"),
            F.col("Borough").alias("dropoff_borough"),
            F.col("Zone").alias("dropoff_zone"),
        ),
        max_rows,
        zones,
    )
    return with_pu.join(z, with_pu["DOLocationID"] == z["_do_id"], "inner").drop("_do_id")


MAX_PIVOT_COLUMNS = 1_000


def borough_names(zones: DataFrame, max_names: int = MAX_PIVOT_COLUMNS) -> list[str]:
    """Distinct non-NULL boroughs of the zone lookup, sorted, for pivot columns.

    Reads at most ``max_names + 1`` names and refuses more: a pivot with
    thousands of columns is not a report.
    """
    rows = zones.select("Borough").where(F.col("Borough").isNotNull()).distinct().limit(max_names + 1).collect()
    if len(rows) > max_names:
        raise ValueError(f"more than {max_names} boroughs; refusing to pivot on them")
    return sorted(r["Borough"] for r in rows)


def airport_trips(zoned: DataFrame, airports=("JFK Airport", "LaGuardia Airport", "Newark Airport")) -> DataFrame:
    """Trips with either end in an airport zone (found by name)."""
    return zoned.where(F.col("pickup_zone").isin(*airports) | F.col("dropoff_zone").isin(*airports))
