"""Table profiles: NULL counts, column descriptions, value shares.

Each is a single aggregation pass over the table; only the schema (names
and types) is read on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def null_counts(df: DataFrame) -> DataFrame:
    """One row: for every column, the number of rows where it is NULL (NaN is not NULL)."""
    return df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).cast("long").alias(c) for c in df.columns])


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column, in table order: name, Spark SQL type, filled values, table rows."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(i).alias("pos"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_c{i}").cast("long").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return (
        counts.select(F.explode(entries).alias("e"), F.col("_rows").cast("long").alias("rows"))
        .select("e.pos", "e.column_name", "e.data_type", "e.non_null", "rows")
        .orderBy("pos")
        .drop("pos")
    )


def value_shares(df: DataFrame, column: str) -> DataFrame:
    """Share of each non-NULL value among the rows with a non-NULL value, largest first.

    Counts rows of ``df`` (for a view, view rows, not trips).  The share is
    taken over the aggregated rows, one per distinct value.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    share = F.col("_n") / F.sum("_n").over(Window.partitionBy())
    return counts.select(column, share.alias("proportion")).orderBy(F.col("proportion").desc(), F.col(column))
