"""Tables stored as Parquet under one folder.

A tables folder holds one ``<name>.parquet`` per table (a file or a
directory of part files).  Reads go through ``spark.read.parquet`` so
filters and column pruning reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.schema import ZONE_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw trip table."""
    return read_table(spark, tables_dir, "trip_records")


def read_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone lookup table."""
    return read_table(spark, tables_dir, "taxi_zones")


def read_zones_csv(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup from a quoted CSV file with a header, in the declared schema.

    Strings such as 'N/A' and 'Unknown' stay strings, and names keep their
    spaces and letter case; only an empty field is NULL.
    """
    return (
        spark.read.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
        .schema(ZONE_SCHEMA)
        .csv(path)
    )
