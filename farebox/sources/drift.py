"""Schema drift of landing files against the raw table's delivered columns.

Input is one row per (file, column) with the type found in the file; the
output keeps, per file, every column that is extra, missing, of another
type, or spelled with other letter case.  Expected columns are attached to
each file with a generator (``explode``) rather than a join, and the
comparison is an equi-join on (file, lower-cased name).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.schema import DELIVERED_FIELDS


def _expected_entries():
    return F.array(
        *[
            F.struct(F.lit(n).alias("column_name"), F.lit(t.simpleString()).alias("expected_type"))
            for n, t in DELIVERED_FIELDS
        ]
    )


def layout_columns(landing: DataFrame) -> DataFrame:
    """``(file_path, column_name, found_type)`` for landing rows of one layout:
    every distinct file carries the layout's schema (without ``file_path``)."""
    entries = F.array(
        *[
            F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("found_type"))
            for f in landing.schema.fields
            if f.name.lower() != "file_path"
        ]
    )
    files = landing.select("file_path").distinct()
    return files.select("file_path", F.explode(entries).alias("e")).select(
        "file_path", "e.column_name", "e.found_type"
    )


def schema_drift(found: DataFrame) -> DataFrame:
    """Compare each file's columns with the delivered raw columns."""
    files = found.select("file_path").distinct()
    expected = files.select("file_path", F.explode(_expected_entries()).alias("e")).select(
        "file_path",
        F.col("e.column_name").alias("expected_name"),
        F.col("e.expected_type").alias("expected_type"),
        F.lower(F.col("e.column_name")).alias("_key"),
    )
    got = found.select("file_path", "column_name", "found_type", F.lower("column_name").alias("_key"))
    joined = got.join(expected, ["file_path", "_key"], "full_outer")
    differs = (
        F.col("column_name").isNull()
        | F.col("expected_name").isNull()
        | (F.col("found_type") != F.col("expected_type"))
        | (F.col("column_name") != F.col("expected_name"))
    )
    return joined.where(differs).select(
        "file_path",
        F.coalesce(F.col("column_name"), F.col("expected_name")).alias("column_name"),
        "found_type",
        "expected_type",
    )
