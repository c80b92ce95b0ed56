"""The landing folder: listing it, finding new monthly files, conforming them.

Monthly files arrive as ``yellow_tripdata_YYYY-MM.parquet`` at any depth of
the landing folder, next to objects that are not trip files (``_SUCCESS``,
checksums, uploads in progress, other feeds).  A listed object is a trip
file when its base name ends in ``.parquet`` (case-sensitive).  A file is
loaded once any raw row carries its base name as ``source_file``.

The listing is a DataFrame ``(path, size_bytes, modified_at)`` and landing
rows are a DataFrame of ``file_path`` plus the file's own columns, so the
same code serves a real folder (:func:`listing_of_folder`,
:func:`read_landing_files`) and tables that already hold both.  Only file
names and schemas ever reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.schema import DELIVERED_FIELDS, TRIP_COLUMNS
from farebox.sources.arrow_types import spark_type_name

TRIP_FILE_SUFFIX = ".parquet"


def base_name(path) -> Column:
    """Text after the last '/'."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", -1)


def trip_files(listing: DataFrame) -> DataFrame:
    """Listed objects that are trip files: ``path`` and ``source_file`` (its base name)."""
    return listing.select("path", base_name("path").alias("source_file")).where(
        F.col("source_file").endswith(TRIP_FILE_SUFFIX)
    )


def list_source_files(listing: DataFrame) -> DataFrame:
    """Distinct base names of the listed trip files."""
    return trip_files(listing).select("source_file").distinct()


def loaded_source_files(raw: DataFrame) -> DataFrame:
    """Distinct non-NULL ``source_file`` values of a table of raw trips."""
    return raw.select("source_file").where(F.col("source_file").isNotNull()).distinct()


def new_source_files(listing: DataFrame, raw: DataFrame) -> DataFrame:
    """Listed trip file names that no raw row carries yet."""
    return list_source_files(listing).join(loaded_source_files(raw), "source_file", "left_anti")


def missing_months(listing: DataFrame, first_year: int = 2022, last_year: int | None = None) -> DataFrame:
    """Expected monthly file names (every month of every year in range) that
    no listed object carries as its base name; an empty listed file counts
    as present."""
    last_year = dt.date.today().year if last_year is None else last_year
    spark = listing.sparkSession
    months = spark.range(1).select(
        F.explode(
            F.sequence(
                F.make_date(F.lit(first_year), F.lit(1), F.lit(1)),
                F.make_date(F.lit(last_year), F.lit(12), F.lit(1)),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("m")
    ).select(
        F.format_string("yellow_tripdata_%04d-%02d.parquet", F.year("m"), F.month("m")).alias("source_file"),
        F.year("m").cast("long").alias("year"),
        F.month("m").cast("long").alias("month"),
    )
    present = listing.select(base_name("path").alias("source_file")).distinct()
    return months.join(present, "source_file", "left_anti")


# ----------------------------------------------------------- conforming

def _field_lookup(df: DataFrame) -> dict[str, str]:
    """Lower-cased column name -> the name as the layout spells it."""
    return {f.name.lower(): f.name for f in df.schema.fields}


def conform(landing: DataFrame) -> DataFrame:
    """Landing rows of any layout -> rows of the raw trip table.

    Keeps the 19 delivered columns matched by name ignoring case
    (``Airport_fee`` is ``airport_fee``), casts each to the raw type
    (integer rider counts and rate codes become doubles), drops any other
    column, and tags each row with its file's base name.  A delivered
    column absent from the layout is an error.
    """
    names = _field_lookup(landing)
    missing = [n for n, _ in DELIVERED_FIELDS if n.lower() not in names]
    if missing:
        raise ValueError(f"landing layout lacks delivered columns {missing}")
    if "file_path" not in names:
        raise ValueError("landing rows need a file_path column")
    cols = [F.col(f"`{names[n.lower()]}`").cast(t).alias(n) for n, t in DELIVERED_FIELDS]
    return landing.select(*cols, base_name(F.col(f"`{names['file_path']}`")).alias("source_file"))


def conform_all(layouts: list[DataFrame]) -> DataFrame:
    """Conform landing rows of several layouts into one raw-schema DataFrame."""
    out = None
    for df in layouts:
        c = conform(df)
        out = c if out is None else out.unionByName(c)
    if out is None:
        raise ValueError("no landing layouts given")
    return out.select(*TRIP_COLUMNS)


# ---------------------------------------------------------- real folders

def listing_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List every object under ``folder`` (any depth) as ``(path, size_bytes, modified_at)``.

    Uses the ``binaryFile`` source without its ``content`` column, so file
    bodies are never read; listing runs in parallel for large folders.
    Hidden objects (names starting with '_' or '.', such as ``_SUCCESS``
    markers and checksum files) are skipped, as by every Spark file source;
    they are never trip files.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select(
            F.col("path"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("modified_at"),
        )
    )


def footer_columns(spark: SparkSession, paths: DataFrame) -> DataFrame:
    """``(file_path, column_name, found_type)`` for each column of each Parquet file.

    ``paths`` has a ``path`` column.  Footers are read on the executors with
    PyArrow (a few kilobytes per file), so a folder of thousands of files
    is inspected in parallel and only the small result is returned.
    """

    def read_footers(batches):
        import pandas as pd
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        for batch in batches:
            rows = []
            for p in batch["path"]:
                if p.startswith("file:") and not p.startswith("file://"):
                    fs, where = pafs.LocalFileSystem(), p[len("file:"):]
                else:
                    fs, where = pafs.FileSystem.from_uri(p)
                schema = pq.read_schema(where, filesystem=fs)
                for field in schema:
                    rows.append((p, field.name, spark_type_name(field.type)))
            yield pd.DataFrame(rows, columns=["file_path", "column_name", "found_type"])

    out = T.StructType(
        [
            T.StructField("file_path", T.StringType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("found_type", T.StringType()),
        ]
    )
    return paths.select("path").mapInPandas(read_footers, out)


def read_landing_files(spark: SparkSession, paths_by_layout: dict[tuple, list[str]]) -> list[DataFrame]:
    """Read new landing files, one read per layout, each row tagged with ``file_path``.

    ``paths_by_layout`` maps a layout (the files' column names and types) to
    its file paths.  Files of one layout share a schema, so each group is a
    single vectorised Parquet scan; the groups are conformed and unioned by
    name afterwards.  Mixing layouts in one read fails on type conflicts.
    """
    out = []
    for _, paths in paths_by_layout.items():
        # Spark reports the path as a URL, in which a blank is %20 but a plus sign stands for itself
        path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
        df = spark.read.parquet(*paths).withColumn("file_path", path)
        out.append(df)
    return out
