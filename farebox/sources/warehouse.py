"""The trip warehouse: namespaces of Parquet tables under one root folder.

Tables live at ``<root>/<namespace>/<table>/<version>`` and are also
registered in the session catalog as ``<namespace>.<table>`` so they can be
read from SQL.  The root sits in the shared folder (``spark.checkpoint.dir``)
unless given.

``replace`` writes a new version; the table is the latest version whose write
has been completed.  So a failed write changes nothing, and results read from
an earlier version stay readable.  Old versions are kept until an
administrator removes them.  ``replace_partitions`` changes the current
version with dynamic partition overwrite, so a retried write of the same
partitions replaces them instead of appending a second copy.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from farebox.session import shared_dir

RAW_NAMESPACE = "raw_yellowtrips"
CLEAN_NAMESPACE = "transformed_data"
MODEL_NAMESPACE = "ml_dataset"
RAW_TABLE = "trips"
ZONE_TABLE = "taxi_zone"
CLEAN_TABLE = "cleaned_and_filtered"
MODEL_TABLE = "trips_ml_data"
TRAIN_FEATURES = "preprocessed_train_data"
TEST_FEATURES = "preprocessed_test_data"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def create_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, and its folder, unless it exists."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).createNewFile(p)


def completed_writes(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders in ``folder`` whose write Spark has marked as complete, in ascending order."""
    if not path_exists(spark, folder):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = sorted(status.getPath().getName() for status in found if status.isDirectory())
    return [name for name in names if path_exists(spark, f"{folder}/{name}/_SUCCESS")]


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_tables(cls, spark: SparkSession, tables_dir: str) -> "Warehouse":
        """The warehouse built from one tables folder.

        With the session setting ``spark.farebox.warehouse`` it lies under
        that folder and outlives the application, so a later one finds its
        tables and models.  Without it, it lies in the shared folder under
        the application's id, and other applications never see it.
        """
        key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
        lasting = spark.conf.get("spark.farebox.warehouse", None)
        if lasting:
            return cls(spark, f"{lasting.rstrip('/')}/{key}")
        app = spark.sparkContext.applicationId
        return cls(spark, f"{shared_dir(spark)}/farebox-warehouse/{app}/{key}")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> "Warehouse":
        """A new, empty warehouse in the shared folder."""
        return cls(spark, f"{shared_dir(spark)}/farebox-warehouse/{label}-{uuid.uuid4().hex[:12]}")

    def has(self, namespace: str, table: str) -> bool:
        """Whether a version of the table has been written completely."""
        return bool(completed_writes(self.spark, f"{self.root}/{namespace}/{table}"))

    def path(self, namespace: str, table: str) -> str:
        """The folder of the table's current version, or of its first if there is none yet."""
        folder = f"{self.root}/{namespace}/{table}"
        versions = completed_writes(self.spark, folder)
        return f"{folder}/{versions[-1]}" if versions else self._new_version(namespace, table)

    def _new_version(self, namespace: str, table: str) -> str:
        """A folder name that sorts after all earlier ones."""
        return f"{self.root}/{namespace}/{table}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def create_namespace(self, namespace: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{self.root}/{namespace}'")

    def _register(self, namespace: str, table: str, schema: T.StructType,
                  partition_by: list[str] | None = None) -> None:
        """Point ``namespace.table`` in the session catalog at the table's folder.

        External table with a declared schema (so an empty table registers
        too): dropping the entry never deletes data, and re-creating it
        points the name at this warehouse's copy.
        """
        name = f"`{namespace}`.`{table}`"
        if self.spark.catalog.tableExists(f"{namespace}.{table}"):
            kind = self.spark.catalog.getTable(f"{namespace}.{table}").tableType
            if kind != "EXTERNAL":
                raise RuntimeError(f"{namespace}.{table} is a {kind} table; refusing to re-point it")
            self.spark.sql(f"DROP TABLE {name}")
        parts = partition_by or []
        ordered = [f for f in schema.fields if f.name not in parts] + [f for p in parts for f in schema.fields
                                                                        if f.name == p]
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ordered)
        partitioned = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in parts)})" if parts else ""
        self.spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet{partitioned} LOCATION '{self.path(namespace, table)}'"
        )
        if parts:
            self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")

    def replace(self, df: DataFrame, namespace: str, table: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace the whole table with ``df`` (namespace created if absent)."""
        self.create_namespace(namespace)
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        writer.parquet(self._new_version(namespace, table))
        self._register(namespace, table, df.schema, partition_by)
        return self.read(namespace, table, df.schema)

    def replace_partitions(self, df: DataFrame, namespace: str, table: str, partition_by: list[str]) -> None:
        """Write ``df``'s partitions, replacing only those partitions; without a table this makes one."""
        if not self.has(namespace, table):
            self.replace(df, namespace, table, partition_by)
            return
        self.create_namespace(namespace)
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.path(namespace, table))
        )
        self._register(namespace, table, df.schema, partition_by)

    def read(self, namespace: str, table: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.path(namespace, table))
        return df.select(*schema.fieldNames()) if schema is not None else df
