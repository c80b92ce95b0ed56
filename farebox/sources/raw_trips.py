"""The raw trip table: deliveries of monthly files, and a ledger that says which of them count.

Every load writes its rows as a new delivery beside the earlier ones,
partitioned by source file.  The ledger has one row per loaded file: its
name, the delivery that holds its trips, how many there are, and where the
file came from.  Replacing the ledger is what makes a load visible, so a run
that stops halfway changes nothing, and a month delivered again is never
missing or doubled.  Loaded names and row counts are read from the ledger,
without opening a data file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.schema import TRIP_COLUMNS, TRIP_SCHEMA
from farebox.sources.warehouse import RAW_NAMESPACE, RAW_TABLE, Warehouse

DELIVERY_TABLE = "trip_deliveries"
LEDGER_TABLE = "trip_files"
LEDGER_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("delivery", T.StringType()),
    T.StructField("trips", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
])


class RawTrips:
    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.folder = f"{warehouse.root}/{RAW_NAMESPACE}/{DELIVERY_TABLE}"

    def files(self) -> DataFrame:
        """The ledger: source_file, delivery, trips, and the path and time of the file if known."""
        if not self.warehouse.has(RAW_NAMESPACE, LEDGER_TABLE):
            return self.warehouse.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.warehouse.read(RAW_NAMESPACE, LEDGER_TABLE, LEDGER_SCHEMA)

    def count(self) -> int:
        return self.files().agg(F.coalesce(F.sum("trips"), F.lit(0))).first()[0]

    def read(self, source_files: list[str] | None = None) -> DataFrame:
        """The trips of all loaded files, or of the named ones; only their partitions are read."""
        spark, files = self.warehouse.spark, self.files()
        if source_files is not None:
            files = files.where(F.col("source_file").isin(source_files))
        valid = [f"{row['delivery']}/{row['source_file']}" for row in files.select("delivery", "source_file").collect()]
        if not valid:
            return spark.createDataFrame([], TRIP_SCHEMA)
        schema = T.StructType([*TRIP_SCHEMA.fields, T.StructField("delivery", T.StringType())])
        deliveries = spark.read.schema(schema).parquet(self.folder)
        return deliveries.where(F.concat_ws("/", "delivery", "source_file").isin(valid)).select(*TRIP_COLUMNS)

    def add(self, trips: DataFrame, origins: dict[str, tuple] | None = None, replace_all: bool = False) -> list[str]:
        """Store ``trips`` as a new delivery and let it count for every file in it; returns the files' names.

        ``origins`` gives a file's path and modification time.  With
        ``replace_all`` no earlier delivery counts any more.
        """
        spark, delivery = self.warehouse.spark, uuid.uuid4().hex
        target = f"{self.folder}/delivery={delivery}"
        trips.select(*TRIP_COLUMNS).write.partitionBy("source_file").parquet(target)
        written = spark.read.schema(TRIP_SCHEMA).parquet(target).groupBy("source_file").count().collect()
        new = {name: (name, delivery, n, *(origins or {}).get(name, (None, None))) for name, n in sorted(written) if name is not None}
        rows = ({} if replace_all else {row["source_file"]: tuple(row) for row in self.files().collect()}) | new
        self.warehouse.replace(spark.createDataFrame([*rows.values()], LEDGER_SCHEMA).coalesce(1), RAW_NAMESPACE, LEDGER_TABLE)
        self._publish([f"{row[1]}/{row[0]}" for row in rows.values()])
        return [*new]

    def _publish(self, valid: list[str]) -> None:
        """Let SQL read the current trips under the raw table's name."""
        spark, table, stored = self.warehouse.spark, f"{RAW_NAMESPACE}.{RAW_TABLE}", f"{RAW_NAMESPACE}.{DELIVERY_TABLE}"
        if spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType == "EXTERNAL":
            spark.sql(f"DROP TABLE {table}")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TRIP_SCHEMA.fields)
        spark.sql(f"DROP TABLE IF EXISTS {stored}")
        spark.sql(f"CREATE TABLE {stored} ({columns}, delivery string) USING parquet PARTITIONED BY (delivery, source_file) LOCATION '{self.folder}'")
        spark.sql(f"ALTER TABLE {stored} RECOVER PARTITIONS")
        quoted = ", ".join("'{}'".format(x.replace("\\", "\\\\").replace("'", "\\'")) for x in ["", *valid])
        names = ", ".join(f"`{c}`" for c in TRIP_COLUMNS)
        spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT {names} FROM {stored} WHERE concat_ws('/', delivery, source_file) IN ({quoted})")
