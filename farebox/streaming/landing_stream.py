"""The weekly load as a stream over the landing folder.

A file-path stream (the ``binaryFile`` source, selecting only ``path`` so
no file body is read) lists new objects under the landing folder at any
depth; its checkpoint records which files were handled, so a run picks up
only what arrived since the last one and a restart resumes without
reprocessing.  ``trigger(availableNow=True)`` drains what is there and
stops, which makes it a drop-in for a weekly batch job.

Each micro-batch (``foreachBatch``):

1. keeps trip files (base name ends in ``.parquet``) whose name is not
   loaded yet;
2. reads their footers on the executors and groups them by layout, so each
   layout is one vectorised Parquet read;
3. conforms and writes them into the raw table's per-file partitions
   (dynamic partition overwrite: a replayed batch rewrites, never
   duplicates) -- steps 1-3 are ``farebox.plans.elt.load_new_files``;
4. brings the clean table up to date: rebuilt in full the first time,
   afterwards only the partitions of the files just loaded.

Only file paths and footer schemas reach the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans import elt
from farebox.sources import landing as L
from farebox.sources.raw_trips import RawTrips
from farebox.sources.warehouse import CLEAN_NAMESPACE, CLEAN_TABLE, Warehouse

log = logging.getLogger("farebox.stream")


def load_batch(warehouse: Warehouse, batch: DataFrame) -> list[str]:
    """Load the new trip files among ``batch``'s paths and bring the clean
    table up to date for every trip file of the batch; return the names loaded.

    The clean update covers the batch's files that are in the raw table
    now, not only those loaded by this call: a batch replayed after a
    failure between the two writes finds its files loaded already and still
    completes their clean partitions (rewriting a partition is idempotent).
    """
    listed = L.trip_files(batch.select("path"))
    names = elt.load_new_files(warehouse, batch)
    if not warehouse.has(CLEAN_NAMESPACE, CLEAN_TABLE):
        elt.rebuild_clean_table(warehouse)
        return names
    in_raw = listed.select("source_file").distinct().join(
        RawTrips(warehouse).files().select("source_file"), "source_file", "left_semi"
    )
    to_clean = sorted(r["source_file"] for r in in_raw.collect())
    if to_clean:
        elt.update_clean_table(warehouse, to_clean)
    return names


def run_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    warehouse: Warehouse,
    checkpoint: str | None = None,
) -> DataFrame:
    """Process every landing file that arrived since the last run, then stop.

    All new files form one micro-batch, as only their paths flow through the
    stream; so files that share a base name are loaded together, as in the
    batch load.  Returns the clean table.  ``checkpoint`` defaults to a folder inside the
    warehouse, so the same warehouse always resumes the same stream.
    """
    checkpoint = checkpoint or f"{warehouse.root}/_streams/landing"
    paths = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("recursiveFileLookup", "true")
        .load(landing_dir)
        .select("path")
    )

    def handle(batch: DataFrame, epoch_id: int) -> None:
        load_batch(warehouse, batch)

    query = (
        paths.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"landing stream failed: {query.exception()}")
    if not warehouse.has(CLEAN_NAMESPACE, CLEAN_TABLE):
        elt.rebuild_clean_table(warehouse)
    log.info("Raw table holds %d rows.", RawTrips(warehouse).count())
    return elt.clean_table(warehouse).select(*[F.col(c) for c in elt.TRIP_SCHEMA.fieldNames()])
