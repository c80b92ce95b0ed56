"""How much a model's error grows when one input's values are dealt out anew among the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.ml.metrics import exact_quantile
from farebox.ml.models import PREDICTION, predict
from farebox.schema import FEATURE_COLUMNS, INPUT_FEATURES, LABEL
from farebox.session import ensure_checkpoint_dir

PARTITION_BITS = 33
BASE = "none"


def numbered(rows: DataFrame, seed: int) -> DataFrame:
    """``rows`` with their place ``_i``, from 0, in an order by a seeded hash of all values.

    Rows are sorted in ranges of the hash and numbered after counting the
    ranges.  Equal rows can't be told apart, so any of their places will do.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    hashed = rows.withColumn("_h", F.xxhash64(F.lit(seed), *rows.columns)).withColumn("_copy", F.pmod(F.monotonically_increasing_id(), F.lit(1024)))
    ranges = hashed.repartitionByRange("_h", "_copy").sortWithinPartitions("_h", "_copy").withColumn("_id", F.monotonically_increasing_id())
    ranges = ranges.withColumns({"_part": F.shiftright("_id", PARTITION_BITS), "_place": F.col("_id").bitwiseAND((1 << PARTITION_BITS) - 1)}).checkpoint()
    starts, total = [], 0
    for part, n in sorted(ranges.groupBy("_part").count().collect()):
        starts.append((part, total))
        total += n
    known = rows.sparkSession.createDataFrame(starts, "_part long, _start long")
    return ranges.join(F.broadcast(known), "_part").select(*rows.columns, (F.col("_start") + F.col("_place")).alias("_i"))


def permuted(rows: DataFrame, seed: int) -> DataFrame:
    """Every row once as it is and once per input with that input's value from another row; ``changed`` names the input.

    The other row is the one before it in a random order, and for the first
    row the last, so each value is used exactly once.
    """
    placed = numbered(rows.select(*FEATURE_COLUMNS), seed)
    n = placed.count()
    before = placed.select(((F.col("_i") + 1) % max(n, 1)).alias("_i"), F.struct(*INPUT_FEATURES).alias("_other"))
    met = placed.join(before, "_i").withColumn("changed", F.explode(F.array(*map(F.lit, [BASE, *INPUT_FEATURES]))))
    columns = [F.when(F.col("changed") == c, F.col(f"_other.{c}")).otherwise(F.col(c)).alias(c) for c in INPUT_FEATURES]
    return met.select("changed", *columns, LABEL)


def permuted_errors(models: dict, rows: DataFrame, seed: int = 42) -> DataFrame:
    """A row per model and input: the model's median absolute error, the same with
    the input permuted, their difference as ``importance``, and its rank within the model."""
    variants, spark, found = permuted(rows, seed).checkpoint(), rows.sparkSession, []
    for name, model in models.items():
        error = F.abs(F.col(LABEL) - F.col(PREDICTION)).alias("error")
        errors = predict(model, variants, keep=["changed"]).select("changed", error).checkpoint()
        medians = {c: exact_quantile(errors.where(F.col("changed") == c), "error", 0.5) for c in [BASE, *INPUT_FEATURES]}
        found += [(name, c, medians[BASE], medians[c]) for c in INPUT_FEATURES]
    table = spark.createDataFrame(found, "model string, feature string, median_absolute_error double, permuted_median_error double")
    rank = F.row_number().over(Window.partitionBy("model").orderBy(F.desc("importance"), "feature")).cast("long")
    return table.withColumn("importance", F.col("permuted_median_error") - F.col("median_absolute_error")).withColumn("rank", rank)
