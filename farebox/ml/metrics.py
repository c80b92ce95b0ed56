"""Regression metrics as aggregations, and an exact distributed quantile.

All metrics but the median come from one aggregation pass.  The median
absolute error is exact: :func:`exact_quantile` narrows the value range
with histograms (one small aggregation per round) until few rows are left
around the rank it needs, so no task or driver ever holds the whole column.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import ensure_checkpoint_dir

HISTOGRAM_BINS = 4096
READ_LIMIT = 100_000


def _values_at(values: DataFrame, col: str, k: int, n: int, lo: float, hi: float) -> tuple[float, float]:
    """The k-th smallest (0-based) of ``n`` values and the one after it (the last again at the end).

    ``lo`` and ``hi`` are the smallest and largest value.
    """
    c, after = F.col(col), hi
    while lo < hi and n > READ_LIMIT:
        share = (c - F.lit(lo)) / F.lit(hi - lo)
        bin_ = F.least(F.floor(share * HISTOGRAM_BINS), F.lit(HISTOGRAM_BINS - 1)).alias("bin")
        bins = values.where(c.between(lo, hi)).groupBy(bin_).agg(F.count(F.lit(1)).alias("n"), F.min(c).alias("lo"), F.max(c).alias("hi"))
        rows = sorted(bins.collect())
        at = 0
        while k >= rows[at]["n"]:
            k -= rows[at]["n"]
            at += 1
        if at + 1 < len(rows):
            after = rows[at + 1]["lo"]
        _, n, lo, hi = rows[at]
    if lo == hi:
        return lo, lo if k + 1 < n else after
    near = sorted(row[0] for row in values.where(c.between(lo, hi)).collect())
    return near[k], near[k + 1] if k + 1 < len(near) else after


def exact_quantile(df: DataFrame, col: str, q: float) -> float | None:
    """Quantile ``q`` of the non-NULL values, interpolated linearly between
    order statistics at position q * (n - 1) (as NumPy's default).

    ``df`` is read once for every histogram; store it first if it is costly.
    """
    values = df.select(F.col(col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    n, lo, hi = values.agg(F.count(F.lit(1)), F.min("_v"), F.max("_v")).first()
    if not n:
        return None
    position = q * (n - 1)
    low, high = _values_at(values, "_v", math.floor(position), n, lo, hi)
    return low + (high - low) * (position - math.floor(position))


def regression_metrics(predictions: DataFrame, label: str = "total_amount",
                       prediction: str = "predicted_total_amount") -> DataFrame:
    """One row: mean absolute, mean squared, mean squared log and median
    absolute error, R^2 and explained variance (population variances).

    Predictions below 0 count as 0 in the log error.  Labels and predictions
    are written to the checkpoint folder, so that the model predicts once.
    """
    ensure_checkpoint_dir(predictions.sparkSession)
    y, p = F.col("y"), F.col("p")
    stored = predictions.select(F.col(label).alias("y"), F.col(prediction).alias("p")).checkpoint()
    err = y - p
    log_err = F.log1p(F.greatest(p, F.lit(0.0))) - F.log1p(y)
    stats = stored.agg(
        F.avg(F.abs(err)).alias("mean_absolute_error"),
        F.avg(err * err).alias("mean_squared_error"),
        F.avg(log_err * log_err).alias("mean_squared_log_error"),
        F.var_pop(y).alias("_var_y"),
        F.var_pop(err).alias("_var_e"),
    )
    median = exact_quantile(stored.select(F.abs(err).alias("error")), "error", 0.5)
    return stats.select(
        "mean_absolute_error",
        "mean_squared_error",
        "mean_squared_log_error",
        F.lit(median).cast("double").alias("median_absolute_error"),
        (F.lit(1.0) - F.try_divide(F.col("mean_squared_error"), F.col("_var_y"))).alias("r2_score"),
        (F.lit(1.0) - F.try_divide(F.col("_var_e"), F.col("_var_y"))).alias("explained_variance"),
    )


def mean_baseline_mae(train: DataFrame, test: DataFrame, label: str = "total_amount") -> float:
    """Mean absolute error on ``test`` of always predicting the training mean."""
    mean = train.agg(F.avg(label)).first()[0]
    return test.agg(F.avg(F.abs(F.col(label) - F.lit(mean)))).first()[0]
