"""Metrics and the exact quantile against brute-force NumPy on made-up numbers."""

from __future__ import annotations

import numpy as np
import pytest

from farebox.ml import metrics
from farebox.ml.metrics import exact_quantile, regression_metrics


@pytest.mark.parametrize("n", [1, 2, 7, 1000, 20_001])
def test_exact_quantile_matches_numpy(spark, n):
    rng = np.random.default_rng(n)
    values = np.round(rng.lognormal(2.0, 1.5, size=n), 3)
    values[: n // 3] = 4.2  # a third of the values identical
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    for q in (0.0, 0.25, 0.5, 0.9, 1.0):
        assert exact_quantile(df, "v", q) == pytest.approx(float(np.quantile(values, q)), rel=1e-12, abs=1e-12)


@pytest.mark.parametrize("q", [0.0, 0.3, 0.5, 0.77, 1.0])
def test_exact_quantile_by_histograms(spark, monkeypatch, q):
    monkeypatch.setattr(metrics, "READ_LIMIT", 3)
    monkeypatch.setattr(metrics, "HISTOGRAM_BINS", 4)
    values = np.concatenate([np.random.default_rng(1).lognormal(1.0, 2.0, size=60), np.full(31, 2.5)])
    df = spark.createDataFrame([(float(v),) for v in values], "v double").coalesce(2).cache()
    assert exact_quantile(df, "v", q) == pytest.approx(float(np.quantile(values, q)), rel=1e-12)


def test_regression_metrics_match_numpy(spark):
    rng = np.random.default_rng(0)
    y = rng.uniform(1, 100, size=500)
    p = y + rng.normal(0, 5, size=500)
    p[:3] = -2.0  # negative predictions count as 0 in the log error
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(y, p)], "total_amount double, predicted_total_amount double")
    row = regression_metrics(df).first()
    e = y - p
    assert row["mean_absolute_error"] == pytest.approx(np.mean(np.abs(e)))
    assert row["mean_squared_error"] == pytest.approx(np.mean(e**2))
    assert row["mean_squared_log_error"] == pytest.approx(np.mean((np.log1p(np.maximum(p, 0)) - np.log1p(y)) ** 2))
    assert row["median_absolute_error"] == pytest.approx(np.median(np.abs(e)), rel=1e-12)
    assert row["r2_score"] == pytest.approx(1 - np.sum(e**2) / np.sum((y - y.mean()) ** 2))
    assert row["explained_variance"] == pytest.approx(1 - np.var(e) / np.var(y))
