"""Models on the sf0.01 trips: beat the mean predictor, survive save and load."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farebox.ml.metrics import mean_baseline_mae
from farebox.plans import modeling as MD
from farebox.schema import FEATURE_COLUMNS
from farebox.sources.tables import read_trips


def _mae(df):
    return df.agg(F.avg(F.abs(F.col("total_amount") - F.col("predicted_total_amount")))).first()[0]


@pytest.fixture(scope="module")
def baseline(spark, sf001):
    MD.build_split_features(spark, sf001)
    return mean_baseline_mae(MD.split_rows(spark, sf001, "train"), MD.split_rows(spark, sf001, "test"))


@pytest.mark.parametrize("job", ["train_boosted_trees", "train_random_forest", "train_neural_regressor"])
def test_models_beat_the_mean(spark, sf001, baseline, job):
    out = getattr(MD, job)(spark, sf001)
    assert out.columns == FEATURE_COLUMNS + ["predicted_total_amount"]
    assert out.where(F.col("predicted_total_amount").isNull()).count() == 0
    assert _mae(out) < baseline


def test_roundtrip_predictions_equal(spark, sf001):
    out = MD.model_roundtrip(spark, sf001)
    assert out.count() > 0
    assert out.where(F.col("predicted_before") != F.col("predicted_after")).count() == 0


def test_explanation_ranks_distance_or_duration_high(spark, sf001):
    rows = sorted(MD.explain_model(spark, sf001).collect(), key=lambda r: -r["attribution"])
    assert len(rows) == 11 and all(r["attribution"] >= 0 for r in rows)
    assert {"trip_distance", "trip_duration"} & {r["feature"] for r in rows[:3]}


def test_evaluation_has_one_row(spark, sf001):
    rows = MD.evaluate_model(spark, sf001).collect()
    assert len(rows) == 1 and rows[0]["mean_absolute_error"] > 0


@pytest.mark.parametrize("name", [MD.RANDOM_FOREST, MD.NEURAL])
def test_any_stored_model_predicts_is_scored_and_explained(spark, sf001, name, baseline):
    getattr(MD, {MD.RANDOM_FOREST: "train_random_forest", MD.NEURAL: "train_neural_regressor"}[name])(spark, sf001)
    some = MD.split_rows(spark, sf001, "test").limit(50).cache()
    assert MD.predict_totals(spark, sf001, name, some).count() == some.count()
    assert MD.evaluate_model(spark, sf001, name).first()["mean_absolute_error"] < baseline
    rows = MD.explain_model(spark, sf001, name).collect()
    assert len(rows) == 11 and max(r["attribution"] for r in rows) > 0


def test_splits_follow_the_trips_and_the_year(spark, sf001, tmp_path):
    trips = read_trips(spark, sf001)
    trips.write.parquet(f"{tmp_path}/trip_records.parquet")
    before = MD.split_rows(spark, str(tmp_path), "train").count()
    assert MD.split_rows(spark, str(tmp_path), "train", as_of_year=2023).count() == 0 < before
    assert MD.split_rows(spark, str(tmp_path), "train").count() == before
    trips.write.mode("append").parquet(f"{tmp_path}/trip_records.parquet")
    assert MD.split_rows(spark, str(tmp_path), "train").count() > 1.9 * before


def test_a_lasting_warehouse_does_not_depend_on_the_application(spark):
    spark.conf.set("spark.farebox.warehouse", "/lasting/")
    try:
        root = MD.Warehouse.for_tables(spark, "/tables").root
    finally:
        spark.conf.unset("spark.farebox.warehouse")
    assert root.startswith("/lasting/") and spark.sparkContext.applicationId not in root


@pytest.mark.parametrize("job", ["train_boosted_trees", "train_random_forest", "train_neural_regressor"])
def test_models_beat_the_mean_on_odd_rows(spark, odd, job):
    """The odd tables add NULLs, repeats and absurd totals; the quality bar still holds."""
    MD.build_split_features(spark, odd)
    base = mean_baseline_mae(MD.split_rows(spark, odd, "train"), MD.split_rows(spark, odd, "test"))
    assert _mae(getattr(MD, job)(spark, odd)) < base


def test_weekly_run_scores_and_explains_three_models(spark, sf001):
    rows = MD.weekly_model_run(spark, sf001).collect()
    assert [r["model"] for r in rows] == [*MD.WEEKLY_MODELS]
    for r in rows:
        assert r["median_absolute_error"] < r["baseline_median_error"]
        assert r["mean_squared_error"] >= r["mean_absolute_error"] ** 2 and r["r2_score"] <= r["explained_variance"] + 1e-12 <= 1
        assert r["test_rows"] == MD.split_rows(spark, sf001, "test").count()
    explained = MD.explain_stored_models(spark, sf001).collect()
    assert len(explained) == 33 and sorted(r["rank"] for r in explained) == sorted([*range(1, 12)] * 3)
    errors = {r["model"]: r["median_absolute_error"] for r in rows}
    assert all(abs(r["median_absolute_error"] - errors[r["model"]]) < 1e-9 for r in explained)
    assert MD.explain_stored_models(spark, sf001).collect() == explained


def test_permuted_rows_use_each_value_once(spark, sf001):
    from farebox.ml.permutation import BASE, permuted

    rows = MD.split_rows(spark, sf001, "test").withColumn("pickup_year", F.lit(2024).cast("long"))
    variants, n = permuted(rows, 1).cache(), rows.count()
    for feature in ("trip_distance", "pickup_year"):
        own = variants.where(F.col("changed") == feature)
        assert own.select(feature).exceptAll(rows.select(feature)).count() == 0 and own.count() == n
        others = [c for c in FEATURE_COLUMNS if c != feature]
        assert own.select(*others).exceptAll(rows.select(*others)).count() == 0
    assert variants.where(F.col("changed") == "trip_distance").select(*FEATURE_COLUMNS).exceptAll(rows).count() > n / 2
    assert variants.where(F.col("changed") == BASE).select(*FEATURE_COLUMNS).exceptAll(rows).count() == 0


def test_new_trips_are_scored_once_per_file(spark, sf001):
    MD.train_boosted_trees(spark, sf001)
    first = MD.score_new_trips(spark, sf001)
    n = first.count()
    assert n > 0 and first.columns == ["source_file", *FEATURE_COLUMNS, "predicted_total_amount"]
    again = MD.score_new_trips(spark, sf001)
    assert again.count() == n and again.where(F.col("predicted_total_amount").isNull()).count() == 0
    with pytest.raises(ValueError, match="no model"):
        MD.score_new_trips(spark, sf001, "unknown")


def test_a_capped_fit_has_as_many_partitions_as_its_rows_need(spark, sf001, baseline, monkeypatch):
    fitted = []
    monkeypatch.setattr(MD.M, "fit", lambda name, train, **_: fitted.append(train))
    MD._fit(spark, sf001, MD.BOOSTED_TREES, cap=500)
    assert fitted[0].count() == 500 and fitted[0].rdd.getNumPartitions() == 1
