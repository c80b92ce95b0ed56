"""Model jobs over a tables folder: the model table, features, split, models.

The model table (recent clean card and cash trips) is written first; the
split and the features of every row are then written as one table
partitioned by ``split``, so each model reads only the partition it needs and
no step recomputes the split.  That table and the boosted trees are made
again when the trip files or the year have changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.ml import models as M
from farebox.ml import neural
from farebox.ml.features import ml_features as feature_rows
from farebox.ml.halving import successive_halving
from farebox.ml.metrics import exact_quantile
from farebox.ml.permutation import permuted_errors
from farebox.ml.split import even_partitions, first_rows, split
from farebox.operators.cleaning import clean, current_year, model_subset
from farebox.plans.elt import landing_layouts_of, listing_of
from farebox.schema import FEATURE_COLUMNS, FEATURE_SCHEMA, LABEL, TRIP_COLUMNS, TRIP_SCHEMA
from farebox.sources.landing import conform_all, listing_of_folder, new_source_files
from farebox.sources.tables import read_trips, table_path
from farebox.sources.warehouse import (
    MODEL_NAMESPACE,
    MODEL_TABLE,
    TEST_FEATURES,
    TRAIN_FEATURES,
    Warehouse,
)

SPLIT_FEATURES = "split_features"
BOOSTED_TREES = "boosted_trees"
RANDOM_FOREST = "random_forest"
NEURAL = "neural_network"
BEST = "best_model"
WEEKLY_MODELS = (BOOSTED_TREES, RANDOM_FOREST, NEURAL)
MEASURES = ("mean_absolute_error", "mean_squared_error", "mean_squared_log_error", "median_absolute_error", "r2_score", "explained_variance")
WEEKLY_SCHEMA = f"model string, train_rows long, test_rows long, {', '.join(f'{m} double' for m in MEASURES)}, baseline_median_error double"
SCORED_TRIPS = "scored_trips"


def model_store(warehouse: Warehouse) -> M.ModelStore:
    return M.ModelStore(warehouse.spark, f"{warehouse.root}/models")


def build_model_table(spark: SparkSession, tables_dir: str, as_of_year: int | None = None) -> DataFrame:
    """Replace the model table with the recent clean card and cash trips; return it."""
    warehouse = Warehouse.for_tables(spark, tables_dir)
    subset = model_subset(clean(read_trips(spark, tables_dir)), as_of_year)
    return warehouse.replace(subset.select(*TRIP_COLUMNS), MODEL_NAMESPACE, MODEL_TABLE)


def trip_inputs(spark: SparkSession, tables_dir: str, as_of_year: int | None = None) -> str:
    """A name for the trip files as they are now and the last year that counts."""
    files = listing_of_folder(spark, table_path(tables_dir, "trip_records"))
    digest, n = files.agg(F.sum(F.xxhash64("path", "size_bytes", "modified_at").cast("decimal(38,0)")), F.count(F.lit(1))).first()
    return f"{current_year() if as_of_year is None else as_of_year}_{n}_{int(digest or 0) % (1 << 64):016x}"


def build_split_features(spark: SparkSession, tables_dir: str, as_of_year: int | None = None, seed: int = 42):
    """Write the split model table with its features, partitioned by split; return it."""
    table = f"{SPLIT_FEATURES}_{trip_inputs(spark, tables_dir, as_of_year)}"
    warehouse = Warehouse.for_tables(spark, tables_dir)
    labelled = split(build_model_table(spark, tables_dir, as_of_year), seed=seed)
    rows = feature_rows(labelled, keep=["split"])
    return warehouse.replace(rows, MODEL_NAMESPACE, table, ["split"])


def split_rows(spark: SparkSession, tables_dir: str, which: str, as_of_year: int | None = None) -> DataFrame:
    """Feature rows of one split ('train', 'validation', 'test') of the present trips, built first if absent."""
    warehouse = Warehouse.for_tables(spark, tables_dir)
    table = f"{SPLIT_FEATURES}_{trip_inputs(spark, tables_dir, as_of_year)}"
    if not warehouse.has(MODEL_NAMESPACE, table):
        build_split_features(spark, tables_dir, as_of_year)
    schema = T.StructType(FEATURE_SCHEMA.fields + [T.StructField("split", T.StringType())])
    return warehouse.read(MODEL_NAMESPACE, table, schema).where(F.col("split") == which).select(
        *FEATURE_COLUMNS
    )


# ------------------------------------------------------------------- jobs

def ml_subset(spark: SparkSession, tables_dir: str, as_of_year: int | None = None) -> DataFrame:
    """The model table: clean card and cash trips picked up from 2024-11-01."""
    return build_model_table(spark, tables_dir, as_of_year).select(*TRIP_SCHEMA.fieldNames())


def ml_features(spark: SparkSession, tables_dir: str, as_of_year: int | None = None) -> DataFrame:
    """The eleven features and the label of every model-table trip."""
    return feature_rows(model_subset(clean(read_trips(spark, tables_dir)), as_of_year))


def ml_split(spark: SparkSession, tables_dir: str, as_of_year: int | None = None, seed: int = 42,
             **fractions: float) -> DataFrame:
    """Every model-table trip with its split: exact sizes, seeded, repartition-proof.

    ``fractions`` are those of :func:`farebox.ml.split.split`.
    """
    return split(build_model_table(spark, tables_dir, as_of_year), seed=seed, **fractions)


def build_feature_tables(spark: SparkSession, tables_dir: str, as_of_year: int | None = None) -> DataFrame:
    """Write the train and test feature tables with the declared schema; return both, labelled."""
    warehouse = Warehouse.for_tables(spark, tables_dir)
    build_split_features(spark, tables_dir, as_of_year)
    out = []
    for which, table in (("train", TRAIN_FEATURES), ("test", TEST_FEATURES)):
        rows = split_rows(spark, tables_dir, which, as_of_year).to(FEATURE_SCHEMA)
        written = warehouse.replace(rows, MODEL_NAMESPACE, table)
        out.append(written.select(*FEATURE_COLUMNS).withColumn("split", F.lit(which)))
    return out[0].unionByName(out[1])


def _fit(spark: SparkSession, tables_dir: str, name: str, as_of_year: int | None = None, cap: int | None = None, rounds: int = 20):
    """The model of this name, fitted on the training rows, or on the first ``cap`` of them."""
    train = split_rows(spark, tables_dir, "train", as_of_year)
    rows = train.count()
    if cap is not None:
        train, rows = first_rows(train, cap), min(cap, rows)
    train = even_partitions(train, rows)
    if name == NEURAL:
        return neural.train(train, rounds=rounds)
    return M.fit(name, train, log_target=name == RANDOM_FOREST)


def _trained(spark: SparkSession, tables_dir: str, name: str, as_of_year: int | None, **options):
    """Fit a model and store it under its name, with a note of what it was trained on."""
    model = _fit(spark, tables_dir, name, as_of_year, **options)
    model_store(Warehouse.for_tables(spark, tables_dir)).save(name, model, trip_inputs(spark, tables_dir, as_of_year))
    return model


def train_boosted_trees(spark: SparkSession, tables_dir: str, cap: int = 10_000, as_of_year: int | None = None) -> DataFrame:
    """Boosted trees on at most ``cap`` training rows; stored as 'boosted_trees'; test predictions."""
    model = _trained(spark, tables_dir, BOOSTED_TREES, as_of_year, cap=cap)
    return M.predict(model, split_rows(spark, tables_dir, "test", as_of_year))


def train_random_forest(spark: SparkSession, tables_dir: str, cap: int = 1_000_000, as_of_year: int | None = None) -> DataFrame:
    """A random forest on at most ``cap`` training rows, fitted on the log of
    the total; stored as 'random_forest'; test predictions."""
    model = _trained(spark, tables_dir, RANDOM_FOREST, as_of_year, cap=cap)
    return M.predict(model, split_rows(spark, tables_dir, "test", as_of_year))


def train_neural_regressor(spark: SparkSession, tables_dir: str, rounds: int = 20, as_of_year: int | None = None) -> DataFrame:
    """A feed-forward network on all training rows; stored as 'neural_network'; test predictions."""
    model = _trained(spark, tables_dir, NEURAL, as_of_year, rounds=rounds)
    return M.predict(model, split_rows(spark, tables_dir, "test", as_of_year))


def boosted_trees_model(spark: SparkSession, tables_dir: str, as_of_year: int | None = None):
    """The stored boosted-trees model, trained first if none is stored for the present trips."""
    store = model_store(Warehouse.for_tables(spark, tables_dir))
    if store.trained_on(BOOSTED_TREES, trip_inputs(spark, tables_dir, as_of_year)):
        return store.load(BOOSTED_TREES)
    return _trained(spark, tables_dir, BOOSTED_TREES, as_of_year, cap=10_000)


def stored_model(spark: SparkSession, tables_dir: str, name: str, as_of_year: int | None = None):
    """The model stored under ``name``, of any family; the boosted trees are trained first if none are stored."""
    if name == BOOSTED_TREES:
        return boosted_trees_model(spark, tables_dir, as_of_year)
    return model_store(Warehouse.for_tables(spark, tables_dir)).load(name)


def evaluate_model(spark: SparkSession, tables_dir: str, model: str = BOOSTED_TREES, as_of_year: int | None = None) -> DataFrame:
    """Test-set metrics of a stored model."""
    return M.evaluate(stored_model(spark, tables_dir, model, as_of_year), split_rows(spark, tables_dir, "test", as_of_year))


def predict_totals(spark: SparkSession, tables_dir: str, model: str = BOOSTED_TREES,
                   rows: DataFrame | None = None, as_of_year: int | None = None) -> DataFrame:
    """Predicted totals of ``rows`` (the twelve feature columns; default: the test rows) with a stored model."""
    rows = split_rows(spark, tables_dir, "test", as_of_year) if rows is None else rows
    return M.predict(stored_model(spark, tables_dir, model, as_of_year), rows)


def weekly_model_run(spark: SparkSession, tables_dir: str, as_of_year: int | None = None) -> DataFrame:
    """Rebuild the feature tables, train the three regressors on all training rows, and score them on the test rows.

    The models are stored as one set, which takes the place of the older
    models only when all three have been loaded again and scored.  Returns a
    row per model with the error measures of :func:`evaluate_model`, the
    sizes of both tables, and the median error of always predicting the
    training rows' mean.
    """
    warehouse, inputs = Warehouse.for_tables(spark, tables_dir), trip_inputs(spark, tables_dir, as_of_year)
    build_feature_tables(spark, tables_dir, as_of_year)
    train, test = (warehouse.read(MODEL_NAMESPACE, table, FEATURE_SCHEMA) for table in (TRAIN_FEATURES, TEST_FEATURES))
    train_rows, mean = train.agg(F.count(F.lit(1)), F.avg(LABEL)).first()
    baseline = exact_quantile(test.select(F.abs(F.col(LABEL) - F.lit(mean)).alias("error")), "error", 0.5)
    sizes = {"train_rows": train_rows, "test_rows": test.count()}
    scores = []
    with model_store(warehouse).new_set() as models:
        for name in WEEKLY_MODELS:
            models.save(name, _fit(spark, tables_dir, name, as_of_year), inputs)
            measures = M.evaluate(models.load(name), test).first().asDict()
            scores.append({"model": name, **sizes, **measures, "baseline_median_error": baseline})
    return spark.createDataFrame([tuple(row.values()) for row in scores], WEEKLY_SCHEMA)


def score_trips(warehouse: Warehouse, trips: DataFrame, model: str = BOOSTED_TREES, as_of_year: int | None = None) -> DataFrame:
    """Predict the totals of raw trips with a stored model and keep them as a table, by source file.

    Scored are the trips that the model table would take.  Scores that a file
    has from an earlier run are replaced.  Returns the scores of the given
    trips; raises ValueError if no model has that name.
    """
    found = model_store(warehouse).load(model)
    rows = feature_rows(model_subset(clean(trips), as_of_year), keep=["source_file"])
    scored = M.predict(found, rows, keep=["source_file"])
    files = [row[0] for row in trips.select("source_file").distinct().collect()]
    warehouse.replace_partitions(scored, MODEL_NAMESPACE, SCORED_TRIPS, ["source_file"])
    stored = warehouse.read(MODEL_NAMESPACE, SCORED_TRIPS, scored.schema)
    return stored.where(F.col("source_file").isin(files)).select("source_file", *FEATURE_COLUMNS, M.PREDICTION)


def score_new_trips(spark: SparkSession, tables_dir: str, model: str = BOOSTED_TREES, as_of_year: int | None = None) -> DataFrame:
    """Predict the totals of the landed trips that aren't in the raw table yet, with a model stored by an earlier run."""
    new = new_source_files(listing_of(spark, tables_dir), read_trips(spark, tables_dir))
    listed = listing_of(spark, tables_dir).select(F.col("path").alias("file_path"))
    landed = conform_all([rows.join(F.broadcast(listed), "file_path", "left_semi") for rows in landing_layouts_of(spark, tables_dir)])
    trips = landed.join(F.broadcast(new), "source_file", "left_semi")
    return score_trips(Warehouse.for_tables(spark, tables_dir), trips, model, as_of_year)


def explain_stored_models(spark: SparkSession, tables_dir: str, names: tuple[str, ...] = WEEKLY_MODELS,
                          as_of_year: int | None = None, seed: int = 42) -> DataFrame:
    """How much each input matters to each stored model: the rise of its median error when the input is mixed up.

    The test rows are put into a random order, and each row takes the
    input's value from the row before it, so each value is used once.
    """
    store = model_store(Warehouse.for_tables(spark, tables_dir))
    models = {name: store.load(name) for name in names}
    return permuted_errors(models, split_rows(spark, tables_dir, "test", as_of_year), seed)


def explain_model(spark: SparkSession, tables_dir: str, model: str = BOOSTED_TREES, as_of_year: int | None = None) -> DataFrame:
    """Global importance of each input of a stored model.

    Trees report how much each input reduced their error in training; for
    other models it is the rise in error when the input's values are mixed up.
    """
    found = stored_model(spark, tables_dir, model, as_of_year)
    if any(hasattr(stage, "featureImportances") for stage in getattr(found, "stages", [])):
        return M.importances_frame(spark, M.tree_importances(found))
    return M.importances_frame(spark, M.permutation_importance(found, split_rows(spark, tables_dir, "test", as_of_year)))


def model_roundtrip(spark: SparkSession, tables_dir: str, name: str = "roundtrip_boosted_trees", as_of_year: int | None = None) -> DataFrame:
    """Save a linear model under a name, replace it by the boosted trees, load
    the model by name, and predict the test rows with the trees and the copy."""
    store = model_store(Warehouse.for_tables(spark, tables_dir))
    model = boosted_trees_model(spark, tables_dir, as_of_year)
    store.save(name, M.fit("linear", split_rows(spark, tables_dir, "train", as_of_year), solver="normal"))
    store.save(name, model)
    before = M.predict(model, split_rows(spark, tables_dir, "test", as_of_year), "predicted_before")
    both = store.load(name).transform(before.select(*FEATURE_COLUMNS, "predicted_before"))
    return both.select(*FEATURE_COLUMNS, "predicted_before", F.col(M.PREDICTION).alias("predicted_after"))


# candidate name -> (family, fit on the log of the total, parameters)
CANDIDATES = {
    "linear": ("linear", False, {"solver": "normal"}),
    "linear_ridge": ("linear", False, {"solver": "normal", "regParam": 0.1, "elasticNetParam": 0.0}),
    "random_forest_log": ("random_forest", True, {"numTrees": 20, "maxDepth": 5}),
    "random_forest_log_deep": ("random_forest", True, {"numTrees": 40, "maxDepth": 10}),
    "boosted_trees": ("boosted_trees", False, {"maxIter": 20, "maxDepth": 5}),
    "boosted_trees_deep": ("boosted_trees", False, {"maxIter": 30, "maxDepth": 6, "stepSize": 0.2}),
}


def select_best_model(spark: SparkSession, tables_dir: str, parallelism: int = 3, as_of_year: int | None = None,
                      least_rows: int = 20_000) -> DataFrame:
    """Find the candidate with the lowest error on the validation rows and store it as 'best_model'.

    Candidates start on a sample of the training rows, and only the better
    ones are fitted on more (see :func:`farebox.ml.halving.successive_halving`);
    the best has been fitted on all.  Each row gives a candidate's last
    result.  ``parallelism`` fits run at once, which keeps the cluster busy
    between the stages of each.
    """
    train = split_rows(spark, tables_dir, "train", as_of_year)
    n_rows = train.count()
    train = even_partitions(train, n_rows).cache()
    validation = split_rows(spark, tables_dir, "validation", as_of_year)

    def fit(name: str, rows: int):
        kind, log_target, params = CANDIDATES[name]
        model = M.fit(kind, train if rows == n_rows else even_partitions(first_rows(train, rows), rows), log_target, **params)
        err = F.col(LABEL) - F.col(M.PREDICTION)
        rmse, mae = M.predict(model, validation).agg(F.sqrt(F.avg(err * err)), F.avg(F.abs(err))).first()
        return float(rmse), (float(mae), model)

    found = successive_halving(list(CANDIDATES), n_rows, fit, least_rows, parallelism=parallelism)
    train.unpersist()
    best = min(found, key=lambda name: (found[name][0], name))
    model_store(Warehouse.for_tables(spark, tables_dir)).save(BEST, found[best][1][1])
    rows = [(name, rmse, mae, name == best) for name, (rmse, (mae, _), _) in found.items()]
    return spark.createDataFrame(rows, "candidate string, val_rmse double, val_mae double, is_best boolean")
