"""Model lifecycle jobs: forward testing on later listings, retraining and promotion."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.forest.pricing import Forests
from rooftree.forest.settings import DEFAULT_SETTINGS, Settings
from rooftree.forest.training import TrainingSet
from rooftree.functions.errors import error_metrics
from rooftree.operators import cleaning
from rooftree.operators.census import ListingFrequencies
from rooftree.operators.changes import merge_changes, get_latest_changes
from rooftree.operators.evaluation import error_statistics
from rooftree.operators.features import fit_medians
from rooftree.plans.inputs import (
    load_latest_forest,
    read_parsed_listings,
    read_raw_listings,
)
from rooftree.session import run_in_parallel, checkpoint_with_metrics, written
from rooftree.sources import models as store
from rooftree.sources.tables import Target, read_table

# Features that depend on the fitted preprocessing state, mapped to their output types.
_FITTED_INPUTS = {
    "status_encoded": "int",
    "is_luxury": "int",
    "days_on_market_log": "double",
}


def forward_test_saved_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    models: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Evaluate a saved forest on listings inserted or updated later, without refitting.

    Uses the latest forest and its preprocessing state from ``models``. If ``models`` is omitted,
    both are first fitted on the original listings and saved to ``target``. Otherwise the listings
    table is optional and is only used to derive ``is_added``.
    """
    out = Target(spark, target)
    if not models:
        _train_and_save(read_parsed_listings(spark, source), settings, out)
    forest = load_latest_forest(spark, models or out.folder)
    preprocessing = store.load_preprocessing(spark, models or out.folder, forest.newest)

    upserts = get_latest_changes(read_table(spark, source, "listing_changes")).where(
        "NOT is_delete"
    )
    matrix = preprocessing.matrix(
        cleaning.parse_numeric_columns(_flag_new_listings(upserts, source)), "is_added"
    )
    output_features = F.struct(
        *(F.col(name).cast(dtype).alias(name) for name, dtype in _FITTED_INPUTS.items())
    )
    predictions = forest.predict(matrix.withColumn("shown", output_features))
    columns = "listing_id", "is_added", "price", "shown.*", "prediction"
    stored = out.write("forward_predictions", predictions.select(*columns))
    out.report(forward_error_statistics=error_statistics(stored))
    return stored


def retrain_and_promote(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    changes: str | None = None,
    models: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train a forest on the updated listings and promote it if it outperforms the latest saved one.

    Both are evaluated on the same test set. The model store in ``models`` is copied to ``target``,
    and the candidate is added only if its mean squared error is strictly lower.
    """
    out = Target(spark, target)
    models_dir = models or source
    current_forest = load_latest_forest(spark, models_dir)
    listing_changes = read_table(spark, changes or source, "listing_changes")
    updated = cleaning.parse_numeric_columns(
        merge_changes(read_raw_listings(spark, source), listing_changes)
    )
    # Preparation scans the listings twice, so materialize them to merge and parse only once.
    training_set = TrainingSet.prepare(ListingFrequencies(written(updated)))
    trees = written(training_set.fit(training_set.candidates(settings)))
    entry = store.build_model_entry(
        spark,
        models_dir,
        trees,
        training_set.inputs,
        training_set.largest_n_train,
        training_set.preprocessing,
    )

    forests = {"current": current_forest, "candidate": Forests(entry[store.TREES])}
    predictions = training_set.test.select("price", *training_set.inputs)
    for role, forest in forests.items():
        predictions = forest.predict(predictions, keep_inputs=True).withColumnRenamed(
            "prediction", role
        )
    # Sum per-row differences so that identical forests tie exactly, regardless of summation order.
    current_sq_error, candidate_sq_error = (
        (F.col(role) - F.col("price")) ** 2 for role in forests
    )
    predictions, metrics = checkpoint_with_metrics(
        predictions.drop(*training_set.inputs),
        gain=F.sum(current_sq_error - candidate_sq_error),
    )
    store.copy_store(models_dir, out, entry if metrics["gain"] > 0 else {})
    return out.report(promotion=_build_model_comparison(predictions, forests, out))[
        "promotion"
    ]


def _train_and_save(parsed: DataFrame, settings: Settings, out: Target) -> None:
    training_set = TrainingSet.prepare(ListingFrequencies(parsed))
    trees, medians = run_in_parallel(
        out.spark,
        lambda: training_set.fit(training_set.candidates(settings)),
        # Median imputation does not change the median, so the materialized rows can be reused.
        lambda: fit_medians(training_set.rows, training_set.inputs),
    )
    preprocessing = replace(training_set.preprocessing, medians=medians)
    store.save_forest(
        out,
        trees,
        training_set.inputs,
        training_set.largest_n_train,
        preprocessing,
        "forward_test",
    )


def _flag_new_listings(upserts: DataFrame, source: str) -> DataFrame:
    try:
        existing = read_table(upserts.sparkSession, source, "listings")
    except FileNotFoundError:
        return upserts.withColumn("is_added", F.lit(True))
    existing = existing.select("listing_id", F.lit(False).alias("is_added"))
    return upserts.join(existing, "listing_id", "left").fillna(True, "is_added")


def _build_model_comparison(
    predictions: DataFrame, forests: dict[str, Forests], out: Target
) -> DataFrame:
    """Return each forest's size and test metrics, with the state read back from the model store."""
    stored_trees = store.load_all_trees(out.spark, out.folder)
    latest_model_id, n_trees = stored_trees.agg(
        F.max("model_id"), F.count_distinct("tree_id")
    ).first()
    sizes = (
        forest.sizes().withColumn("role", F.lit(role))
        for role, forest in forests.items()
    )
    metrics = predictions.unpivot("price", list(forests), "role", "prediction").groupBy(
        "role"
    )
    metrics = metrics.agg(*error_metrics("n_rows", "mse", "r2", "mae"))
    return (
        DataFrame.union(*sizes)
        .join(metrics.toDF("role", "n_test", "test_mse", "test_r2", "test_mae"), "role")
        .withColumn("is_newest", F.col("model_id") == latest_model_id)
        .withColumn("n_stored_trees", F.lit(n_trees).cast("bigint"))
    )
