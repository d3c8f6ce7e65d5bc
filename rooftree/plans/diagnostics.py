"""Diagnostics for stored forests and training-serving skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.forest.inspection import error_by_tree_count, feature_importance
from rooftree.functions.errors import error_metrics
from rooftree.functions.features import serving_feature_exprs
from rooftree.operators.answers import select_serving_features, cross_join_models
from rooftree.operators.census import ListingFrequencies
from rooftree.operators.features import FeatureState, prepare_matrix
from rooftree.plans.inputs import (
    load_all_forests,
    read_scorable_listings,
    load_latest_forest,
    read_parsed_listings,
)
from rooftree.session import run_in_parallel
from rooftree.sources.models import MODELS, load_all_trees
from rooftree.sources.tables import read_table

# Feature values within this absolute tolerance are treated as equal.
_SKEW_TOLERANCE = 1e-9


def stored_forest_importance(spark: SparkSession, source: str) -> DataFrame:
    """Rank each stored forest's features by importance, using only its trees."""
    trees = load_all_trees(spark, source)
    return feature_importance(read_table(spark, source, MODELS), trees)


def backtest_stored_forests(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Evaluate each stored forest on the current clean listings, using training-time features."""
    forests, matrix = run_in_parallel(
        spark,
        lambda: load_all_forests(spark, models or source),
        lambda: prepare_matrix(read_parsed_listings(spark, source)).drop("listing_id"),
    )
    metrics = (
        forests.predict(cross_join_models(matrix, forests.sizes()))
        .groupBy("model_id")
        .agg(
            F.count("*").alias("n_listings"),
            *error_metrics("mse", "r2", "mae", "mape", "mean_error")
        )
    )
    return forests.sizes().join(metrics, "model_id")


def tree_count_curve(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Compute the latest forest's error on the listings as a function of the number of trees."""
    features = select_serving_features(read_scorable_listings(spark, source), "price")
    return error_by_tree_count(load_latest_forest(spark, models or source), features)


def train_serve_skew(spark: SparkSession, source: str) -> DataFrame:
    """Report how often each model input differs between training and serving."""
    state = FeatureState.fit(ListingFrequencies(read_parsed_listings(spark, source)))
    listings = state.apply(read_scorable_listings(spark, source))
    diffs_df = listings.select(
        [
            F.abs(F.col(name) - serving_expr).alias(name)
            for name, serving_expr in serving_feature_exprs().items()
        ]
    )
    skew_stats = []
    for name in diffs_df.columns:
        # Subtracting equal infinities gives NaN, which counts as no difference.
        difference = F.when(F.nanvl(name, F.lit(0.0)) > _SKEW_TOLERANCE, F.col(name))
        skew_stats.append(
            F.struct(
                F.lit(name).alias("feature"),
                F.count("*").alias("n_listings"),
                F.count(difference).alias("n_different"),
                F.coalesce(F.max(difference), F.lit(0.0)).alias("max_difference"),
            )
        )
    return diffs_df.agg(F.array(*skew_stats).alias("figures")).select(
        F.inline("figures")
    )
