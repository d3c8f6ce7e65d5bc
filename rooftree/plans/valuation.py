"""Score listings with the latest stored forest, without using the asking price as an input.

The forest is loaded from the ``models`` directory (for example, the target of a training job),
which defaults to ``source``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rooftree.forest.inspection import feature_contributions
from rooftree.forest.pricing import PREDICTION_COLUMNS, Forests
from rooftree.functions.features import ACTIVE, size_code
from rooftree.functions.numbers import truncate_to_dollars
from rooftree.operators import cleaning
from rooftree.operators.answers import select_serving_features, is_scorable
from rooftree.operators.changes import change_order, get_latest_changes
from rooftree.operators.evaluation import error_statistics
from rooftree.operators.joins import Lookup
from rooftree.plans.inputs import (
    drop_null_markets,
    read_scorable_listings,
    load_latest_forest,
)
from rooftree.session import checkpoint, run_in_parallel
from rooftree.sources.tables import Target, read_table

_VALUATION_COLUMNS = ("listing_id", "market_id", "price")


def score_listings(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Write a valuation and its 95% interval for every clean listing."""
    forest = load_latest_forest(spark, models or source)
    return Target(spark, target).write(
        "valuations", _compute_valuations(spark, source, forest)
    )


def rescore_changed_listings(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Incrementally update the stored valuations of changed listings.

    Runs a full refresh first if the table is missing or was produced by a different forest.
    Returns each changed listing's estimate at the last full refresh and its current estimate.
    """
    forest = load_latest_forest(spark, models or source)
    valuations = Target(spark, target).table("valuations")

    def load_or_compute_baseline() -> DataFrame:
        if valuations.exists():
            stored_df = valuations.read_unmerged()
            if stored_df.schema["predicted_price"].metadata == _get_model_metadata(
                forest
            ):
                return stored_df
        return valuations.replace(_compute_valuations(spark, source, forest))

    def score_changes() -> DataFrame:
        parsed_df = cleaning.parse_numeric_columns(
            get_latest_changes(read_table(spark, source, "listing_changes"))
        )
        model_selector = forest.newest_where(~F.col("is_delete") & is_scorable())
        features_df = select_serving_features(
            parsed_df, *_VALUATION_COLUMNS, "changed_at", "change_id", model_selector
        )
        return checkpoint(forest.price(features_df))

    baseline_df, rescored_df = run_in_parallel(
        spark, load_or_compute_baseline, score_changes
    )
    should_delete = F.col("predicted_price").isNull()
    valuations.merge(
        rescored_df,
        [*_VALUATION_COLUMNS, *PREDICTION_COLUMNS],
        change_order(),
        deleted=should_delete,
    )

    old_df, new_df = (
        df.select("listing_id", F.col("predicted_price").alias(name))
        for name, df in (("old_estimate", baseline_df), ("new_estimate", rescored_df))
    )
    changed_ids = Lookup(rescored_df.select("listing_id"), ["listing_id"])
    if changed_ids.is_small:
        old_df = changed_ids.matching(old_df)
    has_old = F.col("old_estimate").isNotNull()
    has_new = F.col("new_estimate").isNotNull()
    effect = (
        F.when(has_old & has_new, "rescored")
        .when(has_new, "added")
        .when(has_old, "removed")
        .otherwise("none")
    )
    return old_df.join(new_df, "listing_id", "right").withColumn("effect", effect)


def explain_valuations(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Decompose each listing's estimate into a base price and per-feature contributions."""
    features_df = select_serving_features(
        read_scorable_listings(spark, source), "listing_id"
    )
    return feature_contributions(
        load_latest_forest(spark, models or source), features_df
    )


def underpriced_listings(
    spark: SparkSession, source: str, models: str | None = None, per_town: int = 10
) -> DataFrame:
    """Return the ``per_town`` active listings priced furthest below ``ci_low`` in each market."""
    listings = drop_null_markets(read_scorable_listings(spark, source))
    active_df = listings.where((F.col("status") == ACTIVE) & (F.col("price") > 0))
    scored_df = load_latest_forest(spark, models or source).price(
        select_serving_features(active_df, *_VALUATION_COLUMNS)
    )
    # Filtering on the rank lets Spark keep only each task's top rows before the shuffle.
    rank_window = Window.partitionBy("market_id").orderBy(
        F.desc("shortfall"), "listing_id"
    )
    return (
        scored_df.where(F.col("price") < F.col("ci_low"))
        .withColumn("shortfall", truncate_to_dollars(F.col("ci_low") - F.col("price")))
        .withColumn("bargain_rank", F.row_number().over(rank_window))
        .where(F.col("bargain_rank") <= per_town)
        .select(
            "market_id",
            "bargain_rank",
            "listing_id",
            "price",
            "predicted_price",
            "shortfall",
        )
    )


def error_by_market(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Compute per-market error statistics for valuations against asking prices."""
    features_df = select_serving_features(
        drop_null_markets(read_scorable_listings(spark, source)), "market_id", "price"
    )
    predictions = load_latest_forest(spark, models or source).predict(features_df)
    return error_statistics(predictions, ["market_id"]).withColumnRenamed(
        "n_rows", "n_listings"
    )


def interval_coverage(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Compute how often the 95% interval contains the asking price, by size category."""
    features_df = select_serving_features(
        read_scorable_listings(spark, source), size_code().alias("size"), "price"
    )
    price = F.col("price")
    ci_low = F.col("ci_low")
    ci_high = F.col("ci_high")
    return (
        load_latest_forest(spark, models or source)
        .price(features_df)
        .groupBy(F.col("size").alias("size_category_encoded"))
        .agg(
            F.count("*").alias("n_listings"),
            F.count_if(price < ci_low).alias("n_below"),
            F.count_if(price > ci_high).alias("n_above"),
            F.avg(price.between(ci_low, ci_high).cast("int")).alias("coverage"),
            F.avg(ci_high - ci_low).alias("mean_width"),
        )
    )


def _compute_valuations(spark: SparkSession, source: str, forest: Forests) -> DataFrame:
    scored_df = forest.price(
        select_serving_features(
            read_scorable_listings(spark, source), *_VALUATION_COLUMNS
        )
    )
    return scored_df.withMetadata("predicted_price", _get_model_metadata(forest))


def _get_model_metadata(forest: Forests) -> dict:
    """Return column metadata identifying the forest. Its ID alone is not unique across stores."""
    return {"model_id": forest.newest, "forest_checksum": forest.checksum}
