"""Jobs that score price requests with saved forests.

Forests are loaded from the ``models`` directory (for example, the target of a training job),
which defaults to ``source``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.forest.pricing import PREDICTION_COLUMNS
from rooftree.functions.features import (
    BASE_FEATURES,
    MODEL_INPUTS,
    training_feature_exprs,
)
from rooftree.functions.numbers import flag
from rooftree.operators import answers, features, requests
from rooftree.operators.answers import select_serving_features
from rooftree.operators.joins import Lookup
from rooftree.plans.inputs import (
    read_accepted_requests,
    load_all_forests,
    read_validated_requests,
    load_latest_forest,
    read_parsed_listings,
)
from rooftree.session import checkpoint, run_in_parallel
from rooftree.sources.models import MODELS, load_preprocessing
from rooftree.sources.tables import Target, read_table


def score_requests(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Write predictions with 95% intervals for accepted requests, and reasons for rejected ones."""
    forest, validated = run_in_parallel(
        spark,
        lambda: load_latest_forest(spark, models or source),
        lambda: checkpoint(read_validated_requests(spark, source)),
    )
    stored = Target(spark, target).write_all(
        answers=forest.price(
            select_serving_features(
                validated.where(requests.is_accepted()), "request_id"
            )
        ),
        refused_requests=requests.get_rejected_requests(validated, "request_id"),
    )
    return stored["answers"]


def score_examples(spark: SparkSession, source: str) -> DataFrame:
    """Score five example homes with every saved forest, as a smoke test after training."""
    return answers.predict_examples(load_all_forests(spark, source))


def replay_requests(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Score each historical request with the forest that was live at request time."""
    forests, requests_with_model = run_in_parallel(
        spark,
        lambda: load_all_forests(spark, models or source),
        lambda: answers.with_live_model(
            read_accepted_requests(spark, source, "received_at"),
            read_table(spark, models or source, MODELS),
            instants=read_table(spark, source, "price_requests"),
        ),
    )
    return forests.price(
        select_serving_features(requests_with_model, "request_id", "model_id")
    )


def score_requests_consistent(
    spark: SparkSession,
    source: str,
    models: str | None = None,
    saved_state: bool = False,
) -> DataFrame:
    """Score each request with both serving and training features to show training-serving skew.

    Status codes come from the current listings, or from the saved model if ``saved_state`` is set.
    """
    forest = load_latest_forest(spark, models or source)
    if saved_state:
        codes = load_preprocessing(spark, models or source, forest.newest).state.codes
    else:
        codes = Lookup(
            features.status_codes(read_table(spark, source, "listings")), ["status"]
        )
    features_df = select_serving_features(
        read_accepted_requests(spark, source), "request_id", "status"
    )
    serving_predictions = forest.price(features_df, keep_inputs=True).select(
        "request_id",
        F.col("predicted_price").alias("served_price"),
        F.array(*MODEL_INPUTS).alias("served_inputs"),
        *BASE_FEATURES,
        "status",
        "is_luxury",
    )
    training_features = features.encode_status(serving_predictions, codes).withColumns(
        training_feature_exprs()
    )
    feature_columns = [F.col(name).cast("double") for name in MODEL_INPUTS]
    # Most requests have identical serving and training features, so they need no rescoring.
    features_differ = F.array(*feature_columns) != F.col("served_inputs")
    rescore_inputs = training_features.select(
        "request_id",
        F.col("status_encoded").alias("code"),
        "served_price",
        forest.newest_where(features_differ),
        *feature_columns,
    )
    return forest.price(rescore_inputs).select(
        "request_id",
        F.col("code").alias("status_encoded"),
        "served_price",
        F.coalesce("predicted_price", "served_price").alias("consistent_price"),
    )


def rescore_luxury_requests(
    spark: SparkSession,
    source: str,
    models: str | None = None,
    saved_state: bool = False,
) -> DataFrame:
    """Rescore requests with the luxury flag set if their initial prediction meets the threshold.

    The threshold comes from the current listings, or from the saved model if ``saved_state`` is set.
    """
    forest = load_latest_forest(spark, models or source)
    if saved_state:
        threshold = load_preprocessing(
            spark, models or source, forest.newest
        ).state.thresholds
    else:
        threshold = Lookup(
            features.luxury_thresholds(read_parsed_listings(spark, source))
        )
    features_df = select_serving_features(
        read_accepted_requests(spark, source), "request_id"
    )
    initial_predictions = forest.price(features_df, keep_inputs=True)
    is_luxury = F.col("predicted_price") >= F.col("luxury_threshold")
    rescore_inputs = (
        threshold.attach(initial_predictions)
        .withColumn("is_luxury", flag(is_luxury))
        .select(
            "request_id",
            F.struct(*PREDICTION_COLUMNS).alias("first"),
            forest.newest_where(is_luxury),
            *MODEL_INPUTS,
        )
    )
    return forest.price(rescore_inputs).select(
        "request_id",
        F.col("first.predicted_price").alias("first_price"),
        flag(F.col("model_id").isNotNull()).alias("is_luxury"),
        *(F.coalesce(name, f"first.{name}").alias(name) for name in PREDICTION_COLUMNS),
    )


def compare_forests(
    spark: SparkSession, source: str, models: str | None = None
) -> DataFrame:
    """Summarize the prediction shift from each older forest to the latest, by size category."""
    forests = load_all_forests(spark, models or source)
    latest_predictions = forests.price(
        select_serving_features(read_accepted_requests(spark, source)), keep_inputs=True
    )
    features_df = latest_predictions.select(
        F.col("predicted_price").alias("newest_price"), *MODEL_INPUTS
    )
    features_df = features_df.withColumn(
        "size", F.col("size_category_encoded").cast("int")
    )
    older_models = forests.sizes().where(F.col("model_id") < forests.newest)
    shift = F.col("newest_price") - F.col("predicted_price")
    is_outside_interval = ~F.col("newest_price").between(
        F.col("ci_low"), F.col("ci_high")
    )
    return (
        forests.price(answers.cross_join_models(features_df, older_models))
        .groupBy("model_id", F.col("size").alias("size_category_encoded"))
        .agg(
            F.count("*").alias("n_requests"),
            F.avg(shift).alias("mean_shift"),
            F.avg(F.abs(shift)).alias("mean_abs_shift"),
            F.max(F.abs(shift)).alias("max_abs_shift"),
            F.count_if(is_outside_interval).alias("n_outside_interval"),
        )
    )
