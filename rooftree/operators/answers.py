"""Batch and streaming forest inference for validated requests and listings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftree.forest.pricing import PREDICTION_COLUMNS, Forests
from rooftree.functions.features import ACTIVE, BASE_FEATURES, serving_feature_exprs
from rooftree.functions.numbers import truncate_to_dollars
from rooftree.functions.times import utc_date
from rooftree.operators.cleaning import is_clean
from rooftree.operators.joins import Lookup
from rooftree.operators.requests import is_accepted

# Five example homes for sanity-checking a model: beds, baths, sqft and days on market.
EXAMPLE_HOMES = (
    (3, 2, 1800, 5),
    (4, 2.5, 2400, 0),
    (4, 3, 2800, 15),
    (5, 4, 3500, 2),
    (4, 3, 2500, 7),
)


def select_serving_features(homes: DataFrame, *passthrough: Column | str) -> DataFrame:
    """Select the ``passthrough`` columns and the model features as derived at serving time."""
    return homes.select(
        *passthrough,
        *(expr.alias(name) for name, expr in serving_feature_exprs().items())
    )


def predict_requests(
    requests: DataFrame, forests: Forests, *passthrough: str
) -> DataFrame:
    """Return one row per validated request, with null predictions for rejected requests."""
    features = select_serving_features(
        requests, *passthrough, forests.newest_where(is_accepted())
    )
    return forests.price(features).drop("model_id")


def truncate_predictions(predictions: DataFrame) -> DataFrame:
    """Truncate the prediction columns to whole dollars, as shown to callers."""
    return predictions.withColumns(
        {name: truncate_to_dollars(F.col(name)) for name in PREDICTION_COLUMNS}
    )


def is_scorable() -> Column:
    """Return whether a parsed listing is clean and its days on market can be log-transformed."""
    return is_clean() & (F.col("days_on_market") > -1)


def cross_join_models(homes: DataFrame, models: DataFrame) -> DataFrame:
    """Return one row per home and ``model_id``, using a scalar subquery to avoid shuffling homes."""
    model_ids = models.agg(F.collect_list("model_id")).scalar()
    return homes.select("*", F.explode(model_ids).alias("model_id"))


def predict_examples(forests: Forests) -> DataFrame:
    """Return every forest's prediction for each example home."""
    examples = F.posexplode(
        F.lit([[float(value) for value in home] for home in EXAMPLE_HOMES])
    )
    homes = forests.sizes().select("model_id", examples.alias("position", "home"))
    fields = {name: F.col("home")[i] for i, name in enumerate(BASE_FEATURES)}
    fields |= {"example_no": F.col("position") + 1, "status": F.lit(ACTIVE)}
    return forests.price(
        select_serving_features(homes.withColumns(fields), "model_id", "example_no")
    )


def with_live_model(
    requests: DataFrame, models: DataFrame, instants: DataFrame
) -> DataFrame:
    """Add the latest ``model_id`` deployed as of ``received_at``, breaking ties by highest id.

    The as-of join runs as an equi-join on date. For each date in ``instants``, which must cover
    the requests, a lookup table holds the model live at midnight and those deployed that day.
    """
    deployment = F.struct("live_from", "model_id")
    daily_deployments = models.groupBy(utc_date("live_from").alias("_day")).agg(
        F.collect_list(deployment).alias("_launches")
    )
    days = instants.select(utc_date("received_at").alias("_day")).distinct()
    preceding_days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    models_by_day = days.join(daily_deployments, "_day", "full").withColumn(
        "_at_midnight", F.max(F.array_max("_launches")).over(preceding_days)
    )
    deployed = F.filter(
        "_launches", lambda model: model["live_from"] <= F.col("received_at")
    )
    live_model_id = F.coalesce(F.array_max(deployed), "_at_midnight")["model_id"].alias(
        "model_id"
    )
    dated_requests = requests.withColumn("_day", utc_date("received_at"))
    return (
        Lookup(models_by_day, ["_day"])
        .attach(dated_requests)
        .select(*requests.columns, live_model_id)
    )
