"""Error metrics comparing ``prediction`` with the actual ``price``, for each group in ``by``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftree.functions.errors import (
    signed_error,
    error_metrics,
    absolute_percent_error,
)
from rooftree.functions.numbers import flag, is_finite
from rooftree.operators.joins import Lookup, join_summaries
from rooftree.operators.quantiles import Tally
from rooftree.operators.ranks import number_rows

# Five equal-width bands of the actual price, in ascending order.
PRICE_BANDS = ("Low", "Med-Low", "Medium", "Med-High", "High")

ERROR_QUANTILES = {"median_abs_error": 0.5, "p95_abs_error": 0.95}


def filter_valid_predictions(prediction_log: DataFrame, *phases: str) -> DataFrame:
    """Return the logged rows of the given phases where price and prediction are both finite."""
    both_finite = is_finite(F.col("price")) & is_finite(F.col("prediction"))
    return prediction_log.where(F.col("phase").isin(*phases) & both_finite)


def regression_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return predictions.groupBy(*by).agg(
        *error_metrics("n_rows", "mse", "r2", "mae", "mape")
    )


def ranked_errors(
    predictions: DataFrame, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each row's errors and its ``error_rank`` within its group.

    Rows are ranked by descending absolute error, with ties broken by ``key``.
    """
    errors = predictions.select(
        key,
        *by,
        signed_error().alias("error"),
        F.abs(signed_error()).alias("abs_error"),
        absolute_percent_error().alias("percent_error"),
    )
    ranked = number_rows(errors, by, [F.desc("abs_error"), key])
    return ranked.select(*errors.columns, (F.col("position") + 1).alias("error_rank"))


def error_statistics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute bias, MAPE, and the exact median, 95th percentile and maximum absolute error."""
    extra_aggs = [
        F.sum(signed_error()).alias("error_sum"),
        F.sum(absolute_percent_error()).alias("percent_sum"),
        F.count(absolute_percent_error()).alias("percent_count"),
    ]
    abs_errors = Tally(predictions, F.abs(signed_error()), by, also=extra_aggs)
    totals = abs_errors.counts.groupBy(*by).agg(
        F.sum("n").alias("n_rows"),
        F.try_divide(F.sum("error_sum"), F.sum("n")).alias("mean_error"),
        F.max("value").alias("max_error"),
        F.try_divide(F.sum("percent_sum"), F.sum("percent_count")).alias("mape"),
    )
    return join_summaries(by, totals, abs_errors.quantiles(ERROR_QUANTILES)).select(
        *by, "n_rows", "mean_error", *ERROR_QUANTILES, "max_error", "mape"
    )


def error_by_price_band(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count and MAPE of each non-empty price band. Upper edges are inclusive."""
    price_ranges = predictions.groupBy(*by).agg(
        F.min("price").alias("lowest"), (F.max("price") - F.min("price")).alias("span")
    )
    n_bands, span = len(PRICE_BANDS), F.col("span")
    # Compare products rather than quotients so rounding cannot move a price off a band edge.
    scaled_price = (F.col("price") - F.col("lowest")) * n_bands
    n_edges_below = sum(flag(scaled_price > span * edge) for edge in range(1, n_bands))
    band_no = F.when(span == 0, n_bands // 2).otherwise(n_edges_below)
    label = F.lit(list(PRICE_BANDS))[F.col("band_no")]
    return (
        Lookup(price_ranges, by)
        .attach(predictions)
        .groupBy(*by, band_no.alias("band_no"))
        .agg(
            F.count("*").alias("n_rows"), F.avg(absolute_percent_error()).alias("mape")
        )
        .select(*by, label.alias("price_band"), "band_no", "n_rows", "mape")
    )


def fold_scores(holdout_predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the row count and mean squared error for each ``candidate_no`` and ``fold``."""
    scores = holdout_predictions.groupBy(*by, "candidate_no", "fold").agg(
        *error_metrics("n_rows", "mse")
    )
    return scores.withColumnRenamed("mse", "fold_mse")


def summarize_folds(
    scores: DataFrame, by: Sequence[str], tolerance: float = 0.0
) -> DataFrame:
    """Return the mean and standard deviation of each candidate's fold scores.

    ``is_best`` marks each group's first candidate within a relative ``tolerance`` of the lowest
    mean.
    """
    candidates = scores.groupBy(*by, "candidate_no").agg(
        F.count("*").cast("int").alias("n_folds"),
        F.avg("fold_mse").alias("cv_mse"),
        F.stddev_pop("fold_mse").alias("cv_std"),
    )
    group_window = Window.partitionBy(*by)
    within_tolerance = F.col("cv_mse") <= F.min("cv_mse").over(group_window) * (
        1 + tolerance
    )
    return (
        candidates.withColumn(
            "_contender", F.when(within_tolerance, F.col("candidate_no"))
        )
        .withColumn(
            "is_best", F.col("candidate_no") == F.min("_contender").over(group_window)
        )
        .drop("_contender")
    )
