"""Streaming request and prediction error metrics. Late rows update their event-time window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.functions.errors import error_metrics
from rooftree.functions.times import utc_date, utc_hour
from rooftree.operators.evaluation import filter_valid_predictions
from rooftree.operators.requests import OUTCOMES, validate_requests
from rooftree.operators.splitting import TEST
from rooftree.sources.tables import Target, stream_table
from rooftree.streaming.runner import FILES_PER_BATCH, deduplicate_stream, upsert_stream


def stream_request_outcomes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain hourly counts of accepted and rejected requests, deduplicated by request ID."""
    validated_df = validate_requests(
        stream_table(spark, source, "price_requests", files_per_batch)
    )
    outcome_aggs = [
        F.count_if(F.col("outcome") == name).alias(f"n_{name}") for name in OUTCOMES
    ]
    outcomes = validated_df.select(
        "request_id", utc_hour("received_at").alias("hour_start"), "outcome"
    )
    hourly_counts = (
        deduplicate_stream(outcomes, "request_id")
        .groupBy("hour_start")
        .agg(F.count("*").alias("n_requests"), *outcome_aggs)
    )
    return upsert_stream(
        hourly_counts, Target(spark, target).table("hourly_outcomes"), every
    )


def stream_error_monitor(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain daily error metrics for test predictions, aggregated across all runs."""
    predictions = filter_valid_predictions(
        stream_table(spark, source, "logged_predictions", files_per_batch), TEST
    )
    daily_metrics = predictions.groupBy(utc_date("logged_at").alias("log_date")).agg(
        *error_metrics("n_rows", "mean_error", "mse", "mae", "max_error", "mape")
    )
    return upsert_stream(
        daily_metrics, Target(spark, target).table("daily_errors"), every
    )
