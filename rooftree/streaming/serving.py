"""Streaming jobs that score requests with the latest forest available at job start."""

from pyspark.sql import DataFrame, SparkSession

from rooftree.operators import requests
from rooftree.operators.answers import predict_requests, truncate_predictions
from rooftree.plans.inputs import load_latest_forest
from rooftree.session import repartition_small_scan
from rooftree.sources.tables import Target, stream_table
from rooftree.streaming.runner import FILES_PER_BATCH, append_stream, deduplicate_stream


def score_requests_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    models: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score or reject each incoming request. The job is stateless, so duplicates are rescored."""
    forest = load_latest_forest(spark, models or source)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        validated_df = requests.validate_requests(repartition_small_scan(batch_df))
        return predict_requests(
            validated_df, forest, "request_id", "received_at", "outcome"
        )

    request_stream = stream_table(spark, source, "price_requests", files_per_batch)
    table = Target(spark, target).table("streamed_answers")
    return append_stream(request_stream, table, score_batch, every)


def answer_form_posts_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    models: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate raw form posts and write one whole-dollar prediction or rejection for each."""
    forest = load_latest_forest(spark, models or source)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        validated_df = requests.validate_requests(requests.decode(batch_df))
        return truncate_predictions(
            predict_requests(validated_df, forest, "post_id", "outcome", "failed_field")
        )

    raw_posts = stream_table(spark, source, "form_posts", files_per_batch)
    posts = raw_posts.where(requests.is_price_request()).select("post_id", "body")
    table = Target(spark, target).table("form_answers")
    return append_stream(
        deduplicate_stream(posts, "post_id"), table, score_batch, every
    )
