"""Jobs that decode, validate and profile price requests. None of them requires a model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.functions.features import BASE_FEATURES
from rooftree.operators import requests
from rooftree.operators.answers import select_serving_features
from rooftree.operators.joins import Lookup, join_summaries, fill_missing_labels
from rooftree.operators.quantiles import Tally
from rooftree.plans.inputs import (
    read_accepted_requests,
    read_clean_listings,
    read_validated_requests,
)
from rooftree.session import checkpoint, run_in_parallel
from rooftree.sources.tables import Target, read_table


def decode_form_posts(spark: SparkSession, source: str) -> DataFrame:
    """Decode the five request fields from each price request form post, even if malformed."""
    posts = read_table(spark, source, "form_posts").where(requests.is_price_request())
    return requests.decode(posts.select("post_id", "body")).distinct()


def request_intake(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate all requests, writing accepted ones parsed and rejected ones with raw values."""
    validated = checkpoint(read_validated_requests(spark, source))
    validation_columns = ["request_id", "outcome", "failed_field"]
    accepted, rejected = (
        Target(spark, target)
        .write_all(
            accepted_requests=validated.where(requests.is_accepted()).select(
                *validation_columns, *requests.REQUEST_FIELDS
            ),
            refused_requests=requests.get_rejected_requests(validated, "request_id"),
        )
        .values()
    )
    return accepted.unionByName(
        rejected.select(validation_columns), allowMissingColumns=True
    )


def refused_requests(spark: SparkSession, source: str) -> DataFrame:
    """Return rejected requests with their raw values and user-facing rejection reason."""
    return requests.get_rejected_requests(
        read_validated_requests(spark, source), "request_id"
    )


def request_range_check(spark: SparkSession, source: str) -> DataFrame:
    """Check accepted requests against the form's limits, which the service does not enforce."""
    return requests.check_form_limits(
        read_accepted_requests(spark, source), "request_id"
    )


def serving_features(spark: SparkSession, source: str) -> DataFrame:
    """Return the serving features for each accepted request."""
    return select_serving_features(read_accepted_requests(spark, source), "request_id")


def request_drift(spark: SparkSession, source: str) -> DataFrame:
    """Compare request and training feature distributions, and count out-of-range requests."""
    listing_frequencies, request_frequencies = run_in_parallel(
        spark,
        lambda: Tally.of_columns(read_clean_listings(spark, source), BASE_FEATURES),
        lambda: Tally.of_columns(read_accepted_requests(spark, source), BASE_FEATURES),
    )
    listing_stats = listing_frequencies.quantiles(
        {"listing_min": 0, "listing_median": 0.5, "listing_max": 1}
    )
    listing_stats = Lookup(listing_stats.drop("n_values"), ["name"])
    is_out_of_range = ~F.col("value").between(
        F.col("listing_min"), F.col("listing_max")
    )
    aggregates = F.sum("n").alias("n_requests"), F.sum(
        F.when(is_out_of_range, F.col("n"))
    ).alias("n_outside")
    counts = (
        listing_stats.attach(request_frequencies.counts)
        .groupBy("name")
        .agg(*aggregates)
    )
    medians = request_frequencies.quantiles({"request_median": 0.5}).drop("n_values")
    drift = join_summaries(["name"], listing_stats.table, medians, counts)
    return (
        fill_missing_labels(drift, "name", BASE_FEATURES)
        .fillna({"n_requests": 0, "n_outside": 0})
        .withColumnRenamed("name", "characteristic")
    )
