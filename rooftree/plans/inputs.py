"""Input readers and model loaders shared across jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.forest.pricing import Forests
from rooftree.operators import cleaning, requests
from rooftree.operators.answers import is_scorable
from rooftree.session import with_pushdown_barrier, repartition_small_scan
from rooftree.sources.models import load_all_trees, load_latest_trees
from rooftree.sources.tables import read_table


def read_raw_listings(spark: SparkSession, source: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, source, "listings"), "listing_id")


def read_parsed_listings(spark: SparkSession, source: str) -> DataFrame:
    return cleaning.parse_numeric_columns(read_raw_listings(spark, source))


def read_clean_listings(spark: SparkSession, source: str) -> DataFrame:
    return cleaning.filter_clean(read_parsed_listings(spark, source))


def read_scorable_listings(spark: SparkSession, source: str) -> DataFrame:
    parsed = with_pushdown_barrier(
        read_parsed_listings(spark, source), *cleaning.NUMERIC_COLUMNS
    )
    return parsed.where(is_scorable())


def drop_null_markets(listings: DataFrame) -> DataFrame:
    return listings.where(F.col("market_id").isNotNull())


def read_validated_requests(
    spark: SparkSession, source: str, *extra_columns: str
) -> DataFrame:
    """Read, deduplicate, parse and validate the price requests, keeping ``extra_columns``."""
    raw_requests = read_table(spark, source, "price_requests")
    # Redelivered requests are exact duplicates, so distinct() leaves one row per request.
    return requests.validate_requests(
        raw_requests.select(
            "request_id", *extra_columns, *requests.REQUEST_FIELDS
        ).distinct()
    )


def read_accepted_requests(
    spark: SparkSession, source: str, *extra_columns: str
) -> DataFrame:
    validated = read_validated_requests(spark, source, *extra_columns)
    return validated.where(requests.is_accepted()).select(
        "request_id", *extra_columns, *requests.REQUEST_FIELDS
    )


def load_latest_forest(spark: SparkSession, models_dir: str) -> Forests:
    """Load the latest forest, raising ``NoModelError`` if none has been trained."""
    return Forests(load_latest_trees(spark, models_dir))


def load_all_forests(spark: SparkSession, models_dir: str) -> Forests:
    return Forests(load_all_trees(spark, models_dir))
