"""Exploratory analysis of the clean listings, overall and per market."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.operators import exploration
from rooftree.operators.cleaning import LISTING_COLUMNS, is_clean
from rooftree.operators.correlation import correlate, rank_by_correlation
from rooftree.operators.features import derive_features
from rooftree.operators.quantiles import QUARTILES, approx_quantiles
from rooftree.plans.inputs import (
    read_clean_listings,
    drop_null_markets,
    read_parsed_listings,
)
from rooftree.session import checkpoint
from rooftree.sources.tables import Target

_PRICE_PAIRS = [("price", name) for name in exploration.CORRELATED_WITH_PRICE]


def explore_listings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the exploration report and return the correlation matrix of the numeric columns."""
    listings = checkpoint(read_clean_listings(spark, source).select(*LISTING_COLUMNS))
    report = exploration.build_exploration_tables(derive_features(listings))
    return Target(spark, target).write_all(**report)["correlations"]


def price_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of price."""
    return exploration.describe_prices(read_clean_listings(spark, source)).drop(
        "n_input"
    )


def characteristic_ranges(spark: SparkSession, source: str) -> DataFrame:
    """Return the min and max of beds, baths, square footage and days on market."""
    return exploration.column_ranges(read_clean_listings(spark, source))


def status_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count listings per status, most frequent first."""
    return exploration.count_statuses(read_clean_listings(spark, source))


def size_category_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the listing count, mean price and median price per size category."""
    return exploration.summarize_sizes(
        derive_features(read_clean_listings(spark, source))
    )


def price_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Rank the numeric columns by absolute correlation with price."""
    return rank_by_correlation(
        correlate(derive_features(read_clean_listings(spark, source)), _PRICE_PAIRS),
        "price",
    )


def market_price_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return row counts before and after cleaning and the clean price distribution per market."""
    listings = drop_null_markets(read_parsed_listings(spark, source))
    clean_prices = listings.withColumn("price", F.when(is_clean(), F.col("price")))
    summary = exploration.describe_prices(clean_prices, ["market_id"])
    return summary.withColumnRenamed("n_listings", "n_clean")


def market_price_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Return each numeric column's correlation with price per market."""
    listings = derive_features(drop_null_markets(read_clean_listings(spark, source)))
    return correlate(listings, _PRICE_PAIRS, ["market_id"]).select(
        "market_id", F.col("column_b").alias("feature"), "n_pairs", "correlation"
    )


def approx_price_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate price quartiles per market in a single pass, within a rank error of 0.001."""
    by_market = drop_null_markets(read_clean_listings(spark, source)).groupBy(
        "market_id"
    )
    return by_market.agg(
        F.count("*").alias("n_listings"), *approx_quantiles("price", QUARTILES)
    )
