"""Profiling and summary statistics for raw and clean listings."""

from collections.abc import Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.functions.features import BASE_FEATURES, SIZE_CATEGORIES
from rooftree.operators.correlation import correlation_matrix, rank_by_correlation
from rooftree.operators.joins import Lookup, join_summaries, fill_missing_labels
from rooftree.operators.quantiles import QUARTILES, Tally
from rooftree.operators.ranks import number_summary
from rooftree.session import checkpoint, run_in_parallel

# Columns included alongside price in the report's correlation matrix.
CORRELATED_WITH_PRICE = (
    "beds",
    "baths",
    "sqft",
    "days_on_market",
    "price_per_sqft",
    "bed_bath_ratio",
    "total_rooms",
    "sqft_per_room",
    "days_on_market_log",
    "bed_sqft_interaction",
)


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, null count and exact distinct count.

    Each column is scanned separately, because multiple distinct counts in one aggregate would
    duplicate every row once per column.
    """

    def profile_column(column_no: int, name: str) -> DataFrame:
        counts = df.groupBy(df[column_no - 1].alias("value")).count()
        null_count = F.when(F.col("value").isNull(), F.col("count"))
        return counts.agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("n_rows"),
            F.coalesce(F.sum(null_count), F.lit(0)).alias("n_null"),
            F.count("value").alias("n_distinct"),
        ).select(
            F.lit(name).alias("column_name"), F.lit(column_no).alias("column_no"), "*"
        )

    return reduce(
        DataFrame.union, starmap(profile_column, enumerate(df.columns, start=1))
    )


def describe_prices(listings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return price statistics per group, with ``n_input`` rows and ``n_listings`` non-null prices."""
    prices = Tally(listings, "price", by, also=[F.count("*").alias("n_input")])
    quartiles = Lookup(prices.quantiles(QUARTILES | {"lowest": 0, "highest": 1}), by)
    # The median is within one standard deviation of the mean, so centering the sums on it
    # preserves precision. Scaling by the largest magnitude also prevents overflow.
    scale = 2 ** F.floor(
        F.log2(F.greatest("highest", -F.col("lowest"), F.lit(1.0))) - 1
    )
    centered = F.col("value") / scale - F.col("p50") / scale
    n = F.sum("n")
    total = F.sum(F.col("n") * centered)
    sum_squares = F.sum(F.col("n") * centered * centered)
    scaled_stddev = F.when(n > 1, F.sqrt((sum_squares - total * total / n) / (n - 1)))
    return (
        quartiles.attach(prices.counts)
        .groupBy(*by)
        .agg(
            F.coalesce(F.sum("n_input"), F.lit(0)).alias("n_input"),
            F.coalesce(n, F.lit(0)).alias("n_listings"),
            (F.max("p50") + F.try_divide(total, n) * F.max(scale)).alias("mean_price"),
            (scaled_stddev * F.max(scale)).alias("std_price"),
            F.min("value").alias("min_price"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.max("value").alias("max_price"),
        )
    )


def column_ranges(
    listings: DataFrame, columns: Sequence[str] = BASE_FEATURES
) -> DataFrame:
    """Return one row per column with its minimum and maximum value."""
    range_structs = [
        F.struct(
            F.lit(name).alias("characteristic"),
            F.min(name).cast("double").alias("min_value"),
            F.max(name).cast("double").alias("max_value"),
        )
        for name in columns
    ]
    return listings.agg(F.array(*range_structs).alias("extremes")).select(
        F.inline("extremes")
    )


def count_statuses(listings: DataFrame) -> DataFrame:
    """Count listings per non-null status, ranked by descending frequency."""
    with_status = listings.where(F.col("status").isNotNull())
    counts = with_status.groupBy("status").agg(F.count("*").alias("n_listings"))
    return number_summary(counts, [], [F.desc("n_listings"), "status"]).select(
        "status", "n_listings", (F.col("position") + 1).cast("int").alias("status_rank")
    )


def summarize_sizes(features: DataFrame) -> DataFrame:
    """Return the count, mean price and median price per size category, including empty ones."""
    by = ["size_category"]
    prices = Tally(features.where(F.col("size_category").isNotNull()), "price", by)
    means = prices.counts.groupBy(*by).agg(
        F.sum("n").alias("n_listings"),
        F.try_divide(F.sum(F.col("value") * F.col("n")), F.sum("n")).alias(
            "mean_price"
        ),
    )
    summary = join_summaries(
        by, means, prices.quantiles({"median_price": 0.5}).drop("n_values")
    )
    return fill_missing_labels(summary, "size_category", SIZE_CATEGORIES).fillna(
        {"n_listings": 0}
    )


def build_exploration_tables(features: DataFrame) -> dict[str, DataFrame]:
    """Build the exploration report tables, keyed by name. Missing columns are skipped."""
    numeric_columns = [
        name for name in ("price", *CORRELATED_WITH_PRICE) if name in features.columns
    ]
    range_columns = [name for name in BASE_FEATURES if name in numeric_columns]
    has_price = "price" in numeric_columns
    builders = {}
    if numeric_columns:
        builders["correlations"] = lambda: checkpoint(
            correlation_matrix(features, numeric_columns)
        )
    if range_columns:
        builders["characteristic_ranges"] = lambda: column_ranges(
            features, range_columns
        )
    if "status" in features.columns:
        builders["status_counts"] = lambda: count_statuses(features)
    if has_price:
        builders["price_summary"] = lambda: describe_prices(features).drop("n_input")
    if has_price and "size_category" in features.columns:
        builders["size_categories"] = lambda: summarize_sizes(features)
    if not builders:
        raise ValueError("The table has none of the columns that the report describes.")

    report = dict(
        zip(builders, run_in_parallel(features.sparkSession, *builders.values()))
    )
    if has_price:
        report["price_correlations"] = rank_by_correlation(
            report["correlations"], "price"
        )
    return report
