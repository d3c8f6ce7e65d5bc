"""Split clean listings into training and test sets and cross-validation folds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.operators import splitting
from rooftree.operators.cleaning import LISTING_COLUMNS
from rooftree.operators.splitting import TEST, TRAIN
from rooftree.plans.inputs import read_clean_listings
from rooftree.sources.tables import Target


def price_quantile_bins(spark: SparkSession, source: str) -> DataFrame:
    """Return the price quantile bins used to stratify the split."""
    return splitting.compute_price_bins(read_clean_listings(spark, source))


def stratified_split(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write a deterministic 80/20 train/test split, stratified by price bin."""
    listings = read_clean_listings(spark, source).select("listing_id", *LISTING_COLUMNS)
    split_df = splitting.split(listings)
    train_df, test_df = (
        Target(spark, target)
        .write_all(
            training_set=split_df.where(F.col("subset") == TRAIN),
            test_set=split_df.where(F.col("subset") == TEST),
        )
        .values()
    )
    return train_df.union(test_df).select("listing_id", "price_bin", "subset")


def cv_folds(spark: SparkSession, source: str) -> DataFrame:
    """Assign each training listing to cross-validation folds for evaluation and tuning."""
    split_df = splitting.split(
        read_clean_listings(spark, source).select("listing_id", "price")
    )
    return splitting.with_folds(
        split_df.where(F.col("subset") == TRAIN).select("listing_id")
    )


def approx_stable_split(spark: SparkSession, source: str) -> DataFrame:
    """Return a roughly 80/20 hash split whose assignments are stable as the table changes."""
    subset = splitting.assign_hash_split().alias("subset")
    return read_clean_listings(spark, source).select("listing_id", subset)
