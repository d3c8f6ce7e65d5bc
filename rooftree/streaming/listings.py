"""Incrementally update the feature table from the stream of listing changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.operators import cleaning
from rooftree.operators.census import ListingFrequencies
from rooftree.operators.changes import change_order, get_latest_changes
from rooftree.operators.features import FEATURE_COLUMNS, FeatureState
from rooftree.plans.inputs import read_clean_listings, read_parsed_listings
from rooftree.sources.tables import Target, stream_table
from rooftree.streaming.runner import FILES_PER_BATCH, run_stream

_COLUMNS = ["listing_id", *FEATURE_COLUMNS]


def stream_listing_features(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert and delete clean listing features as changes arrive, even out of order.

    The luxury threshold and the status codes are fitted once, before any change, and then frozen.
    """
    out = Target(spark, target)
    state = _load_or_fit_state(source, out)
    table = out.table("current_features")
    if not table.exists():
        table.replace(state.apply(read_clean_listings(spark, source)).select(_COLUMNS))

    def apply_changes(batch_df: DataFrame, _: int) -> None:
        features_df = state.apply(
            cleaning.parse_numeric_columns(get_latest_changes(batch_df))
        )
        should_delete = F.col("is_delete") | ~cleaning.is_clean()
        table.merge(features_df, _COLUMNS, change_order(), deleted=should_delete)

    changes = stream_table(spark, source, "listing_changes", files_per_batch)
    run_stream(changes, table, apply_changes, every)
    return table.read()


def _load_or_fit_state(source: str, out: Target) -> FeatureState:
    """Load the feature state saved by a previous run, or fit and save a new one."""
    threshold_table = out.table("frozen_threshold")
    codes_table = out.table("frozen_status_codes")
    if threshold_table.exists() and codes_table.exists():
        return FeatureState.of(threshold_table.read(), codes_table.read())
    state = FeatureState.fit(
        ListingFrequencies(read_parsed_listings(out.spark, source))
    )
    threshold_table.replace(state.thresholds.table)
    codes_table.replace(state.codes.table)
    return state
