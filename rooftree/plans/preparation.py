"""Jobs that clean raw listings, build features and the model matrix, and report dropped rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftree.functions.features import MODEL_INPUTS
from rooftree.operators import cleaning, features
from rooftree.operators.census import ListingFrequencies
from rooftree.operators.features import (
    FEATURE_COLUMNS,
    LUXURY_QUANTILE,
    THRESHOLD_COLUMN,
    FeatureState,
    Preprocessing,
)
from rooftree.operators.joins import fill_missing_labels
from rooftree.operators.quantiles import Tally, approx_quantiles
from rooftree.plans.inputs import read_parsed_listings, read_raw_listings
from rooftree.session import run_in_parallel
from rooftree.sources.tables import Target, read_table


def parse_listings(spark: SparkSession, source: str) -> DataFrame:
    """Parse the scraped numeric columns of every listing; unparseable values become null."""
    return read_parsed_listings(spark, source).select(
        "listing_id", *cleaning.LISTING_COLUMNS
    )


def preprocess_listings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the clean listings with their derived features, along with a cleaning report."""
    listings = read_raw_listings(spark, source)
    return _preprocess(listings, "listing_id", Target(spark, target), "listing")


def preprocess_archived_listings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Preprocess the archived listings, which are already numeric and have no natural key."""
    archive = read_table(spark, source, "archived_listings")
    return _preprocess(archive, "archive_id", Target(spark, target), "archive")


def dropped_listings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Quarantine the listings dropped by cleaning, with their raw values and failed columns."""
    rejected = cleaning.get_rejected_listings(read_raw_listings(spark, source))
    quarantine = rejected.select(
        "listing_id", *cleaning.REQUIRED_COLUMNS, "failed_columns"
    )
    return Target(spark, target).write("dropped_listings", quarantine)


def unreadable_values(spark: SparkSession, source: str) -> DataFrame:
    """Count the occurrences of each unparseable value per numeric column."""
    return cleaning.count_unparseable_values(read_table(spark, source, "listings"))


def cleaning_report(spark: SparkSession, source: str) -> DataFrame:
    """Return the dropped row count and the range, mean and median of the remaining prices."""
    return cleaning.summarize_cleaning(read_parsed_listings(spark, source))


def status_codes(spark: SparkSession, source: str) -> DataFrame:
    """Return the label encoding of ``status`` used in training."""
    return features.status_codes(read_table(spark, source, "listings"))


def prepare_model_matrix(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    state: str | None = None,
) -> DataFrame:
    """Write the median-imputed features and price of each clean listing.

    If ``state`` points to the output of ``feature_state``, that saved preprocessing state is
    applied without refitting.
    """
    parsed = read_parsed_listings(spark, source)
    if state:
        state_tables = (
            read_table(spark, state, name) for name in ("feature_state", "status_codes")
        )
        matrix = Preprocessing.of(*state_tables).matrix(parsed)
    else:
        matrix = features.prepare_matrix(parsed)
    stored = Target(spark, target).write_all(
        model_matrix=matrix, model_inputs=_build_feature_order(matrix)
    )
    return stored["model_matrix"]


def feature_state(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the fitted state: luxury threshold, medians, status codes and feature order."""
    parsed = read_parsed_listings(spark, source)
    state = FeatureState.fit(ListingFrequencies(parsed))
    features_df = state.apply(cleaning.filter_clean(parsed))
    medians = Tally.of_columns(features_df, MODEL_INPUTS).quantiles(
        {"fitted_value": 0.5}
    )
    stored = Target(spark, target).write_all(
        feature_state=_summarize_feature_state(state, medians),
        status_codes=state.codes.table,
        model_inputs=_build_feature_order(features_df),
    )
    return stored["feature_state"]


def approx_feature_state(spark: SparkSession, source: str) -> DataFrame:
    """Approximate ``feature_state`` with quantile sketches, within a rank error of 0.001."""

    def build_quantile_aggregates(
        column: str, probabilities: dict[str, float]
    ) -> list[Column]:
        values = F.col(column).cast("double")
        return [
            *approx_quantiles(values, probabilities),
            F.count(column).alias("n_values"),
        ]

    parsed = read_parsed_listings(spark, source)
    threshold = parsed.agg(*build_quantile_aggregates("price", LUXURY_QUANTILE))
    state = FeatureState.of(threshold, features.status_codes(parsed))
    median_exprs = [
        F.struct(
            F.lit(name).alias("name"),
            *build_quantile_aggregates(name, {"fitted_value": 0.5}),
        )
        for name in MODEL_INPUTS
    ]
    approx_medians = state.apply(cleaning.filter_clean(parsed)).agg(
        F.array(*median_exprs).alias("medians")
    )
    return _summarize_feature_state(state, approx_medians.select(F.inline("medians")))


def _preprocess(listings: DataFrame, key: str, out: Target, prefix: str) -> DataFrame:
    frequencies = ListingFrequencies(cleaning.parse_numeric_columns(listings))

    def write_features() -> DataFrame:
        features_df = FeatureState.fit(frequencies).apply(
            cleaning.filter_clean(frequencies.parsed)
        )
        return out.write(
            f"{prefix}_features", features.select_feature_columns(features_df, key)
        )

    def write_cleaning_report() -> None:
        out.report(**{f"{prefix}_cleaning": frequencies.cleaning_report()})

    stored, _ = run_in_parallel(out.spark, write_features, write_cleaning_report)
    return stored.select(key, *FEATURE_COLUMNS)


def _build_feature_order(df: DataFrame) -> DataFrame:
    indexed_features = F.posexplode(F.lit(features.get_input_columns(df))).alias(
        "input_no", "name"
    )
    return df.sparkSession.range(0, 1, 1, 1).select(indexed_features)


def _summarize_feature_state(state: FeatureState, medians: DataFrame) -> DataFrame:
    threshold = state.thresholds.table.select(
        F.lit(THRESHOLD_COLUMN).alias("name"),
        F.col(THRESHOLD_COLUMN).alias("fitted_value"),
        "n_values",
    )
    summary = fill_missing_labels(
        threshold.unionByName(medians), "name", [THRESHOLD_COLUMN, *MODEL_INPUTS]
    )
    return summary.fillna({"n_values": 0})
