"""Fit preprocessing statistics on listings, and derive features and model inputs.

Every step takes ``by``: with ``["market_id"]`` each market is processed independently.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.functions.features import (
    MODEL_INPUTS,
    descriptive_feature_exprs,
    training_feature_exprs,
)
from rooftree.functions.numbers import flag
from rooftree.operators.census import NULLABLE_INPUTS, ListingFrequencies
from rooftree.operators.cleaning import LISTING_COLUMNS, filter_clean
from rooftree.operators.joins import Lookup
from rooftree.operators.quantiles import Tally
from rooftree.operators.ranks import number_summary
from rooftree.session import run_in_parallel

# A listing is a luxury home if its price is at or above this quantile of all parseable prices.
THRESHOLD_COLUMN = "luxury_threshold"
LUXURY_QUANTILE = {THRESHOLD_COLUMN: 0.75}

# The columns of the feature table, after its key.
FEATURE_COLUMNS = (
    *LISTING_COLUMNS,
    "price_per_sqft",
    "bed_bath_ratio",
    "total_rooms",
    "sqft_per_room",
    "is_new_listing",
    "days_on_market_log",
    "size_category",
    "is_luxury",
    "bed_sqft_interaction",
    "bath_sqft_interaction",
    "status_encoded",
    "size_category_encoded",
)


@dataclass(frozen=True)
class FeatureState:
    """The luxury threshold and status encoding, both fitted on listings before cleaning."""

    thresholds: Lookup
    codes: Lookup

    @classmethod
    def fit(cls, frequencies: ListingFrequencies) -> "FeatureState":
        by = frequencies.by
        thresholds, codes = run_in_parallel(
            frequencies.parsed.sparkSession,
            lambda: Lookup(frequencies.prices().quantiles(LUXURY_QUANTILE), by),
            lambda: Lookup(
                _assign_status_codes(frequencies.statuses(), by), [*by, "status"]
            ),
        )
        return cls(thresholds, codes)

    @classmethod
    def of(cls, threshold: DataFrame, codes: DataFrame) -> "FeatureState":
        """Build an ungrouped state from a table's ``luxury_threshold`` and ``status_codes``."""
        return cls(Lookup(threshold), Lookup(codes, ["status"]))

    def apply(self, listings: DataFrame) -> DataFrame:
        """Add all derived features and ``luxury_threshold`` to parsed listings."""
        encoded_df = encode_status(
            self.thresholds.attach(listings).drop("n_values"), self.codes
        )
        is_luxury = flag(F.col("price") >= F.col(THRESHOLD_COLUMN))
        return derive_features(encoded_df).withColumn("is_luxury", is_luxury)


@dataclass(frozen=True)
class Preprocessing:
    """The fitted state needed to transform parsed listings into model inputs."""

    state: FeatureState
    medians: Lookup

    @classmethod
    def fit(cls, frequencies: ListingFrequencies) -> "Preprocessing":
        def compute_medians() -> Lookup:
            medians_df = frequencies.inputs_with_gaps().quantiles({"median": 0.5})
            return median_lookup(medians_df, NULLABLE_INPUTS, frequencies.by)

        spark = frequencies.parsed.sparkSession
        return cls(
            *run_in_parallel(
                spark, lambda: FeatureState.fit(frequencies), compute_medians
            )
        )

    @classmethod
    def of(cls, stats_df: DataFrame, codes: DataFrame) -> "Preprocessing":
        """Restore ungrouped preprocessing from the stored output of ``figures`` and ``codes``."""
        threshold = (
            stats_df.where(F.col("name") == THRESHOLD_COLUMN)
            .select("fitted_value")
            .toDF(THRESHOLD_COLUMN)
        )
        medians = median_lookup(
            stats_df.withColumnRenamed("fitted_value", "median"), MODEL_INPUTS
        )
        return cls(FeatureState.of(threshold, codes), medians)

    def figures(self) -> DataFrame:
        """Return the threshold and medians as rows of ``name`` and ``fitted_value``."""
        by, medians = self.medians.on, self.medians.table
        medians = medians.toDF(
            *(name.removeprefix("median_") for name in medians.columns)
        )
        wide_dfs = self.state.thresholds.table.select(*by, THRESHOLD_COLUMN), medians
        return DataFrame.union(
            *(df.unpivot(by, None, "name", "fitted_value") for df in wide_dfs)
        )

    def codes(self) -> DataFrame:
        return self.state.codes.table

    def features(self, parsed_df: DataFrame) -> DataFrame:
        """Return the features of the clean listings, without imputing nulls."""
        return self.state.apply(filter_clean(parsed_df))

    def matrix(self, parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Return the model matrix of the clean listings."""
        passthrough_cols = ["listing_id", *self.medians.on, *extra_cols]
        return model_matrix(self.features(parsed_df), passthrough_cols, self.medians)


def derive_features(listings: DataFrame) -> DataFrame:
    """Add the features that need no fitted state to parsed listings."""
    return listings.withColumns(training_feature_exprs() | descriptive_feature_exprs())


def luxury_thresholds(parsed_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return Tally(parsed_df, "price", by).quantiles(LUXURY_QUANTILE)


def status_codes(listings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each status with its count and its index in code-point order, nulls last."""
    return _assign_status_codes(
        listings.groupBy(*by, "status").agg(F.count("*").alias("n_listings")), by
    )


def _assign_status_codes(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    return number_summary(counts, by, [F.asc_nulls_last("status")]).select(
        *by,
        F.col("position").cast("int").alias("status_encoded"),
        "status",
        "n_listings",
    )


def encode_status(df: DataFrame, codes: Lookup) -> DataFrame:
    """Add ``status_encoded``. All unseen statuses map to the next unused code."""
    code = F.coalesce("status_encoded", F.lit(codes.n_rows))
    return codes.attach(df).withColumn("status_encoded", code).drop("n_listings")


def select_feature_columns(features: DataFrame, key: str) -> DataFrame:
    """Select the key and feature columns in their stored order, then the other source columns."""
    leading_cols = [key, *FEATURE_COLUMNS]
    return features.select(
        *leading_cols, *features.drop(*leading_cols, THRESHOLD_COLUMN).columns
    )


def get_input_columns(df: DataFrame) -> list[str]:
    """Return the model inputs present in ``df``, in ``MODEL_INPUTS`` order."""
    return [name for name in MODEL_INPUTS if name in df.columns]


def fit_medians(
    features: DataFrame, input_cols: Sequence[str], by: Sequence[str] = ()
) -> Lookup:
    """Compute the exact median of each input column per group."""
    medians = Tally.of_columns(features, input_cols, by).quantiles({"median": 0.5})
    return median_lookup(medians, input_cols, by)


def median_lookup(
    medians: DataFrame, input_cols: Sequence[str], by: Sequence[str] = ()
) -> Lookup:
    """Pivot rows of ``name`` and ``median`` into one ``median_<input>`` column per input."""
    median_exprs = [
        F.max(F.when(F.col("name") == name, F.col("median"))).alias(f"median_{name}")
        for name in input_cols
    ]
    return Lookup(medians.groupBy(*by).agg(*median_exprs), by)


def impute_medians(features: DataFrame, medians: Lookup) -> DataFrame:
    """Replace nulls in the inputs that have a fitted median."""
    fitted_cols = [
        name for name in features.columns if f"median_{name}" in medians.table.columns
    ]
    impute_exprs = {name: F.coalesce(name, f"median_{name}") for name in fitted_cols}
    return medians.attach(features).withColumns(impute_exprs).select(features.columns)


def model_matrix(
    features: DataFrame,
    passthrough_cols: Sequence[str] = ("listing_id",),
    medians: Lookup | None = None,
) -> DataFrame:
    """Select ``passthrough_cols``, the model inputs cast to double, and the price.

    Nulls are imputed from ``medians``, which are fitted on ``features`` by default. Missing input
    columns are skipped.
    """
    input_cols = get_input_columns(features)
    imputed_df = impute_medians(features, medians or fit_medians(features, input_cols))
    return imputed_df.select(
        *passthrough_cols, *(F.col(name).cast("double") for name in input_cols), "price"
    )


def prepare_matrix(parsed_df: DataFrame) -> DataFrame:
    """Fit preprocessing on parsed listings and return the model matrix of the clean ones."""
    return Preprocessing.fit(ListingFrequencies(parsed_df)).matrix(parsed_df)
