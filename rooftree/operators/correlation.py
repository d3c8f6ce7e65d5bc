"""Pearson correlations over the rows where both columns are non-null and finite."""

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftree.functions.numbers import explode_range, finite_or_null, is_finite
from rooftree.operators.joins import fill_missing_labels

# Squaring values above this magnitude could overflow, so scale them down by a power of two first.
_HUGE, _SCALE = 2.0**400, 2.0**-600


def correlate(
    df: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_pairs`` and ``correlation`` for each group and pair of columns.

    The correlation is null if either column is constant. Each row is exploded into its value
    pairs, which are partially aggregated before the shuffle. One narrow aggregate gets far better
    codegen than hundreds of aggregate columns.
    """
    columns = sorted({name for pair in pairs for name in pair})
    pair_no = explode_range(len(pairs)).alias("pair_no")
    names_a, names_b = (list(names) for names in zip(*pairs))
    a, b = (
        F.col("values")[
            F.lit([columns.index(name) for name in names])[F.col("pair_no")]
        ]
        for names in (names_a, names_b)
    )
    both_finite = is_finite(F.col("a")) & is_finite(F.col("b"))
    exploded = (
        df.select(
            *by, F.array(*(F.col(c).cast("double") for c in columns)).alias("values")
        )
        .select("*", pair_no)
        .withColumns({"a": a, "b": b})
        .withColumns(
            {"a": F.when(both_finite, F.col("a")), "b": F.when(both_finite, F.col("b"))}
        )
    )

    # Rounding error can give a constant column a tiny variance, so compare min and max instead.
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    coefficient = _scaled_aggregate(
        "a", lambda a: _scaled_aggregate("b", lambda b: _pearson(a, b))
    )
    clamped = F.greatest(F.lit(-1.0), F.least(coefficient, F.lit(1.0)))
    correlations = exploded.groupBy(*by, "pair_no").agg(
        F.count("a").alias("n_pairs"),
        F.when(both_vary & is_finite(coefficient), clamped).alias("correlation"),
    )
    if not by:
        correlations = fill_missing_labels(
            correlations, "pair_no", range(len(pairs))
        ).fillna({"n_pairs": 0})
    return correlations.select(
        *by,
        F.lit(names_a)[F.col("pair_no")].alias("column_a"),
        F.lit(names_b)[F.col("pair_no")].alias("column_b"),
        "n_pairs",
        "correlation",
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Correlate every ordered pair of columns by computing the upper triangle and mirroring it."""
    a, b = F.col("column_a"), F.col("column_b")
    upper_triangle = correlate(df, list(combinations_with_replacement(columns, 2)))
    mirrored_pairs = F.array(
        F.struct(a, b), F.struct(b.alias("column_a"), a.alias("column_b"))
    )
    correlation = F.when(a == b, F.round("correlation")).otherwise(F.col("correlation"))
    return upper_triangle.select(
        F.inline(F.array_distinct(mirrored_pairs)),
        "n_pairs",
        correlation.alias("correlation"),
    )


def rank_by_correlation(correlations: DataFrame, target: str) -> DataFrame:
    """Rank the other columns by their absolute correlation with ``target``."""
    rank_window = Window.orderBy(
        F.round("abs_correlation", 9).desc_nulls_last(), "feature"
    )
    return (
        correlations.where(
            (F.col("column_a") == target) & (F.col("column_b") != target)
        )
        .select(
            F.col("column_b").alias("feature"),
            F.abs("correlation").alias("abs_correlation"),
        )
        .withColumn("feature_rank", F.row_number().over(rank_window))
    )


def _pearson(a: Column, b: Column) -> Column:
    return F.try_divide(
        F.covar_pop(a, b), finite_or_null(F.stddev_pop(a) * F.stddev_pop(b))
    )


def _scaled_aggregate(name: str, aggregate: Callable[[Column], Column]) -> Column:
    """Aggregate the column, scaling it down in groups whose values could overflow.

    The scaled and unscaled aggregates are both computed in a single pass.
    """
    needs_scaling = F.greatest(F.max(name), -F.min(name)) > _HUGE
    return F.when(needs_scaling, aggregate(F.col(name) * _SCALE)).otherwise(
        aggregate(F.col(name))
    )
