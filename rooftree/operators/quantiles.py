"""Exact quantiles for groups of any size, and single-pass approximations.

Spark's ``percentile`` keeps all distinct values of a group in the memory of one task. This module
aggregates to value counts first, so duplicates add no cost. Groups that still have many distinct
values are bucketed: each bucket without a target position is collapsed to one row, and only the
remaining rows are sorted.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftree.functions.numbers import magnitude_bucket
from rooftree.operators.joins import Lookup
from rooftree.session import WINDOW_ROWS, checkpoint, checkpoint_with_metrics

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# A KLL sketch of this size takes at most 0.5 MB, and 99% of its estimates have a rank error
# below 0.00015, so exceeding the jobs' documented bound of 0.001 is very unlikely.
_SKETCH_SIZE = 20_000


class Tally:
    """Value counts per group, computed in a single scan.

    ``counts`` has the ``by`` columns, ``value``, the number ``n`` of rows with that value (0 for
    null), and the partial aggregates in ``also``, which save the caller a second scan.
    """

    def __init__(
        self,
        df: DataFrame,
        value: Column | str,
        by: Sequence[str] = (),
        also: Sequence[Column] = (),
    ):
        self.by = list(by)
        values_df = df.withColumn(
            "value", F.col(value) if isinstance(value, str) else value
        )
        counts = values_df.groupBy(*by, "value").agg(F.count("value").alias("n"), *also)
        self.counts, metrics = checkpoint_with_metrics(counts)
        self._n_rows = metrics["n_rows"]

    @classmethod
    def of_columns(
        cls, df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
    ) -> "Tally":
        """Count the values of several columns, with the column ``name`` as an extra group key."""
        return cls(
            df.unpivot(list(by), list(columns), "name", "value"), "value", [*by, "name"]
        )

    @classmethod
    def of_counts(cls, counts: DataFrame, by: Sequence[str], max_rows: int) -> "Tally":
        """Build a ``Tally`` from ``counts`` that are already computed and materialized."""
        tally = cls.__new__(cls)
        tally.by, tally.counts, tally._n_rows = list(by), counts, max_rows
        return tally

    def quantiles(self, probabilities: Mapping[str, float]) -> DataFrame:
        """Return ``n_values`` and the named quantiles for each group with non-null values."""
        last_index = F.col("n_values") - 1
        cuts = self.cuts_at({name: last_index * p for name, p in probabilities.items()})
        return cuts.withColumns({name: F.col(name)["value"] for name in probabilities})

    def cuts_at(self, positions: Mapping[str, Column]) -> DataFrame:
        """Return the ``value`` and inclusive cumulative count ``n_up_to`` at each named position.

        Positions are zero-based in sorted order; fractional ones are linearly interpolated. They
        are expressions over ``n_values``, the number of values in the group.
        """

        def interpolate_cut(name: str) -> Column:
            bounds = F.col(name)
            lower, upper = bounds["below"], bounds["above"]
            interpolated = F.nanvl(
                lower + (upper - lower) * (bounds["position"] % 1), lower
            )
            value = F.least(interpolated, upper)
            cumulative_count = F.when(value < upper, bounds["n_to_below"]).otherwise(
                bounds["n_to_above"]
            )
            return F.struct(
                value.alias("value"), cumulative_count.alias("n_up_to")
            ).alias(name)

        counts = self.counts.where(F.col("n") > 0).select(*self.by, "value", "n")
        bucket_exprs = [magnitude_bucket(F.col("value")), F.col("value").cast("float")]
        bounds_df = _RankSearch(self.by, positions).neighbours(
            counts, bucket_exprs, self._n_rows
        )
        return bounds_df.select(*self.by, "n_values", *map(interpolate_cut, positions))


def hashes_at_positions(
    df: DataFrame,
    hash_expr: Column,
    by: Sequence[str],
    positions: Mapping[str, Column],
    max_rows: float = math.inf,
) -> DataFrame:
    """Return each group's 64-bit hashes at integer positions in sorted order; null if out of range.

    Positions are expressions over ``n_values`` and the ``by`` columns. For large groups, only the
    rows near a position are shuffled. ``df`` is scanned several times, so it should be
    materialized. ``max_rows`` is an upper bound on group size, which lets small tables skip the
    check for large groups.
    """
    counts = df.select(*by, hash_expr.alias("value"), F.lit(1).alias("n"))
    bucket_exprs = [F.shiftright("value", bits) for bits in (52, 40, 28)]
    bounds_df = _RankSearch(by, positions).neighbours(counts, bucket_exprs, max_rows)
    return bounds_df.select(
        *by, *(F.col(name)["below"].alias(name) for name in positions)
    )


def approx_quantiles(
    value: Column | str, probabilities: Mapping[str, float]
) -> list[Column]:
    """Return named quantile aggregates sharing one KLL sketch, with rank error at most 0.001."""
    sketch = F.kll_sketch_agg_double(value, _SKETCH_SIZE)
    ranks = F.lit([float(p) for p in probabilities.values()])
    estimates = F.when(
        F.count(value) > 0, F.kll_sketch_get_quantile_double(sketch, ranks)
    )
    return [estimates[i].alias(name) for i, name in enumerate(probabilities)]


class _RankSearch:
    """Finds values by rank in ``counts``, where each row represents ``n`` copies of a ``value``."""

    def __init__(self, by: Sequence[str], positions: Mapping[str, Column]):
        self._by, self._names = list(by), list(positions)
        self._positions = F.array(*positions.values())

    def neighbours(
        self, counts: DataFrame, bucket_exprs: list[Column], max_rows: float
    ) -> DataFrame:
        """Return one row per group with the values ``below`` and ``above`` each named ``position``.

        ``bucket_exprs`` assign the values to intervals, ordered from coarsest to finest.
        """
        target_positions = F.posexplode(self._positions).alias(
            "position_no", "position"
        )
        sorted_counts = self._running(self._shorten(counts, bucket_exprs, max_rows))
        matched_df = sorted_counts.select("*", target_positions).where(
            _covers_position(F.col("position"))
        )
        bounds_df = matched_df.groupBy(*self._by, "n_values", "position_no").agg(
            F.struct(
                F.max("position").alias("position"),
                F.min("value").alias("below"),
                F.max("value").alias("above"),
                F.min("n_so_far").alias("n_to_below"),
                F.max("n_so_far").alias("n_to_above"),
            ).alias("near")
        )
        bounds_by_index = F.map_from_entries(
            F.collect_list(F.struct("position_no", "near"))
        )
        agg_exprs = [
            bounds_by_index[i].alias(name) for i, name in enumerate(self._names)
        ]
        return bounds_df.groupBy(*self._by, "n_values").agg(*agg_exprs)

    def _shorten(
        self, counts: DataFrame, bucket_exprs: list[Column], max_rows: float
    ) -> DataFrame:
        """Recursively collapse large groups, preserving the values at the target positions."""
        window_limit = WINDOW_ROWS.of(counts.sparkSession)
        if max_rows <= window_limit or not bucket_exprs:
            return counts
        large_groups = Lookup(
            counts.groupBy(self._by).count().where(F.col("count") > window_limit),
            self._by,
        )
        if not large_groups.n_rows:
            return counts
        collapsed_df, metrics = checkpoint_with_metrics(
            self._shrink(large_groups.matching(counts), bucket_exprs[0])
        )
        return large_groups.others(counts).unionByName(
            self._shorten(collapsed_df, bucket_exprs[1:], metrics["n_rows"])
        )

    def _shrink(self, counts: DataFrame, bucket_expr: Column) -> DataFrame:
        keys = [*self._by, "bucket"]
        counts = counts.withColumn("bucket", bucket_expr)
        buckets = counts.groupBy(keys).agg(
            F.min("value").alias("value"), F.sum("n").alias("n")
        )
        buckets = checkpoint(self._running(buckets))
        has_target = F.exists(self._positions, _covers_position)
        candidates_df = Lookup(buckets.where(has_target).select(keys), keys).matching(
            counts
        )
        return candidates_df.unionByName(
            buckets.where(~has_target).select(candidates_df.columns)
        ).drop("bucket")

    def _running(self, counts: DataFrame) -> DataFrame:
        window = Window.partitionBy(self._by).orderBy("value")
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return counts.withColumns(
            {
                "n_so_far": F.sum("n").over(cumulative_window),
                "n_values": F.sum("n").over(full_window),
            }
        )


def _covers_position(position: Column) -> Column:
    """Check whether a row of cumulative counts covers the floor or ceiling of ``position``."""
    return (F.col("n_so_far") - F.col("n") - 1 < position) & (
        position < F.col("n_so_far")
    )
