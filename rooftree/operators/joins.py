"""Joins that keep partitions balanced when join keys are skewed."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructType,
    TimestampType,
)

from rooftree.functions.numbers import explode_range
from rooftree.session import (
    BROADCAST_BYTES,
    TASK_ROWS,
    checkpoint,
    checkpoint_with_metrics,
)

# Maximum number of keys to salt. The keys with the most rows take priority.
_MAX_HOT_KEYS = 100_000


class Lookup:
    """A lookup table that is computed once and joined by key, using null-safe equality.

    The table's size is estimated while it is checkpointed. Up to ``BROADCAST_BYTES`` it is
    broadcast to avoid a shuffle. Above that both sides are shuffled, and each hot key is salted
    into buckets of about ``TASK_ROWS`` rows. Without a join key the table has at most one row,
    whose values are added as literal columns.
    """

    def __init__(self, lookup_df: DataFrame, on: Sequence[str] = ()):
        self.on = list(on)
        if self.on:
            self.table, metrics = checkpoint_with_metrics(
                lookup_df,
                n_bytes=F.sum(_estimate_row_bytes(lookup_df.schema)),
                n_keys=sum(F.count(key) for key in self.on),
            )
            self.n_rows = metrics["n_rows"]
            self._has_null_key = metrics["n_keys"] < self.n_rows * len(self.on)
            self.is_small = (metrics["n_bytes"] or 0) <= BROADCAST_BYTES.of(
                lookup_df.sparkSession
            )
        else:
            row = lookup_df.first()
            self.n_rows = int(row is not None)
            self.is_small = True
            self._constants = {
                field.name: F.lit(row[field.name] if row else None).cast(field.dataType)
                for field in lookup_df.schema
            }
            self.table = lookup_df.sparkSession.range(0, self.n_rows, 1, 1).select(
                *(constant.alias(name) for name, constant in self._constants.items())
            )

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Add the lookup table's non-key columns to ``df``."""
        return self._join(df, how) if self.on else df.withColumns(self._constants)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is in the lookup table (left semi join)."""
        return (
            self._join(df, "left_semi") if self.on else df.where(F.lit(self.n_rows > 0))
        )

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the lookup table (left anti join)."""
        return (
            self._join(df, "left_anti")
            if self.on
            else df.where(F.lit(self.n_rows == 0))
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        lookup_df, join_keys = self.table, self.on
        if self.is_small:
            lookup_df = F.broadcast(lookup_df)
        else:
            df, lookup_df = _salt_hot_keys(df, lookup_df, join_keys)
            join_keys = [*join_keys, "_salt"]
        key_aliases = {key: f"_lookup_{key}" for key in join_keys}
        equals = F.equal_null if self._has_null_key else operator.eq
        conditions = [
            equals(F.col(key), F.col(alias)) for key, alias in key_aliases.items()
        ]
        joined_df = df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how)
        return joined_df.drop("_salt", *key_aliases.values())


def join_summaries(by: Sequence[str], *summaries: DataFrame) -> DataFrame:
    """Merge summaries that each have one row per group. If ``by`` is empty, return a single row."""
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summaries
    )
    agg_exprs = [F.max(name).alias(name) for name in union_df.columns if name not in by]
    return union_df.groupBy(*by).agg(*agg_exprs)


def fill_missing_labels(summary: DataFrame, column: str, labels: Sequence) -> DataFrame:
    """Add a row of nulls for each label that is missing from ``summary``."""
    single_row_df = summary.sparkSession.range(0, 1, 1, 1)
    labels_df = single_row_df.select(F.explode(F.lit(list(labels))).alias(column))
    return join_summaries([column], summary, labels_df)


def _salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides of a join. Only lookup rows with hot keys are replicated."""
    key_hash = F.xxhash64(
        *(F.col(key).cast(lookup_df.schema[key].dataType) for key in join_keys)
    )
    n_salts = F.ceil(F.count("*") / TASK_ROWS.of(df.sparkSession)).alias("_n_salts")
    salt_counts = df.groupBy(key_hash.alias("_key_hash")).agg(n_salts)
    hot_keys_df = checkpoint(
        salt_counts.where("_n_salts > 1")
        .orderBy(F.desc("_n_salts"))
        .limit(_MAX_HOT_KEYS)
    )

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.join(
            F.broadcast(hot_keys_df), key_hash == F.col("_key_hash"), "left"
        )
        return joined_df.select(*side_df.columns, salt.alias("_salt"))

    # Derive the salt from the row's values so that it is deterministic across task retries.
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    n_salts = F.coalesce("_n_salts", F.lit(1))
    return (
        with_salt(df, F.pmod(F.xxhash64(*join_keys, *numeric_cols), n_salts)),
        with_salt(lookup_df, explode_range(n_salts)),
    )


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's size in a hash table: 8 bytes per field, plus variable-length values."""
    fixed_width_types = (NumericType, BooleanType, DateType, TimestampType)
    lengths = [
        F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))
        for field in schema
        if not isinstance(field.dataType, fixed_width_types)
    ]
    return sum(lengths, F.lit(8 * (len(schema) + 2)))
