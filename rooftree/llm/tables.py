"""DataFrame helpers shared by multiple operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rooftree.llm.columns import text_or_empty
from rooftree.operators.joins import Lookup
from rooftree.session import written


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only ``doc_id``, a non-null ``text`` and ``extra_cols`` to avoid name collisions."""
    return docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text"), *extra_cols
    )


def anti_join_ids(
    docs: DataFrame, excluded: DataFrame, **extra_keys: Column
) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``excluded``, keeping all columns.

    ``extra_keys`` are additional join keys that distinguish rows with the same id. Each is matched
    against the ``excluded`` column of the same name.
    """
    return (
        _id_lookup(excluded, *extra_keys)
        .others(_wrap_rows(docs, **extra_keys))
        .select("row.*")
    )


def find_duplicate_ids(df: DataFrame) -> Lookup:
    """Return a lookup of the ``doc_id`` values that appear in more than one row."""
    return _id_lookup(df.groupBy("doc_id").count().where("count > 1"))


def deduplicate_by_content(
    docs: DataFrame, duplicate_ids: Lookup, content_col: str = "text"
) -> DataFrame:
    """Keep one row per ``content_col`` value for ``duplicate_ids``. Other rows skip the shuffle."""
    if not duplicate_ids.n_rows:
        return docs
    deduplicated = (
        duplicate_ids.matching(_wrap_rows(docs))
        .select("row.*")
        .dropDuplicates(["doc_id", content_col])
    )
    return duplicate_ids.others(_wrap_rows(docs)).select("row.*").union(deduplicated)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def range_partition(df: DataFrame, sort_keys: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``sort_keys`` and materialize with the partition id as ``slice``."""
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *sort_keys
    )
    return written(partitioned.withColumn("slice", F.spark_partition_id()))


def running_totals(
    partitioned: DataFrame, sort_keys: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add an inclusive global running total of each amount to the output of ``range_partition``.

    Each partition is summed in its own task and offset by the total of the preceding partitions.
    Only these offsets, one row per partition, go through a single task or are broadcast.
    """
    offset_window = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    running_window = (
        Window.partitionBy("slice")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partition_sums = partitioned.groupBy("slice").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offset_cols = [
        F.coalesce(F.sum(name).over(offset_window), F.lit(0)).alias(name)
        for name in amounts
    ]
    offsets = partition_sums.select("slice", F.struct(*offset_cols).alias("_start"))
    totals = {
        name: F.col("_start")[name] + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return (
        partitioned.repartitionById(
            get_shuffle_partitions(partitioned.sparkSession), "slice"
        )
        .join(F.broadcast(offsets), "slice")
        .withColumns(totals)
        .drop("_start")
    )


def _id_lookup(docs: DataFrame, *extra_keys: str) -> Lookup:
    return Lookup(
        docs.select(F.col("doc_id").cast("bigint"), *extra_keys),
        ["doc_id", *extra_keys],
    )


def _wrap_rows(docs: DataFrame, **extra_keys: Column) -> DataFrame:
    keys = (key.alias(name) for name, key in extra_keys.items())
    return docs.select(
        F.col("doc_id").cast("bigint"), *keys, F.struct("*").alias("row")
    )
