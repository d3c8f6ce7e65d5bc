"""Row numbering within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftree.operators.joins import Lookup
from rooftree.session import WINDOW_ROWS, checkpoint, checkpoint_with_metrics


def number_rows(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group.

    A window would sort a whole group in one task. Instead, the rows are range-partitioned so that
    a large group spans many partitions, and the window sees only one count per group and partition.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    n_preceding = F.sum("_size").over(
        Window.partitionBy(*by).orderBy("_slice")
    ) - F.col("_size")
    offsets_df = (
        partitioned_df.groupBy(*by, "_slice")
        .agg(F.count("*").alias("_size"), F.min("_row").alias("_first_row"))
        .select(*by, "_slice", (n_preceding - F.col("_first_row")).alias("_shift"))
    )
    return (
        Lookup(offsets_df, [*by, "_slice"])
        .attach(partitioned_df)
        .withColumn("position", F.col("_row") + F.col("_shift"))
        .drop("_slice", "_row", "_shift")
    )


def number_summary(
    summary: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``position`` to an aggregate, which is usually small enough for a plain window."""
    summary, metrics = checkpoint_with_metrics(summary)
    if metrics["n_rows"] > WINDOW_ROWS.of(summary.sparkSession):
        return number_rows(summary, by, order_by)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return summary.withColumn("position", row_number.cast("bigint") - 1)
