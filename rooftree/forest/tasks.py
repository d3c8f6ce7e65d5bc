"""Helpers for cogrouping homes and trees into evenly sized tasks."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ParquetBatches:
    """Batches of homes, stored and shuffled as one Parquet blob per row."""

    COLUMN = "parcel"

    def __init__(self, rows: pa.Table):
        self._files = [pq.ParquetFile(blob.as_buffer()) for blob in rows[self.COLUMN]]

    @staticmethod
    def pack(homes: pa.RecordBatch) -> bytes:
        sink = pa.BufferOutputStream()
        dictionary_cols = set(homes.column_names) - {"listing_id"}
        options = {
            "compression": "zstd",
            "write_statistics": False,
            "store_schema": False,
        }
        pq.write_table(
            pa.table(homes), sink, use_dictionary=list(dictionary_cols), **options
        )
        return sink.getvalue().to_pybytes()

    @staticmethod
    def unpack(blob: pa.BinaryScalar) -> pa.RecordBatch:
        homes = pq.ParquetFile(blob.as_buffer()).read(use_threads=False)
        return homes.combine_chunks().to_batches()[0]

    def read(self, columns: list[str]) -> pa.Table:
        return pa.concat_tables(
            file.read(columns, use_threads=False) for file in self._files
        )


def cogroup_evenly(
    homes: DataFrame,
    trees: DataFrame,
    keys: Sequence[str],
    group_index: Column,
    n_tasks: int,
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each key's homes and trees, partitioned round-robin by ``group_index``.

    The groups are few and small but expensive to compute. Hash partitioning would put several in
    one task while others sit idle, and adaptive query execution would then coalesce the partitions.
    """

    def group_by_task(df: DataFrame):
        # The two sides may share lineage; re-alias their columns to avoid ambiguous references.
        assigned = df.toDF(*df.columns).withColumn(
            "_task", F.pmod(group_index, n_tasks).cast("int")
        )
        return assigned.repartitionById(n_tasks, "_task").groupBy("_task", *keys)

    return (
        group_by_task(homes)
        .cogroup(group_by_task(trees))
        .applyInArrow(function, schema)
    )


def raise_malloc_thresholds() -> None:
    """Make glibc retain the memory of freed arrays, avoiding repeated page faults in a task.

    Freeing a block this large raises glibc's dynamic mmap and trim thresholds.
    """
    np.empty(30_000_000, dtype=np.uint8)


def to_list_array(matrix) -> pa.ListArray:
    """Convert a 2D array to an Arrow list array with one list per row."""
    rows = pa.FixedSizeListArray.from_arrays(pa.array(matrix.ravel()), matrix.shape[1])
    return rows.cast(pa.list_(rows.type.value_type))
