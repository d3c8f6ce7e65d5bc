"""Partition a corpus into contiguous shards, minimizing the size of the largest shard.

Identical texts form a group that is never split. With the groups sorted, a binary search finds the
minimum capacity at which greedy packing fits within the requested number of shards.

The search only needs group boundaries near its split points. It uses a coarse index of cumulative
sizes and has Spark refine any range containing a split point, until all are at known boundaries.
The result is exact, and the data collected scales with the number of shards, not of documents.
"""

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.numbers import integer_divide
from rooftree.llm.columns import text_or_empty
from rooftree.llm.tables import running_totals, range_partition
from rooftree.operators.joins import Lookup
from rooftree.session import written

# Per-row overhead for the id, added to the size of the text.
ROW_BYTES = 8

# Sub-buckets per refined index bucket, and how many neighbours on each side are refined with it.
_REFINEMENT_FACTOR = 256
_NEIGHBOURS = 4


def assign_shards(
    docs: DataFrame, n_shards: int, carry: Sequence[Column | str] = ()
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, and zero-based ``shard`` and ``slot`` within it.

    Groups are ordered by minimum id and their rows by id, nulls first. A group over capacity gets
    its own shard to avoid skewing the others. With few groups, trailing shards may be empty. Null
    text is treated as empty, duplicate rows each get a slot, and empty input returns no rows.
    The ``carry`` columns are passed through in the ``carried`` struct; other columns are ignored.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be at least 1: {n_shards}")
    doc_sizes = written(
        docs.select(
            "doc_id",
            (F.octet_length(text_or_empty()).cast("bigint") + ROW_BYTES).alias("size"),
            F.unhex(F.sha2(text_or_empty(), 256)).alias("digest"),
            # Tiebreaker that lets a heavily duplicated row spread across range partitions.
            F.monotonically_increasing_id().alias("place"),
            *([F.struct(*carry).alias("carried")] if carry else []),
        )
    )
    groups = doc_sizes.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    joined = Lookup(groups.where("n > 1").drop("n"), ["digest"]).attach(doc_sizes)
    sort_keys = ["first", "digest", "doc_id", "place"]
    partitioned = range_partition(
        joined.withColumn("first", F.coalesce("first", "doc_id")), sort_keys
    )
    cumulative = written(
        running_totals(partitioned, sort_keys, end=F.col("size"), n_rows=F.lit(1))
    )

    ends = cumulative.groupBy("digest").agg(
        *(F.max(name).alias(name) for name in ("end", "n_rows"))
    )
    first_rows = _BoundaryIndex(written(ends.drop("digest"))).first_rows(n_shards)
    row_index = F.col("n_rows") - 1
    return (
        cumulative.withColumn("shard", _binary_search_floor(first_rows, row_index))
        .withColumn("slot", row_index - F.lit(first_rows)[F.col("shard")])
        .select("doc_id", "size", "shard", "slot", *(["carried"] if carry else []))
    )


def write_shards(docs: DataFrame, n_shards: int, path: str) -> None:
    """Write rows as ``slot`` and ``document`` to a new Parquet directory, partitioned by shard."""
    (
        assign_shards(docs, n_shards, carry=["*"])
        .select("shard", "slot", F.col("carried").alias("document"))
        .orderBy("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )


class _BoundaryIndex:
    """A sparse index of the byte offsets at which groups end, refined on demand.

    Offsets are bucketed by range. The index stores the first and last boundary of each bucket
    loaded so far, and tracks which buckets still contain unresolved boundaries.
    """

    def __init__(self, group_ends: DataFrame):
        self._group_ends = group_ends
        self._total = group_ends.agg(F.max("end")).first()[0] or 0
        self._ends, self._rows_up_to = [0], {0: 0}
        # Buckets with unresolved boundaries, as a map from last boundary to bucket width.
        self._hiding: dict[int, int] = {}
        width = _REFINEMENT_FACTOR
        while width <= self._total:
            width *= _REFINEMENT_FACTOR
        self._look_into({0}, width)

    def first_rows(self, n_shards: int) -> list[int]:
        """Return the index of the first row of each non-empty shard."""

        def fits(capacity: int) -> bool:
            return self._fill(capacity, n_shards)[-1] == self._total

        while True:
            capacity = bisect_left(range(self._total), True, lo=1, key=fits)
            splits = self._fill(capacity, n_shards)
            # The capacity is minimal once it fits and capacity - 1 fails, both on known boundaries.
            candidates = {*splits, *self._fill(capacity - 1, n_shards)}
            estimates = candidates - self._rows_up_to.keys()
            if not estimates:
                return [self._rows_up_to[split] for split in splits[:-1]] or [0]
            self._look_around(estimates)

    def _fill(self, capacity: int, n_shards: int) -> list[int]:
        """Return 0 and the greedy shard end offsets. Unresolved ranges may split at any byte."""
        splits = [0]
        while splits[-1] < self._total and len(splits) <= n_shards:
            limit = min(splits[-1] + capacity, self._total)
            index = bisect_left(self._ends, limit)
            prev_end = self._ends[index - 1]
            next_end = self._ends[index]
            if next_end == limit or next_end in self._hiding:
                splits.append(limit)
            else:
                splits.append(prev_end if prev_end > splits[-1] else next_end)
        return splits

    def _look_around(self, offsets: set[int]) -> None:
        width = max(
            self._hiding[self._ends[bisect_left(self._ends, offset)]]
            for offset in offsets
        )
        shifts = range(-_NEIGHBOURS, _NEIGHBOURS + 1)
        nearby = {offset // width + shift for offset in offsets for shift in shifts}
        unresolved = {
            end // width
            for end, bucket_width in self._hiding.items()
            if bucket_width == width
        }
        self._look_into(nearby & unresolved, width)

    def _look_into(self, buckets: set[int], width: int) -> None:
        end = F.col("end")
        sub_width = width // _REFINEMENT_FACTOR
        sub_buckets = (
            self._group_ends.where(integer_divide(end, width).isin(buckets))
            .groupBy(integer_divide(end, sub_width))
            .agg(F.min(end), F.min("n_rows"), F.max(end), F.max("n_rows"), F.count("*"))
        )
        for (
            _,
            first,
            rows_at_first,
            last,
            rows_at_last,
            n_ends,
        ) in sub_buckets.collect():
            self._rows_up_to |= {first: rows_at_first, last: rows_at_last}
            if n_ends > 2:
                self._hiding[last] = sub_width
            else:
                self._hiding.pop(last, None)
        self._ends = sorted(self._rows_up_to)


def _binary_search_floor(sorted_values: list[int], value: Column) -> Column:
    """Return the index of the last element that is at most ``value``, using binary search."""
    strides = [2**power for power in reversed(range(len(sorted_values).bit_length()))]

    def advance(i: Column, stride: Column) -> Column:
        return F.when(
            F.get(F.lit(sorted_values), i + stride) <= value, i + stride
        ).otherwise(i)

    return F.aggregate(F.lit(strides), F.lit(0), advance)
