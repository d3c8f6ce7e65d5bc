"""Test shard assignment against the optimal contiguous partitioning."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import pytest

from rooftree.llm.queries import balanced_shards
from rooftree.llm.sharding import assign_shards
from tests.llm.corpus import make_documents


def optimal_max_shard_size(sizes: list[int], n_shards: int) -> int:
    prefix_sums = best = [0, *accumulate(sizes)]
    for _ in range(n_shards - 1):
        best = [
            min(max(best[split], total - prefix_sums[split]) for split in range(i + 1))
            for i, total in enumerate(prefix_sums)
        ]
    return best[-1]


def shard_sizes(rows: list[dict]) -> list[int]:
    """Return each shard's size in bytes, asserting that shard and slot numbers are contiguous."""
    shards = defaultdict(list)
    for row in rows:
        shards[row["shard"]].append(row)
    for shard_rows in shards.values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
    assert sorted(shards) == list(range(len(shards)))
    return [sum(row["size"] for row in shards[shard_id]) for shard_id in sorted(shards)]


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents(spark, []), 4).isEmpty()
