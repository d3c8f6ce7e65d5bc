"""An exact Jaccard similarity self-join over word shingles that returns connected components.

1. Documents with identical shingle sets are deduplicated, keeping the lowest id.
2. Prefix filtering (see ``shingles``) puts documents that share a prefix shingle in a candidate
   *group*, keyed by an ``anchor`` id. Every similar pair is contained in some group.
3. Groups are partitioned into bounded-size *cells* and joined with a ``signature_tree``: first on
   signatures, then exactly for the few remaining candidates. A group too large for one cell is
   hash-partitioned in two independent rounds, which connects most of it.
4. If such a group still has multiple components, the upper levels of its tree are traversed using
   joins. Node pairs are pruned if they are in the same component or cannot overlap enough, and
   the remaining pairs become new cells.

No match is missed, and an all-pairs comparison is avoided even when a third of the corpus consists
of near-duplicates.
"""

import math
from collections import defaultdict
from collections.abc import Iterable
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftree.functions.numbers import explode_range, integer_divide
from rooftree.llm.components import connected_components
from rooftree.llm.shingles import compute_prefixes, shingle_sets
from rooftree.llm.signature_tree import (
    meets_jaccard_threshold,
    cluster_sets,
    cluster_signatures,
)
from rooftree.llm.tables import (
    find_duplicate_ids,
    running_totals,
    range_partition,
    select_texts,
    anti_join_ids,
    deduplicate_by_content,
)
from rooftree.operators.joins import Lookup
from rooftree.session import written

CELL_ROWS = 256

# When sizing cells, a long document counts as one row per this many shingles.
_SHINGLES_PER_ROW = 4096
_SPLIT_ROUNDS = 2
_FAN_OUT = 64

_CELL_ASSIGNMENT_COLUMNS = ("cell", "anchor", "doc_id", "weight")


class Similarity(NamedTuple):
    """Match settings: the shingle ``width`` in words and the Jaccard threshold in ``percent``."""

    width: int = 5
    percent: int = 80


NEAR_DUPLICATES = Similarity()


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = NEAR_DUPLICATES,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its cluster's lowest id).

    Text is split on ASCII whitespace with A-Z lowercased, and is never truncated. A text shorter
    than the shingle width yields one shingle. The threshold is inclusive. Rows with a null id, null
    text or no words never match. Rows that share an id are treated as duplicates of one document.
    Other columns are ignored, and empty input gives empty output.

    ``cell_rows`` controls the amount of work per signature tree. It does not affect the result.
    """
    if similarity.width < 1 or not 1 <= similarity.percent <= 100:
        raise ValueError(
            f"The width must be positive and the percent from 1 to 100: {similarity}"
        )
    texts = select_texts(docs)
    sets = written(compute_prefixes(texts, *similarity))
    valid_sets = sets.where(F.col("doc_id").isNotNull() & (F.col("size") > 0))
    canonical_ids = valid_sets.groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("n")
    )
    duplicate_digests = Lookup(canonical_ids.where("n > 1").drop("n"), ["digest"])

    node = F.when(F.col("doc_id").isNotNull(), F.coalesce("node", "doc_id"))
    canonical_sets = duplicate_digests.attach(valid_sets).where(F.col("doc_id") == node)
    # Cells join to their rows by id, so all duplicates of a row would land in the same task.
    duplicate_ids = find_duplicate_ids(valid_sets)
    deduplicated = deduplicate_by_content(texts, duplicate_ids), deduplicate_by_content(
        canonical_sets, duplicate_ids, "digest"
    )
    components = _SimilarityJoin(*deduplicated, similarity, cell_rows).components()
    return (
        Lookup(components, ["node"])
        .attach(duplicate_digests.attach(sets).withColumn("node", node))
        .select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = NEAR_DUPLICATES
) -> DataFrame:
    """Return the lowest-id row of each cluster, unchanged, along with rows that have a null id.

    Rows with the same id and text are deduplicated.
    """
    clusters = written(cluster_near_duplicates(docs, similarity))
    canonical_docs = anti_join_ids(
        docs, clusters.where(F.col("component_id") < F.col("doc_id"))
    )
    return deduplicate_by_content(canonical_docs, find_duplicate_ids(clusters))


class _SimilarityJoin(NamedTuple):
    texts: DataFrame
    sets: DataFrame
    similarity: Similarity
    cell_rows: int

    def components(self) -> DataFrame:
        """Return each ``node`` that is connected to a lower id, with its ``component``."""
        members = self._members()
        # The hub has the lowest share of unique shingles, so it is the group's likeliest original.
        hub_order = F.struct(-F.col("reach") / F.col("size"), "doc_id")
        hub = F.min_by(F.struct("doc_id", "weight"), hub_order)
        groups = members.groupBy("anchor").agg(
            F.sum("weight").alias("load"), hub.alias("hub"), F.count("*").alias("n")
        )
        groups = Lookup(groups.where("n > 1"), ["anchor"])
        is_small = F.col("load") <= self.cell_rows
        loads = [
            F.coalesce(F.sum(F.when(condition, F.col("load"))), F.lit(0))
            for condition in (is_small, ~is_small)
        ]
        small_load, large_load = groups.table.agg(*loads).first()

        members = groups.attach(members, "inner")
        small_groups = members.where(is_small)
        large_groups = members.where(~is_small)
        cells = (
            self._shared_cells(small_groups, small_load)
            .select(*_CELL_ASSIGNMENT_COLUMNS)
            .union(self._cut_cells(large_groups))
        )
        components = self._join_cells(cells.withColumn("component", F.col("doc_id")))
        if not large_load:
            return components

        labelled = Lookup(components.toDF("doc_id", "known"), ["doc_id"]).attach(
            large_groups
        )
        labelled = written(
            labelled.withColumn("component", F.coalesce("known", "doc_id"))
        )
        is_mixed = (F.min("component") < F.max("component")).alias("is_mixed")
        mixed_groups = Lookup(
            labelled.groupBy("anchor").agg(is_mixed).where("is_mixed"), ["anchor"]
        )
        if not mixed_groups.n_rows:
            return components
        merges = self._join_cells(
            self._open_cells(mixed_groups.matching(labelled), large_load)
        )
        merged = Lookup(merges.toDF("component", "into"), ["component"]).attach(
            components
        )
        return merges.union(merged.select("node", F.coalesce("into", "component")))

    def _members(self) -> DataFrame:
        """Return each set's group memberships, with its cell ``weight`` and its ``reach``.

        ``reach`` is an upper bound on the overlap with any set whose first shared shingle belongs
        to the group: the set's size minus the number of preceding prefix shingles.
        """
        percent = self.similarity.percent
        size = F.col("size")
        size_window = Window.partitionBy("shingle").orderBy("size")
        full_window = size_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        prev_size = F.lag(size).over(size_window)
        next_size = F.lead(size).over(size_window)
        has_peer = (100 * prev_size >= percent * size) | (
            100 * size >= percent * next_size
        )
        # Frequent shingles already have an anchor and bypass the window, which avoids hot keys.
        rare_members = (
            self.sets.select(
                "doc_id", "size", F.posexplode("rare").alias("skipped", "shingle")
            )
            .withColumns(
                {"anchor": F.min("doc_id").over(full_window), "has_peer": has_peer}
            )
            .where("has_peer")
            .drop("shingle", "has_peer")
        )
        frequent_members = self.sets.select(
            "doc_id",
            "size",
            F.size("rare").alias("skipped"),
            F.explode("labels").alias("anchor"),
        )
        members = written(
            rare_members.unionByName(frequent_members)
            .groupBy("anchor", "doc_id", "size")
            .agg((size - F.min("skipped")).alias("reach"))
        )
        min_sizes = Lookup(
            members.groupBy("anchor").agg(F.min(size).alias("smallest")), ["anchor"]
        )
        return (
            min_sizes.attach(members)
            .where(
                meets_jaccard_threshold(
                    F.col("reach"), size, F.col("smallest"), percent
                )
            )
            .withColumn("weight", F.ceil(size / _SHINGLES_PER_ROW))
        )

    def _shared_cells(self, members: DataFrame, total_weight: int) -> DataFrame:
        """Hash small groups, without splitting them, into cells that are half full on average."""
        n_cells = math.ceil(2 * total_weight / self.cell_rows) or 1
        return members.withColumn("cell", F.pmod(F.xxhash64("anchor"), n_cells))

    def _cut_cells(self, members: DataFrame) -> DataFrame:
        """Hash-partition each large group once per round, replicating its hub to every bucket.

        Hub rows are derived from member rows, so no single task enumerates a group's buckets.
        """
        n_buckets = F.ceil(F.col("load") / self.cell_rows)
        bucket = F.pmod(F.xxhash64("anchor", "cut", "doc_id"), n_buckets)
        assignments = (
            members.where(F.col("doc_id") != F.col("hub.doc_id"))
            .withColumn("cut", explode_range(_SPLIT_ROUNDS))
            .withColumn("cell", F.xxhash64("anchor", "cut", bucket))
        )
        return assignments.select(*_CELL_ASSIGNMENT_COLUMNS).union(
            assignments.select("cell", "anchor", "hub.*").distinct()
        )

    def _open_cells(self, members: DataFrame, total_weight: int) -> DataFrame:
        """Build a cell for each pair of blocks in a group that could connect two components."""
        sort_keys = ["anchor", "known", "size", "doc_id"]
        cumulative = running_totals(
            range_partition(members, sort_keys), sort_keys, filled=F.col("weight")
        )
        block_members = written(
            cumulative.withColumn(
                "block", integer_divide(F.col("filled") - 1, self.cell_rows)
            )
        )

        n_levels = 1
        while _FAN_OUT**n_levels * self.cell_rows < total_weight:
            n_levels += 1
        root = F.lit(0).cast("bigint")
        pairs = block_members.select(
            "anchor", root.alias("left"), root.alias("right")
        ).distinct()
        for level in reversed(range(n_levels)):
            pairs = self._open_children(
                pairs, block_members, integer_divide(F.col("block"), _FAN_OUT**level)
            )

        block = F.explode(F.array_distinct(F.array("left", "right"))).alias("block")
        cells = pairs.select(
            F.xxhash64("anchor", "left", "right").alias("cell"), "anchor", block
        )
        return cells.join(block_members, ["anchor", "block"])

    def _open_children(
        self, pairs: DataFrame, members: DataFrame, node: Column
    ) -> DataFrame:
        """Run one dual-tree traversal step: expand node pairs into child pairs and prune them."""
        component = F.when(F.min("component") == F.max("component"), F.min("component"))
        bounds = F.min("size").alias("smallest"), F.max("reach").alias("reach")
        children_by_parent = (
            members.groupBy("anchor", node.alias("node"))
            .agg(*bounds, component.alias("component"))
            .groupBy("anchor", integer_divide(F.col("node"), _FAN_OUT))
            .agg(F.collect_list(F.struct("node", "smallest", "reach", "component")))
        )
        for side in ("left", "right"):
            pairs = pairs.join(
                children_by_parent.toDF("anchor", side, "children"), ["anchor", side]
            )
            pairs = pairs.withColumn(side, F.explode("children")).drop("children")

        left, right = F.col("left"), F.col("right")
        max_overlap = F.least(left["reach"], right["reach"])
        return (
            pairs.where(left["node"] <= right["node"])
            .where(F.coalesce(left["component"] != right["component"], F.lit(True)))
            .where(
                meets_jaccard_threshold(
                    max_overlap,
                    left["smallest"],
                    right["smallest"],
                    self.similarity.percent,
                )
            )
            .select("anchor", left["node"].alias("left"), right["node"].alias("right"))
        )

    def _join_cells(self, cells: DataFrame) -> DataFrame:
        """Verify each cell's candidates by exact Jaccard and return the connected components."""
        width, percent = self.similarity

        def verify_candidates(cell: pa.Table) -> pa.Table:
            cell = cell.sort_by([("anchor", "ascending"), ("component", "ascending")])
            sets = shingle_sets(cell["text"].combine_chunks(), width)
            merged = cluster_sets(sets, cell["component"].to_pylist(), percent)
            return _id_table(merged.items(), "one", "other")

        candidates = written(self._suspects(cells))
        assignments = Lookup(
            self._shared_cells(candidates, _load(candidates)), ["doc_id"]
        )
        texts_by_cell = assignments.attach(self.texts, "inner").groupBy("cell")
        return connected_components(
            written(
                texts_by_cell.applyInArrow(
                    verify_candidates, "one bigint, other bigint"
                )
            )
        )

    def _suspects(self, cells: DataFrame) -> DataFrame:
        """Cluster each cell's groups by signature into smaller candidate groups.

        Each is keyed by a hash of its members, so groups found by multiple cells are deduplicated.
        """
        percent = self.similarity.percent
        columns = ["anchor", "doc_id", "component", "weight"]

        def find_candidates(cell: pa.Table) -> pa.Table:
            rows = sorted(zip(*cell.drop_columns("cell").to_pydict().values()))
            candidates = []
            for _, group in groupby(rows, itemgetter(0)):
                _, doc_ids, components, weights, sizes, signatures = zip(*group)
                merged = cluster_signatures(signatures, sizes, components, percent)
                clusters = defaultdict(list)
                for member in zip(doc_ids, components, weights):
                    clusters[merged.get(member[1], member[1])].append(member)
                for cluster in map(clusters.get, set(merged.values())):
                    group_id = xxhash.xxh3_64_intdigest(repr(cluster).encode()) >> 1
                    candidates += [(group_id, *member) for member in cluster]
            return _id_table(candidates, *columns)

        return (
            Lookup(cells.select("cell", *columns), ["doc_id"])
            .attach(self.sets.select("doc_id", "size", "signature"), "inner")
            .select("cell", *columns, "size", "signature")
            .groupBy("cell")
            .applyInArrow(
                find_candidates, ", ".join(f"{name} bigint" for name in columns)
            )
            .distinct()
        )


def _load(members: DataFrame) -> int:
    return members.agg(F.sum("weight")).first()[0] or 0


def _id_table(rows: Iterable[tuple[int, ...]], *columns: str) -> pa.Table:
    return pa.table(
        list(np.array(list(rows), dtype=np.int64).reshape(-1, len(columns)).T), columns
    )
