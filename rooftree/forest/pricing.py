"""Home price inference with stored random forests."""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from rooftree.forest.nodes import Walker, from_arrow, input_matrix, slices
from rooftree.forest.tasks import to_list_array, cogroup_evenly
from rooftree.functions.features import MODEL_INPUTS
from rooftree.functions.numbers import explode_range
from rooftree.operators.joins import Lookup
from rooftree.session import (
    BROADCAST_NODES,
    TASK_ROWS,
    checkpoint,
    checkpoint_with_metrics,
)

PREDICTION_COLUMNS = ("predicted_price", "ci_low", "ci_high", "prediction_std")

# Half-width of the 95% interval, in standard deviations of the per-tree predictions. The interval
# measures disagreement between trees, which understates the spread of actual prices.
INTERVAL_Z_SCORE = 1.96

# Sized so that all per-tree predictions for a batch fit in CPU cache.
_HOMES_PER_BATCH = 1000

# About 100,000 homes. Sorting larger blocks makes the homes in each scoring batch more similar.
_BYTES_PER_BLOCK = 2**24

# Node fields required for inference.
_TRAVERSAL_FIELDS = ("feature", "threshold", "left_child", "right_child", "mean_price")


class TreeAggregator(NamedTuple):
    """Functions to compute per-home statistics over a set of trees and merge partial results.

    ``read`` takes the tree IDs, their walker and the feature matrix, and returns one row per home.
    If those rows are narrow, input batches can be coalesced into blocks of ``block_bytes``.
    """

    read: Callable[[np.ndarray, Walker, np.ndarray], np.ndarray]
    merge: Callable[[Column, Column], Column] = lambda a, b: F.zip_with(
        a, b, lambda x, y: x + y
    )
    block_bytes: int = 0


class Forests:
    """Stored trees (``model_id``, ``tree_id``, ``nodes``) that score homes by ``model_id``.

    With at most ``BROADCAST_NODES`` nodes, the trees are broadcast and homes are scored without a
    shuffle. Otherwise they stay distributed: each task scores a block of homes with their forest,
    or with a bundle of its trees if it is very large. Both strategies give the same predictions.
    Disable ``may_broadcast`` when there are many forests that each score few homes.
    """

    def __init__(
        self,
        trees: DataFrame,
        inputs: Sequence[str] = MODEL_INPUTS,
        may_broadcast: bool = True,
    ):
        spark = trees.sparkSession
        self.inputs = list(inputs)
        self._trees = trees.select(
            "model_id", "tree_id", *(f"nodes.{name}" for name in _TRAVERSAL_FIELDS)
        )
        sizes = trees.groupBy("model_id").agg(
            F.size(F.collect_set("tree_id")).alias("n_estimators"),
            F.sum(F.size("nodes.mean_price")).alias("n_nodes"),
            F.bit_xor(F.xxhash64("model_id", "tree_id", "nodes.mean_price")).alias(
                "checksum"
            ),
        )
        self._sizes, metrics = checkpoint_with_metrics(
            sizes,
            n_nodes=F.sum("n_nodes"),
            most_nodes=F.max("n_nodes"),
            newest=F.max("model_id"),
            checksum=F.bit_xor("checksum"),
        )
        self.newest: int | None = metrics["newest"]
        self.checksum: int | None = metrics["checksum"]
        self._most_nodes = metrics["most_nodes"] or 0
        self._shared = None
        if may_broadcast and (metrics["n_nodes"] or 0) <= BROADCAST_NODES.of(spark):
            forests = _group_by_model(
                _index_tree_features(self._trees, self.inputs).toArrow()
            )
            bundles = {
                model_id: _serialize_trees(forest) for model_id, forest in forests
            }
            self._shared = spark.sparkContext.broadcast(bundles)

    def sizes(self) -> DataFrame:
        """Return ``n_estimators`` for each ``model_id``."""
        return self._sizes.select("model_id", "n_estimators")

    def newest_tree_ids(self) -> list[int]:
        ids = (
            self._trees.where(F.col("model_id") == self.newest)
            .select("tree_id")
            .distinct()
        )
        return sorted(row.tree_id for row in ids.collect())

    def newest_where(self, condition: Column | bool) -> Column:
        """Return the latest ``model_id`` where the condition holds, else null to skip scoring."""
        return F.when(F.lit(condition), F.lit(self.newest).cast("bigint")).alias(
            "model_id"
        )

    def price(
        self, homes: DataFrame, keep_inputs: bool = False, count_trees: bool = False
    ) -> DataFrame:
        """Replace the feature columns with ``PREDICTION_COLUMNS``, null if the model has no trees.

        Uses the latest forest if ``homes`` has no ``model_id`` column. ``count_trees`` adds
        ``n_estimators`` before the prediction columns.
        """
        n_trees, mean, sum_sq_dev = (F.col("figures")[i] for i in range(3))
        stddev = F.sqrt(sum_sq_dev / n_trees)
        margin = INTERVAL_Z_SCORE * stddev
        count = {"n_estimators": n_trees.cast("int")} if count_trees else {}
        outputs = dict(
            zip(PREDICTION_COLUMNS, (mean, mean - margin, mean + margin, stddev))
        )
        moments = TreeAggregator(_compute_moments, _merge_moments, _BYTES_PER_BLOCK)
        return (
            self.read(homes, moments, keep_inputs)
            .withColumns(count | outputs)
            .drop("figures")
        )

    def predict(self, homes: DataFrame, keep_inputs: bool = False) -> DataFrame:
        """Replace the feature columns with only ``prediction``, as the error reports expect."""
        scored = self.price(homes, keep_inputs).withColumnRenamed(
            "predicted_price", "prediction"
        )
        return scored.drop(*PREDICTION_COLUMNS)

    def read(
        self, homes: DataFrame, aggregator: TreeAggregator, keep_inputs: bool = False
    ) -> DataFrame:
        """Replace the feature columns with a ``figures`` array, null if the model has no trees."""
        keep_cols = [
            name for name in homes.columns if keep_inputs or name not in self.inputs
        ]
        if "model_id" not in homes.columns:
            homes = homes.select("*", self.newest_where(True))
        if self._shared is None:
            return self._read_in_groups(homes, aggregator, keep_cols)
        broadcast = self._shared
        score_batch = _make_batch_scorer(aggregator, self.inputs, keep_cols)

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _coalesce_batches(batches, aggregator.block_bytes):
                for model_id, model_homes in _group_by_model(block):
                    yield score_batch(model_homes, broadcast.value.get(model_id))

        return homes.mapInArrow(
            score_partition, _schema_with_figures(homes.select(keep_cols))
        )

    def _read_in_groups(
        self, homes: DataFrame, aggregator: TreeAggregator, keep_cols: list[str]
    ) -> DataFrame:
        spark = homes.sparkSession
        n_blocks = F.col("_n_blocks")
        n_bundles = F.col("_n_bundles")
        nodes_per_bundle = max(1, BROADCAST_NODES.of(spark) // 4)
        blocks = F.col("count") / max(1, TASK_ROWS.of(spark) // 10)
        bundles = F.coalesce("n_nodes", F.lit(1)) / nodes_per_bundle
        layout = (
            homes.groupBy("model_id")
            .count()
            .join(self._sizes, "model_id", "left")
            .withColumns({"_n_blocks": F.ceil(blocks), "_n_bundles": F.ceil(bundles)})
            .withColumn("_load", blocks * n_bundles + bundles * n_blocks)
        )
        layout = Lookup(
            layout.select("model_id", n_blocks, n_bundles, "_load"), ["model_id"]
        )
        (total_load,) = layout.table.agg(F.sum("_load")).first()
        n_tasks = max(spark.sparkContext.defaultParallelism, math.ceil(total_load or 0))
        homes = layout.attach(homes)

        def score_groups(
            subset: DataFrame, tree_filter: Column, columns: list[str]
        ) -> DataFrame:
            block = F.pmod(F.xxhash64(*subset.columns), n_blocks)
            bundle = F.pmod(F.xxhash64("tree_id", "threshold"), n_bundles)
            trees = _index_tree_features(
                layout.attach(self._trees, "inner").where(tree_filter), self.inputs
            )
            score_batch = _make_batch_scorer(aggregator, self.inputs, columns)
            replicated = subset.withColumns(
                {"_block": block, "_bundle": explode_range(n_bundles)}
            )
            return cogroup_evenly(
                replicated,
                trees.withColumns(
                    {"_block": explode_range(n_blocks), "_bundle": bundle}
                ),
                ["model_id", "_bundle", "_block"],
                F.hash("model_id") + F.col("_bundle") * n_blocks + F.col("_block"),
                n_tasks,
                lambda homes, trees: score_batch(
                    homes, _serialize_trees(trees) if len(trees) else None
                ),
                _schema_with_figures(replicated.select(columns)),
            )

        single_bundle_scores = score_groups(
            homes.where(n_bundles == 1), n_bundles == 1, keep_cols
        )
        if self._most_nodes <= nodes_per_bundle:
            return single_bundle_scores
        multi_bundle = homes.where(n_bundles > 1).withColumn(
            "_home", F.monotonically_increasing_id()
        )
        by_bundle = F.sort_array(F.collect_list(F.struct("_bundle", "figures")))
        partials = F.array_compact(by_bundle["figures"])
        merged = F.aggregate(
            F.slice(partials, 2, F.size(partials)), partials[0], aggregator.merge
        )
        return single_bundle_scores.union(
            score_groups(
                checkpoint(multi_bundle),
                n_bundles > 1,
                [*keep_cols, "_home", "_bundle"],
            )
            .groupBy("_home")
            .agg(*map(F.first, keep_cols), merged)
            .drop("_home")
        )


def predict_per_tree(
    tree_ids: np.ndarray, walker: Walker, values: np.ndarray
) -> np.ndarray:
    """Predict one column per distinct tree, NaN where the subtree with a home's leaf is missing."""
    prices, (_, starts) = walker.walk(values), np.unique(tree_ids, return_index=True)
    return (
        prices
        if len(starts) == len(tree_ids)
        else np.fmax.reduceat(prices, starts, axis=1)
    )


def _compute_moments(
    tree_ids: np.ndarray, walker: Walker, values: np.ndarray
) -> np.ndarray:
    """Return each home's tree count, mean prediction and sum of squared deviations."""
    prices = predict_per_tree(tree_ids, walker, values)
    is_missing = np.isnan(prices)
    n_trees = np.full(len(prices), prices.shape[1])
    is_valid = True
    # Shift by one of the predictions so the mean is exact when all trees agree.
    base = np.nan_to_num(np.fmax.reduce(prices, axis=1))
    offsets = np.subtract(prices, base[:, None], out=prices)
    if is_missing.any():
        offsets[is_missing], is_valid = 0, ~is_missing
        n_trees = is_valid.sum(axis=1)
    mean = offsets.sum(axis=1) / np.maximum(n_trees, 1)
    offsets -= mean[:, None]
    sum_sq_dev = np.square(offsets, out=offsets).sum(axis=1, where=is_valid)
    return np.column_stack([n_trees, base + mean, sum_sq_dev])


def _merge_moments(one: Column, other: Column) -> Column:
    n_trees = one[0] + other[0]
    delta = other[1] - one[1]
    mean_shift = delta * (other[0] / F.greatest(n_trees, F.lit(1)))
    return F.array(
        n_trees, one[1] + mean_shift, one[2] + other[2] + one[0] * mean_shift * delta
    )


def _make_batch_scorer(
    aggregator: TreeAggregator, inputs: list[str], keep_cols: list[str]
) -> Callable:
    """Build a function that adds ``figures`` to homes given ``_serialize_trees`` output or None."""
    compute_stats = aggregator.read

    def score_batch(homes: pa.Table | pa.RecordBatch, bundle: tuple | None):
        stats_array = pa.nulls(len(homes), pa.list_(pa.float64()))
        if bundle and len(homes):
            # Append a row of zeros for features that are missing from the input.
            values = np.vstack([input_matrix(homes, inputs), np.zeros(len(homes))])
            values, inverse = _deduplicate_homes(values)
            tree_ids, walker = bundle[0], Walker(*bundle[1:])
            chunks = slices(values.shape[1], _HOMES_PER_BATCH)
            stats = np.vstack(
                [compute_stats(tree_ids, walker, values[:, idx]) for idx in chunks]
            )
            stats_array = to_list_array(stats.take(inverse, axis=0))
        return homes.append_column("figures", stats_array).select(
            [*keep_cols, "figures"]
        )

    return score_batch


def _deduplicate_homes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct columns of ``values`` and each home's index into them.

    Adjacent homes in this order follow similar decision paths, which improves cache locality.
    """
    order = np.lexsort(values[::-1])
    values = values.take(order, axis=1)
    inverse = np.empty_like(order)
    is_new = np.append(True, (values[:, 1:] != values[:, :-1]).any(axis=0))
    inverse[order] = np.cumsum(is_new) - 1
    return values.compress(is_new, axis=1), inverse


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``min_bytes``. The last may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _schema_with_figures(homes: DataFrame) -> StructType:
    return StructType([*homes.schema, StructField("figures", ArrayType(DoubleType()))])


def _index_tree_features(trees: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Replace feature names with indices for ``from_arrow``. Runs per node, so filter trees first.

    ``input_no`` is the zero-based index into ``inputs``. Unknown features map to ``len(inputs)``.
    """

    def feature_index(name: Column) -> Column:
        position = F.array_position(F.lit(list(inputs)), name)
        return F.pmod(position - 1, len(inputs) + 1).cast("tinyint")

    return trees.withColumn("input_no", F.transform("feature", feature_index)).drop(
        "feature"
    )


def _serialize_trees(trees: pa.Table) -> tuple:
    """Return the tree IDs and ``Walker`` fields as plain values that can be broadcast."""
    nodes = from_arrow(trees)
    tree_ids = np.asarray(trees["tree_id"])
    sorted_nodes = nodes._replace(roots=nodes.roots[np.argsort(tree_ids)])
    return np.sort(tree_ids), *Walker.of(sorted_nodes, nodes.mean_price)


def _group_by_model(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int | None, pa.Table]]:
    if len(rows["model_id"].unique()) > 1:
        rows = rows.sort_by("model_id")
    start = 0
    for group in pc.value_counts(rows["model_id"]).to_pylist():
        yield group["values"], rows.slice(start, group["counts"])
        start += group["counts"]
