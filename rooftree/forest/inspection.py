"""Model inspection: feature importances, tree shapes, contributions and error convergence."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftree.forest.nodes import Walker
from rooftree.forest.pricing import Forests, TreeAggregator, predict_per_tree

TOP_FEATURES = 10


def feature_importance(models: DataFrame, trees: DataFrame) -> DataFrame:
    """Rank each model's ``feature_names`` by mean decrease in impurity, normalised per tree."""

    def squared_error(node: Column) -> Column:
        return node["samples"] * node["impurity"]

    def split_gain(split: Column) -> Column:
        left, right = (
            F.col("nodes")[split[child]] for child in ("left_child", "right_child")
        )
        error_reduction = (
            squared_error(split) - squared_error(left) - squared_error(right)
        )
        return F.struct(
            split["feature"].alias("feature"), error_reduction.alias("gain")
        )

    gains = F.transform(F.filter("nodes", _is_split), split_gain)
    tree_gain = F.sum("gain").over(Window.partitionBy("model_id", "tree_id"))
    gain_shares = (
        trees.select("model_id", "tree_id", F.inline(gains))
        .groupBy("model_id", "tree_id", "feature")
        .agg(F.sum("gain").alias("gain"))
        .withColumn("tree_gain", tree_gain)
        .where(F.col("tree_gain") > 0)
        .groupBy("model_id", "feature")
        .agg(F.sum(F.col("gain") / F.col("tree_gain")).alias("shares"))
    )

    # Shares sum to 1 per tree, so a model's total is its number of trees with positive gain.
    by_model = Window.partitionBy("model_id")
    importance = F.coalesce(
        F.col("shares") / F.round(F.sum("shares").over(by_model)), F.lit(0.0)
    )
    rank = F.row_number().over(by_model.orderBy(F.desc("importance"), "feature"))
    return (
        models.select("model_id", F.explode("feature_names").alias("feature"))
        .join(gain_shares, ["model_id", "feature"], "left")
        .select("model_id", "feature", importance.alias("importance"))
        .withColumn("feature_rank", rank)
        .withColumn("in_top_10", F.col("feature_rank") <= TOP_FEATURES)
    )


def tree_shapes(trees: DataFrame) -> DataFrame:
    """Return each tree's node and leaf counts, depth, minimum leaf size and root price."""
    nodes = F.col("nodes")
    leaves = F.filter(nodes, lambda node: ~_is_split(node))

    def advance_level(state: Column, _: Column) -> Column:
        splits = F.filter(
            F.transform(state["level"], lambda idx: nodes[idx]), _is_split
        )
        children = F.concat(splits["left_child"], splits["right_child"])
        next_state = F.struct(
            children.alias("level"), (state["depth"] + 1).alias("depth")
        )
        return F.when(F.size(state["level"]) > 0, next_state).otherwise(state)

    initial_state = F.struct(F.lit([0]), F.lit(-1)).cast(
        "struct<level array<int>, depth int>"
    )
    # One iteration per leaf is enough, since a tree has no more levels than leaves.
    depth = F.aggregate(leaves, initial_state, advance_level)["depth"]
    priced_leaves = F.filter(leaves, lambda leaf: leaf["mean_price"].isNotNull())
    n_leaves = F.sum(F.size(priced_leaves))
    return trees.groupBy("model_id", "tree_id").agg(
        (2 * n_leaves - 1).try_cast("int").alias("n_nodes"),
        n_leaves.try_cast("int").alias("n_leaves"),
        F.max(depth).alias("depth"),
        F.min(F.array_min(priced_leaves["samples"])).alias("min_leaf_samples"),
        F.max(nodes[0]["mean_price"]).alias("root_price"),
    )


def feature_contributions(forests: Forests, homes: DataFrame) -> DataFrame:
    """Replace the feature columns with ``predicted_price``, ``base_price`` and feature effects.

    Each split on a home's decision path attributes its change in mean price to the split feature.
    Effects are these contributions averaged over trees; unknown features share ``other_effect``.
    """
    names = ["base_price", *(f"{name}_effect" for name in (*forests.inputs, "other"))]
    sums = F.col("figures")
    means = {name: sums[i] / sums[0] for i, name in enumerate(names, start=1)}
    scored = forests.read(
        homes, TreeAggregator(lambda _, walker, values: walker.credits(values))
    )
    return scored.withColumns({"predicted_price": sum(means.values()), **means}).drop(
        "figures"
    )


def error_by_tree_count(forests: Forests, homes: DataFrame) -> DataFrame:
    """Compute MSE and MAE against ``price`` for each ``n_trees`` prefix of the latest forest."""
    all_ids = forests.newest_tree_ids()
    n_trees = np.arange(1, len(all_ids) + 1, dtype=np.int32)

    def predict_aligned(
        tree_ids: np.ndarray, walker: Walker, values: np.ndarray
    ) -> np.ndarray:
        prices = np.zeros((values.shape[1], len(all_ids)))
        prices[:, np.isin(all_ids, tree_ids)] = np.nan_to_num(
            predict_per_tree(tree_ids, walker, values)
        )
        return prices

    def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prices = np.asarray(batch["figures"].flatten()).reshape(-1, len(all_ids))
            errors = (
                prices.cumsum(axis=1) / n_trees - np.asarray(batch["price"])[:, None]
            )
            yield pa.record_batch(
                {
                    "n_trees": n_trees,
                    "n": np.full(len(n_trees), len(batch)),
                    "squared": np.square(errors).sum(axis=0),
                    "absolute": np.abs(errors).sum(axis=0),
                }
            )

    schema = "n_trees int, n bigint, squared double, absolute double"
    return (
        forests.read(homes, TreeAggregator(predict_aligned))
        .mapInArrow(sum_errors, schema)
        .groupBy("n_trees")
        .agg(
            (F.sum("squared") / F.sum("n")).alias("mse"),
            (F.sum("absolute") / F.sum("n")).alias("mae"),
        )
    )


def _is_split(node: Column) -> Column:
    return node["feature"].isNotNull()
