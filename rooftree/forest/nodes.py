"""In-memory trees as flat NumPy arrays, converted to and from the stored ``nodes`` column."""

from collections import deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LEAF = -1

NODES_TYPE = (
    "array<struct<feature string, threshold double, left_child int, right_child int, "
    "mean_price double, samples bigint, impurity double>>"
)

# Bit offsets in a packed node: feature index from bit 0, then bias, then left child index.
_BIAS_BIT, _CHILD_BIT = 8, 35
_INPUT_MASK = (1 << _BIAS_BIT) - 1

# Traversal batch sizes: large enough to amortise NumPy calls, small enough to fit in CPU cache.
_HOMES_PER_WALK, _PAIRS_PER_WALK = 1000, 16_000


class Nodes(NamedTuple):
    """Concatenated node arrays of several trees. ``children`` has a left and a right column."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    mean_price: np.ndarray


class Walker(NamedTuple):
    """Trees bit-packed into one integer per node, so each traversal step needs only two lookups.

    Each feature value is encoded as its rank, the number of thresholds below it. Adding the rank
    to a node's bias carries into the left child index if and only if the home goes right, and the
    right child directly follows the left one. A leaf points to itself and has no bias.
    """

    n_trees: int
    depth: int
    thresholds: list[np.ndarray]
    packed: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(
        cls, nodes: Nodes, labels: np.ndarray, uniques: Sequence[np.ndarray] = ()
    ) -> "Walker":
        """Build a walker that returns ``labels[i]`` for a traversal ending at node ``i``.

        If ``uniques`` lists all distinct values of each feature, ranks are relative to those.
        """
        n_trees = len(nodes.roots)
        is_split = nodes.feature != LEAF
        order = np.concatenate([nodes.roots, nodes.children[is_split].ravel()])
        packed = np.empty_like(order)
        packed[order] = np.arange(len(order)) << _CHILD_BIT
        packed[is_split] = np.arange(n_trees, len(order), 2) << _CHILD_BIT
        thresholds = []
        for feature in range(nodes.feature.max(initial=0) + 1):
            splits = np.flatnonzero(nodes.feature == feature)
            if uniques:
                distinct = uniques[feature]
                split_ranks = (
                    distinct.searchsorted(nodes.threshold[splits], "right") - 1
                )
            else:
                distinct, split_ranks = np.unique(
                    nodes.threshold[splits], return_inverse=True
                )
            packed[splits] += (
                (1 << _CHILD_BIT) - ((split_ranks + 1) << _BIAS_BIT) + feature
            )
            thresholds.append(distinct)
        depth, level = 0, nodes.roots
        while len(level := nodes.children[level[is_split[level]]].ravel()):
            depth += 1
        return cls(n_trees, depth, thresholds, packed[order], labels[order])

    def walk(self, values: np.ndarray) -> np.ndarray:
        """Traverse the trees and return the leaf labels: one row per home, one column per tree."""
        return self.walk_ranked(self.ranks(values), np.arange(self.n_trees))

    def ranks(self, values: np.ndarray) -> np.ndarray:
        return (
            np.column_stack(list(map(np.searchsorted, self.thresholds, values)))
            << _BIAS_BIT
        )

    def walk_ranked(self, ranks: np.ndarray, trees: np.ndarray) -> np.ndarray:
        leaf_labels = np.empty((len(ranks), len(trees)), dtype=self.labels.dtype)
        for home_slice, tree_slice, path in self._paths(ranks, trees):
            leaf_labels[home_slice, tree_slice] = self.labels.take(
                deque(path, maxlen=1).pop()
            ).T
        return leaf_labels

    def credits(self, values: np.ndarray) -> np.ndarray:
        """Return one row per home: path count, root label sum and each feature's contribution.

        All values are summed over the decision paths that end at a non-NaN label.
        """
        sums = np.zeros((values.shape[1], 2 + len(values)))
        for home_slice, _, path in self._paths(
            self.ranks(values), np.arange(self.n_trees)
        ):
            path, acc = np.array(list(path)), sums[home_slice]
            labels = self.labels.take(path)
            is_valid = ~np.isnan(labels[-1])
            labels[:, ~is_valid] = 0
            acc[:, 0] += is_valid.sum(axis=0)
            acc[:, 1] += labels[0].sum(axis=0)
            bins = (self.packed.take(path[:-1]) & _INPUT_MASK) + np.arange(
                2, acc.size, len(acc.T)
            )
            acc.flat += np.bincount(
                bins.ravel(), np.diff(labels, axis=0).ravel(), acc.size
            )
        return sums

    def _paths(self, ranks: np.ndarray, trees: np.ndarray) -> Iterator[tuple]:
        """Yield each batch's home slice, tree slice and iterator of visited nodes by level."""

        def traverse(block: np.ndarray, roots: np.ndarray) -> Iterator[np.ndarray]:
            row_offsets = np.arange(0, block.size, block.shape[1])
            yield (node_idx := np.repeat(roots[:, None], len(block), axis=1))
            for _ in range(self.depth):
                node = self.packed.take(node_idx, mode="wrap")
                node_idx = block.take((node & _INPUT_MASK) + row_offsets, mode="wrap")
                node_idx += node
                node_idx >>= _CHILD_BIT
                yield node_idx

        for home_slice in slices(
            len(ranks), max(_HOMES_PER_WALK, _PAIRS_PER_WALK // len(trees))
        ):
            for tree_slice in slices(
                len(trees), _PAIRS_PER_WALK // len(ranks[home_slice])
            ):
                yield home_slice, tree_slice, traverse(
                    ranks[home_slice], trees[tree_slice]
                )


def encode_ranks(ranks: np.ndarray) -> np.ndarray:
    """Encode ranks among known distinct values (one row per feature) for ``walk_ranked``."""
    return ranks.T.astype(np.int64, order="C") << _BIAS_BIT


def input_matrix(homes: pa.Table | pa.RecordBatch, inputs: Sequence[str]) -> np.ndarray:
    """Build a matrix with one row per feature and one column per home, filling nulls with 0."""
    return np.array(list(iter_input_rows(homes, inputs)))


def iter_input_rows(
    homes: pa.Table | pa.RecordBatch, inputs: Sequence[str]
) -> Iterator[np.ndarray]:
    """Iterate lazily over the rows of ``input_matrix``."""
    return (np.asarray(homes[name].fill_null(0), dtype=np.float64) for name in inputs)


def from_arrow(trees: pa.Table) -> Nodes:
    """Flatten trees stored as one list column per node field. Null prices become NaN."""

    def flatten(name: str, fill_value: float = 0) -> np.ndarray:
        return np.asarray(pc.list_flatten(trees[name]).fill_null(fill_value))

    sizes = np.asarray(pc.list_value_length(trees["input_no"]), dtype=np.int64)
    roots = np.cumsum(sizes) - sizes
    children = np.column_stack([flatten("left_child"), flatten("right_child")])
    children += np.repeat(roots, sizes)[:, None]
    prices = flatten("mean_price", np.nan)
    return Nodes(
        roots, flatten("input_no", LEAF), flatten("threshold"), children, prices
    )


def to_arrow(
    nodes: Nodes, samples: np.ndarray, impurity: np.ndarray, inputs: Sequence[str]
) -> pa.ListArray:
    """Build the ``nodes`` column, with child indices relative to each tree's root."""
    offsets = np.append(nodes.roots, len(nodes.feature))
    is_leaf = nodes.feature == LEAF
    children = nodes.children - np.repeat(nodes.roots, np.diff(offsets))[:, None]
    fields = {
        "feature": pa.array(inputs).take(pa.array(nodes.feature, mask=is_leaf)),
        "threshold": pa.array(nodes.threshold, mask=is_leaf),
        "left_child": pa.array(children[:, 0].astype(np.int32), mask=is_leaf),
        "right_child": pa.array(children[:, 1].astype(np.int32), mask=is_leaf),
        "mean_price": pa.array(nodes.mean_price, mask=np.isnan(nodes.mean_price)),
        "samples": pa.array(samples, pa.int64()),
        "impurity": pa.array(impurity),
    }
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)


def slices(length: int, step: int) -> list[slice]:
    return [slice(start, start + step) for start in range(0, length, step)]
