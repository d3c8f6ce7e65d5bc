"""Similarity self-join of a bounded number of sets, using dual traversal of a signature tree.

Each node stores the OR of its sets' bitmaps and the range of their sizes. A pair of nodes is pruned
unless their common bits allow an overlap large enough for their smallest sets.

The traversal supports two bitmap types. A *signature* uses a few bits per token and allows
collisions; it is cheap to shuffle and identifies candidate pairs. When the full sets are available,
each shared token gets its own bit, so the bound between two leaves is their exact overlap.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, combinations
from operator import or_

import numpy as np

_FAN_OUT = 4

# Minimum bits per token in a signature, whose byte length is rounded up to a power of two.
_BITS_PER_TOKEN = 2


@dataclass(slots=True)
class _Node:
    """A tree node. ``unseen`` is the maximum number of tokens per set lost to bit collisions.

    ``component`` is set once all sets in the subtree are known to be connected.
    """

    bitmap: int
    smallest: int
    largest: int
    unseen: int
    component: int | None = None
    children: Sequence["_Node"] = ()
    height: int = 0


def meets_jaccard_threshold(overlap, left_size, right_size, percent: int):
    """Return whether the Jaccard similarity is at least ``percent``. Accepts numbers or Columns."""
    return 100 * overlap >= percent * (left_size + right_size - overlap)


def signature(tokens: np.ndarray) -> bytes:
    bits = np.zeros(8 << (len(tokens) * _BITS_PER_TOKEN // 8).bit_length(), dtype=bool)
    bits[tokens & len(bits) - 1] = True
    return np.packbits(bits).tobytes()


def cluster_sets(
    sets: Sequence[np.ndarray], components: Sequence[int], percent: int
) -> dict[int, int]:
    """Map each component id to the minimum id connected to it, omitting ids that do not change.

    Sets are linked at a Jaccard similarity of at least ``percent``. Sets in the same input component
    are treated as already connected. Pruning works best when adjacent sets in the list are similar.
    """
    traversal = _Traversal(percent)
    traversal.join_all(_exact_leaves(sets, components, percent))
    return traversal.merges()


def cluster_signatures(
    signatures: Sequence[bytes],
    sizes: Sequence[int],
    components: Sequence[int],
    percent: int,
) -> dict[int, int]:
    """Like ``cluster_sets``, but link every pair that the signatures do not rule out.

    Builds one tree per signature length. Longer signatures are folded in if their set sizes allow.
    """
    traversal = _Traversal(percent)
    by_size = sorted(zip(sizes, components, signatures))
    for n_bytes, max_size in {len(sig): size for size, _, sig in by_size}.items():
        traversal.join_all(
            [
                _folded_leaf(sig, n_bytes, size, component)
                for size, component, sig in by_size
                if len(sig) >= n_bytes and 100 * max_size >= percent * size
            ]
        )
    return traversal.merges()


class _Traversal:
    def __init__(self, percent: int):
        self._percent = percent
        self._merged: dict[int, int] = {}

    def join_all(self, level: list[_Node]) -> None:
        """Build the tree bottom-up from these leaves, joining each node's children pairwise."""
        while len(level) > 1:
            level = [_build_parent(children) for children in batched(level, _FAN_OUT)]
            for node in level:
                for left, right in combinations(node.children, 2):
                    self._join(left, right)
                self._settle(node)

    def merges(self) -> dict[int, int]:
        return {component: self._find(component) for component in self._merged}

    def _find(self, component: int | None) -> int | None:
        root = component
        while root in self._merged:
            root = self._merged[root]
        if root != component:
            self._merged[component] = root
        return root

    def _join(self, left: _Node, right: _Node) -> None:
        roots = self._find(left.component), self._find(right.component)
        if (roots[0] is not None and roots[0] == roots[1]) or not self._may_link(
            left, right
        ):
            return
        if left.height < right.height:
            left, right = right, left
        if left.children:
            for child in left.children:
                self._join(child, right)
            self._settle(left)
        else:
            self._merged[max(roots)] = min(roots)

    def _may_link(self, left: _Node, right: _Node) -> bool:
        min_sizes = left.smallest, right.smallest
        if 100 * min(left.largest, right.largest) < self._percent * max(min_sizes):
            return False
        max_overlap = (left.bitmap & right.bitmap).bit_count() + min(
            left.unseen, right.unseen
        )
        return meets_jaccard_threshold(max_overlap, *min_sizes, self._percent)

    def _settle(self, node: _Node) -> None:
        if node.component is None:
            child_roots = {self._find(child.component) for child in node.children}
            node.component = child_roots.pop() if len(child_roots) == 1 else None


def _folded_leaf(signature: bytes, n_bytes: int, size: int, component: int) -> _Node:
    chunks = (
        signature[start : start + n_bytes]
        for start in range(0, len(signature), n_bytes)
    )
    bitmap = reduce(or_, map(int.from_bytes, chunks))
    return _Node(bitmap, size, size, size - bitmap.bit_count(), component)


def _exact_leaves(
    sets: Sequence[np.ndarray], components: Sequence[int], percent: int
) -> list[_Node]:
    """Build a leaf for each set that shares enough tokens with the union of the other sets."""
    _, inverse, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    sizes = [len(s) for s in sets]
    token_to_bit = np.cumsum(is_shared) - 1
    n_bits = is_shared.sum()
    leaves = []
    for tokens, size, component in zip(
        np.split(inverse, np.cumsum(sizes)[:-1]), sizes, components
    ):
        shared_bits = token_to_bit[tokens[is_shared[tokens]]]
        if size and 100 * len(shared_bits) >= percent * size:
            bits = np.zeros(n_bits, dtype=bool)
            bits[shared_bits] = True
            bitmap = int.from_bytes(np.packbits(bits).tobytes())
            leaves.append(_Node(bitmap, size, size, 0, component))
    return leaves


def _build_parent(children: Sequence[_Node]) -> _Node:
    return _Node(
        bitmap=reduce(or_, (child.bitmap for child in children)),
        smallest=min(child.smallest for child in children),
        largest=max(child.largest for child in children),
        unseen=max(child.unseen for child in children),
        children=children,
        height=children[0].height + 1,
    )
