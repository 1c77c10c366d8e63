"""Merkle multiproofs (octopus proofs): prove many leaves using a minimal set of other nodes.

A node is (tree, level, index). Each group of rows has its own tree, and the roots of those trees
form level 0 of `TOP_TREE`. Paths from adjacent leaves merge quickly, and every node on a path can
be derived, so a contiguous range of leaves needs only the few nodes along its boundary.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Mapping

import pyarrow as pa

TOP_TREE = -1

Node = tuple[int, int, int]

_PROOF_STEP_TYPE = pa.struct(
    [("place", pa.int32()), ("siblings", pa.list_(pa.string()))]
)


class Multiproof:
    """The partial Merkle tree of a manifest above the given (tree, index, width) leaves."""

    def __init__(
        self, leaves: Iterable[tuple[int, int, int]], n_trees: int, arity: int
    ) -> None:
        self._arity = arity
        self._leaves: list[Node] = []
        # Maps each internal node on a path to all its children. Children precede their parents.
        self._children: dict[Node, list[Node]] = {}
        indices_by_tree = defaultdict(set)
        for tree, index, width in leaves:
            self._leaves.append(_resolve_node(tree, 0, index, width))
            indices_by_tree[tree, width].add(index)
        for (tree, width), leaf_indices in indices_by_tree.items():
            self._climb(tree, leaf_indices, width)
        self._climb(TOP_TREE, {tree for tree, _ in indices_by_tree}, n_trees)

    def missing(self) -> list[Node]:
        """Return the nodes required by the proofs that cannot be derived from the leaves."""
        required = {child for children in self._children.values() for child in children}
        return sorted(required.difference(self._leaves, self._children))

    def derive(
        self, leaf_digests: Iterable[str], fetched: Mapping[Node, str]
    ) -> dict[Node, str]:
        """Return digests for the leaves, fetched nodes and ancestors, hashing each ancestor once."""
        if absent := [node for node in self.missing() if node not in fetched]:
            raise ValueError(f"The manifest lacks the node {absent[0]}")
        digests = {**fetched, **dict(zip(self._leaves, leaf_digests, strict=True))}
        for parent, children in self._children.items():
            joined = "".join(digests[child] for child in children)
            digests[parent] = hashlib.sha256(joined.encode()).hexdigest()
        return digests

    def expand(self, digests: Mapping[Node, str]) -> pa.ListArray:
        """Return each leaf's inclusion proof as bottom-up (child index, sibling digests) steps."""
        steps, paths_to_root = [], {}
        path_nodes = {*self._leaves, *self._children}
        for parent, children in reversed(self._children.items()):
            child_digests = [digests[child] for child in children]
            for index, child in enumerate(children):
                if child in path_nodes:
                    paths_to_root[child] = [len(steps), *paths_to_root.get(parent, ())]
                    steps.append(
                        (index, child_digests[:index] + child_digests[index + 1 :])
                    )
        paths = pa.array(
            [paths_to_root.get(leaf, []) for leaf in self._leaves], pa.list_(pa.int32())
        )
        return pa.ListArray.from_arrays(
            paths.offsets, pa.array(steps, _PROOF_STEP_TYPE).take(paths.values)
        )

    def _climb(self, tree: int, indices: set[int], width: int) -> None:
        level, arity = 0, self._arity
        while width > 1:
            indices, parent_width = {index // arity for index in indices}, -(
                -width // arity
            )
            for index in indices:
                child_indices = range(index * arity, min((index + 1) * arity, width))
                parent = _resolve_node(tree, level + 1, index, parent_width)
                self._children[parent] = [
                    (tree, level, child) for child in child_indices
                ]
            level, width = level + 1, parent_width


def _resolve_node(tree: int, level: int, index: int, width: int) -> Node:
    """Identify a node in a level of `width` nodes. A group's root maps to a top-tree leaf."""
    return (
        (TOP_TREE, 0, tree) if width == 1 and tree != TOP_TREE else (tree, level, index)
    )
