"""Geometric near-neighbour access tree (GNAT; Brin, 1995) over the integer vectors of a single task.

An extra coordinate lifts all vectors onto a sphere. Distance from a query then decreases as the inner product
increases, so a score window corresponds to an annulus around the query. Each node partitions its points by
nearest split point, and each split point stores its min and max distance to every sibling subtree. A subtree is
pruned if those ranges intersect none of the query's annuli. Leaves are scored exactly, as integers.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

# Exclusive upper bound on the absolute value of a score.
SCORE_LIMIT = 2**62

# Tolerance that widens every distance range, as a fraction of the sphere's radius. Well above rounding error.
MARGIN = 1e-5

# Points that remain at this depth, as happens with skewed data, form one large leaf.
MAX_DEPTH = 6


class Node(NamedTuple):
    """``low[i, j]`` and ``high[i, j]`` bound the distances from split point i to all points of subtree j."""

    splits: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: "tuple[Node | np.ndarray, ...]" = ()


class Tile(NamedTuple):
    """A block of rows and its search ``tree``, whose leaves are arrays of row indices.

    For same-label searches, row i is also indexed in ``label_trees[homes[i]]``.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    tree: Node | np.ndarray
    label_trees: list[Node | np.ndarray]
    homes: np.ndarray

    @classmethod
    def of(
        cls,
        ids: np.ndarray,
        labels: np.ndarray,
        vectors: np.ndarray,
        radius: float,
        fanout: int,
        leaf_rows: int,
    ) -> "Tile":
        """Build a tile. Labels filling at least half a leaf get their own tree; rarer ones share leaf-sized trees."""
        make_tree = partial(
            build_tree,
            lift_to_sphere(vectors, radius),
            fanout=fanout,
            leaf_rows=leaf_rows,
        )
        _, label_codes, label_counts = np.unique(
            labels, return_inverse=True, return_counts=True
        )
        is_rare = 2 * label_counts < leaf_rows
        buckets = np.where(
            is_rare,
            np.cumsum(label_counts * is_rare) // leaf_rows,
            -1 - np.arange(len(label_counts)),
        )
        tree_indices = np.unique(buckets, return_inverse=True)[1][label_codes]
        tree = make_tree(np.arange(len(ids)))
        rows_by_tree = np.split(
            np.argsort(tree_indices, kind="stable"),
            np.bincount(tree_indices).cumsum()[:-1],
        )
        return cls(
            ids,
            labels,
            vectors,
            tree,
            list(map(make_tree, rows_by_tree)) if tree_indices.any() else [tree],
            tree_indices,
        )


@dataclass(frozen=True, eq=False)
class Queries:
    """A batch of queries, each with a row of score windows from ``floors`` to ``ceilings`` inclusive.

    A query never matches its own id.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    floors: np.ndarray
    ceilings: np.ndarray

    def __getitem__(self, index: np.ndarray) -> "Queries":
        return Queries(*(column[index] for column in vars(self).values()))


def lift_to_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Append a coordinate that puts each vector on a sphere of the given radius. No norm may exceed ``radius``."""
    points = vectors.astype(float)
    return np.column_stack(
        [points, np.sqrt(np.maximum(0, radius**2 - (points**2).sum(axis=1)))]
    )


def pairwise_distances(points: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Return the distance from each point to each split point. Queries omit the last coordinate, which is 0."""
    sq_norm_sums = (points**2).sum(axis=1)[:, None] + (splits**2).sum(axis=1)
    return np.sqrt(
        np.maximum(0, sq_norm_sums - 2 * points @ splits[:, : points.shape[1]].T)
    )


def farthest_point_sample(candidates: np.ndarray, count: int) -> np.ndarray:
    """Greedily select up to ``count`` distinct points, each the farthest from those already selected."""
    selected = []
    min_sq_dists = np.full(len(candidates), np.inf)
    while len(selected) < count and min_sq_dists.max() > 0:
        selected.append(min_sq_dists.argmax())
        min_sq_dists = np.minimum(
            min_sq_dists, ((candidates - candidates[selected[-1]]) ** 2).sum(axis=1)
        )
    return candidates[selected]


def build_tree(
    points: np.ndarray, rows: np.ndarray, fanout: int, leaf_rows: int, depth: int = 0
) -> Node | np.ndarray:
    """Recursively build a tree over the given ``rows`` of ``points``."""
    num_splits = min(fanout, -(-len(rows) // leaf_rows)) if depth < MAX_DEPTH else 1
    splits = farthest_point_sample(
        points[np.random.default_rng(0).choice(rows, 3 * num_splits)], num_splits
    )
    distances = pairwise_distances(points[rows], splits)
    used_splits, assignments = np.unique(distances.argmin(axis=1), return_inverse=True)
    if len(used_splits) == 1:
        return rows
    child_masks = [assignments == child for child in range(len(used_splits))]
    low, high = (
        np.array(
            [reducer(distances[mask], axis=0)[used_splits] for mask in child_masks]
        ).T
        for reducer in (np.min, np.max)
    )
    children = tuple(
        build_tree(points, rows[mask], fanout, leaf_rows, depth + 1)
        for mask in child_masks
    )
    return Node(splits[used_splits], low, high, children)


class DistanceBounds:
    """Lower and upper bounds on the distance from each query to each subtree of a node, by the triangle inequality."""

    def __init__(self, node: Node, vectors: np.ndarray, radius: float):
        distances = pairwise_distances(vectors.astype(float), node.splits)
        self.home = distances.argmin(axis=1)
        self._squares = (vectors.astype(float) ** 2).sum(
            axis=1, keepdims=True
        ) + radius**2
        lower = np.zeros_like(distances)
        upper = np.full_like(distances, np.inf)
        for split_dist, low, high in zip(distances.T[:, :, None], node.low, node.high):
            lower = np.maximum(lower, np.maximum(split_dist - high, low - split_dist))
            upper = np.minimum(upper, split_dist + high)
        self._near = lower - MARGIN * radius
        self._far = upper + MARGIN * radius

    def meets(self, child: int, floors: np.ndarray, ceilings: np.ndarray) -> np.ndarray:
        """Return, per query, whether the subtree's distance range intersects the annulus of any score window."""
        outer, inner = (
            np.sqrt(np.maximum(0, self._squares - 2.0 * scores))
            for scores in (floors, ceilings)
        )
        overlaps = (self._near[:, child, None] <= outer) & (
            self._far[:, child, None] >= inner
        )
        return (overlaps & (floors <= ceilings)).any(axis=1)


class TopKSearch:
    """Find the top ``k`` rows of a tile in each score window, ordered by score descending and then by id.

    ``same_label`` selects rows with the query's label or rows with any other label. Once a window has ``k``
    results its floor is raised, which narrows its annulus. ``scored`` counts the inner products computed.
    """

    SCORES_AT_ONCE = 2**19

    def __init__(
        self, tile: Tile, queries: Queries, radius: float, k: int, same_label: bool
    ):
        self._tile = tile
        self._queries = queries
        self._radius = radius
        self._same_label = same_label
        label_codes = np.unique(
            np.concatenate([queries.labels, tile.labels]), return_inverse=True
        )[1]
        self._query_labels, self._row_labels = np.split(
            label_codes, [len(queries.labels)]
        )
        # float64 multiplication is faster, and is exact as long as every score fits in 53 bits.
        self._number = np.float64 if radius**2 < 2**52 else np.int64
        self._floors = queries.floors.copy()
        self._scores = np.full((self._floors.size, k), -SCORE_LIMIT)
        self._ids = np.full((self._floors.size, k), np.iinfo(np.int64).max)
        self.scored = 0
        if same_label:
            self._visit_label_trees(len(label_codes))
        else:
            self._visit(tile.tree, np.arange(len(queries.ids)))

    def found(self) -> dict[str, np.ndarray]:
        """Return the results as columns ``query_id``, ``window``, ``vec_id`` and ``score``."""
        is_filled = self._scores > -SCORE_LIMIT
        query_idx, window_idx = np.divmod(is_filled.nonzero()[0], self._floors.shape[1])
        ids = self._ids[is_filled]
        scores = self._scores[is_filled]
        return {
            "query_id": self._queries.ids[query_idx],
            "window": window_idx,
            "vec_id": ids,
            "score": scores,
        }

    def _visit_label_trees(self, max_labels: int) -> None:
        label_to_tree = np.full(max_labels, -1)
        label_to_tree[self._row_labels] = self._tile.homes
        tree_indices = label_to_tree[self._query_labels]
        for tree_idx in np.unique(tree_indices[tree_indices >= 0]):
            self._visit(
                self._tile.label_trees[tree_idx],
                np.flatnonzero(tree_indices == tree_idx),
            )

    def _visit(self, node: Node | np.ndarray, active_queries: np.ndarray) -> None:
        if not len(active_queries):
            return
        if not isinstance(node, Node):
            for rows in np.array_split(
                node, 1 + len(node) * len(active_queries) // self.SCORES_AT_ONCE
            ):
                self._score_leaf(rows, active_queries)
            return
        bounds = DistanceBounds(
            node, self._queries.vectors[active_queries], self._radius
        )
        ceilings = self._queries.ceilings[active_queries]
        # Search each query's nearest subtree first, so its raised floors prune more of the other subtrees.
        for is_nearest in (True, False):
            for child_idx, child in enumerate(node.children):
                overlaps = bounds.meets(
                    child_idx, self._floors[active_queries], ceilings
                )
                self._visit(
                    child,
                    active_queries[
                        overlaps & ((bounds.home == child_idx) == is_nearest)
                    ],
                )

    def _score_leaf(self, rows: np.ndarray, active_queries: np.ndarray) -> None:
        scores = (
            self._queries.vectors[active_queries].astype(self._number)
            @ self._tile.vectors[rows].astype(self._number).T
        )
        self.scored += scores.size
        query_pos, row_pos = np.nonzero(
            scores >= self._floors[active_queries].min(axis=1, keepdims=True)
        )
        query_idx = active_queries[query_pos]
        row_idx = rows[row_pos]
        pair_scores = scores[query_pos, row_pos].astype(np.int64)[:, None]
        ids = self._tile.ids[row_idx]
        floors = self._floors[query_idx]
        eligible = (
            self._query_labels[query_idx] == self._row_labels[row_idx]
        ) == self._same_label
        eligible &= ids != self._queries.ids[query_idx]
        wins_tie = (pair_scores == floors) & (
            ids[:, None] <= self._ids[:, -1].reshape(self._floors.shape)[query_idx]
        )
        in_window = ((pair_scores > floors) | wins_tie) & (
            pair_scores <= self._queries.ceilings[query_idx]
        )
        hit_idx, window_idx = np.nonzero(in_window & eligible[:, None])
        self._keep_best(
            query_idx[hit_idx] * self._floors.shape[1] + window_idx,
            pair_scores[hit_idx, 0],
            ids[hit_idx],
        )

    def _keep_best(
        self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        updated_slots = np.unique(slots)
        k = self._scores.shape[1]
        slots = np.append(slots, updated_slots.repeat(k))
        scores = np.append(scores, self._scores[updated_slots])
        ids = np.append(ids, self._ids[updated_slots])
        order = np.lexsort((ids, -scores, slots))
        top_k = order[
            np.searchsorted(slots[order], updated_slots)[:, None] + np.arange(k)
        ]
        self._scores[updated_slots], self._ids[updated_slots] = (
            scores[top_k],
            ids[top_k],
        )
        self._floors.flat[updated_slots] = np.maximum(
            self._floors.flat[updated_slots], self._scores[updated_slots, -1]
        )
