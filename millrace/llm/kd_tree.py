"""A KD-tree for maximum inner product search over one shard of integer vectors."""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from millrace.llm.arrays import find_group_starts

LEAF_ROWS = 128
INT64_MAX = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Node:
    """A tight bounding box (max corner, then min corner) with two children or leaf vectors."""

    corners: np.ndarray
    children: tuple[Node, ...] = ()
    ids: np.ndarray | None = None
    vectors: np.ndarray | None = None


def build_tree(
    ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS
) -> Node:
    """Split at the median of the widest dimension until leaves have at most ``leaf_rows`` rows."""
    high = vectors.max(axis=0)
    low = vectors.min(axis=0)
    corners = np.concatenate([high, low])
    if len(ids) <= leaf_rows:
        return Node(corners, ids=ids, vectors=vectors)
    split_dim = (high.astype(float) - low).argmax()
    mid = len(ids) // 2
    halves = np.split(np.argpartition(vectors[:, split_dim], mid), [mid])
    return Node(
        corners,
        tuple(build_tree(ids[half], vectors[half], leaf_rows) for half in halves),
    )


def search_tree(
    root: Node,
    query_ids: np.ndarray,
    queries: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
) -> int:
    """Update each query's top-k ``scores`` and ``ids`` in place. Return the number of pairs scored.

    This is a batched best-first branch-and-bound search. The bounding box corner furthest along a
    query gives an upper bound on every score in the node, so the node is pruned for that query when
    the bound is below its current k-th best score.
    """
    sign_split = np.hstack([queries.clip(min=0), queries.clip(max=0)])
    all_queries = np.arange(len(queries))
    tiebreaker = count()
    pairs_scored = 0
    heap = [(0, next(tiebreaker), root, all_queries, np.full(len(queries), INT64_MAX))]
    while heap:
        _, _, node, active, bounds = heapq.heappop(heap)
        active = active[bounds >= scores[active, -1]]
        if len(active) and node.children:
            corners = np.stack([child.corners for child in node.children])
            for child, bounds in zip(
                node.children, inner_products(sign_split[active], corners).T
            ):
                heapq.heappush(
                    heap, (-bounds.max(), next(tiebreaker), child, active, bounds)
                )
        elif len(active):
            products = inner_products(queries[active], node.vectors)
            is_candidate = outranks(
                products, node.ids, scores[active, -1:], ids[active, -1:]
            )
            row, column = np.nonzero(
                is_candidate & (node.ids != query_ids[active, None])
            )
            _update_top_k(
                scores, ids, active[row], products[row, column], node.ids[column]
            )
            pairs_scored += products.size
    return pairs_scored


def outranks(
    scores: np.ndarray, ids: np.ndarray, other_scores: np.ndarray, other_ids: np.ndarray
) -> np.ndarray:
    return (scores > other_scores) | ((scores == other_scores) & (ids < other_ids))


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products in float64, falling back to Python ints where it could round.

    Results that overflow 64 bits are clamped to ``[-INT64_MAX, INT64_MAX]``.
    """
    left_f64 = left.astype(np.float64)
    right_f64 = right.astype(np.float64)
    safe_limit = math.sqrt(2**53 / left.shape[1])
    rows, columns = (
        np.abs(values).max(axis=1) >= safe_limit for values in (left_f64, right_f64)
    )
    left_f64[rows] = right_f64[columns] = 0
    products = (left_f64 @ right_f64.T).astype(np.int64)
    if rows.any():
        products[rows] = (left[rows].astype(object) @ right.T).clip(
            -INT64_MAX, INT64_MAX
        )
    if columns.any():
        products[:, columns] = (left @ right[columns].astype(object).T).clip(
            -INT64_MAX, INT64_MAX
        )
    return products


def _update_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> None:
    k = scores.shape[1]
    affected_rows = np.unique(rows)
    rows = np.concatenate([affected_rows.repeat(k), rows])
    new_scores = np.concatenate([scores[affected_rows].ravel(), new_scores])
    new_ids = np.concatenate([ids[affected_rows].ravel(), new_ids])
    order = np.lexsort((new_ids, ~new_scores, rows))
    top_k = order[find_group_starts(rows[order])[:, None] + np.arange(k)]
    scores[affected_rows], ids[affected_rows] = new_scores[top_k], new_ids[top_k]
