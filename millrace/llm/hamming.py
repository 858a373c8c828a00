"""Hamming distance self-join on 64-bit fingerprints, using the general pigeonhole principle.

Split the bits into m partitions and give each a threshold of at least -1. If the thresholds sum to
d - m + 1, two fingerprints within distance d are within the threshold in at least one partition.
Thresholds are chosen per fingerprint, favoring partitions with few expected candidates and skipping
those where its value is common. See Qin et al., "GPH: Similarity Search in Hamming Space" (2018).
The choice of partitions and thresholds affects only performance, never the results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from millrace.llm.arrays import parent_indices, ranges
from millrace.llm.tasks import Batches, map_batches, materialize, rebatch_by_key
from millrace.operators.groups import broadcast_if_small

FINGERPRINT_BITS = 64
TILE_ROWS = 4096

# Each probe adds a row to the shuffle, which costs about as much as verifying this many candidates.
_PROBE_COST = 20
_HISTOGRAM_BITS = 11
_QUERIES_PER_STEP = 2048
_MAX_PAIRS_PER_STEP = 2**20
_SMALL_TILE_PAIRS = 1024


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges (``node``, ``other``) between distinct values of the long ``fingerprint``.

    The edges form the same connected components as all pairs within ``max_distance``, but a dense
    cluster produces about one edge per member instead of one per pair. A skewed bucket is split
    across tasks into tiles of about ``tile_rows`` indexed rows and ``tile_rows`` probe rows.
    """
    scheme = PartitionScheme.fit(fingerprints, max_distance)
    entries = map_batches(
        fingerprints, scheme.entries, "bucket long, is_probe boolean, fingerprint long"
    )
    tiles = (
        _assign_tiles(entries, tile_rows)
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "is_probe")
    )

    def verify_candidates(batches: Batches) -> Batches:
        for batch, bounds in rebatch_by_key(batches, ("bucket", "tile")):
            values = _fingerprints_as_uint64(batch)
            is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
            for node, other in _find_edges_in_tiles(
                values, is_probe, bounds, max_distance
            ):
                yield pa.record_batch(
                    {"node": node.view(np.int64), "other": other.view(np.int64)}
                )

    return map_batches(tiles, verify_candidates, "node long, other long")


@dataclass(frozen=True)
class PartitionScheme:
    """The bit partitions and the statistics used to estimate their candidate counts.

    Each partition is split into short segments. ``shares[p][s][v, d]`` is the fraction of all
    ``count`` fingerprints whose segment ``s`` of partition ``p`` is at distance ``d`` from ``v``.
    """

    max_distance: int
    count: int
    partitions: list[np.ndarray]
    shares: list[list[np.ndarray]]

    @classmethod
    def fit(cls, fingerprints: DataFrame, max_distance: int) -> PartitionScheme:
        """Compute statistics in two passes, collecting only fixed-size aggregates to the driver."""
        count = fingerprints.count()
        cooccurrences = _aggregate_counts(
            fingerprints, _count_bit_cooccurrences, FINGERPRINT_BITS * FINGERPRINT_BITS
        ).reshape(FINGERPRINT_BITS, FINGERPRINT_BITS)
        partitions = group_correlated_bits(
            cooccurrences, count, _partition_count(count, max_distance)
        )
        segments = [segment for bits in partitions for segment in _split_bits(bits)]
        size = 2**_HISTOGRAM_BITS

        def compute_histograms(values: np.ndarray) -> np.ndarray:
            return np.stack(
                [
                    np.bincount(_extract_bits(values, segment), minlength=size)
                    for segment in segments
                ]
            )

        histograms = iter(
            _aggregate_counts(
                fingerprints, compute_histograms, len(segments) * size
            ).reshape(-1, size)
        )
        tables = [
            [
                _sum_frequencies_by_distance(
                    next(histograms) / max(count, 1), max_distance
                )
                for _ in _split_bits(bits)
            ]
            for bits in partitions
        ]
        return cls(max_distance, count, partitions, tables)

    def costs(self, values: np.ndarray) -> np.ndarray:
        """Estimate probe and candidate costs per partition, threshold (from -1) and fingerprint."""
        radii = range(self.max_distance + 1)
        costs = np.zeros((len(self.partitions), len(radii) + 1, len(values)))
        for cost, bits, tables in zip(costs, self.partitions, self.shares):
            pmf = np.eye(len(radii), 1)
            for segment, table in zip(_split_bits(bits), tables):
                segment_pmf = table[_extract_bits(values, segment)].T
                pmf = np.array(
                    [
                        sum(pmf[d - e] * segment_pmf[e] for e in range(d + 1))
                        for d in radii
                    ]
                )
            probe_counts = np.array(
                [[math.comb(len(bits), radius)] for radius in radii]
            )
            cost[1:] = np.cumsum(self.count * pmf + _PROBE_COST * probe_counts, axis=0)
        return costs

    def entries(self, batches: Batches) -> Batches:
        """Index each fingerprint in one bucket per partition, and emit probes to nearby buckets."""
        for batch in batches:
            for start in range(0, len(batch), _QUERIES_PER_STEP):
                values = _fingerprints_as_uint64(batch.slice(start, _QUERIES_PER_STEP))
                thresholds = allocate_thresholds(self.costs(values))
                for partition_id, bits in enumerate(self.partitions):
                    buckets = (
                        _extract_bits(values, bits)
                        | partition_id << FINGERPRINT_BITS // 2
                    )
                    yield _build_entry_batch(buckets, False, values)
                    for radius in range(self.max_distance + 1):
                        if (selected := thresholds[partition_id] == radius).any():
                            flip_masks = _build_flip_masks(len(bits), 0, radius)
                            probe_buckets = (
                                buckets[selected, None] ^ flip_masks
                            ).ravel()
                            yield _build_entry_batch(
                                probe_buckets,
                                True,
                                values[selected].repeat(len(flip_masks)),
                            )


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds per partition and fingerprint, by dynamic programming.

    Threshold t consumes t + 1 units of budget, and the pigeonhole principle requires a total of
    the maximum distance plus one.
    """
    _, num_thresholds, count = costs.shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[budget::-1] + cost[: budget + 1]
            for budget in range(num_thresholds)
        ]
        min_costs = np.array([option.min(axis=0) for option in options])
        backpointers.append(np.array([option.argmin(axis=0) for option in options]))
    remaining = np.full(count, num_thresholds - 1)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(backpointer[remaining, np.arange(count)])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


def group_correlated_bits(
    cooccurrences: np.ndarray, count: int, num_groups: int
) -> list[np.ndarray]:
    """Build near-equal-sized bit groups by greedily adding the bit most correlated with the group.

    This concentrates the skew of a common value in one partition, which its threshold can skip.
    """
    joint_probs = cooccurrences / max(count, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal().clip(1e-12))
    abs_corr = np.abs(covariance / np.outer(stddev, stddev)) * (
        1 - np.eye(FINGERPRINT_BITS)
    )
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for size in map(len, np.array_split(unassigned, num_groups)):
        group = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, group)].sum(axis=1).argmax())
            )
        partitions.append(np.array(group))
    return partitions


def _partition_count(count: int, max_distance: int) -> int:
    """Choose the cheapest partition count. Larger inputs favor fewer, wider partitions."""

    def estimate_cost(num_groups: int) -> float:
        width = FINGERPRINT_BITS // num_groups
        budgets = map(len, np.array_split(range(max_distance + 1), num_groups))
        num_probes = sum(
            math.comb(width, radius) for budget in budgets for radius in range(budget)
        )
        return num_probes * (_PROBE_COST + count / 2**width)

    return min(2, 3, key=estimate_cost)


def _aggregate_counts(
    rows: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum an array of ``size`` counts over all fingerprints, pre-aggregating within each task."""

    def sum_partition(batches: Batches) -> Batches:
        counts = sum(
            (count_fn(_fingerprints_as_uint64(b)).ravel() for b in batches),
            np.zeros(size, np.int64),
        )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    cells = (
        map_batches(rows, sum_partition, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    totals = np.zeros(size, np.int64)
    totals[cells[0].to_numpy()] = cells[1].to_numpy()
    return totals


def _fingerprints_as_uint64(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _to_bit_matrix(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )


def _count_bit_cooccurrences(values: np.ndarray) -> np.ndarray:
    bits = _to_bit_matrix(values).astype(np.float64)
    return (bits.T @ bits).astype(np.int64)


def _extract_bits(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return _to_bit_matrix(values)[:, bits] @ (1 << np.arange(len(bits)))


def _split_bits(bits: np.ndarray) -> list[np.ndarray]:
    return np.array_split(bits, math.ceil(len(bits) / _HISTOGRAM_BITS))


@cache
def _build_flip_masks(width: int, min_bits: int, max_bits: int) -> np.ndarray:
    """Return all ``width``-bit masks with ``min_bits`` to ``max_bits`` bits set, inclusive."""
    subsets = (
        bits
        for size in range(min_bits, max_bits + 1)
        for bits in combinations(range(width), size)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in subsets], np.int64)


def _sum_frequencies_by_distance(
    frequencies: np.ndarray, max_distance: int
) -> np.ndarray:
    values = np.arange(len(frequencies))[:, None]
    masks_by_radius = (
        _build_flip_masks(_HISTOGRAM_BITS, radius, radius)
        for radius in range(max_distance + 1)
    )
    return np.stack(
        [frequencies[values ^ masks].sum(axis=1) for masks in masks_by_radius], 1
    ).astype(np.float32)


def _build_entry_batch(
    buckets: np.ndarray, is_probe: bool, values: np.ndarray
) -> pa.RecordBatch:
    flags = np.full(len(buckets), is_probe)
    return pa.record_batch(
        {"bucket": buckets, "is_probe": flags, "fingerprint": values.view("i8")}
    )


def _assign_tiles(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Add ``tile``, salting skewed buckets so each probe block is paired with each index block."""
    is_probe = col("is_probe")
    skewed_buckets = (
        entries.groupBy("bucket")
        .agg(
            ceil(count_if(~is_probe) / tile_rows).alias("index_blocks"),
            ceil(count_if(is_probe) / tile_rows).alias("probe_blocks"),
        )
        .filter(greatest("index_blocks", "probe_blocks") > 1)
    )
    grid_rows, grid_cols = (
        coalesce(name, lit(1)) for name in ("index_blocks", "probe_blocks")
    )
    salt = pmod(xxhash64("fingerprint"), when(is_probe, grid_cols).otherwise(grid_rows))
    tiles = when(
        is_probe, sequence(salt, grid_rows * grid_cols - 1, grid_cols)
    ).otherwise(sequence(salt * grid_cols, salt * grid_cols + grid_cols - 1))
    return (
        entries.join(
            broadcast_if_small(materialize(skewed_buckets, "crowded-buckets")),
            "bucket",
            "left",
        )
        .filter(grid_rows * grid_cols > 0)
        .select(*entries.columns, explode(tiles).alias("tile"))
    )


def _find_edges_in_tiles(
    values: np.ndarray, is_probe: np.ndarray, bounds: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Verify candidate pairs in consecutive tiles. Each tile must have its indexed rows first."""
    starts, ends = bounds[:-1], bounds[1:]
    probe_counts = np.add.reduceat(is_probe, starts, dtype=np.int64)
    probe_starts = ends - probe_counts
    is_small = probe_counts * (probe_starts - starts) <= _SMALL_TILE_PAIRS
    tile_indices = parent_indices(probe_counts * is_small)
    candidate_counts = (probe_starts - starts)[tile_indices]
    node = values[ranges(probe_starts, probe_counts * is_small)].repeat(
        candidate_counts
    )
    other = values[ranges(starts[tile_indices], candidate_counts)]
    # Each edge is found from both endpoints, so keep only one direction.
    is_edge = (np.bitwise_count(node ^ other) <= max_distance) & (other < node)
    yield node[is_edge], other[is_edge]
    for start, probe_start, end in zip(
        starts[~is_small], probe_starts[~is_small], ends[~is_small]
    ):
        yield _build_spanning_forest(
            values[start:probe_start], values[probe_start:end], max_distance
        )


def _build_spanning_forest(
    indexed: np.ndarray, probes: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a spanning forest by bipartite BFS, comparing only against unvisited fingerprints."""
    unvisited = sorted((indexed, probes), key=len)
    nodes, parents = [indexed[:0]], [indexed[:0]]
    while len(unvisited[0]) and len(unvisited[1]):
        queue, unvisited[0] = [(unvisited[0][:1], 1)], unvisited[0][1:]
        for frontier, side in queue:
            chunk_size = max(1, _MAX_PAIRS_PER_STEP // max(1, len(unvisited[side])))
            for chunk in np.split(
                frontier, range(chunk_size, len(frontier), chunk_size)
            ):
                is_neighbor = (
                    np.bitwise_count(unvisited[side][:, None] ^ chunk) <= max_distance
                )
                if (discovered := is_neighbor.any(axis=1)).any():
                    nodes.append(unvisited[side][discovered])
                    parents.append(chunk[is_neighbor[discovered].argmax(axis=1)])
                    queue.append((nodes[-1], 1 - side))
                    unvisited[side] = unvisited[side][~discovered]
    return np.concatenate(nodes), np.concatenate(parents)
