"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from millrace.llm import hamming, simhash
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    get_physical_plan,
    generate_words,
    words_of,
)
from tests.support import make_df, collect_sorted


def reference_simhash(text):
    words = words_of("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components


def find_near_pairs(values, distance):
    values = np.array(list(values), np.uint64)
    return values[
        np.argwhere(np.bitwise_count(values[:, None] ^ values) <= distance)
    ].tolist()


@pytest.mark.parametrize(
    ("distance", "partitions", "tile_rows"), [(4, 3, 40), (4, 2, 4096), (1, 3, 40)]
)
def test_spanning_edges_match_brute_force_components(
    spark, monkeypatch, distance, partitions, tile_rows
):
    monkeypatch.setattr(hamming, "_partition_count", lambda *_: partitions)
    rng = random.Random(distance)
    values = {0, 2**64 - 1}
    for _ in range(100):
        value = rng.getrandbits(64)
        for _ in range(6):
            values.add(value)
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randrange(2))
            )
    noisy_bits = rng.sample(range(64), 11)
    values |= {
        value ^ sum(rng.randrange(2) << bit for bit in noisy_bits) for _ in range(900)
    }
    signed_values = np.array(list(values), np.uint64).view(np.int64).tolist()
    fingerprints_df = make_df(spark, zip(signed_values), "fingerprint bigint")
    rows = hamming.find_spanning_edges(fingerprints_df, distance, tile_rows).collect()
    edges = [(src % 2**64, dst % 2**64) for src, dst in rows]
    assert connected_components(values, edges) == connected_components(
        values, find_near_pairs(values, distance)
    )


def test_dense_cluster_does_not_emit_all_pairs(spark):
    values = range(2**11)
    edges_df = hamming.find_spanning_edges(
        spark.range(len(values)).toDF("fingerprint"), 4
    )
    assert len(values) - 1 <= edges_df.count() < len(find_near_pairs(values, 4)) / 50


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 6, 50)).cumsum(axis=1)
    thresholds = hamming.allocate_thresholds(costs)
    valid_allocations = [
        alloc for alloc in product(range(-1, 5), repeat=3) if sum(alloc) == 4 - 3 + 1
    ]
    for query in range(50):
        total_costs = {
            alloc: costs[range(3), np.array(alloc) + 1, query].sum()
            for alloc in valid_allocations
        }
        assert tuple(thresholds[:, query]) == min(total_costs, key=total_costs.get)


def test_correlated_bits_share_a_partition_skipped_by_skewed_fingerprints(spark):
    values = np.random.default_rng(0).integers(2**64, size=40_000, dtype=np.uint64)
    correlated_bits = list(range(0, 64, 3))
    values[:20_000] |= np.uint64(sum(1 << bit for bit in correlated_bits))
    fingerprints_df = make_df(
        spark, zip(values.view(np.int64).tolist()), "fingerprint bigint"
    )
    scheme = hamming.PartitionScheme.fit(fingerprints_df, 4)
    assert sorted(scheme.partitions[0]) == correlated_bits
    thresholds = hamming.allocate_thresholds(scheme.costs(values[19_990:20_010]))
    assert (thresholds[0, :10] == -1).all() and (thresholds[0, 10:] >= 0).all()


@pytest.fixture(scope="module")
def corpus():
    rows = list(EDGE_CASE_ROWS)
    for i in range(120):
        words = generate_words(i // 6, 400)
        words[i : i + i % 6] = ["EDIT"] * (i % 3)
        rows.append((100 + i, " ".join(words)))
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = connected_components(fingerprints, find_near_pairs(set(fingerprints), 4))
    id_fingerprint_pairs = [
        (row[0], fp) for row, fp in zip(rows, fingerprints) if row[0] is not None
    ]
    member_ids = (
        [doc_id for doc_id, other_fp in id_fingerprint_pairs if other_fp in groups[fp]]
        for fp in fingerprints
    )
    min_ids = [min(ids, default=None) for ids in member_ids]
    return rows, fingerprints, min_ids, len(set(map(id, groups.values())))


def test_near_duplicate_groups_match_reference(spark, corpus):
    rows, fingerprints, min_ids, num_groups = corpus
    expected = [
        (row[0], f"{fp:016x}", min_id)
        for row, fp, min_id in zip(rows, fingerprints, min_ids)
    ]
    actual = simhash.find_near_duplicate_groups(
        make_documents_df(spark, rows)
    ).collect()
    assert sort_rows(actual) == sort_rows(expected) and 20 < num_groups < len(
        set(fingerprints)
    )


def test_deduplication_keeps_only_first_row_per_group(spark, corpus, unadapted):
    rows, _, min_ids, num_groups = corpus
    docs_df = make_documents_df(spark, rows)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    ids = [doc_id for (doc_id,) in collect_sorted(deduped_df, "doc_id")]
    assert (
        deduped_df.columns == docs_df.columns
        and len(ids) == num_groups
        and set(ids) == set(min_ids)
    )
    assert get_physical_plan(deduped_df).count("hashpartitioning") == 2


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
