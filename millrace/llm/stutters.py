"""Find candidate pairs among texts with repeated words, without joining on the word alone.

A repetitive seed contains the same word twice in a row. Such a seed can be frequent and have no
rarer word nearby. However, the repeats form a cluster, and a passage through that cluster either
matches nothing else or next matches a different word close to it. Two clusters are therefore paired
only if both are nearly as long as a passage, or if they share a neighboring word on the same side.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, collect_list, size

from millrace.llm.arrays import (
    spans_to_mask,
    parent_indices,
    ranges,
    assign_group_ids,
    find_group_starts,
)
from millrace.llm.chaining import MAX_GAP_EDITS, max_extension_edits
from millrace.llm.packs import DOC_KEY, DocumentPack
from millrace.llm.seeds import SOURCE_IS_EARLIER, SOURCE_KEY
from millrace.llm.tasks import Batches, map_batches, split_batches, deduplicate_sorted


def list_word_transitions(
    probes: DataFrame,
    occurrences: DataFrame,
    texts: DataFrame,
    min_seeds: int,
    *thresholds: float,
) -> DataFrame:
    """List each transition (``step``) between matching words that can lead out of a cluster.

    ``probes`` and ``occurrences`` both have the ``start`` of repetitive seeds. ``probes`` is the
    subset whose transitions are marked ``is_sought``. Seeds are considered only where at least
    ``min_seeds`` of them fit in one passage.
    """

    def extract_partition(batches: Batches) -> Batches:
        for batch in split_batches(deduplicate_sorted(batches, DOC_KEY), "words"):
            yield extract_transitions(
                DocumentPack(pa.Table.from_batches([batch])), min_seeds, *thresholds
            )

    seeds_by_doc = occurrences.groupBy(*DOC_KEY).agg(
        collect_list("start").alias("starts")
    )
    probes_by_doc = probes.groupBy(*DOC_KEY).agg(collect_list("start").alias("probes"))
    rows = (
        seeds_by_doc.filter(size("starts") >= min_seeds)
        .join(probes_by_doc, list(DOC_KEY), "left")
        .join(texts.select(*DOC_KEY, "words"), list(DOC_KEY))
        .withColumn("probes", coalesce("probes", array()))
    )
    return map_batches(
        rows,
        extract_partition,
        "doc_id long, variant int, step long, is_sought boolean",
    )


def find_sources_by_transition(transitions: DataFrame) -> DataFrame:
    """Pair each document with earlier documents that share one of its ``is_sought`` transitions."""
    sources = transitions.select("step", *DOC_KEY).toDF("step", *SOURCE_KEY)
    return (
        transitions.filter("is_sought")
        .join(sources, "step")
        .filter(SOURCE_IS_EARLIER)
        .select(*DOC_KEY, *SOURCE_KEY)
    )


def extract_transitions(
    pack: DocumentPack, min_seeds: int, min_words: int, min_similarity: float
) -> pa.RecordBatch:
    """Return each document's distinct transitions, including a self-transition for long clusters."""
    starts = np.sort(_to_pack_positions(pack, "starts"))
    radius = 2 * min_words / max(min_similarity, 1e-6)
    padded_starts = starts + pack.row[starts] * math.ceil(radius + 1)
    last_positions = padded_starts[min_seeds - 1 :]
    dense_windows = np.flatnonzero(
        last_positions - padded_starts[: len(last_positions)] <= radius
    )
    starts = starts[
        spans_to_mask(len(starts), dense_windows, dense_windows + min_seeds)
    ]
    repeats = np.flatnonzero(pack.words[1:] == pack.words[:-1])
    seed_repeats = repeats[np.searchsorted(repeats, starts)]

    max_distance = (
        max(MAX_GAP_EDITS, max_extension_edits(min_words, min_similarity)) + 1
    )
    cluster_ids, first_positions, last_positions, counts = _cluster_repeated_words(
        pack, max_distance
    )
    seed_clusters = np.unique(cluster_ids[seed_repeats])
    is_sought = np.isin(
        seed_clusters,
        cluster_ids[seed_repeats[np.isin(starts, _to_pack_positions(pack, "probes"))]],
    )
    first_positions = first_positions[seed_clusters]
    last_positions = last_positions[seed_clusters]
    counts = counts[seed_clusters]
    row, word = pack.row[first_positions], pack.words[first_positions].astype(np.int64)

    window_starts = np.maximum(first_positions - max_distance, pack.offsets[row])
    window_sizes = (
        np.minimum(last_positions + max_distance + 1, pack.offsets[row + 1])
        - window_starts
    )
    window_ids = parent_indices(window_sizes)
    positions = ranges(window_starts, window_sizes)
    neighbor = pack.words[positions].astype(np.int64)
    is_after = (neighbor != word[window_ids]) & (
        positions > first_positions[window_ids]
    )
    is_before = (neighbor != word[window_ids]) & (
        positions < last_positions[window_ids]
    )
    long_clusters = np.flatnonzero(counts + 1e-9 >= min_words * min_similarity)
    cluster_indices = np.concatenate(
        [long_clusters, window_ids[is_after], window_ids[is_before]]
    )
    transitions = (
        np.concatenate(
            [word[long_clusters], word[window_ids[is_after]], neighbor[is_before]]
        )
        << 32
    )
    transitions |= np.concatenate(
        [word[long_clusters], neighbor[is_after], word[window_ids[is_before]]]
    )
    row, is_sought = row[cluster_indices], is_sought[cluster_indices]
    is_sought[: len(long_clusters)] &= (
        last_positions[long_clusters] - first_positions[long_clusters] + 1 >= min_words
    )

    order = np.lexsort([~is_sought, transitions, row])
    unique_indices = order[find_group_starts(row[order], transitions[order])]
    key_columns = {name: pack.docs[name].take(row[unique_indices]) for name in DOC_KEY}
    return pa.record_batch(
        key_columns
        | {"step": transitions[unique_indices], "is_sought": is_sought[unique_indices]}
    )


def _to_pack_positions(pack: DocumentPack, column: str) -> np.ndarray:
    """Convert a list column of document-relative start positions to positions in the pack."""
    row = parent_indices(pc.list_value_length(pack.docs[column]).to_numpy())
    return pack.offsets[row] + pack.docs[column].flatten().to_numpy()


def _cluster_repeated_words(
    pack: DocumentPack, max_distance: int
) -> tuple[np.ndarray, ...]:
    """Cluster successive occurrences of a word in a text at most ``max_distance`` words apart.

    Return each word's cluster id, and each cluster's first position, last position and word count.
    """
    keys = np.sort(pack.words.astype(np.int64) << 32 | np.arange(len(pack.words)))
    positions = keys & (2**32 - 1)
    group_ids = assign_group_ids(
        keys >> 32,
        pack.row[positions],
        (np.diff(positions, prepend=0) > max_distance).cumsum(),
    )
    group_starts = find_group_starts(group_ids)
    cluster_ids = np.empty_like(group_ids)
    cluster_ids[positions] = group_ids
    counts = np.diff(group_starts, append=len(positions))
    return (
        cluster_ids,
        positions[group_starts],
        positions[group_starts + counts - 1],
        counts,
    )
