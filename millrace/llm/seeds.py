"""Extract and match seeds: hashed word n-grams used to find documents that share a passage.

Every word n-gram is a seed, with n small enough that a passage's allowed edits cannot break all of
them. An anchor is a minimizer: the longer n-gram with the smallest hash in a window of the minimum
passage length.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    desc,
    lit,
    struct,
    zeroifnull,
)

from millrace.llm.arrays import (
    spans_to_mask,
    lengths_to_offsets,
    parent_indices,
    ranges,
    assign_group_ids,
    find_group_starts,
)
from millrace.llm.packs import (
    DOC_KEY,
    DocumentPack,
    PackedCorpus,
    argsort_hashes,
    repair_sort_order,
)
from millrace.llm.tasks import (
    Batches,
    map_batches,
    staged,
    rebatch_by_key,
    deduplicate_sorted,
)

# With short seeds, a passage retains more seeds than a common line has, so such lines are skipped.
SEED_WORDS = 3
ANCHOR_WORDS = 16

SOURCE_KEY = ("source_id", "source_variant")
SOURCE_IS_EARLIER = (
    "source_id < doc_id OR source_id = doc_id AND source_variant < variant"
)

_POSITION_DTYPE = np.dtype([("doc_id", "<i8"), ("variant", "<i4"), ("start", "<i4")])
_OCCURRENCE_DTYPE = np.dtype(
    [("seed", "<u8"), ("check", "<u8"), *_POSITION_DTYPE.descr]
)


class Seeds(NamedTuple):
    """Word n-grams in a pack. Two are equal if both their ``seed`` and ``check`` hashes match."""

    at: np.ndarray
    length: np.ndarray
    seed: np.ndarray
    check: np.ndarray


def sliding_argmin(values: np.ndarray, window: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of 32-bit values, by doubling.

    Each value is packed above its index in one 64-bit integer, so a plain minimum finds both.
    """
    keys = values.astype(np.uint64) << 32 | np.arange(len(values), dtype=np.uint64)
    span = 1
    while span < window:
        step = min(span, window - span)
        keys = np.minimum(keys[step:], keys[:-step])
        span += step
    return keys.view(np.int64) & (2**32 - 1)


def allowed_edits(num_words: int, min_similarity: float) -> int:
    """Return the maximum edit distance of an alignment whose longer side has ``num_words``."""
    return math.floor(num_words * (1 - min_similarity) + 1e-9)


@cache
def intact_runs(length: int, min_words: int, min_similarity: float) -> int:
    """Return the minimum number of n-grams of ``length`` words a passage shares with its source.

    Each edit breaks at most ``length`` n-grams.
    """
    if length * (1 - min_similarity) > 1 + 1e-9:
        return 0
    sizes = range(min_words, 2 * min_words + 1)
    return max(
        0,
        min(n - length + 1 - length * allowed_edits(n, min_similarity) for n in sizes),
    )


def choose_seed_length(
    min_words: int, min_similarity: float, max_length: int = SEED_WORDS
) -> int:
    """Return the largest length, up to ``max_length``, that leaves every passage an intact seed."""
    lengths = range(max_length, 0, -1)
    return next((k for k in lengths if intact_runs(k, min_words, min_similarity)), 1)


def find_candidate_starts(pack: DocumentPack, length: int) -> np.ndarray:
    """Return the start positions of the n-grams whose ``length`` words are all ``suspect``."""
    if "suspect" not in pack.docs.column_names:
        return pack.places(length)
    is_suspect = pack.flags("suspect")
    span_starts = find_group_starts(is_suspect, pack.row)
    sizes = np.diff(span_starts, append=len(is_suspect)) * is_suspect[span_starts]
    return ranges(span_starts, np.maximum(sizes - length + 1, 0))


def add_cut_spans(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Add a ``cuts`` column with the spans of each document's passages."""
    spans = passages.groupBy(*DOC_KEY).agg(
        collect_set(struct("start", "end")).alias("cuts")
    )
    return docs.join(spans, list(DOC_KEY), "left").withColumn(
        "cuts", coalesce("cuts", array())
    )


def is_uncut(pack: DocumentPack, positions: np.ndarray, length: int) -> np.ndarray:
    """Return whether each n-gram of ``length`` words has at least one word outside ``cuts``."""
    cuts = pack.docs["cuts"]
    doc_offsets = pack.offsets[parent_indices(pc.list_value_length(cuts).to_numpy())]
    starts, ends = (
        doc_offsets + bounds.to_numpy() for bounds in cuts.flatten().flatten()
    )
    uncut_cumsum = lengths_to_offsets(~spans_to_mask(len(pack.words), starts, ends))
    return uncut_cumsum[positions + length] > uncut_cumsum[positions]


def extract_seeds(pack: DocumentPack, min_words: int, min_similarity: float) -> Seeds:
    """Return the short seeds and the anchors of the ``suspect`` text."""
    parts = []
    for length, window in (
        choose_seed_length(min_words, min_similarity),
        1,
    ), _anchor_params(min_words):
        seeds = pack.runs(length)
        positions = sliding_argmin(seeds >> 32, window)[
            find_candidate_starts(pack, length + window - 1)
        ]
        positions = positions[find_group_starts(positions)]
        # A long run of one repeated word ties at every position. One seed per window is enough.
        positions = positions[
            find_group_starts(
                seeds[positions], pack.row[positions], pack.starts(positions) // window
            )
        ]
        parts.append(
            (
                positions,
                np.full(len(positions), length),
                seeds[positions],
                np.zeros(len(positions), np.uint64),
            )
        )
    return Seeds(*map(np.concatenate, zip(*parts)))


def extract_uncut_ngrams(pack: DocumentPack, min_words: int) -> Seeds:
    """Return a seed for every candidate n-gram of ``min_words`` words that is not yet fully cut.

    The hash of the n-gram's anchor is used as ``check``, giving 128 bits in total.
    """
    length, window = _anchor_params(min_words)
    positions = find_candidate_starts(pack, min_words)
    positions = positions[is_uncut(pack, positions, min_words)]
    seeds = pack.runs(length)
    anchors = seeds[sliding_argmin(seeds >> 32, window)[positions]]
    return Seeds(
        positions,
        np.full(len(positions), min_words),
        pack.runs(min_words)[positions],
        anchors,
    )


def map_first_matches(
    corpus: PackedCorpus,
    seed_fn: Callable[[DocumentPack], Seeds],
    map_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: pa.Schema,
) -> DataFrame:
    """Match each seed with its first occurrence, and apply ``map_fn`` to each pack's matches.

    Matches are sorted by document pair, diagonal and start. Self-matches are excluded.
    """

    def get_sorted_seeds(pack: DocumentPack) -> Seeds:
        seeds = seed_fn(pack)
        order = repair_sort_order(
            argsort_hashes(seeds.seed), seeds.seed, seeds.check, seeds.at
        )
        return Seeds(*(column[order] for column in seeds))

    def build_requests(pack: DocumentPack) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        seeds = get_sorted_seeds(pack)
        group_starts = find_group_starts(seeds.seed, seeds.check)
        positions, _, seed, check = (column[group_starts] for column in seeds)
        return seed, {
            "seed": seed,
            "check": check,
            **pack.ids(positions),
            "start": pack.starts(positions),
        }

    def apply_responses(pack: DocumentPack, responses: np.ndarray) -> pa.RecordBatch:
        positions, length, seed, check = get_sorted_seeds(pack)
        source = responses.view(_POSITION_DTYPE)[assign_group_ids(seed, check)]
        ids = pack.ids(positions)
        matched = np.flatnonzero(
            np.any([ids[name] != source[name] for name in DOC_KEY], axis=0)
        )
        matched = matched[np.argsort(positions[matched])]
        positions, source = positions[matched], source[matched]
        matches = pack.ids(positions) | {
            alias: source[name] for name, alias in zip(DOC_KEY, SOURCE_KEY)
        }
        start = pack.starts(positions)
        source_start = source["start"]
        order = np.lexsort([source_start - start, *reversed(matches.values())])
        matches |= {
            "start": start,
            "source_start": source_start,
            "length": length[matched],
        }
        return map_fn(
            pa.record_batch({name: column[order] for name, column in matches.items()})
        )

    return corpus.consult(
        build_requests,
        _OCCURRENCE_DTYPE,
        _first_occurrence_positions,
        apply_responses,
        schema,
    )


def find_unresolved_seeds(corpus: PackedCorpus, length: int) -> DataFrame:
    """Return all ``suspect`` occurrences of the seeds that appear in uncut ``doubtful`` text.

    ``is_open`` marks the occurrences in that text, and ``stutters`` marks the seeds that contain
    the same word twice in a row.
    """
    request_dtype = np.dtype([("seed", "<u8"), ("is_open", "?")])

    def get_occurrences(
        pack: DocumentPack,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        positions = find_candidate_starts(pack, length)
        seeds = pack.runs(length)
        positions = positions[argsort_hashes(seeds[positions])]
        return (
            positions,
            seeds[positions],
            pack.flags("doubtful")[positions] & is_uncut(pack, positions, length),
        )

    def build_requests(pack: DocumentPack) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        _, seeds, is_open = get_occurrences(pack)
        group_starts = find_group_starts(seeds)
        any_open = np.logical_or.reduceat(is_open, group_starts)
        return seeds[group_starts], {"seed": seeds[group_starts], "is_open": any_open}

    def is_unresolved(seeds: np.ndarray) -> np.ndarray:
        return np.asarray(
            pc.is_in(seeds["seed"], pa.array(seeds["seed"][seeds["is_open"]]))
        )

    def apply_responses(pack: DocumentPack, responses: np.ndarray) -> pa.RecordBatch:
        positions, seeds, is_open = get_occurrences(pack)
        selected = np.flatnonzero(responses[assign_group_ids(seeds)])
        selected = selected[np.argsort(positions[selected])]
        position_cols = {
            **pack.ids(positions[selected]),
            "start": pack.starts(positions[selected]),
        }
        seed_cols = {
            "seed": seeds[selected].view(np.int64),
            "is_open": is_open[selected],
        }
        words = pack.words[positions[selected] + np.arange(length)[:, None]]
        return pa.record_batch(
            position_cols
            | seed_cols
            | {"stutters": (words[1:] == words[:-1]).any(axis=0)}
        )

    schema = "doc_id long, variant int, start int, seed long, is_open boolean, stutters boolean"
    occurrences = corpus.consult(
        build_requests, request_dtype, is_unresolved, apply_responses, schema
    )
    return occurrences.withColumn("length", lit(length))


@contextmanager
def first_matches(occurrences: DataFrame) -> Iterator[DataFrame]:
    """Match each seed with its first occurrence, if that is in another document."""
    earliest = occurrences.groupBy("seed").agg(
        F.min(struct(*DOC_KEY, "start")).alias("first")
    )
    renamed = earliest.select("seed", "first.*").toDF(
        "seed", *SOURCE_KEY, "source_start"
    )
    with staged(renamed, "first-seeds") as sources:
        matches = occurrences.join(sources, "seed")
        yield matches.filter("doc_id != source_id OR variant != source_variant")


def filter_uncut_seeds(seeds: DataFrame, passages: DataFrame) -> DataFrame:
    """Keep the seeds that are not fully contained in any passage."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start", desc("end"))
    max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        seeds.select(*DOC_KEY, "start", "length", "seed", "stutters")
        .unionByName(
            passages.select(*DOC_KEY, "start", "end"), allowMissingColumns=True
        )
        .withColumn("end", zeroifnull(max_end))
        .filter(col("start") + col("length") > col("end"))
        .drop("end")
    )


def filter_rare_seeds(seeds: DataFrame, max_dropped: int, reach: int) -> DataFrame:
    """Keep the seeds with at least ``max_dropped`` more frequent seeds within ``reach`` words.

    Among any seeds within ``reach`` of each other, this drops at most the ``max_dropped`` most
    frequent. Frequency is read from the ``holders`` column, and ties are broken by position.
    """

    def filter_batches(batches: Batches) -> Batches:
        for batch, bounds in rebatch_by_key(
            deduplicate_sorted(batches, (*DOC_KEY, "start")), DOC_KEY
        ):
            positions = (parent_indices(np.diff(bounds)) << 32) + batch[
                "start"
            ].to_numpy()
            frequency = batch["holders"].to_numpy()
            local_rank = np.zeros(len(batch), np.int32)
            for step in range(1, reach):
                is_near = positions[step:] - positions[:-step] < reach
                is_ascending = frequency[step:] >= frequency[:-step]
                local_rank[:-step] += is_near & is_ascending
                local_rank[step:] += is_near & ~is_ascending
            yield batch.filter(local_rank >= max_dropped)

    sorted_seeds = seeds.repartition(*DOC_KEY).sortWithinPartitions(*DOC_KEY, "start")
    return map_batches(sorted_seeds, filter_batches, seeds.schema.toDDL())


def _anchor_params(min_words: int) -> tuple[int, int]:
    """Return the anchor length and the number of anchor positions in a span of ``min_words``."""
    length = min(ANCHOR_WORDS, min_words)
    return length, min_words - length + 1


def _first_occurrence_positions(seeds: np.ndarray) -> np.ndarray:
    """Return, for each occurrence of a seed, the position of that seed's first occurrence."""
    order = repair_sort_order(
        argsort_hashes(seeds["seed"]), seeds["seed"], seeds["check"]
    )
    group_ids = assign_group_ids(seeds["seed"][order], seeds["check"][order])
    group_starts = find_group_starts(group_ids)
    is_first = np.ones(len(seeds), bool)
    positions = np.empty(len(seeds), _POSITION_DTYPE)
    for name in _POSITION_DTYPE.names:
        values = seeds[name][order]
        group_min = np.minimum.reduceat(
            np.where(is_first, values, values.max()), group_starts
        )[group_ids]
        is_first &= values == group_min
        positions[name][order] = group_min
    return positions
