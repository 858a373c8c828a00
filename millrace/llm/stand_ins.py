"""Reduce join fan-out by replacing frequent seeds with rarer n-grams from the surrounding text.

A common line produces seeds that occur in many documents. A passage is longer than that line, so
its source also contains most of the neighboring words. One edit breaks at most one n-gram in a
non-overlapping set, so if a span has more such n-grams than its edits can break, every source
contains at least one of them. N-grams are selected rarest first. Where they do not suffice, the
join falls back to the seed itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    arrays_overlap,
    coalesce,
    collect_list,
    collect_set,
    explode,
    struct,
)

from millrace.llm.arrays import (
    spans_to_mask,
    flatten_bytes,
    lengths_to_offsets,
    parent_indices,
    assign_group_ids,
    find_group_starts,
)
from millrace.llm.packs import DOC_KEY, DocumentPack, PackedCorpus, argsort_hashes
from millrace.llm.seeds import SOURCE_IS_EARLIER, SOURCE_KEY, choose_seed_length
from millrace.llm.tasks import staged

# These settings affect only performance. Seeds in this few documents are joined directly.
RARE_DOC_FREQUENCY = 16
# An n-gram can replace a seed whose document frequency is at least this many times its own.
RARITY_FACTOR = 4
NGRAM_SIZES = (1, 2, 3)

# Within a bucket, n-grams are keyed by half of their hash. Collisions only inflate frequencies.
_REQUEST_DTYPE = np.dtype([("run", "<u4"), ("is_sought", "?")])
_DOC_FREQUENCY_DTYPE = np.dtype([*_REQUEST_DTYPE.descr, ("holders", "<u4")])


@contextmanager
def possible_sources(
    probes: DataFrame, occurrences: DataFrame, packs: PackedCorpus, *thresholds: float
) -> Iterator[DataFrame]:
    """Yield candidate (document, earlier document) pairs that may share a passage around a probe.

    Both inputs have a seed's ``start`` in suspect text and its ``circle``, a hash of the set of
    documents containing it, so all seeds of a line share one join key. ``probes`` is the subset of
    ``occurrences`` to find sources for, and also has the document frequency in ``holders``.
    """
    probes_by_doc = probes.groupBy(*DOC_KEY).agg(
        collect_list(struct("start", "holders", "circle")).alias("probes")
    )
    seeds_by_doc = occurrences.groupBy(*DOC_KEY).agg(
        collect_list("start").alias("starts"), collect_set("circle").alias("held")
    )
    rows = (
        packs.rows.select(*DOC_KEY, "pack", "words", "suspect")
        .join(seeds_by_doc, list(DOC_KEY))
        .join(probes_by_doc, list(DOC_KEY), "left")
        .withColumn("probes", coalesce("probes", array()))
    )
    with (
        staged(
            _add_substitute_ngrams(packs.holding(rows), *thresholds), "stand-ins"
        ) as docs,
        staged(
            _list_substitute_postings(packs.holding(docs), *thresholds),
            "stand-in-holders",
        ) as postings,
    ):
        sources = docs.select(*DOC_KEY, "held").toDF(*SOURCE_KEY, "held")
        seed_pairs = (
            docs.select(*DOC_KEY, explode(array_distinct("needed")).alias("circle"))
            .join(
                sources.select(*SOURCE_KEY, explode("held").alias("circle")), "circle"
            )
            .filter(SOURCE_IS_EARLIER)
        )
        replaced_seeds = docs.select(
            *DOC_KEY, array_except("probes.circle", "needed").alias("spared")
        )
        ngram_pairs = (
            postings.filter("is_sought")
            .join(postings.select("run", *DOC_KEY).toDF("run", *SOURCE_KEY), "run")
            .filter(SOURCE_IS_EARLIER)
            .join(replaced_seeds, list(DOC_KEY))
            .join(sources, list(SOURCE_KEY))
            .filter(arrays_overlap("spared", "held"))
        )
        yield ngram_pairs.select(*DOC_KEY, *SOURCE_KEY).union(
            seed_pairs.select(*DOC_KEY, *SOURCE_KEY)
        ).distinct()


def choose_substitute_ngrams(
    segment_ids: np.ndarray,
    doc_freqs: np.ndarray,
    probe_positions: np.ndarray,
    probe_doc_freqs: np.ndarray,
    min_words: int,
    min_similarity: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the substitute n-grams and of the probes that still need a direct join.

    Words with the same segment id are contiguous in a text. ``doc_freqs`` has one row per size in
    ``NGRAM_SIZES`` and one column per start position, and is 0 where no such n-gram starts.
    """
    length = choose_seed_length(min_words, min_similarity)
    is_chosen = np.zeros(doc_freqs.shape, bool)
    is_needed = np.zeros(len(probe_positions), bool)
    positions = np.flatnonzero(np.isin(segment_ids, segment_ids[probe_positions]))
    pending = np.arange(len(probe_positions))
    max_doc_freq = 1
    while len(pending):
        is_probe = np.isin(positions, probe_positions[pending])
        active_freqs = doc_freqs[:, positions]
        subsegment_ids = assign_group_ids(
            segment_ids[positions], positions - np.arange(len(positions))
        )
        starts, sizes = _select_disjoint_ngrams(
            subsegment_ids, (active_freqs > 0) & (active_freqs <= max_doc_freq)
        )
        is_chosen[sizes - 1, positions[starts]] = True
        is_uncovered = _flag_uncovered_spans(
            subsegment_ids, is_probe, length, starts, sizes, min_words, min_similarity
        )
        positions = positions[is_uncovered]
        max_doc_freq = 2 * max_doc_freq
        pending = pending[np.isin(probe_positions[pending], positions)]
        is_needed[pending] = probe_doc_freqs[pending] < RARITY_FACTOR * max_doc_freq
        pending = pending[~is_needed[pending]]
    return is_chosen & (doc_freqs > 1), is_needed


def _select_disjoint_ngrams(
    segment_ids: np.ndarray, is_rare: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and sizes of as many non-overlapping rare n-grams as fit in the segments."""
    starts = np.flatnonzero(is_rare.any(axis=0))
    ends = starts + is_rare[:, starts].argmax(axis=0) + 1
    in_bounds = np.flatnonzero(
        ends <= np.searchsorted(segment_ids, segment_ids[starts], "right")
    )
    order = in_bounds[
        np.argsort(
            2 * ends[in_bounds] + (ends[in_bounds] - starts[in_bounds] > 1),
            kind="stable",
        )
    ]
    selected, last_end = [], 0
    for index, start, end in zip(
        order.tolist(), starts[order].tolist(), ends[order].tolist()
    ):
        if start >= last_end:
            selected.append(index)
            last_end = end
    return starts[selected], (ends - starts)[selected]


def _flag_uncovered_spans(
    segment_ids: np.ndarray,
    is_probe: np.ndarray,
    length: int,
    starts: np.ndarray,
    sizes: np.ndarray,
    min_words: int,
    min_similarity: float,
) -> np.ndarray:
    """Flag spans around a probe that could still match even if edits broke all the given n-grams.

    Every passage has a subspan under twice the minimum length that meets the similarity threshold
    by itself. An insertion inside an n-gram costs less than other edits, because it lengthens the
    source and so raises the edit budget.
    """
    start_costs, end_costs = np.zeros((2, len(segment_ids) + 1))
    start_costs[starts + 1] = end_costs[starts + sizes] = np.where(
        sizes > 1, min_similarity, 1
    )
    edit_budget = (1 - min_similarity) * np.arange(len(segment_ids) + 1)
    start_costs = start_costs.cumsum() - edit_budget + 1e-3
    end_costs = end_costs.cumsum() - edit_budget
    probe_counts = lengths_to_offsets(is_probe)
    max_sizes = np.zeros(len(segment_ids), np.int64)
    for size in range(min_words, min(2 * min_words, len(segment_ids)) + 1):
        count = len(segment_ids) - size + 1
        is_uncovered = (end_costs[size:] <= start_costs[:count]) & (
            segment_ids[size - 1 :] == segment_ids[:count]
        )
        max_sizes[:count][
            is_uncovered
            & (probe_counts[size - length + 1 :][:count] > probe_counts[:count])
        ] = size
    span_starts = np.flatnonzero(max_sizes)
    return spans_to_mask(
        len(segment_ids), span_starts, span_starts + max_sizes[span_starts]
    )


class _SeedContext:
    """Suspect words within passage range of a pack's seeds, with their n-grams sorted by hash."""

    def __init__(self, pack: DocumentPack, min_words: int, min_similarity: float):
        radius = math.ceil(2 * min_words / max(min_similarity, 1e-6))
        row, seeds = _locate_in_pack(pack, "starts", pack.docs["starts"].flatten())
        window_starts = np.maximum(seeds - radius, pack.offsets[row])
        in_window = spans_to_mask(
            len(pack.words),
            window_starts,
            np.minimum(seeds + radius, pack.offsets[row + 1]),
        )
        self.at = np.flatnonzero(in_window & pack.flags("suspect"))
        self.stretch = assign_group_ids(
            pack.row[self.at], self.at - np.arange(len(self.at))
        )
        cells, hashes = [], []
        for size in NGRAM_SIZES:
            end_segments = self.stretch[size - 1 :]
            valid_starts = np.flatnonzero(
                end_segments == self.stretch[: len(end_segments)]
            )
            cells.append((size - 1) * len(self.at) + valid_starts)
            hashes.append(pack.runs(size)[self.at[valid_starts]])
        cells = np.concatenate(cells)
        hashes = np.concatenate(hashes)
        order = argsort_hashes(hashes)
        # Cells are flat indices into a matrix with a row per n-gram size and a column per start.
        self.cells, hashes = cells[order], hashes[order]
        self.runs = hashes[find_group_starts(hashes)]
        self.numbers = assign_group_ids(hashes)
        self.rows = np.tile(pack.row[self.at], len(NGRAM_SIZES))[self.cells]


def _locate_in_pack(
    pack: DocumentPack, column: str, starts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document row and pack position for the ``starts`` of a list column's elements."""
    row = parent_indices(pc.list_value_length(pack.docs[column]).to_numpy())
    return row, pack.offsets[row] + starts.to_numpy()


def _add_substitute_ngrams(packs: PackedCorpus, *thresholds: float) -> DataFrame:
    """Add ``needed``, the ``circle`` keys to join directly, and ``chosen``, a per-word bitmask.

    The mask has two bits per n-gram size. The first marks the selected substitutes, and the second
    marks every n-gram that could be a substitute in any document.
    """

    def build_requests(pack: DocumentPack) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        context = _SeedContext(pack, *thresholds)
        doc_freqs = np.bincount(
            context.numbers[find_group_starts(context.numbers, context.rows)]
        )
        has_probes = pc.list_value_length(pack.docs["probes"]).to_numpy() > 0
        is_sought = np.zeros(len(context.runs), bool)
        is_sought[context.numbers[has_probes[context.rows]]] = True
        return context.runs, {
            "run": context.runs,
            "is_sought": is_sought,
            "holders": doc_freqs,
        }

    def sum_doc_freqs(requests: np.ndarray) -> np.ndarray:
        order = argsort_hashes(requests["run"].astype(np.uint64) << 32)
        group_ids = np.empty(len(requests), np.int64)
        group_ids[order] = assign_group_ids(requests["run"][order])
        doc_freqs, sought_counts = (
            np.bincount(group_ids, requests[name]) for name in ("holders", "is_sought")
        )
        return (
            (doc_freqs * (sought_counts > 0))
            .clip(max=2**32 - 1)
            .astype(np.uint32)[group_ids]
        )

    def append_substitutes(pack: DocumentPack, responses: np.ndarray) -> pa.RecordBatch:
        context = _SeedContext(pack, *thresholds)
        doc_freqs = np.zeros((len(NGRAM_SIZES), len(context.at)), np.uint32)
        doc_freqs.flat[context.cells] = responses.view(np.uint32)[context.numbers]
        starts, probe_doc_freqs, doc_set_hashes = (
            pack.docs["probes"].flatten().flatten()
        )
        row, positions = _locate_in_pack(pack, "probes", starts)
        probes = np.searchsorted(context.at, positions), probe_doc_freqs.to_numpy()
        is_chosen, is_needed = choose_substitute_ngrams(
            context.stretch, doc_freqs, *probes, *thresholds
        )
        bitmask = np.zeros(len(pack.words), np.uint8)
        bitmask[context.at] = np.packbits(
            np.vstack([is_chosen, doc_freqs > 1]), axis=0
        )[0]
        offsets = lengths_to_offsets(
            np.bincount(row[is_needed], minlength=len(pack.docs))
        )
        needed = pa.ListArray.from_arrays(offsets, doc_set_hashes.filter(is_needed))
        return pack.with_flags("chosen", bitmask).append_column("needed", needed)

    schema = f"{packs.rows.schema.toDDL()}, chosen binary, needed array<long>"
    return packs.consult(
        build_requests, _DOC_FREQUENCY_DTYPE, sum_doc_freqs, append_substitutes, schema
    )


def _list_substitute_postings(packs: PackedCorpus, *thresholds: float) -> DataFrame:
    """List the documents containing each substitute. ``is_sought`` marks those that selected it."""

    def extract_candidates(
        pack: DocumentPack,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        bitmask = flatten_bytes(pack.docs["chosen"])[0]
        candidates = []
        for bit, size in enumerate(NGRAM_SIZES):
            positions = np.flatnonzero(bitmask & (0x80 >> (bit + len(NGRAM_SIZES))) > 0)
            candidates.append(
                (
                    pack.runs(size)[positions],
                    pack.row[positions],
                    bitmask[positions] & (0x80 >> bit) > 0,
                )
            )
        ngrams, rows, is_sought = map(np.concatenate, zip(*candidates))
        order = argsort_hashes(ngrams)
        return ngrams[order], rows[order], is_sought[order]

    def build_requests(pack: DocumentPack) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        ngrams, _, is_sought = extract_candidates(pack)
        group_starts = find_group_starts(ngrams)
        any_sought = np.logical_or.reduceat(is_sought, group_starts)
        return ngrams[group_starts], {
            "run": ngrams[group_starts],
            "is_sought": any_sought,
        }

    def flag_sought_ngrams(requests: np.ndarray) -> np.ndarray:
        return np.asarray(
            pc.is_in(requests["run"], pa.array(requests["run"][requests["is_sought"]]))
        )

    def build_postings(pack: DocumentPack, responses: np.ndarray) -> pa.RecordBatch:
        ngrams, rows, is_sought = extract_candidates(pack)
        indices = np.flatnonzero(responses[assign_group_ids(ngrams)])
        indices = indices[
            np.lexsort([~is_sought[indices], rows[indices], ngrams[indices]])
        ]
        indices = indices[find_group_starts(ngrams[indices], rows[indices])]
        key_columns = {name: pack.docs[name].take(rows[indices]) for name in DOC_KEY}
        ngram_columns = {
            "run": ngrams[indices].view(np.int64),
            "is_sought": is_sought[indices],
        }
        return pa.record_batch(key_columns | ngram_columns)

    schema = "doc_id long, variant int, run long, is_sought boolean"
    rows = packs.rows.drop("probes", "held", "needed")
    return packs.holding(rows).consult(
        build_requests, _REQUEST_DTYPE, flag_sought_ngrams, build_postings, schema
    )
