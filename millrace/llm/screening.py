"""Prefilter text that cannot be part of a repeated passage, before generating candidate pairs.

In a large corpus most short word n-grams occur elsewhere by chance, but a repeated passage shares
many n-grams with a single document. Each document is therefore hashed into one of 64 groups (the
``lot`` field), and each n-gram gets a bitmask of the groups of the other documents containing it.
A span in which no group occurs often enough cannot be a passage. Group and n-gram hash collisions
cause only false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.arrays import (
    spans_to_mask,
    lengths_to_offsets,
    assign_group_ids,
    find_group_starts,
)
from millrace.llm.packs import (
    DocumentPack,
    PackedCorpus,
    argsort_hashes,
    repair_sort_order,
)
from millrace.llm.seeds import allowed_edits, choose_seed_length, find_candidate_starts
from millrace.llm.tasks import staged
from millrace.llm.words import mix64

SCREEN_WORDS = 4
NUM_DOC_GROUPS = 64

# One bit per document group. Index NUM_DOC_GROUPS is a sentinel that means all groups.
_DOC_GROUP_MASKS = np.array(
    [*(1 << group for group in range(NUM_DOC_GROUPS)), 2**NUM_DOC_GROUPS - 1], np.uint64
)
# A sort key holds the n-gram hash in its high bits and the document's pack row in its low bits.
_ROW_BITS = 20
# Groups are first counted in cells of this many words. This affects performance only.
_CELL_WORDS = 8
_POSTING_DTYPE = np.dtype([("run", "<u4"), ("lot", "u1")])
_POSTING_WITH_DOC_DTYPE = np.dtype(
    [*_POSTING_DTYPE.descr, ("doc_id", "<i8"), ("variant", "<i4")]
)


@contextmanager
def suspects(corpus: PackedCorpus, *thresholds: float) -> Iterator[PackedCorpus]:
    """Flag as ``suspect`` the words that may belong to a repeated passage or its source.

    Documents with no flagged words are dropped. The first pass uses longer n-grams, which rarely
    match by chance. The second uses shorter ones, of which a passage has more than a common line.
    """
    long_length = choose_seed_length(*thresholds, SCREEN_WORDS)
    short_length = choose_seed_length(*thresholds)
    with ExitStack() as stack:
        with staged(
            _narrow_candidates(corpus, long_length, *thresholds), "candidates"
        ) as rows:
            narrowed = _narrow_candidates(
                corpus.holding(rows), short_length, *thresholds
            )
            rows = stack.enter_context(staged(narrowed, "suspects"))
        yield corpus.holding(rows)


def flag_possible_repeats(corpus: PackedCorpus, *thresholds: float) -> DataFrame:
    """Flag as ``doubtful`` the words that may repeat a passage from an earlier document."""
    length = choose_seed_length(*thresholds)
    postings = partial(_Postings, length=length, draw=0)

    def apply_responses(pack: DocumentPack, responses: np.ndarray) -> pa.RecordBatch:
        flags = flag_dense_spans(
            pack, postings(pack).lots(responses), length, *thresholds
        )
        return pack.with_flags("doubtful", flags)

    schema = f"{corpus.rows.schema.toDDL()}, doubtful binary"
    return corpus.consult(
        lambda pack: postings(pack).ask(),
        _POSTING_WITH_DOC_DTYPE,
        _union_earlier_groups,
        apply_responses,
        schema,
    )


def _narrow_candidates(
    corpus: PackedCorpus, length: int, *thresholds: float
) -> DataFrame:
    """Filter the ``suspect`` text (initially all text) using n-grams of ``length`` words."""
    postings = partial(_Postings, length=length, draw=length)

    def apply_responses(pack: DocumentPack, responses: np.ndarray) -> pa.RecordBatch:
        flags = flag_dense_spans(
            pack, postings(pack).lots(responses), length, *thresholds
        )
        has_flags = np.diff(lengths_to_offsets(flags)[pack.offsets]) > 0
        return pack.with_flags("suspect", flags).filter(has_flags)

    schema = f"{corpus.rows.drop('suspect').schema.toDDL()}, suspect binary"
    return corpus.consult(
        lambda pack: postings(pack).ask(),
        _POSTING_DTYPE,
        _union_other_groups,
        apply_responses,
        schema,
    )


def flag_dense_spans(
    pack: DocumentPack,
    masks: np.ndarray,
    length: int,
    min_words: int,
    min_similarity: float,
) -> np.ndarray:
    """Flag each span in which one document group has enough n-grams for a passage of that size.

    Only short spans need checking: every passage contains one of under twice the minimum length
    that meets the similarity threshold on its own.
    """
    sizes = range(min_words, 2 * min_words + 1)
    min_counts = {
        n: n - length + 1 - length * allowed_edits(n, min_similarity) for n in sizes
    }
    max_sizes = {count: n for n, count in min_counts.items()}
    if (min_count := min(max_sizes)) < 1:
        return np.ones(len(pack.words), bool)
    masks = _filter_dense_groups(
        masks, {n - length + 1: count for n, count in min_counts.items()}
    )
    contiguous = _flag_contiguous_spans(
        pack, masks, min_count, length, max_sizes[min_count]
    )
    shared = np.flatnonzero(
        (masks > 0) & _dilate_flags(pack, ~contiguous, sizes[-1], sizes[-1])
    )
    padded = shared + pack.row[shared] * sizes[-1]
    mask_bytes = np.ascontiguousarray(masks[shared].view(np.uint8).reshape(-1, 8).T)
    extents = np.zeros((2, len(shared)), np.int32)
    for group in range(NUM_DOC_GROUPS):
        hits = np.flatnonzero(mask_bytes[group // 8] & (1 << group % 8) > 0)
        dense_starts = np.flatnonzero(
            _window_extents(padded[hits], min_count) + length <= sizes[-1]
        )
        hits = hits[spans_to_mask(len(hits), dense_starts, dense_starts + min_count)]
        positions = np.minimum(np.diff(padded[hits], prepend=0), sizes[-1]).cumsum(
            dtype=np.int32
        )
        after, before = extents[0][hits], extents[1][hits]
        for count, size in max_sizes.items():
            slack = size - length - _window_extents(positions, count)
            prefix = slice(len(slack))
            np.maximum(after[prefix], (slack >= 0) * np.int32(size), out=after[prefix])
            np.maximum(before[prefix], slack, out=before[prefix])
        extents[0][hits], extents[1][hits] = after, before
    after, before = extents
    row = pack.row[shared]
    starts = np.maximum(shared - before, pack.offsets[row])
    ends = np.minimum(shared + after, pack.offsets[row + 1])
    return contiguous | spans_to_mask(len(pack.words), starts, ends)


def _filter_dense_groups(masks: np.ndarray, min_counts: dict[int, int]) -> np.ndarray:
    """Clear a group's bit wherever it is too sparse, even with windows widened to whole cells.

    ``min_counts`` maps a window size in n-grams to the number of occurrences required in it.
    """
    min_by_cells = {}
    for num_ngrams, count in min_counts.items():
        width = (num_ngrams + _CELL_WORDS - 2) // _CELL_WORDS + 1
        min_by_cells[width] = min(count, min_by_cells.get(width, count))
    num_cells = len(masks) // _CELL_WORDS + 1
    max_width = max(min_by_cells)
    cells = np.pad(
        masks, (0, (num_cells + max_width) * _CELL_WORDS - len(masks))
    ).reshape(-1, _CELL_WORDS)
    counts = np.zeros(
        (len(cells), NUM_DOC_GROUPS), np.min_scalar_type(max_width * _CELL_WORDS)
    )
    for column in np.ascontiguousarray(cells.T):
        counts += np.unpackbits(column.view(np.uint8)).reshape(-1, NUM_DOC_GROUPS)
    totals = np.zeros_like(counts[:num_cells])
    cell_masks = np.zeros(len(cells), np.uint64)
    for width in range(1, max_width + 1):
        totals += counts[width - 1 :][:num_cells]
        if width in min_by_cells:
            dense_groups = np.packbits(totals >= min_by_cells[width]).view(np.uint64)
            for step in range(width):
                cell_masks[step : step + num_cells] |= dense_groups
    return masks & np.repeat(cell_masks, _CELL_WORDS)[: len(masks)]


def _flag_contiguous_spans(
    pack: DocumentPack, masks: np.ndarray, count: int, length: int, size: int
) -> np.ndarray:
    """Flag each span of ``size`` words in which one group has ``count`` consecutive n-grams."""
    span = 1
    while step := min(span, count - span):
        masks = masks[step:] & masks[:-step]
        span = span + step
    is_start = np.zeros(len(pack.words), bool)
    is_start[: len(masks)] = (masks > 0) & (
        pack.row[count - 1 :] == pack.row[: len(masks)]
    )
    return _dilate_flags(pack, is_start, size - length - count + 1, size - 1)


def _dilate_flags(
    pack: DocumentPack, flags: np.ndarray, before: int, after: int
) -> np.ndarray:
    """Extend each flag ``before`` words back and ``after`` words forward, within its document."""
    bounds = np.append(find_group_starts(flags, pack.row), len(flags))
    flagged = np.flatnonzero(flags[bounds[:-1]])
    row = pack.row[bounds[flagged]]
    starts = np.maximum(bounds[flagged] - before, pack.offsets[row])
    ends = np.minimum(bounds[flagged + 1] + after, pack.offsets[row + 1])
    bounds = np.maximum.accumulate(np.column_stack([starts, ends]).ravel())
    sizes = np.diff(bounds, prepend=0, append=len(flags))
    return np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)


class _Postings:
    """The (n-gram, document) pairs of a pack.

    An n-gram that occurs in many documents is sent only once, marked as being in all groups.
    ``draw`` salts the hash that assigns documents to groups.
    """

    def __init__(self, pack: DocumentPack, length: int, draw: int):
        positions = find_candidate_starts(pack, length)
        keys = pack.runs(length)[positions] >> _ROW_BITS << _ROW_BITS | pack.row[
            positions
        ].view(np.uint64)
        order = argsort_hashes(keys)
        self._pack = pack
        self._draw = draw
        self._at = positions[order]
        self._keys = keys[order]
        posting_starts = find_group_starts(self._keys)
        ngram_starts = find_group_starts(self._keys[posting_starts] >> _ROW_BITS)
        doc_counts = np.diff(ngram_starts, append=len(posting_starts))
        self._is_common = np.repeat(doc_counts > NUM_DOC_GROUPS, doc_counts)
        self._is_sent = ~self._is_common
        self._is_sent[ngram_starts] = True
        self._sent = posting_starts[self._is_sent]

    def ask(self) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        keys = self._keys[self._sent]
        docs = self._pack.docs
        row = keys.view(np.int64) & (2**_ROW_BITS - 1)
        doc_id = docs["doc_id"].to_numpy()
        variant = docs["variant"].to_numpy()
        doc_hash = mix64(
            mix64(doc_id.view(np.uint64)) + variant.view(np.uint32) + self._draw
        )
        group = np.where(
            self._is_common[self._is_sent],
            NUM_DOC_GROUPS,
            (doc_hash % NUM_DOC_GROUPS).astype(np.uint8)[row],
        )
        ids = {"doc_id": doc_id[row], "variant": variant[row]}
        return keys, {"run": keys >> _ROW_BITS, "lot": group, **ids}

    def lots(self, responses: np.ndarray) -> np.ndarray:
        """Return, for each word, the group bitmask of the n-gram that starts there."""
        posting_masks = np.full(len(self._is_sent), _DOC_GROUP_MASKS[NUM_DOC_GROUPS])
        posting_masks[self._is_sent] = responses.view(np.uint64)
        masks = np.zeros(len(self._pack.words), np.uint64)
        masks[self._at] = posting_masks[assign_group_ids(self._keys)]
        return masks


def _union_other_groups(holders: np.ndarray) -> np.ndarray:
    """Return, for each posting, the group bitmask of all other documents with the same n-gram."""
    keys = np.sort(
        holders["run"].astype(np.uint64) << 32 | np.arange(len(holders), dtype="u8")
    )
    duplicates = np.flatnonzero(keys[1:] >> 32 == keys[:-1] >> 32)
    order = keys[spans_to_mask(len(keys), duplicates, duplicates + 2)].view(
        np.int64
    ) & (2**32 - 1)
    ngrams = holders["run"][order]
    bits = _DOC_GROUP_MASKS[holders["lot"][order]]
    masks = np.where(
        holders["lot"] == NUM_DOC_GROUPS, _DOC_GROUP_MASKS[NUM_DOC_GROUPS], np.uint64(0)
    )
    masks[order] |= (
        _exclusive_prefix_or(ngrams, bits)
        | _exclusive_prefix_or(ngrams[::-1], bits[::-1])[::-1]
    )
    return masks


def _union_earlier_groups(holders: np.ndarray) -> np.ndarray:
    """Return, for each posting, the group bitmask of earlier documents with the same n-gram."""
    order = repair_sort_order(
        np.argsort(holders["doc_id"]), holders["doc_id"], holders["variant"]
    )
    order = order[argsort_hashes(holders["run"][order].astype(np.uint64) << 32)]
    masks = np.empty(len(holders), np.uint64)
    masks[order] = _exclusive_prefix_or(
        holders["run"][order], _DOC_GROUP_MASKS[holders["lot"][order]]
    )
    return masks


def _exclusive_prefix_or(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Compute the exclusive prefix OR of ``bits`` per run of equal ``keys``, by stride doubling."""
    prefix_or, step = np.zeros_like(bits), 1
    idx = np.flatnonzero(keys[1:] == keys[:-1]) + 1
    prefix_or[idx] = bits[idx - 1]
    while len(
        idx := idx[(idx >= step) & (keys[np.maximum(idx - step, 0)] == keys[idx])]
    ):
        prefix_or[idx] |= prefix_or[idx - step]
        step *= 2
    return prefix_or


def _window_extents(positions: np.ndarray, count: int) -> np.ndarray:
    """Return the distance from first to last in each sliding window of ``count`` positions."""
    window_ends = positions[count - 1 :]
    return window_ends - positions[: len(window_ends)]
