"""Vectorized implementations of the two most frequent text alignment steps.

Most window pairs contain no passage, and a text that repeats a word produces a single-match chain
per repetition. Both cases are handled here in batches, with the same results as processing them
one at a time in ``millrace.llm.chaining``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from millrace.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    ranges,
    find_group_starts,
)
from millrace.llm.chaining import MAX_STALLED_EDITS, max_extension_edits

# Tuning constants: these affect runtime and memory usage, but not results.
_CELLS = 2**17
_HASH_SLOTS = 1024
_STRIDE = 16

_INT64_MAX = np.iinfo(np.int64).max


def prefilter_window_pairs(
    words: np.ndarray, windows: np.ndarray, min_words: int, min_similarity: float
) -> np.ndarray:
    """Return a mask of window pairs that share enough closely spaced words to contain a passage.

    Each row of ``windows`` holds the start and end offsets in ``words`` of a text, followed by
    those of its source. Words are compared by only a few hash bits, which can cause false positives
    but never false negatives.
    """
    min_shared = min_words * min_similarity - 1e-9
    span_sizes = (min_words, max(1, int(np.ceil(min_shared))))
    lengths = windows[:, 1::2] - windows[:, ::2]
    width = lengths.max(initial=min_words)
    slots = sliding_window_view(
        np.pad(words % _HASH_SLOTS + 1, (0, width)).astype(np.int16), width
    )
    is_candidate = np.zeros(len(windows), bool)
    for rows in _batch_by_cost(np.full(len(windows), width)):
        in_window = np.arange(width, dtype=np.int32) < lengths[rows].T[
            :, :, None
        ].astype(np.int32)
        current, other = slots[windows[rows, ::2].T] * in_window
        for size in *span_sizes, min_words:
            valid_idx, current = _trim_to_overlap(current, other, size, min_similarity)
            rows, current, other = rows[valid_idx], other[valid_idx], current
        is_candidate[rows] = (
            np.minimum(_count_by_slot(current), _count_by_slot(other)).sum(axis=1)
            >= min_shared
        )
    return is_candidate


def align_matches(
    words: np.ndarray,
    windows: np.ndarray,
    window_idx: np.ndarray,
    spans: np.ndarray,
    *thresholds: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extend each exact match in ``spans`` in both directions, within its ``window_idx`` pair.

    Return the window pair index, span and similarity of each passage.
    """
    (min_words, min_similarity), max_edits = thresholds, max_extension_edits(
        *thresholds
    )
    match_lengths, is_candidate = spans[:, 1] - spans[:, 0], np.ones(len(windows), bool)
    pairs_to_check = np.unique(window_idx[match_lengths < min_words])
    is_candidate[pairs_to_check] = prefilter_window_pairs(
        words, windows[pairs_to_check], *thresholds
    )
    window_idx, spans, match_lengths = [
        arr[is_candidate[window_idx]] for arr in (window_idx, spans, match_lengths)
    ]
    mirrored_words = np.concatenate(
        [words, words[::-1], np.zeros(_STRIDE, words.dtype)]
    )
    # Each extension is (text words consumed, source words consumed, edit count).
    extensions = np.zeros((2, len(spans), 3), np.int64)
    is_exact = np.zeros(len(spans), bool)

    def build_wavefronts(rows: np.ndarray) -> tuple[_Wavefronts, _Wavefronts]:
        span = spans[rows]
        max_lengths = abs(windows[window_idx[rows]] - spans[rows])
        left = _Wavefronts(
            mirrored_words, 2 * len(words) - span[:, ::2], max_lengths[:, ::2]
        )
        return left, _Wavefronts(mirrored_words, span[:, 1::2], max_lengths[:, 1::2])

    for rows in _batch_by_cost(match_lengths + 2 * max_edits + 1):
        text_words, source_words = (
            words[ranges(spans[rows, side], match_lengths[rows])] for side in (0, 2)
        )
        is_exact[rows] = np.logical_and.reduceat(
            text_words == source_words, lengths_to_offsets(match_lengths[rows])[:-1]
        )
        extensions[:, rows] = [
            _extend_alignments(side, min_similarity) for side in build_wavefronts(rows)
        ]
        if len(
            short_rows := rows[
                match_lengths[rows] + extensions[:, rows, 0].sum(axis=0) < min_words
            ]
        ):
            candidates = [
                _list_extensions(side, max_edits)
                for side in build_wavefronts(short_rows)
            ]
            extensions[:, short_rows] = _choose_best_extensions(
                match_lengths[short_rows], *candidates, *thresholds
            )
    word_counts, similarity = _score_extensions(match_lengths, *extensions)
    valid_idx = np.flatnonzero(
        is_exact & (word_counts >= min_words) & (similarity >= min_similarity)
    )
    span_deltas = np.stack(
        [-extensions[0, valid_idx, :2], extensions[1, valid_idx, :2]], axis=2
    ).reshape(-1, 4)
    return window_idx[valid_idx], spans[valid_idx] + span_deltas, similarity[valid_idx]


class _Wavefronts:
    """Edit distance wavefronts for a batch of alignments, with one column per alignment.

    ``taken`` holds the number of text words consumed on each diagonal after ``edits`` edits, or -1
    if the diagonal is unreachable. Ties between diagonals go to the lowest ``rank``.
    """

    def __init__(self, words: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray):
        self.words = words
        self.starts = starts.T
        self.room = max_lengths.T.astype(np.int32)
        self.numbers = np.arange(len(starts))
        self.edits = 0
        self.taken = np.zeros((1, len(starts)), np.int32)
        self.rank = np.zeros((1, len(starts)), np.int64)
        self._slide()

    @property
    def source_taken(self) -> np.ndarray:
        return (
            self.taken + np.arange(-self.edits, self.edits + 1, dtype=np.int32)[:, None]
        )

    def keep(self, columns: np.ndarray) -> None:
        self.numbers = self.numbers[columns]
        self.starts, self.room = self.starts[:, columns], self.room[:, columns]
        self.taken, self.rank = self.taken[:, columns], self.rank[:, columns]

    def advance(self) -> None:
        """Advance the wavefronts by one edit."""
        is_reached = self.taken >= 0
        has_text = is_reached & (self.taken < self.room[0])
        has_source = is_reached & (self.source_taken < self.room[1])
        consumed = np.full((len(self.taken) + 2, len(self.numbers)), -1, np.int32)
        rank = np.full(consumed.shape, _INT64_MAX)
        base_rank = 3 * self.rank
        edit_ops = (
            (1, is_reached, has_text & has_source),
            (0, has_text, 1),
            (2, has_source, 0),
        )
        for priority, (offset, is_allowed, step) in enumerate(edit_ops):
            target = slice(offset, offset + len(self.taken))
            np.maximum(
                consumed[target],
                (self.taken + step + 1) * is_allowed - 1,
                out=consumed[target],
            )
            np.minimum(
                rank[target], base_rank + priority, out=rank[target], where=is_allowed
            )
        self.edits += 1
        # Ranks triple with each edit, so renumber them periodically to avoid overflow.
        self.taken, self.rank = consumed, (
            rank if self.edits % 24 else rank.argsort(0).argsort(0)
        )
        self._slide()

    def _slide(self) -> None:
        """Extend each diagonal along its run of matching words."""
        consumed = self.taken, self.source_taken
        remaining = np.minimum(*map(np.subtract, self.room, consumed))
        text_words, source_words = (
            self.words.take(pos, mode="clip")
            for pos in map(np.add, self.starts, consumed)
        )
        row, column = _nonzero_indices(
            (self.taken >= 0) & (remaining > 0) & (text_words == source_words)
        )
        blocks, remaining = (
            sliding_window_view(self.words, _STRIDE),
            remaining[row, column],
        )
        while len(row):
            text_pos, source_pos = self.starts[:, column] + self.taken[row, column]
            is_mismatch = blocks[text_pos] != blocks[source_pos + row - self.edits]
            step = np.minimum(
                np.where(is_mismatch.any(axis=1), is_mismatch.argmax(axis=1), _STRIDE),
                remaining,
            )
            self.taken[row, column] += step
            row, column, remaining = (
                arr[step == _STRIDE] for arr in (row, column, remaining - step)
            )


def _extend_alignments(wavefronts: _Wavefronts, min_similarity: float) -> np.ndarray:
    """Extend each alignment for as long as the extension itself meets ``min_similarity``."""
    best = np.zeros((len(wavefronts.numbers), 3), np.int64)
    best_scores = np.full(len(wavefronts.numbers), -1.0)
    for edits in count():
        source_consumed = wavefronts.source_taken
        covered = np.minimum(wavefronts.taken, source_consumed)
        max_covered = covered.max(axis=0)
        score = max_covered * (1 - min_similarity) - edits
        improved = np.flatnonzero(score > best_scores[wavefronts.numbers])
        ranks = np.where(
            covered[:, improved] == max_covered[improved],
            wavefronts.rank[:, improved],
            _INT64_MAX,
        )
        cells = (ranks.argmin(axis=0), improved)
        alignment_idx = wavefronts.numbers[improved]
        best[alignment_idx, 0], best[alignment_idx, 1] = (
            wavefronts.taken[cells],
            source_consumed[cells],
        )
        best[alignment_idx, 2], best_scores[alignment_idx] = edits, score[improved]
        wavefronts.keep(
            np.flatnonzero(edits - best[wavefronts.numbers, 2] < MAX_STALLED_EDITS)
        )
        if not len(wavefronts.numbers):
            return best
        wavefronts.advance()


def _list_extensions(
    wavefronts: _Wavefronts, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate extensions that end on a matching word, and their offsets per alignment."""
    candidates = [
        (wavefronts.numbers, *np.zeros((4, len(wavefronts.numbers)), np.int64))
    ]
    for edits in range(limit + 1):
        if edits:
            wavefronts.advance()
        consumed = wavefronts.taken, wavefronts.source_taken
        is_valid_end = (np.minimum(*consumed) > 0) & (
            np.maximum(*consumed) >= 2 * edits
        )
        row, column = _nonzero_indices(is_valid_end)
        consumed = np.array([arr[row, column] for arr in consumed])
        is_valid_end = np.equal(
            *wavefronts.words[wavefronts.starts[:, column] + consumed - 1]
        )
        fields = (
            column,
            *consumed,
            np.full(len(row), edits),
            wavefronts.rank[row, column],
        )
        candidates.append([field[is_valid_end] for field in fields])
    column, *extensions, rank = map(np.concatenate, zip(*candidates))
    order = np.lexsort([rank, extensions[2], column])
    return np.column_stack(extensions)[order], lengths_to_offsets(np.bincount(column))


def _choose_best_extensions(
    match_lengths: np.ndarray,
    before: tuple[np.ndarray, np.ndarray],
    after: tuple[np.ndarray, np.ndarray],
    min_words: int,
    min_similarity: float,
) -> np.ndarray:
    """Return the best left and right extension for each match, or zeros if no pair qualifies."""
    (left_candidates, left_offsets), (right_candidates, right_offsets) = before, after
    best = np.zeros((2, len(match_lengths), 3), np.int64)
    right_counts = np.diff(right_offsets)
    pair_counts = np.diff(left_offsets) * right_counts
    for rows in _batch_by_cost(pair_counts):
        match_idx = rows[parent_indices(pair_counts[rows])]
        left, right = np.divmod(ranges(0, pair_counts[rows]), right_counts[match_idx])
        left = left_candidates[left + left_offsets[match_idx]]
        right = right_candidates[right + right_offsets[match_idx]]
        word_counts, similarity = _score_extensions(
            match_lengths[match_idx], left, right
        )
        valid_idx = np.flatnonzero(
            (word_counts >= min_words) & (similarity >= min_similarity)
        )
        edits = left[valid_idx, 2] + right[valid_idx, 2]
        valid_idx = valid_idx[
            np.lexsort([edits, edits - word_counts[valid_idx], match_idx[valid_idx]])
        ]
        valid_idx = valid_idx[find_group_starts(match_idx[valid_idx])]
        best[:, match_idx[valid_idx]] = left[valid_idx], right[valid_idx]
    return best


def _score_extensions(
    match_lengths: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the word count and similarity of each match, including both extensions."""
    text_consumed, source_consumed, edits = (left + right).T
    max_length = match_lengths + np.maximum(text_consumed, source_consumed)
    return match_lengths + text_consumed, (max_length - edits) / max_length


def _trim_to_overlap(
    slots: np.ndarray, other: np.ndarray, size: int, min_overlap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Find rows of ``slots`` with a span of at least ``size`` words that overlaps ``other``.

    A span qualifies if its first and last words, and at least a ``min_overlap`` fraction of all its
    words, occur in ``other``. Return the row indices, and those rows with everything before and
    after the qualifying spans set to 0 (padding).
    """
    slot_lookup = np.zeros(len(slots) * (_HASH_SLOTS + 1), bool)
    slot_lookup[_to_flat_indices(other)] = True
    slot_lookup[:: _HASH_SLOTS + 1] = False
    is_shared = slot_lookup[_to_flat_indices(slots)]
    rows = np.flatnonzero(
        np.count_nonzero(is_shared, axis=1) + 1e-6 >= size * min_overlap
    )
    is_shared = is_shared[rows]
    positions = np.arange(slots.shape[1])
    prefix_scores = is_shared.cumsum(axis=1, dtype=np.int32) - min_overlap * positions
    end_scores = np.where(is_shared, prefix_scores, -np.inf)[:, size - 1 :] + (
        1 - min_overlap + 1e-6
    )
    start_scores = np.where(is_shared, prefix_scores, np.inf)[:, : end_scores.shape[1]]
    is_end = end_scores >= np.minimum.accumulate(start_scores, axis=1)
    valid_idx = np.flatnonzero(is_end.any(axis=1))
    is_start = (
        start_scores[valid_idx]
        <= np.maximum.accumulate(end_scores[valid_idx, ::-1], axis=1)[:, ::-1]
    )
    starts = is_start.argmax(axis=1)
    ends = len(positions) - is_end[valid_idx, ::-1].argmax(axis=1)
    return rows[valid_idx], slots[rows[valid_idx]] * (
        (starts[:, None] <= positions) & (positions < ends[:, None])
    )


def _count_by_slot(slots: np.ndarray) -> np.ndarray:
    """Count the words in each row by hash slot, excluding padding."""
    counts = np.bincount(
        _to_flat_indices(slots).ravel(), minlength=len(slots) * (_HASH_SLOTS + 1)
    )
    return counts.reshape(-1, _HASH_SLOTS + 1)[:, 1:]


def _to_flat_indices(slots: np.ndarray) -> np.ndarray:
    """Offset the slots so that each row has its own disjoint index range."""
    return slots + np.arange(len(slots))[:, None] * (_HASH_SLOTS + 1)


def _nonzero_indices(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    flat_idx = np.flatnonzero(table)
    row = flat_idx // table.shape[1]
    return row, flat_idx - row * table.shape[1]


def _batch_by_cost(costs: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of consecutive row indices, each costing at most ``_CELLS`` plus one row."""
    for start, end in pairwise(
        [*find_group_starts(lengths_to_offsets(costs)[:-1] // _CELLS), len(costs)]
    ):
        yield np.arange(start, end)
