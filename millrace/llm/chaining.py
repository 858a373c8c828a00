"""Passage alignment between two texts by collinear chaining of exact matches and gap filling."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import islice, pairwise, product
from typing import NamedTuple

import numpy as np

from millrace.llm.arrays import lengths_to_offsets, find_group_starts

# Chain score per matched word. Each word skipped in either text incurs a gap penalty of 1.
MATCH_REWARD = 20
# A chain is split into separate passages at any gap that needs more edits than this.
MAX_GAP_EDITS = 10
# Extension past the last match stops after this many edits without a score improvement.
MAX_STALLED_EDITS = 3

_STRIDE = 12


class Match(NamedTuple):
    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Alignment(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def similarity(self) -> float:
        max_length = max(self.end - self.start, self.source_end - self.source_start)
        return (max_length - self.edits) / max_length


class PrefixMaxTree:
    """A Fenwick tree of (value, tag) pairs that answers prefix-maximum queries in O(log n)."""

    def __init__(self, size: int):
        self._tree = [(0, -1)] * (size + 1)

    def offer(self, index: int, entry: tuple[int, int]) -> None:
        index += 1
        while index < len(self._tree):
            self._tree[index] = max(self._tree[index], entry)
            index += index & -index

    def largest(self, count: int) -> tuple[int, int]:
        best = self._tree[0]
        while count:
            best = max(best, self._tree[count])
            count &= count - 1
        return best


def trim_to_candidate_spans(
    words: list[int], source: list[int], min_words: int, min_similarity: float
) -> tuple[list[int], list[int]]:
    """Trim both texts to the spans that could hold a passage, which starts and ends on a match."""
    words = _trim_to_overlap(words, source, min_words, min_similarity)
    min_matched = max(1, math.ceil(min_words * min_similarity - 1e-9))
    return words, _trim_to_overlap(source, words, min_matched, min_similarity)


def may_align(
    words: list[int], source: list[int], min_words: int, min_similarity: float
) -> bool:
    """Return whether any alignment matches enough words per edit to qualify as a passage.

    For each edit count, a dynamic programming table holds the maximum number of words that can
    match from each pair of start positions. The edit count can be capped because every passage
    contains a segment shorter than ``2 * min_words`` that meets the threshold on its own.
    """
    if _count_common_words(words, source) + 1e-9 < min_words * min_similarity:
        return False
    width = len(source) + 1
    cells, run_ends = _find_matching_cells(words, source)
    run_lengths = (run_ends - cells) // (width + 1)
    max_matched = np.zeros((len(words) + 1) * width, np.min_scalar_type(width))
    after_skip = np.zeros_like(max_matched)
    for edits in range(math.floor(2 * min_words * (1 - min_similarity) + 1e-9) + 1):
        max_matched[cells] = run_lengths + max_matched[run_ends]
        matched = int(max_matched.max())
        if matched + 1e-9 >= min_similarity * max(min_words, matched + edits):
            return True
        np.maximum(max_matched[:-1], max_matched[1:], out=after_skip[:-1])
        after_skip[width - 1 :: width] = 0
        np.maximum(after_skip[:-width], after_skip[width:], out=max_matched[:-width])
    return False


def find_maximal_matches(
    words: list[int], source: list[int], length: int
) -> list[Match]:
    """Return all exact matches of at least ``length`` words that cannot be extended either way."""
    width = len(source) + 1
    cells, run_ends = _find_matching_cells(words, source)
    run_starts = find_group_starts(run_ends)
    lengths = (run_ends[run_starts] - cells[run_starts]) // (width + 1)
    matches = np.column_stack([*np.divmod(cells[run_starts], width), lengths])[
        lengths >= length
    ]
    return sorted(map(Match._make, matches.tolist()))


def collinear_chains(matches: Sequence[Match]) -> Iterator[list[Match]]:
    """Split ``matches`` into chains that advance in both texts, yielding the best-scoring first.

    The gap penalty separates into one term for each adjacent match, so a sweep over one text can
    find each best predecessor with a prefix-maximum query over the other, in O(n log n) overall.
    """
    matches = sorted(matches)
    source_ends = sorted({match.source_end for match in matches})
    pending = sorted(range(len(matches)), key=lambda index: -matches[index].end)
    tree = PrefixMaxTree(len(source_ends))
    scores = []
    predecessors = []
    for match in matches:
        while (candidate := matches[pending[-1]]).end <= match.start:
            index = pending.pop()
            value = scores[index] + candidate.end + candidate.source_end
            tree.offer(bisect_left(source_ends, candidate.source_end), (value, index))
        value, index = tree.largest(bisect_right(source_ends, match.source_start))
        gain = value - match.start - match.source_start
        scores.append(MATCH_REWARD * match.length + max(gain, 0))
        predecessors.append(index if gain > 0 else -1)
    visited = {-1}
    for index in sorted(range(len(matches)), key=lambda index: -scores[index]):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align_chain(
    words: list[int],
    source: list[int],
    chain: Sequence[Match],
    min_similarity: float,
    min_words: int = 0,
) -> Iterator[Alignment]:
    """Score a chain's gaps by edit distance, split it at costly gaps, and extend each segment."""
    chain = [
        m
        for m in chain
        if words[m.start : m.end] == source[m.source_start : m.source_end]
    ]
    gap_edits = [
        edit_distance(
            words[a.end : b.start], source[a.source_end : b.source_start], MAX_GAP_EDITS
        )
        for a, b in pairwise(chain)
    ]
    split_points = [
        index + 1 for index, edits in enumerate(gap_edits) if edits > MAX_GAP_EDITS
    ]
    segments = list(pairwise([0, *split_points, len(chain)])) if chain else []
    words_rev, source_rev = words[::-1], source[::-1]
    while segments:
        begin, end = segments.pop()
        first = chain[begin]
        last = chain[end - 1]
        gaps = gap_edits[begin : end - 1]
        seed = Alignment(
            first.start, last.end, first.source_start, last.source_end, sum(gaps)
        )
        if seed.similarity < min_similarity:
            split_point = begin + gaps.index(max(gaps)) + 1
            segments += [(begin, split_point), (split_point, end)]
            continue
        rev_starts = len(words) - seed.start, len(source) - seed.source_start
        left = _extend_alignment(words_rev, source_rev, *rev_starts, min_similarity)
        right = _extend_alignment(
            words, source, seed.end, seed.source_end, min_similarity
        )
        edits = seed.edits + left[2] + right[2]
        result = Alignment(
            len(words) - left[0], right[0], len(source) - left[1], right[1], edits
        )
        is_short = result.end - result.start < min_words
        yield (
            stretch(words, source, seed, min_words, min_similarity)
            if is_short
            else result
        )


def stretch(
    words: list[int],
    source: list[int],
    seed: Alignment,
    min_words: int,
    min_similarity: float,
) -> Alignment:
    """Extend ``seed`` to at least ``min_words`` if the result still meets ``min_similarity``.

    This allows extensions with too many edits to meet the threshold on their own. At least half the
    words in each extension must match; otherwise one coincidental match could turn any long phrase
    into a passage.
    """
    limit = max_extension_edits(min_words, min_similarity)
    rev_starts = len(words) - seed.start, len(source) - seed.source_start
    sides = (words[::-1], source[::-1], *rev_starts), (
        words,
        source,
        seed.end,
        seed.source_end,
    )
    size = seed.end - seed.start
    words_needed = max(min_words - size, 0)
    max_lengths, max_matched = zip(
        *(_end_bounds(*side, words_needed, limit) for side in sides)
    )
    if (
        sum(max_lengths) < words_needed
        or size + sum(max_matched) + 1e-9 < min_words * min_similarity
    ):
        return seed
    # An extension cannot have more edits than words.
    limits = (
        min(limit, length) if length < words_needed else limit for length in max_lengths
    )
    lefts, rights = (
        _list_extensions(*side, max_edits) for side, max_edits in zip(sides, limits)
    )
    candidates = (
        Alignment(
            seed.start - a,
            seed.end + x,
            seed.source_start - b,
            seed.source_end + y,
            edits,
        )
        for (a, b, left_edits), (x, y, right_edits) in product(lefts, rights)
        if a + seed.end - seed.start + x >= min_words
        for edits in [seed.edits + left_edits + right_edits]
    )
    valid = (
        candidate for candidate in candidates if candidate.similarity >= min_similarity
    )
    return max(valid, key=lambda a: (a.end - a.start - a.edits, -a.edits), default=seed)


def max_extension_edits(min_words: int, min_similarity: float) -> int:
    """Return the maximum edits allowed per side when extending an alignment to ``min_words``."""
    return math.ceil(min_words * (1 - min_similarity) / max(min_similarity, 0.5))


def edit_distance(words: list[int], source: list[int], limit: int) -> int:
    """Return the Levenshtein distance, or ``limit + 1`` if it is larger than ``limit``."""
    if words == source:
        return 0
    for edits, wavefront in enumerate(
        islice(_wavefronts(words, source, 0, 0), limit + 1)
    ):
        if wavefront.get(len(source) - len(words)) == len(words):
            return edits
    return limit + 1


def _find_matching_cells(
    words: list[int], source: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matching cells grouped by diagonal, and the exclusive end of each cell's run.

    Cells are flat indices into a matrix of shape ``(len(words) + 1, len(source) + 1)``.
    """
    width = len(source) + 1
    is_equal = np.zeros((len(words) + 1, width), bool)
    np.equal.outer(np.array(words), np.array(source), out=is_equal[:-1, :-1])
    cells = np.flatnonzero(is_equal)
    diagonal = (cells % (width + 1)).astype(np.min_scalar_type(width))
    cells = cells[np.argsort(diagonal, kind="stable")]
    last_in_run = np.flatnonzero(np.diff(cells, append=-1) != width + 1)
    return (
        cells,
        np.repeat(cells[last_in_run], np.diff(last_in_run, prepend=-1)) + width + 1,
    )


def _count_common_words(words: list[int], source: list[int]) -> int:
    """Return the size of the multiset intersection of the two word lists."""
    return (Counter(words) & Counter(source)).total()


def _trim_to_overlap(
    words: list[int], other: list[int], size: int, min_ratio: float
) -> list[int]:
    """Trim ``words`` to the range covering all spans that overlap ``other`` sufficiently.

    A span qualifies if it has at least ``size`` words, and ``other`` contains its first word, its
    last word and at least ``min_ratio`` of all its words.
    """
    if len(words) < size or not other:
        return []
    is_shared = np.fromiter(map(set(other).__contains__, words), bool, len(words))
    prefix_scores = lengths_to_offsets(is_shared) - min_ratio * np.arange(
        len(words) + 1
    )
    end_scores = np.where(is_shared[size - 1 :], prefix_scores[size:] + 1e-6, -np.inf)
    start_scores = np.where(
        is_shared[: len(end_scores)], prefix_scores[: len(end_scores)], np.inf
    )
    starts = np.flatnonzero(
        start_scores <= np.maximum.accumulate(end_scores[::-1])[::-1]
    )
    ends = np.flatnonzero(end_scores >= np.minimum.accumulate(start_scores)) + size
    return words[starts[0] : ends[-1]] if len(starts) else []


def _end_bounds(
    words: list[int],
    source: list[int],
    start: int,
    source_start: int,
    words_needed: int,
    limit: int,
) -> tuple[int, int]:
    """Return upper bounds on the length and matched words of an extension with ``limit`` edits.

    The lookahead covers only what is required to add ``words_needed`` words.
    """
    lookahead = words[start : start + words_needed + limit]
    source_lookahead = source[source_start : source_start + words_needed + 2 * limit]
    source_vocab = set(source_lookahead)
    while lookahead and lookahead[-1] not in source_vocab:
        lookahead.pop()
    return len(lookahead), (
        _count_common_words(lookahead, source_lookahead) if lookahead else 0
    )


def _extend_alignment(
    words: list[int],
    source: list[int],
    start: int,
    source_start: int,
    min_similarity: float,
) -> tuple[int, int, int]:
    """Extend forward while the extension is similar enough on its own.

    Return ``(end, source_end, edits)``.
    """
    best, best_score = (start, source_start, 0), -1.0
    for edits, wavefront in enumerate(_wavefronts(words, source, start, source_start)):
        for diagonal, end in wavefront.items():
            aligned_length = min(end - start, end + diagonal - source_start)
            if (score := aligned_length * (1 - min_similarity) - edits) > best_score:
                best = (end, end + diagonal, edits)
                best_score = score
        if edits - best[2] >= MAX_STALLED_EDITS:
            break
    return best


def _list_extensions(
    words: list[int], source: list[int], start: int, source_start: int, limit: int
) -> list[tuple[int, int, int]]:
    """List forward extensions that end on a matching word, as (length, source length, edits)."""
    min_edits = {(0, 0): 0}
    wavefronts = islice(_wavefronts(words, source, start, source_start), limit + 1)
    for edits, wavefront in enumerate(wavefronts):
        for diagonal, end in wavefront.items():
            if words[end - 1] == source[end + diagonal - 1]:
                lengths = end - start, end + diagonal - source_start
                if min(lengths) > 0 and max(lengths) >= 2 * edits:
                    min_edits.setdefault(lengths, edits)
    return [(*lengths, edits) for lengths, edits in min_edits.items()]


def _wavefronts(
    words: list[int], source: list[int], start: int, source_start: int
) -> Iterator[dict[int, int]]:
    """Yield the furthest position in ``words`` reached on each diagonal with 0, 1, 2... edits."""
    size, source_size = len(words), len(source)
    wavefront = {source_start - start: start}
    while True:
        for diagonal, pos in wavefront.items():
            if (
                pos < size
                and pos + diagonal < source_size
                and words[pos] == source[pos + diagonal]
            ):
                wavefront[diagonal] = pos + _common_prefix_length(
                    words, source, pos, pos + diagonal
                )
        yield wavefront
        next_wavefront = {}
        for diagonal, pos in wavefront.items():
            has_word = pos < size
            has_source = pos + diagonal < source_size
            if (next_pos := pos + (has_word and has_source)) > next_wavefront.get(
                diagonal, -1
            ):
                next_wavefront[diagonal] = next_pos
            if has_word and pos >= next_wavefront.get(diagonal - 1, -1):
                next_wavefront[diagonal - 1] = pos + 1
            if has_source and pos > next_wavefront.get(diagonal + 1, -1):
                next_wavefront[diagonal + 1] = pos
        wavefront = next_wavefront


def _common_prefix_length(
    words: list[int], source: list[int], start: int, source_start: int
) -> int:
    """Count consecutive equal words from the given positions, comparing whole slices first."""
    i = start
    j = source_start
    stop = min(len(words), len(source) - source_start + start)
    while i + _STRIDE <= stop and words[i : i + _STRIDE] == source[j : j + _STRIDE]:
        i, j = i + _STRIDE, j + _STRIDE
    while i < stop and words[i] == source[j]:
        i, j = i + 1, j + 1
    return i - start
