"""Word and character n-gram input features for text classifiers.

A word's input vector concatenates the word embedding and the pooled embeddings of its character
n-grams, which generalize to inflections and misspellings not seen in training.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.arrays import (
    unpack_integers,
    lengths_to_offsets,
    parent_indices,
    ranges,
    find_group_starts,
)
from millrace.llm.words import LETTER_OR_DIGIT, WordSpans, mix64

NGRAM_BYTES = (4, 6, 8)
HALF_WINDOW = 8
MAX_DISCRIMINATIVE_FEATURES = 2**15
MAX_COMMON_WORDS = 2**10

_CONFIDENCE_Z = 3.0


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts encoded as word IDs, with weighted features for each distinct word.

    The ``words`` of text ``t`` start at ``offsets[t]``. The ``features`` and ``weights`` of word ID
    ``w`` start at ``feature_offsets[w]``. A feature is a 64-bit key, odd for a word and even for an
    n-gram, until ``Vocabulary.restrict`` maps it to a row index in the embedding matrix.
    """

    offsets: np.ndarray
    words: np.ndarray
    feature_offsets: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        spans = WordSpans.of(pc.utf8_lower(texts), LETTER_OR_DIGIT)
        encoded = pa.array(spans.hashes()).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        span_indices = np.zeros(len(encoded.dictionary), np.int64)
        span_indices[word_ids] = np.arange(len(word_ids))
        ngrams, counts = _extract_ngrams(
            spans.data, spans.starts[span_indices], spans.ends[span_indices]
        )
        ngram_starts = lengths_to_offsets(counts)[:-1]
        features = np.insert(
            mix64(ngrams) << 1, ngram_starts, encoded.dictionary.to_numpy() | 1
        )
        weights = np.insert(
            (counts**-0.5).astype(np.float32).repeat(counts), ngram_starts, 1
        )
        return cls(
            spans.offsets, word_ids, lengths_to_offsets(counts + 1), features, weights
        )

    @classmethod
    def concatenate(cls, batches: Sequence[TokenizedTexts]) -> TokenizedTexts:
        id_offsets = lengths_to_offsets(np.array([batch.distinct for batch in batches]))
        return cls(
            lengths_to_offsets(
                np.concatenate([np.diff(batch.offsets) for batch in batches])
            ),
            np.concatenate(
                [
                    batch.words + int(offset)
                    for batch, offset in zip(batches, id_offsets)
                ]
            ),
            lengths_to_offsets(
                np.concatenate([np.diff(batch.feature_offsets) for batch in batches])
            ),
            np.concatenate([batch.features for batch in batches]),
            np.concatenate([batch.weights for batch in batches]),
        )

    @property
    def distinct(self) -> int:
        return len(self.feature_offsets) - 1

    def text_counts(self) -> np.ndarray:
        """Return, for each entry of ``features``, the document frequency of its word."""
        pairs = pc.unique(
            parent_indices(np.diff(self.offsets)) << 32 | self.words
        ).to_numpy()
        counts = np.bincount(pairs % 2**32, minlength=self.distinct)
        return counts.repeat(np.diff(self.feature_offsets))

    def entries(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of these words' features, and each one's index into ``word_ids``."""
        counts = self.feature_offsets[word_ids + 1] - self.feature_offsets[word_ids]
        return ranges(self.feature_offsets[word_ids], counts), parent_indices(counts)


@dataclass(frozen=True)
class Vocabulary:
    """Feature keys and their embeddings. Out-of-vocabulary features are treated as zero."""

    keys: np.ndarray
    embeddings: np.ndarray

    @classmethod
    def fit(
        cls,
        positive: Iterable[TokenizedTexts],
        negative: Iterable[TokenizedTexts],
        rng: np.random.Generator,
    ) -> Vocabulary:
        """Select the most common words and the features most predictive of the positive class.

        The first component of each embedding is initialized to the feature's score, from 0 to 1:
        how far the Wilson lower bound of its positive rate exceeds the base rate of all features.
        Document-level labels are too weak a signal to find the few discriminative words from a
        random initialization.
        """
        keys, positive_counts, positive_total = _count_repeated_features(positive)
        negative_counts = np.zeros(len(keys))
        total = positive_total
        for batch in negative:
            indices = _lookup_indices(batch.features, keys)
            counts = batch.text_counts()
            negative_counts += np.bincount(
                indices[indices >= 0], counts[indices >= 0], len(keys)
            )
            total += counts.sum()
        base_rate = positive_total / (total + 1)
        scores = (
            (_wilson_lower_bound(positive_counts, negative_counts) - base_rate)
            / (1 - base_rate)
        ).clip(0)
        discriminative = np.argsort(-scores, kind="stable")[
            :MAX_DISCRIMINATIVE_FEATURES
        ]
        common = np.argsort(
            -(positive_counts + negative_counts) * (keys & 1), kind="stable"
        )[:MAX_COMMON_WORDS]
        selected = np.union1d(discriminative[scores[discriminative] > 0], common)
        embeddings = rng.normal(0, 0.01, (len(selected), HALF_WINDOW)).astype(
            np.float32
        )
        embeddings[:, 0] = scores[selected]
        return cls(keys[selected], embeddings)

    def restrict(self, texts: TokenizedTexts) -> TokenizedTexts:
        rows = _lookup_indices(texts.features, self.keys)
        in_vocab = rows >= 0
        offsets = lengths_to_offsets(in_vocab)[texts.feature_offsets]
        return TokenizedTexts(
            texts.offsets, texts.words, offsets, rows[in_vocab], texts.weights[in_vocab]
        )

    def embed(self, texts: TokenizedTexts, word_ids: np.ndarray) -> np.ndarray:
        """Return the input vectors for ``word_ids``. ``texts`` must come from ``restrict``."""
        rows, weights, segment_ids = self._terms(texts, word_ids)
        vectors = np.zeros((2 * len(word_ids), HALF_WINDOW), np.float32)
        starts = find_group_starts(segment_ids)
        vectors[segment_ids[starts]] = np.add.reduceat(
            self.embeddings[rows] * weights, starts
        )
        return vectors.reshape(len(word_ids), 2 * HALF_WINDOW)

    def descend(
        self, texts: TokenizedTexts, word_ids: np.ndarray, updates: np.ndarray
    ) -> None:
        """Backpropagate updates for the vectors returned by ``embed`` to the embeddings."""
        rows, weights, segment_ids = self._terms(texts, word_ids)
        np.add.at(
            self.embeddings,
            rows,
            updates.reshape(-1, HALF_WINDOW)[segment_ids] * weights,
        )

    def _terms(
        self, texts: TokenizedTexts, word_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        positions, word_indices = texts.entries(word_ids)
        rows = texts.features[positions]
        return (
            rows,
            texts.weights[positions, None],
            2 * word_indices + (self.keys[rows] & 1 == 0),
        )


def _extract_ngrams(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte n-grams of each space-padded word, and the n-gram count per word."""
    sizes = ends - starts + 2
    offsets = lengths_to_offsets(sizes)
    padded = np.full(offsets[-1], ord(" "), np.uint8)
    padded[ranges(offsets[:-1] + 1, sizes - 2)] = data[ranges(starts, sizes - 2)]
    counts = (sizes[:, None] - NGRAM_BYTES + 1).clip(
        np.eye(1, len(NGRAM_BYTES), dtype=int)
    )
    positions = ranges(offsets[:-1].repeat(len(NGRAM_BYTES)), counts.ravel())
    widths = (
        np.minimum(sizes[:, None], NGRAM_BYTES).astype(np.uint8).repeat(counts.ravel())
    )
    return unpack_integers(padded, positions, widths), counts.sum(axis=1)


def _lookup_indices(features: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return pc.index_in(features, pa.array(keys)).fill_null(-1).to_numpy()


def _count_repeated_features(
    batches: Iterable[TokenizedTexts],
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the features that occur more than once, their counts, and the total over all features."""
    keys, counts = np.zeros(0, np.uint64), np.zeros(0)
    for batch in batches:
        merged = np.sort(np.concatenate([keys, batch.features]))
        merged = merged[find_group_starts(merged)]
        totals = np.bincount(
            merged.searchsorted(batch.features), batch.text_counts(), len(merged)
        )
        totals[merged.searchsorted(keys)] += counts
        keys, counts = merged, totals
    return keys[counts > 1], counts[counts > 1], counts.sum()


def _wilson_lower_bound(successes: np.ndarray, failures: np.ndarray) -> np.ndarray:
    trials, z = successes + failures, _CONFIDENCE_Z
    return (
        successes + z**2 / 2 - z * np.sqrt(successes * failures / trials + z**2 / 4)
    ) / (trials + z**2)
