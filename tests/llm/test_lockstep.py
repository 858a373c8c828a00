"""Test that vectorized operations match their scalar versions and are used for repeated words."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import chaining, lockstep, packs, passages, screening, seeds
from millrace.llm.chaining import Match
from millrace.llm.packs import WORD_ID_DTYPE, DocumentPack
from millrace.llm.words import rolling_hashes, mix64
from tests.llm.corpus import make_documents_df
from tests.llm.test_passages import make_prefixed_words

LIMITS = [(50, 0.8), (12, 0.8), (20, 1.0), (40, 0.55), (3, 0.9)]


def generate_repetitive_pairs(count):
    # The texts and their edits are synthetic.
    rng, pairs = random.Random(count), []
    for _ in range(count):
        max_repeats, edit_weight = rng.choice([1, 3, 12]), rng.choice([1, 2, 9])
        base_words = rng.choices(range(20), k=rng.randint(1, 130 // max_repeats))
        source = [
            word for word in base_words for _ in range(rng.randint(1, max_repeats))
        ]
        weights = [30, edit_weight, edit_weight, edit_weight]
        replacements = (
            rng.choices([[word], [], [31], [word, 32]], weights)[0] for word in source
        )
        pairs.append((sum(replacements, []), source))
    return pairs


def concatenate_pairs(pairs):
    offsets = np.cumsum([0, *(len(text) for pair in pairs for text in pair)])
    words = np.array(
        [word for pair in pairs for text in pair for word in text], WORD_ID_DTYPE
    )
    return words, np.column_stack([offsets[:-1], offsets[1:]]).reshape(-1, 4)


def make_pack(*texts):
    words = [np.asarray(text, WORD_ID_DTYPE).tobytes() for text in texts]
    key_columns = {"doc_id": range(len(texts)), "variant": [0] * len(texts)}
    return DocumentPack(pa.table(key_columns | {"words": words}))


@pytest.mark.parametrize("min_words, min_similarity", LIMITS)
def test_vectorized_alignment_matches_scalar_alignment(
    min_words, min_similarity, monkeypatch
):
    monkeypatch.setattr(lockstep, "_CELLS", 5000)
    pairs = generate_repetitive_pairs(60)
    rng = random.Random(0)
    pair_indices = []
    spans = []
    expected = []
    words, windows = concatenate_pairs(pairs)
    for pair_index, pair in enumerate(pairs):
        offsets = windows[pair_index, [0, 0, 2, 2]]
        matches = chaining.find_maximal_matches(*pair, 2)
        for match in rng.sample(matches, min(len(matches), 8)) + [
            Match(0, 0, 2)
        ] * bool(matches):
            match = match._replace(length=rng.choice([2, match.length]))
            pair_indices.append(pair_index)
            spans.append(
                offsets + (match.start, match.end, match.source_start, match.source_end)
            )
            for alignment in chaining.align_chain(
                *pair, [match], min_similarity, min_words
            ):
                if (
                    alignment.end - alignment.start >= min_words
                    and alignment.similarity >= min_similarity
                ):
                    expected.append(
                        (
                            pair_index,
                            (offsets + alignment[:4]).tolist(),
                            alignment.similarity,
                        )
                    )
    actual = lockstep.align_matches(
        words,
        windows,
        np.array(pair_indices),
        np.array(spans),
        min_words,
        min_similarity,
    )
    assert expected and list(zip(*(column.tolist() for column in actual))) == expected


@pytest.mark.parametrize("limits", LIMITS)
def test_window_prefilter_has_no_false_negatives(limits):
    pairs = generate_repetitive_pairs(50) + [
        ([1] * 60 + [0] * 70, [2] * 80 + [0]),
        ([], [1]),
    ]
    has_passage = [any(passages._iter_alignments(*pair, [], *limits)) for pair in pairs]
    outcomes = set(
        zip(
            has_passage,
            lockstep.prefilter_window_pairs(
                *concatenate_pairs(pairs), *limits
            ).tolist(),
        )
    )
    assert outcomes - {(False, True)} == {(True, True), (False, False)}


def test_find_maximal_matches_agrees_with_brute_force():
    for words, source in generate_repetitive_pairs(20):
        expected = []
        for x, y in product(range(len(words)), range(len(source))):
            if words[x] == source[y] and not (
                x and y and words[x - 1] == source[y - 1]
            ):
                length = [*map(int.__eq__, words[x:], source[y:]), False].index(False)
                expected += [(x, y, length)] * (length >= 3)
        assert chaining.find_maximal_matches(words, source, 3) == expected


def test_repeated_word_is_not_aligned_once_per_occurrence(monkeypatch):
    monkeypatch.delattr(passages, "align_chain")
    matches = pa.array(
        [[[[64 + offset, 0, 3]] for offset in range(60)]],
        pa.list_(passages._CHAIN_TYPE),
    )
    keys = {name: pa.array([1], data_type) for name, data_type in passages._PAIR_FIELDS}
    batch = pa.record_batch(keys | {"matches": matches})
    texts = concatenate_pairs([([7] * 70, [7] * 55)])
    alignments = passages._align_chain_batch(
        batch, *texts, np.array([[64, 0]]), 50, 0.8
    ).to_pylist()
    full_spans = [
        (row["start"], row["end"]) for row in alignments if row["source_end"] == 55
    ]
    assert full_spans == [(start, start + 55) for start in range(64, 80)]


def test_alignment_input_has_at_most_one_row_per_block_pair(spark, monkeypatch):
    texts = [
        make_prefixed_words(f"a{n}-", 70)
        + ["on"] * 45
        + make_prefixed_words(f"b{n}-", 90)
        for n in range(16)
    ]
    original_map_batches = passages.map_batches
    row_counts = []

    def count_and_map(df, func, schema):
        if schema is passages._PASSAGES_SCHEMA:
            row_counts.append(df.count())
        return original_map_batches(df, func, schema)

    monkeypatch.setattr(passages, "map_batches", count_and_map)
    docs = make_documents_df(spark, list(enumerate(map(" ".join, texts))))
    assert passages.find_repeated_passages(docs).isEmpty()
    assert 0 < row_counts[-1] <= 16 * 15 // 2


@pytest.mark.parametrize("size", [0, 1, 1000])
def test_sorts_hashes_that_differ_only_in_low_bits(size):
    high, low = np.random.default_rng(size).integers(0, 9, (2, size), np.uint64)
    hashes = high << 60 | low
    assert (
        packs.argsort_hashes(hashes).tolist()
        == np.argsort(hashes, kind="stable").tolist()
    )


@pytest.mark.parametrize("size", [0, 2, 64, 100])
def test_ngram_hashes_are_independent_of_chunk_size(size, monkeypatch):
    monkeypatch.setattr(packs, "_CACHED_WORDS", 16)
    for length in (1, 3, 50):
        expected = rolling_hashes(mix64(np.arange(size, dtype=np.uint64)), length)
        assert make_pack(range(size)).runs(length).tolist() == expected.tolist()


@pytest.mark.parametrize("length", [3, 4])
def test_flags_dense_spans_around_long_shared_regions(length):
    rng = np.random.default_rng(length)
    word_counts = [1500, 30, 0, 1200]
    bitmasks = []
    expected = []
    for count in word_counts:
        densities = np.repeat(
            rng.choice([0, 0, 0.1, 0.3, 1], 99), rng.integers(5, 300, 99)
        )
        is_shared = (rng.random(count) < densities[:count]) & (
            np.arange(count) <= count - length
        )
        prefix_sums = np.append(0, np.pad(is_shared, (100, 200)).cumsum())
        flags = np.zeros(count + 200, bool)
        for size in range(50, 101):
            num_ngrams = size - length + 1
            min_shared = num_ngrams - length * seeds.allowed_edits(size, 0.8)
            for start in np.flatnonzero(
                prefix_sums[num_ngrams:] - prefix_sums[:-num_ngrams] >= min_shared
            ):
                flags[start : start + size] = True
        bitmasks.append(is_shared * np.uint64(1 << 41))
        expected += flags[100:-100].tolist()
    pack = make_pack(*map(range, word_counts))
    assert 0 < sum(expected) < len(expected)
    assert (
        screening.flag_dense_spans(
            pack, np.concatenate(bitmasks), length, 50, 0.8
        ).tolist()
        == expected
    )
