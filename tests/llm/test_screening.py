"""Test that screening retains every duplicate passage and prunes other text before later stages."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import chaining, packs, passages, screening, seeds, tasks
from millrace.llm.packs import WORD_ID_DTYPE, DocumentPack, PackedCorpus
from tests.llm.corpus import make_documents_df, generate_words
from tests.llm.test_passages import (
    generate_edited_copies,
    levenshtein,
    make_prefixed_words,
    find_missed_duplicates,
)


@pytest.mark.parametrize("length", [3, 4])
def test_flags_exactly_the_spans_with_enough_shared_ngrams(length):
    rng = np.random.default_rng(length)
    word_counts = [700, 0, 2, 60, 900]
    bitmasks, expected = [], []
    for count in word_counts:
        doc_bitmasks = np.zeros(count, np.uint64)
        flags = np.zeros(count + 200, bool)
        for bit in (0, 9, 63):
            is_shared = (
                rng.random(max(0, count - length + 1)) < {3: 0.2, 4: 0.05}[length]
            )
            doc_bitmasks[np.flatnonzero(is_shared)] |= np.uint64(1 << bit)
            prefix_sums = np.append(0, np.pad(is_shared, (100, 200)).cumsum())
            for size in range(50, 101):
                num_ngrams = size - length + 1
                min_shared = num_ngrams - length * seeds.allowed_edits(size, 0.8)
                for start in np.flatnonzero(
                    prefix_sums[num_ngrams:] - prefix_sums[:-num_ngrams] >= min_shared
                ):
                    flags[start : start + size] = True
        bitmasks.append(doc_bitmasks)
        expected += flags[100:-100].tolist()
    words = [np.zeros(count, WORD_ID_DTYPE).tobytes() for count in word_counts]
    pack = DocumentPack(
        pa.table({"doc_id": range(5), "variant": [0] * 5, "words": words})
    )
    assert 0 < sum(expected) < len(expected)
    assert (
        screening.flag_dense_spans(
            pack, np.concatenate(bitmasks), length, 50, 0.8
        ).tolist()
        == expected
    )


def test_flags_near_duplicates_and_their_sources_but_not_distant_words(
    spark, monkeypatch
):
    monkeypatch.setattr(packs, "PACK_BYTES", 50_000)
    injected_passages = [words for pair in generate_edited_copies() for words in pair]
    texts = [
        " ".join(
            make_prefixed_words(f"a{i}-", 100)
            + words
            + make_prefixed_words(f"b{i}-", 100)
        )
        for i, words in enumerate(injected_passages)
    ]
    docs = make_documents_df(spark, list(enumerate(texts))).selectExpr(
        "doc_id", "0 AS variant", "text"
    )
    with screening.suspects(PackedCorpus.of(docs), 50, 0.8) as candidates:
        flags_by_doc = dict(candidates.rows.select("doc_id", "suspect").collect())
    assert candidates.count > 5 and len(flags_by_doc) == len(texts)
    assert all(
        all(flags[100:-100]) and not flags[0] and not flags[-1]
        for flags in flags_by_doc.values()
    )


def test_finds_near_duplicates_preceded_by_fragments_across_packs(spark, monkeypatch):
    monkeypatch.setattr(packs, "PACK_BYTES", 20_000)
    groups = [
        [source[:40], source[20:60], source[-45:], source, edited]
        for source, edited in generate_edited_copies()
    ]
    assert find_missed_duplicates(spark, groups) == []


def test_spurious_seed_matches_are_not_materialized(spark, monkeypatch):
    # The synthetic texts use a small vocabulary, so many trigrams recur by chance.
    rng = random.Random(0)
    vocabulary = make_prefixed_words("w", 70)
    passage = generate_words(0, 60)
    texts = [rng.choices(vocabulary, k=200) for _ in range(300)] + 2 * [passage]
    original_write, row_counts = tasks._write, []

    def write_and_count(df, path):
        written_df = original_write(df, path)
        row_counts.append(written_df.count())
        return written_df

    monkeypatch.setattr(tasks, "_write", write_and_count)
    docs = make_documents_df(spark, list(enumerate(map(" ".join, texts))))
    assert passages.find_repeated_passages(docs).collect() == [
        (301, 300, 0, 60, 0, 60, 1.0)
    ]
    assert max(row_counts) <= len(texts)


def test_texts_shorter_than_seed_length_return_no_rows(spark):
    assert passages.find_repeated_passages(
        make_documents_df(spark, [(1, ""), (2, "a b")])
    ).isEmpty()


def test_may_align_has_no_false_negatives():
    rng, outcomes = random.Random(0), set()
    for _ in range(150):
        pair = [rng.choices(range(3), k=rng.randrange(11)) for _ in range(2)]
        left_spans, right_spans = (
            [words[a:b] for a, b in combinations(range(len(words) + 1), 2)]
            for words in pair
        )
        is_similar = any(
            len(left) >= 5
            and 5 * levenshtein(left, right) <= max(len(left), len(right))
            for left in left_spans
            for right in right_spans
        )
        outcomes.add((is_similar, chaining.may_align(*pair, 5, 0.8)))
    assert outcomes - {(False, True)} == {(True, True), (False, False)}


def test_may_align_rejects_pairs_with_too_few_repeats_of_a_shared_word():
    distinct_words = list(range(1, 60))
    assert not chaining.may_align(
        [0] * 60 + distinct_words, distinct_words + [0] * 30, 70, 0.9
    )
    assert not chaining.may_align(
        [0] * 60 + distinct_words, [0] * 30 + distinct_words[::-1], 50, 0.8
    )
