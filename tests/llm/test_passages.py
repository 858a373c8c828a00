"""Test chaining and alignment against quadratic references, and removal of injected duplicates."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import chaining, passages, seeds
from millrace.llm.chaining import Match
from millrace.llm.words import WordSpans, rolling_hashes
from millrace.session import scoped_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    get_physical_plan,
    generate_words,
    words_of,
)

many_examples = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)
sequences = st.lists(st.integers(0, 2), max_size=12)


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for left_item in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_item != right_item),
                )
            )
    return row[-1]


@many_examples
@given(left=sequences, right=sequences, limit=st.integers(0, 12))
def test_edit_distance(left, right, limit):
    assert chaining.edit_distance(left, right, limit) == min(
        levenshtein(left, right), limit + 1
    )


@many_examples
@given(
    st.lists(st.builds(Match, *2 * [st.integers(0, 99)], st.integers(1, 9)), min_size=1)
)
def test_first_chain_is_optimal_and_chains_cover_all_matches(matches):
    def gap_penalty(a, b):
        gaps = b.start - a.end, b.source_start - a.source_end
        return sum(gaps) if min(gaps) >= 0 else float("inf")

    best_scores = {}
    for match in sorted(matches):
        gains = [
            score - gap_penalty(predecessor, match)
            for predecessor, score in best_scores.items()
        ]
        best_scores[match] = chaining.MATCH_REWARD * match.length + max([0, *gains])
    chains = list(chaining.collinear_chains(matches))
    reward = chaining.MATCH_REWARD * sum(match.length for match in chains[0])
    assert reward - sum(gap_penalty(a, b) for a, b in pairwise(chains[0])) == max(
        best_scores.values()
    )
    assert sorted(sum(chains, [])) == sorted(matches)


@many_examples
@given(values=sequences, window=st.integers(1, 7))
def test_sliding_argmin(values, window):
    starts = range(len(values) - window + 1)
    expected = [
        min(range(start, start + window), key=values.__getitem__) for start in starts
    ]
    assert seeds.sliding_argmin(np.array(values), window).tolist() == expected


@many_examples
@given(st.lists(st.none() | st.text("ab \n\0é", max_size=40), max_size=5))
def test_ngram_hashes_are_equal_only_for_equal_ngrams(texts):
    word_spans = WordSpans.of(pa.array(texts, pa.string()))
    words = sum(map(words_of, texts), [])
    assert word_spans.counts.tolist() == [len(words_of(text)) for text in texts]
    hashes = rolling_hashes(word_spans.hashes(), 2).tolist()
    assert (
        len(set(hashes))
        == len(set(pairwise(words)))
        == len(set(zip(hashes, pairwise(words))))
    )


def make_prefixed_words(prefix, count):
    return [f"{prefix}{i}" for i in range(count)]


@pytest.fixture(scope="module")
def planted():
    """Map each document ID to its input words and the words expected after deduplication."""
    exact, short, fuzzy, fragmented = (
        generate_words(seed, n) for seed, n in enumerate((50, 49, 120, 90), 500)
    )
    edited = [
        *fuzzy[:20],
        "swapped",
        *fuzzy[21:45],
        "added",
        *fuzzy[45:70],
        *fuzzy[72:],
    ]
    cases = [
        (exact, False),
        (short, False),
        (short, False),
        (fuzzy, False),
        (edited, True),
    ]
    cases += [(fragmented[start : start + 40], False) for start in range(0, 90, 10)]
    cases += [
        (fragmented, False),
        (fragmented, True),
        (generate_words(600, 70) * 2, False),
    ]
    cases += [(exact, True)] * 40
    for seed in range(700, 740):
        cases += [(generate_words(seed, 50), False), (generate_words(seed, 50), True)]
    docs = {}
    for doc_id, (passage, is_removed) in enumerate(cases, 100):
        prefix = make_prefixed_words(f"a{doc_id}-", doc_id % 3 * 70)
        suffix = make_prefixed_words(f"b{doc_id}-", doc_id % 5)
        docs[doc_id] = (
            prefix + passage + suffix,
            prefix + passage * (not is_removed) + suffix,
        )
    source_words = generate_words(800, 160)
    unique_words = make_prefixed_words("own", 30)
    docs[900] = source_words, source_words
    docs[901] = source_words[:65] + unique_words + source_words[95:], unique_words
    docs[902], docs[903] = (["on"] * 300,) * 2, (["on"] * 280, [])
    return docs


def test_removes_only_later_occurrences(spark, planted):
    rows = [(doc_id, " ".join(words)) for doc_id, (words, _) in planted.items()]
    docs = make_documents_df(
        spark, random.Random(0).sample(rows, len(rows)) + EDGE_CASE_ROWS
    )
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        deduplicated = passages.remove_repeated_passages(docs)
        actual = deduplicated.select("doc_id", "text").collect()
    remaining_words = {
        doc_id: text.split() for doc_id, text in actual if doc_id in planted
    }
    assert remaining_words == {
        doc_id: expected for doc_id, (_, expected) in planted.items()
    }
    assert sort_rows(row for row in actual if row[0] not in planted) == sort_rows(
        EDGE_CASE_ROWS
    )
    assert deduplicated.columns == docs.columns


def test_reported_similarity_matches_levenshtein(spark, planted):
    rows = [
        (doc_id, " ".join(words))
        for doc_id, (words, _) in planted.items()
        if doc_id < 902
    ]
    duplicates = passages.find_repeated_passages(
        make_documents_df(spark, rows)
    ).collect()
    assert len({(row.doc_id, row.start, row.end) for row in duplicates}) == 84
    assert min(row.similarity for row in duplicates) < 1
    for row in duplicates:
        words = planted[row.doc_id][0][row.start : row.end]
        source = planted[row.source_id][0][row.source_start : row.source_end]
        similarity = 1 - levenshtein(words, source) / max(len(words), len(source))
        assert row.source_id < row.doc_id and similarity == pytest.approx(
            row.similarity
        )


def test_removal_is_consistent_across_duplicate_rows_and_preserves_other_bytes(spark):
    passage = "\n".join(generate_words(1, 60))
    rows = [(1, passage), (None, passage), *2 * [(2, f" é\t{passage}\n\nend ")]]
    deduplicated = passages.remove_repeated_passages(
        make_documents_df(spark, rows), report_in="found"
    )
    expected = [(1, passage, []), (None, passage, []), *2 * [(2, " é\tend ", [1])]]
    actual = deduplicated.select("doc_id", "text", "found.start").collect()
    assert sort_rows(actual) == sort_rows(expected)


def test_duplicate_multi_block_rows_are_aligned_once(spark):
    words = generate_words(2, 300)
    edited = [f"edit{i}" if i % 30 == 15 else word for i, word in enumerate(words)]
    rows = 3 * [(1, " ".join(words))] + 4 * [
        (2, " ".join(make_prefixed_words("own", 100) + edited))
    ]
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        duplicates = passages.find_repeated_passages(
            make_documents_df(spark, rows)
        ).collect()
    assert duplicates == [(2, 1, 100, 400, 0, 300, 290 / 300)]


def test_finds_exact_duplicate_preceded_by_its_fragments(spark):
    texts, expected = [], []
    for seed in range(900, 920):
        passage = generate_words(seed, 50 + seed % 4)
        texts += [
            passage[start : start + 49] for start in range(len(passage) - 48)
        ] + 2 * [passage]
        expected.append(
            (len(texts) - 1, len(texts) - 2, 0, len(passage), 0, len(passage), 1.0)
        )
    docs = make_documents_df(spark, list(enumerate(map(" ".join, texts))))
    assert sorted(passages.find_repeated_passages(docs).collect()) == expected


def generate_edited_copies():
    """Pair passages of 50 to 100 words with near-duplicates at a similarity of 0.8 to about 0.9."""
    # The passages and their edits are synthetic.
    rng, cases = random.Random(0), []
    for size in (50, 60, 75, 100):
        spaced_positions = [range(step // 2, size - 1, step) for step in range(5, 11)]
        random_positions = [
            rng.sample(range(2, size - 2, 2), size // n) for n in 6 * [5, 6, 8, 10]
        ]
        for i, edit_positions in enumerate(
            [*spaced_positions, range(10, 50, 4), *random_positions]
        ):
            passage = generate_words(2000 + len(cases), size)
            edited = list(passage)
            for pos in sorted(edit_positions, reverse=True):
                replacements = [["edit"], ["edit", passage[pos]], []][: 2 + (size > 60)]
                edited[pos : pos + 1] = (
                    rng.choice(replacements) if i > len(spaced_positions) else ["edit"]
                )
            assert (
                5 * levenshtein(passage, edited) <= max(size, len(edited))
                and len(edited) >= 50
            )
            cases.append((passage, edited))
    return cases


def find_missed_duplicates(spark, groups):
    """Return the indices of groups whose last text has no detected duplicate passage.

    Each detected passage is verified by brute force.
    """
    texts = [words for group in groups for words in group]
    docs = make_documents_df(spark, list(enumerate(map(" ".join, texts))))
    duplicates = passages.find_repeated_passages(docs).collect()
    for row in duplicates:
        words = texts[row.doc_id][row.start : row.end]
        source = texts[row.source_id][row.source_start : row.source_end]
        assert row.source_id < row.doc_id and len(words) >= 50
        assert 5 * levenshtein(words, source) <= max(len(words), len(source))
    last_ids = np.cumsum(list(map(len, groups))) - 1
    detected_ids = {row.doc_id for row in duplicates}
    return [i for i, last_id in enumerate(last_ids) if last_id not in detected_ids]


def test_finds_near_duplicates_down_to_min_similarity(spark):
    assert find_missed_duplicates(spark, generate_edited_copies()) == []


def test_finds_near_duplicate_preceded_by_its_fragments(spark):
    passage, groups = generate_words(950, 60), []
    cases = [
        (passage, [*passage[:30], "edit", *passage[31:]]),
        *generate_edited_copies(),
    ]
    for i, (passage, edited) in enumerate(cases):
        size = 35 if i else 45
        fragments = [
            passage[start : start + size]
            for start in range(0, len(passage) - size + 15, 15)
        ]
        groups.append([*fragments * (1 + i % 3), passage, edited])
    assert find_missed_duplicates(spark, groups) == []


@pytest.mark.parametrize("min_words", [12, 50])
def test_no_min_length_ngram_remains_in_multiple_documents(spark, min_words):
    rng = random.Random(min_words)
    base_texts = [generate_words(seed, 90) for seed in range(8)] + [
        ["on"] * 90,
        ["to", "and", "fro"] * 30,
    ]
    texts = []
    for doc_id in range(150):
        fragments = (
            rng.choice(base_texts)[rng.randrange(30) :][: 3 + doc_id // 2]
            for _ in range(3)
        )
        texts.append(
            [
                word
                for fragment in fragments
                for word in fragment + make_prefixed_words(f"d{doc_id}-", 12)
            ]
        )
    docs = make_documents_df(spark, list(enumerate(map(" ".join, texts))))
    duplicates = passages.find_repeated_passages(docs, min_words).collect()
    removed_positions = {
        (row.doc_id, pos) for row in duplicates for pos in range(row.start, row.end)
    }
    doc_id_by_ngram = {}
    for doc_id, words in enumerate(texts):
        for start in range(len(words) - min_words + 1):
            if any(
                (doc_id, start + offset) not in removed_positions
                for offset in range(min_words)
            ):
                assert (
                    doc_id_by_ngram.setdefault(tuple(words[start:][:min_words]), doc_id)
                    == doc_id
                )
    for row in duplicates:
        words = texts[row.doc_id][row.start : row.end]
        source = texts[row.source_id][row.source_start : row.source_end]
        assert row.source_id < row.doc_id and len(words) >= min_words
        assert (words == source) == (row.similarity == 1)


def test_empty_input_returns_no_rows(spark):
    assert passages.remove_repeated_passages(make_documents_df(spark, [])).isEmpty()


def test_does_not_broadcast_corpus_sized_tables(spark, written_plans):
    text = " ".join(generate_words(3, 60))
    deduplicated = passages.remove_repeated_passages(
        make_documents_df(spark, [(1, text), (2, text)])
    )
    assert sorted(deduplicated.select("doc_id", "text").collect()) == [
        (1, text),
        (2, ""),
    ]
    assert written_plans
    assert (
        sum(
            "Broadcast" in plan
            for plan in [*written_plans, get_physical_plan(deduplicated)]
        )
        == 0
    )
