"""Test that frequent lines cause neither quadratic candidate pairs nor missed passages."""

import random

import numpy as np
import pytest

from millrace.llm import passages, stand_ins, tasks
from tests.llm.corpus import make_documents_df, generate_words
from tests.llm.test_passages import (
    generate_edited_copies,
    make_prefixed_words,
    find_missed_duplicates,
)


def test_frequent_line_within_rare_text_keeps_candidate_pairs_bounded(
    spark, monkeypatch
):
    texts = [
        generate_words(2 * n + 1, 25)
        + generate_words(0, 21)
        + generate_words(2 * n + 2, 25)
        for n in range(300)
    ]
    texts += [
        make_prefixed_words(f"a{n}-", 25)
        + generate_words(999, 35)
        + make_prefixed_words(f"b{n}-", 25)
        for n in range(300)
    ]
    original_write = tasks._write
    candidate_counts = []

    def write_and_count(df, path):
        written_df = original_write(df, path)
        if {"doc_id", "source_id"} <= set(written_df.columns):
            candidate_counts.append(written_df.count())
            assert candidate_counts[-1] <= 10 * len(texts)
        return written_df

    monkeypatch.setattr(tasks, "_write", write_and_count)
    docs_df = make_documents_df(spark, list(enumerate(map(" ".join, texts))))
    assert passages.find_repeated_passages(docs_df).isEmpty() and candidate_counts


def test_finds_duplicate_when_all_seeds_are_frequent(spark):
    groups = []
    for group_idx, (passage, copy) in enumerate(generate_edited_copies()[::4]):
        lines = [
            passage[start : start + 30] for start in range(0, len(passage) - 15, 15)
        ]
        distractors = [
            make_prefixed_words(f"a{group_idx}-{doc_idx}-", 12)
            + line
            + make_prefixed_words(f"b{group_idx}-{doc_idx}-", 12)
            for doc_idx, line in enumerate(lines * (stand_ins.RARE_DOC_FREQUENCY + 4))
        ]
        groups.append([*distractors, passage, copy])
    assert find_missed_duplicates(spark, groups) == []


@pytest.mark.parametrize("min_words, min_similarity", [(50, 0.8), (12, 0.8), (20, 1.0)])
def test_substitute_ngrams_exceed_edit_budget_in_every_span_with_pruned_seed(
    min_words, min_similarity
):
    rng = random.Random(min_words)
    segment_ids = np.repeat(range(4), [300, 5, 120, 400])
    doc_freqs = np.zeros((3, len(segment_ids)), np.uint32)
    for (row, pos), _ in np.ndenumerate(doc_freqs):
        if pos + row < len(segment_ids) and segment_ids[pos + row] == segment_ids[pos]:
            doc_freqs[row, pos] = (
                500 if pos % 200 < 60 else rng.choice([2, 9, 40, 500][: 4 - row])
            )
    probes = np.flatnonzero(doc_freqs[2])[::7]
    is_chosen, is_needed = stand_ins.choose_substitute_ngrams(
        segment_ids,
        doc_freqs,
        probes,
        np.full(len(probes), 500),
        min_words,
        min_similarity,
    )
    assert 0 < is_needed.sum() < len(probes)
    pruned_probes = set(probes[~is_needed].tolist())
    for start in range(len(segment_ids)):
        # For each span length, the maximum edit cost of breaking non-overlapping chosen n-grams.
        costs, has_probe = [0], False
        for end in range(start + 1, min(start + 2 * min_words, len(segment_ids)) + 1):
            ngram_sizes = [
                n for n in (1, 2, 3) if end - n >= start and is_chosen[n - 1, end - n]
            ]
            candidate_costs = [
                costs[-n] + (min_similarity if n > 1 else 1) for n in ngram_sizes
            ]
            costs.append(max([costs[-1], *candidate_costs]))
            has_probe |= end - 3 >= start and end - 3 in pruned_probes
            if (
                has_probe
                and end - start >= min_words
                and segment_ids[start] == segment_ids[end - 1]
            ):
                assert costs[-1] > (1 - min_similarity) * (end - start) + 1e-9
