"""Test that runs of a repeated word cause neither quadratic candidate pairs nor missed passages.

All texts and their corrupted variants are synthetic.
"""

import random

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import chaining, passages, stand_ins, stutters, tasks, words
from millrace.llm.packs import DocumentPack
from tests.llm.corpus import make_documents_df
from tests.llm.test_lockstep import LIMITS, make_pack, generate_repetitive_pairs
from tests.llm.test_passages import make_prefixed_words, find_missed_duplicates


def test_shared_repeated_word_keeps_candidate_pairs_bounded(spark, monkeypatch):
    texts = [[f"a{n}"] * 30 + ["on"] * 45 + [f"b{n}"] * 30 for n in range(200)]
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


def test_finds_duplicates_when_many_documents_repeat_the_same_words(spark):
    groups = []
    docs_per_word = stand_ins.RARE_DOC_FREQUENCY + 4
    for group_idx in range(5):
        word_a, word_b, gap = (
            [f"one{group_idx}"],
            [f"two{group_idx}"],
            make_prefixed_words(f"gap{group_idx}-", 10),
        )
        source, copy = [
            (word_a * 25 + word_b * 25, word_a * 25 + word_b * 25),
            (word_a * 25 + gap + word_b * 25, word_a * 25 + word_b * 25),
            (word_a * 25 + word_b * 25, word_a * 25 + gap + word_b * 25),
            (word_a * 23 + gap[:4] + word_a * 23, word_a * 23 + gap[4:8] + word_a * 23),
            (word_a * 48 + gap[:2], word_a * 48 + gap[:2]),
        ][group_idx]
        distractors = [
            word * 24 + make_prefixed_words(f"b{group_idx}-{doc_idx}-", 30)
            for doc_idx, word in enumerate([word_a, word_b] * docs_per_word)
        ]
        groups.append([*distractors, source, copy])
    assert find_missed_duplicates(spark, groups) == []


def has_matching_step(pair, start, source_start, limits):
    docs = pa.table(make_pack(*pair).docs).append_column(
        "starts", [[[start], [source_start]]]
    )
    pack = DocumentPack(docs.append_column("probes", [[[start], []]]))
    transitions = stutters.extract_transitions(pack, 1, *limits).to_pylist()
    probe_keys = {row["step"] for row in transitions if row["is_sought"]}
    return any(row["step"] in probe_keys for row in transitions if row["doc_id"] == 1)


def is_match_within_passage(passage, match, text, source):
    start, end, source_start, source_end, edits = passage
    prefixes = text[start : match.start], source[source_start : match.source_start]
    suffixes = text[match.end : end], source[match.source_end : source_end]
    return (
        start <= match.start < match.end <= end
        and source_start <= match.source_start < match.source_end <= source_end
        and sum(chaining.edit_distance(*side, edits) for side in (prefixes, suffixes))
        <= edits
    )


@pytest.mark.parametrize("limits", LIMITS)
def test_repeated_word_seeds_in_a_passage_share_a_transition_with_the_source(limits):
    (min_words, min_similarity), results = limits, []
    for pair in [*generate_repetitive_pairs(40), ([7] * 60, [7] * 55)]:
        text, seeds = pair[0], []
        for chain in chaining.collinear_chains(chaining.find_maximal_matches(*pair, 3)):
            for passage in chaining.align_chain(
                *pair, chain, min_similarity, min_words
            ):
                if (
                    passage.end - passage.start >= min_words
                    and passage.similarity >= min_similarity
                ):
                    contained_matches = (
                        match
                        for match in chain
                        if is_match_within_passage(passage, match, *pair)
                    )
                    seeds += [
                        (x + n, y + n)
                        for x, y, size in contained_matches
                        for n in range(size - 2)
                    ]
        seeds = [(x, y) for x, y in seeds if text[x + 1] in (text[x], text[x + 2])]
        for starts in random.Random(0).sample(seeds, min(len(seeds), 10)):
            results.append(has_matching_step(pair, *starts, limits))
    assert results and all(results)


def test_reversed_transition_does_not_match():
    assert not has_matching_step(
        ([1] * 30 + [2] * 30, [2] * 30 + [1] * 30), 0, 30, (50, 0.8)
    )


@pytest.mark.parametrize("size", [0, 2, 100])
def test_rolling_hash_short_run_path_matches_general_path(size, monkeypatch):
    hashes = words.mix64(np.arange(size, dtype=np.uint64))
    actual = [words.rolling_hashes(hashes, width).tolist() for width in range(1, 8)]
    monkeypatch.setattr(words, "_SHORT_RUN", 0)
    assert actual == [
        words.rolling_hashes(hashes, width).tolist() for width in range(1, 8)
    ]
