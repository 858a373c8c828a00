"""Test quality metrics against a pure Python reference, and filtering of synthetic noisy text."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from millrace.llm import quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    get_physical_plan,
    generate_words,
    generate_text,
    words_of,
)
from tests.support import make_df, collect_sorted

NEUTRAL_MODEL = quality.LikelihoodRatioModel((0,))


def compute_expected_metrics(text):
    words, text = words_of(text), text or ""
    lines = [line for line in text.split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    num_symbols, num_duplicate_lines = sum(map(text.count, "#*$%&|<>")), len(
        lines
    ) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        failed,
        not failed,
    )


def make_numbered_text(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "a ", "b\n", "<é|\r\n", "\n"], k=k))
        for k in range(150)
    ]
    texts += [make_numbered_text(0, 19), make_numbered_text(0, 20), "a " * 8, "a " * 9]
    # Boundary cases: exactly 30% repeated words, then just above that threshold.
    texts += [
        f"{make_numbered_text(0, 85)} {make_numbered_text(0, 15)}",
        f"{make_numbered_text(0, 84)} {make_numbered_text(0, 15)}",
    ]
    rows = EDGE_CASE_ROWS + list(enumerate(texts, 100))
    actual = (
        quality.assess_quality(make_documents_df(spark, rows), NEUTRAL_MODEL)
        .drop("score")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in rows
    )
    assert [compute_expected_metrics(text)[-1] for text in texts[-6:]] == [
        False,
        True,
        False,
        False,
        True,
        False,
    ]


def test_score_is_mean_log_likelihood_ratio_of_unigrams_and_bigrams(spark):
    def ngrams(text):
        return [*text.split(), *zip(text.split(), text.split()[1:])]

    rows = list(enumerate(["a b a c", "a b d", "d d d e", ""]))
    docs = make_documents_df(spark, rows)
    model = quality.LikelihoodRatioModel.fit(
        docs.filter("doc_id < 2"), docs, smoothing=0.5
    )
    trusted_counts, raw_counts = (
        Counter(g for _, t in subset for g in ngrams(t)) for subset in (rows[:2], rows)
    )
    scale = trusted_counts.total() / raw_counts.total()
    for (_, text), (_, score) in zip(
        rows, collect_sorted(quality.assess_quality(docs, model), "doc_id", "score")
    ):
        log_ratios = [
            math.log((trusted_counts[g] + 0.5) / (raw_counts[g] * scale + 0.5))
            for g in ngrams(text)
        ]
        assert score == pytest.approx(
            sum(log_ratios) / max(1, len(log_ratios)), abs=1e-5
        )


def test_filter_drops_noisy_text_and_keeps_unlabelled_clean_text(spark):
    clean_rows = [(n, generate_text(n, 150)) for n in range(200)]
    noisy_rows = [
        (n, [" | ", "$$$ "][n % 2].join(generate_words(n, 150)))
        for n in range(200, 240)
    ]
    docs = make_documents_df(spark, clean_rows + noisy_rows + EDGE_CASE_ROWS[:3])
    labels = [(n, 1) for n in range(10, 90)] + [
        (10, 1),
        (200, 0),
        (201, None),
        (None, 1),
    ]
    trusted = quality.select_trusted_documents(
        docs, make_df(spark, labels, "doc_id bigint, quality int")
    )
    assert trusted.count() == 80
    filtered = quality.filter_by_quality(
        docs, quality.LikelihoodRatioModel.fit(trusted, docs)
    )
    assert (
        filtered.columns == docs.columns
        and collect_sorted(filtered, "doc_id", "text") == clean_rows
    )
    assert not any(
        node in get_physical_plan(filtered)
        for node in ("Python", "Arrow", "hashpartitioning")
    )


def test_falls_back_to_base_rules_without_trusted_documents(spark):
    empty_df = make_documents_df(spark, [])
    docs = make_documents_df(spark, [(1, generate_text(1, 30)), (2, "short")])
    model = quality.LikelihoodRatioModel.fit(empty_df, docs)
    assert collect_sorted(quality.assess_quality(docs, model), "kept", "score") == [
        (False, 0.0),
        (True, 0.0),
    ]
    assert quality.assess_quality(
        empty_df, quality.LikelihoodRatioModel.fit(empty_df, empty_df)
    ).isEmpty()


def test_filtering_on_kept_column_does_not_recompute_metrics(spark):
    filtered = quality.assess_quality(
        make_documents_df(spark, EDGE_CASE_ROWS), NEUTRAL_MODEL
    ).filter(col("kept"))
    assert get_physical_plan(filtered).count("regexp_extract_all") == 1
