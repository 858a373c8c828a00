"""Test the toxicity model with gradient checks and held-out accuracy. The insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from millrace.llm import recurrent, toxicity
from millrace.llm.queries import is_held_out, fit_toxicity_model
from millrace.llm.word_inputs import TokenizedTexts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_words,
    generate_text,
)
from tests.support import make_df, collect_sorted

INSULTS = ["grobnak", "grobnaks", "grobnaker", "Zurfle", "plonkhead!"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(seed, insults=INSULTS):
    rng = random.Random(seed)
    words = generate_words(seed, 120)
    for pos in rng.sample(range(120), 4):
        words[pos] = rng.choice(insults)
    return " ".join(words)


ROWS = [
    (n, generate_text(n, 120) if n % 4 else generate_toxic_text(n))
    for n in range(100, 700)
]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 4 == 0)) for n, _ in ROWS] + [
        (1, 0),
        (7, None),
        (None, 1),
        (100, 1),
    ]
    # Flip the held-out labels so that leaking them into training hurts accuracy.
    corrupted_label = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = make_df(spark, labels, LABELS_SCHEMA).withColumn(
        "toxic", corrupted_label
    )
    return fit_toxicity_model(
        make_documents_df(spark, ROWS + EDGE_CASE_ROWS), labels_df
    )


def test_all_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = recurrent.init_weights(3, 2, rng)
    weights = {
        name: rng.normal(size=values.shape) for name, values in initial_weights.items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    d_logits = rng.normal(size=4)
    logits, backward = recurrent.forward(weights, inputs)
    gradients, d_inputs = backward(d_logits)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[n], gradients[n]) for n in weights),
    ]:
        for idx in np.ndindex(values.shape):
            values[idx] += 1e-7
            numerical_gradient = (
                (recurrent.forward(weights, inputs)[0] - logits) @ d_logits / 1e-7
            )
            values[idx] -= 1e-7
            assert gradient[idx] == pytest.approx(numerical_gradient, abs=1e-5)


@pytest.mark.parametrize("count", [0, 1, 32, 33, 56, 57, 500])
def test_overlapping_windows_cover_every_word(count):
    windows = toxicity.TextWindows.of(
        TokenizedTexts.of(pa.array([" ".join(map(str, range(count)))]))
    )
    words = windows.words(np.arange(len(windows.starts)))
    assert set(words.ravel()) - {-1} == set(range(count))
    assert (words[toxicity.STRIDE :, :-1] == words[: -toxicity.STRIDE, 1:]).all()


def test_held_out_accuracy(spark, model):
    scores = (
        toxicity.score_toxicity(make_documents_df(spark, ROWS), model)
        .filter(is_held_out())
        .collect()
    )
    assert np.mean([row.predicted == (row.doc_id % 4 == 0) for row in scores]) >= 0.98


def test_detects_unseen_word_forms_and_toxicity_at_end_of_long_text(model):
    long_text = generate_text(1, 50_000)
    texts = [
        generate_toxic_text(1, ["GROBNAKERS", "plonkheads"]),
        f"{long_text} {generate_toxic_text(2)}",
        long_text,
    ]
    assert (model.probabilities(pa.array(texts)) >= 0.5).tolist() == [True, True, False]


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS + ROWS[:1])
    scores = toxicity.score_toxicity(docs_df, model).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score <= 1 for row in scores
    )
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sort_rows(collect_sorted(filtered_df, "doc_id", "text")) == sort_rows(
        EDGE_CASE_ROWS
    )


def test_training_sample_is_bounded_deduplicated_and_independent_of_partitioning(spark):
    rows = ROWS + [(n, ROWS[0][1]) for n in range(1000, 2000, 4)]
    docs_df = make_documents_df(spark, rows, clashing=False)
    labels_df = make_df(spark, [(n, int(n % 4 == 0)) for n, _ in rows], LABELS_SCHEMA)
    toxic, clean = toxicity._sample_training_texts(docs_df, labels_df, 30, 10**6)
    assert (len(toxic.unique()), len(clean.unique())) == (10, 20)
    capped_toxic, _ = toxicity._sample_training_texts(
        docs_df.coalesce(1), labels_df, 30, 3 * 3000
    )
    assert (
        capped_toxic == toxic[: len(capped_toxic)]
        and 2000 < len("".join(capped_toxic.to_pylist()).encode()) <= 3000
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_model_fit_without_labels_drops_no_rows(spark, rows):
    docs_df = make_documents_df(spark, rows)
    untrained_model = toxicity.ToxicityModel.fit(
        docs_df, make_df(spark, [], LABELS_SCHEMA)
    )
    assert toxicity.drop_toxic(docs_df, untrained_model).count() == len(rows)
