"""Toxicity scoring with a recurrent network applied to sliding windows over each text.

Each window's word and character features go through a bidirectional GRU with attention pooling. A
text's logit is the mean of its top three window logits, so that toxic content is not diluted in a
long text and a single word does not cause a false positive. The network is trained on a bounded
sample of labelled texts. It is about 1 MB and is shipped to the executors, so scoring needs no
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length, xxhash64

from millrace.llm import recurrent
from millrace.llm.arrays import lengths_to_offsets, parent_indices, ranges
from millrace.llm.documents import document_key, select_id_and_text
from millrace.llm.tasks import configure_python_tasks, split_batches, staged
from millrace.llm.word_inputs import HALF_WINDOW, TokenizedTexts, Vocabulary

SAMPLE_TEXTS = 6000
SAMPLE_BYTES = 24 * 1024**2
THRESHOLD = 0.5

WINDOW_WORDS, STRIDE = 32, 24
TOP_WINDOWS = 3
HIDDEN = 12

_TOXIC_SHARE = 1 / 3
_PHASES = 2
_STEPS_PER_PHASE = 150
_TEXTS_PER_STEP = 48
_NETWORK_RATE, _EMBEDDING_RATE = 0.02, 0.5
_WINDOW_BATCH_SIZE = 512
_TOKENIZE_BATCH_BYTES = 1024**2


@dataclass(frozen=True)
class TextWindows:
    """Sliding windows over a batch of texts. Final windows and empty texts are padded."""

    texts: TokenizedTexts
    firsts: np.ndarray
    text: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: TokenizedTexts) -> TextWindows:
        window_counts = (np.diff(texts.offsets) - WINDOW_WORDS + STRIDE - 1).clip(
            0
        ) // STRIDE + 1
        text_indices = parent_indices(window_counts)
        starts = texts.offsets[text_indices] + STRIDE * ranges(0, window_counts)
        return cls(texts, lengths_to_offsets(window_counts), text_indices, starts)

    def words(self, window_indices: np.ndarray) -> np.ndarray:
        """Return word IDs with shape (time steps, windows), using -1 for padding."""
        positions = self.starts[window_indices] + np.arange(WINDOW_WORDS)[:, None]
        in_bounds = positions < self.texts.offsets[self.text[window_indices] + 1]
        word_ids = np.full(positions.shape, -1)
        word_ids[in_bounds] = self.texts.words[positions[in_bounds]]
        return word_ids

    def inputs(self, vocabulary: Vocabulary) -> Iterator[np.ndarray]:
        """Yield the network inputs for all windows, in batches."""
        for start in range(0, len(self.starts), _WINDOW_BATCH_SIZE):
            word_ids = self.words(
                np.arange(start, min(start + _WINDOW_BATCH_SIZE, len(self.starts)))
            )
            encoded = pa.array(
                word_ids.ravel(), mask=word_ids.ravel() < 0
            ).dictionary_encode()
            vectors = vocabulary.embed(self.texts, encoded.dictionary.to_numpy())
            indices = encoded.indices.fill_null(-1).to_numpy().reshape(word_ids.shape)
            yield np.pad(vectors, [(0, 1), (0, 0)])[indices].mT

    def highest(self, logits: np.ndarray) -> np.ndarray:
        """Return each text's top window indices. Short texts repeat their top half of windows."""
        ranks = np.arange(TOP_WINDOWS) % ((np.diff(self.firsts)[:, None] + 1) // 2)
        return np.lexsort((-logits, self.text))[self.firsts[:-1, None] + ranks]


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    weights: recurrent.Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_texts: int = SAMPLE_TEXTS,
        sample_bytes: int = SAMPLE_BYTES,
        seed: int = 0,
    ) -> ToxicityModel:
        """Train a model to predict ``labels.toxic`` from the text alone.

        The sample has at most ``sample_texts`` whole texts and ``sample_bytes`` bytes, with a third
        of each limit reserved for toxic texts. Sampling is hash-based, so it does not depend on
        partitioning. Duplicate texts count once, as toxic if any copy is labelled toxic. Null
        labels and ids are ignored. Without toxic examples, the model flags nothing as toxic.
        """
        toxic, clean = _sample_training_texts(
            select_id_and_text(docs), labels, sample_texts, sample_bytes
        )
        rng = np.random.default_rng(seed)
        vocabulary = Vocabulary.fit(
            _tokenize_batches(toxic), _tokenize_batches(clean), rng
        )
        model = cls(vocabulary, recurrent.init_weights(2 * HALF_WINDOW, HIDDEN, rng))
        # Add an empty text, which is never toxic, to guarantee at least one negative example.
        texts = pa.concat_arrays([toxic, clean, pa.array([""], clean.type)])
        tokenized = TokenizedTexts.concatenate(
            [vocabulary.restrict(batch) for batch in _tokenize_batches(texts)]
        )
        model._train(TextWindows.of(tokenized), np.arange(len(texts)) < len(toxic), rng)
        return model

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        scores = [np.zeros(0)]
        for batch in _tokenize_batches(texts):
            windows = TextWindows.of(self.vocabulary.restrict(batch))
            logits = self._logits(windows).astype(np.float64)
            scores.append(
                recurrent.sigmoid(logits[windows.highest(logits)].mean(axis=1))
            )
        return np.concatenate(scores)

    def _logits(self, windows: TextWindows) -> np.ndarray:
        batches = windows.inputs(self.vocabulary)
        return np.concatenate(
            [recurrent.forward(self.weights, batch)[0] for batch in batches]
        )

    def _train(
        self, windows: TextWindows, is_toxic: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Alternate between selecting each text's top windows and minimizing the log loss on them.

        The first selection uses the feature scores that the embeddings are initialized with.
        """
        optimizer = recurrent.Adam(self.weights)
        total_steps = _PHASES * _STEPS_PER_PHASE
        initial_scores = [
            (x[:, ::HALF_WINDOW] ** 2).sum(axis=(0, 1))
            for x in windows.inputs(self.vocabulary)
        ]
        for step in range(total_steps):
            if step % _STEPS_PER_PHASE == 0:
                top_windows = windows.highest(
                    self._logits(windows) if step else np.concatenate(initial_scores)
                )
            batch = rng.integers(len(is_toxic), size=_TEXTS_PER_STEP)
            word_ids = windows.words(top_windows[batch].ravel())
            word_mask = word_ids >= 0
            inputs = np.zeros((*word_ids.shape, 2 * HALF_WINDOW), np.float32)
            inputs[word_mask] = self.vocabulary.embed(
                windows.texts, word_ids[word_mask]
            )
            logits, backward = recurrent.forward(self.weights, inputs.mT)
            errors = (
                recurrent.sigmoid(logits.reshape(-1, TOP_WINDOWS).mean(1))
                - is_toxic[batch]
            )
            gradients, d_inputs = backward(errors.repeat(TOP_WINDOWS) / len(logits))
            decay = 1 - step / total_steps
            optimizer.step(gradients, decay * _NETWORK_RATE)
            updates = -decay * _EMBEDDING_RATE * d_inputs.mT[word_mask]
            self.vocabulary.descend(windows.texts, word_ids[word_mask], updates)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if score >= 0.5) for each row.

    A null or empty text is scored as one window of padding. Duplicate rows and null ids are kept.
    """
    scored = select_id_and_text(docs).select(
        "doc_id", _toxicity_score(docs, model).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, with all their columns."""
    return docs.filter(_toxicity_score(docs, model) < threshold)


def _toxicity_score(docs: DataFrame, model: ToxicityModel) -> Column:
    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts))

    configure_python_tasks(docs.sparkSession)
    return toxicity("text")


def _tokenize_batches(texts: pa.Array) -> Iterator[TokenizedTexts]:
    for batch in split_batches(
        [pa.record_batch({"text": texts})], "text", _TOKENIZE_BATCH_BYTES
    ):
        yield TokenizedTexts.of(batch["text"])
        pa.default_memory_pool().release_unused()


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> tuple[pa.Array, pa.Array]:
    """Sample toxic and clean texts by hash and size, then collect only the selected texts."""
    doc_metadata = docs.select(
        "doc_id",
        document_key().alias("doc"),
        xxhash64("text").alias("draw"),
        octet_length("text").alias("size"),
    )
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") == 1).alias("is_toxic")
    ).dropna()
    deduplicated = (
        doc_metadata.join(valid_labels.distinct(), "doc_id")
        .groupBy("draw", "size")
        .agg(F.max("is_toxic").alias("is_toxic"), F.min("doc").alias("doc"))
    )
    samples = []
    with staged(deduplicated, "labelled") as labelled:
        for is_toxic, fraction in ((True, _TOXIC_SHARE), (False, 1 - _TOXIC_SHARE)):
            is_eligible = (col("is_toxic") == is_toxic) & (
                col("size") <= fraction * max_bytes
            )
            sample = (
                labelled.filter(is_eligible)
                .orderBy("draw")
                .limit(int(fraction * max_texts))
                .toArrow()
            )
            samples.append(
                sample.filter(
                    sample["size"].to_numpy().cumsum() <= fraction * max_bytes
                )
            )
    sampled_keys = docs.sparkSession.createDataFrame(pa.concat_tables(samples))
    texts = (
        docs.select(document_key().alias("doc"), "text")
        .join(broadcast(sampled_keys), "doc")
        .select("draw", "is_toxic", "text")
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    is_toxic = texts["is_toxic"].to_numpy()
    return tuple(
        texts["text"].combine_chunks().filter(mask) for mask in (is_toxic, ~is_toxic)
    )
