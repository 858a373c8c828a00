"""Quality filtering: does a text look more like trusted text than like the raw corpus?

Words and word pairs are hashed into buckets, and one multinomial over the buckets is counted from
the trusted texts and one from the whole corpus, as in Xie et al., "Data Selection for Language
Models via Importance Resampling" (2023). A document's score is the mean log-likelihood ratio of
its n-grams. It is held against a fixed threshold instead of being resampled, so the verdict is the
same in every run. Everything here is a built-in expression, and no text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    concat_ws,
    count_if,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from millrace.llm.documents import select_id_and_text, text_or_empty
from millrace.llm.expressions import (
    let,
    long_array,
    map_sliding_windows,
    join_words,
    total,
)
from millrace.operators.groups import broadcast_if_small

BUCKET_BITS = 16
SMOOTHING = 16.0
MIN_SCORE = -0.1

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Ratios are summed as integers, in millionths.
_FIXED_POINT_SCALE = 1_000_000


@dataclass(frozen=True)
class LikelihoodRatioModel:
    """Per bucket, the logarithm of its trusted over its raw probability, in millionths."""

    weights: tuple[int, ...] = field(repr=False)

    @classmethod
    def fit(
        cls,
        trusted: DataFrame,
        corpus: DataFrame,
        bucket_bits: int = BUCKET_BITS,
        smoothing: float = SMOOTHING,
    ) -> LikelihoodRatioModel:
        """Count every n-gram of both sets of texts. One row per bucket is collected.

        The raw counts are scaled to the trusted total, and then both get ``smoothing`` added. So a
        bucket too rare to tell weighs about nothing, and without trusted text all weights are 0.
        """
        buckets = 2**bucket_bits
        counts = (
            _explode_ngram_buckets(trusted, buckets, is_trusted=True)
            .union(_explode_ngram_buckets(corpus, buckets, is_trusted=False))
            .groupBy("bucket")
            .agg(count_if("is_trusted"), count_if(~col("is_trusted")))
            .collect()
        )
        scale = sum(row[1] for row in counts) / max(1, sum(row[2] for row in counts))
        weights = [0] * buckets
        for bucket, in_trusted, in_corpus in counts:
            ratio = (in_trusted + smoothing) / (in_corpus * scale + smoothing)
            weights[bucket] = round(_FIXED_POINT_SCALE * math.log(ratio))
        return cls(tuple(weights))

    def score(self, word_hashes: Column) -> Column:
        """The mean weight of a text's n-grams, or 0 if it has none."""
        weights = long_array(self.weights)
        buckets = len(self.weights)

        def weigh(word: Column, following: Column) -> Column:
            single, pair = _ngram_buckets(word, following, buckets)
            return weights[single] + zeroifnull(weights[pair])

        summed = total(_zip_with_lead(word_hashes, 1, weigh))
        return summed / greatest(lit(1), 2 * size(word_hashes) - 1) / _FIXED_POINT_SCALE


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Select the documents that a row of ``labels`` marks with ``quality`` 1."""
    trusted_ids = labels.filter(col("quality") == 1).select("doc_id")
    return select_id_and_text(docs).join(
        broadcast_if_small(trusted_ids), "doc_id", "left_semi"
    )


def assess_quality(
    docs: DataFrame, model: LikelihoodRatioModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id`` and these measures for each row. Words are split at ASCII white space.

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of ``#*$%&|<>``)
    - ``n_dup_lines``: lines with a word that equal an earlier line
    - ``n_repeat_words``: words inside an 8-word window that occurs twice or more in the text
    - ``base_failed``: under 20 words, or over 30% of them repeated
    - ``kept``: not ``base_failed``, and ``score`` is at least ``min_score``

    A null or empty text has zeros and fails. Repeated rows and null ids keep their own rows.
    """
    return select_id_and_text(docs).select(
        "doc_id", inline(array(_build_assessment(model, min_score)))
    )


def filter_by_quality(
    docs: DataFrame, model: LikelihoodRatioModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows that ``assess`` keeps, with all their columns."""
    return docs.filter(_build_assessment(model, min_score)["kept"])


def _build_assessment(model: LikelihoodRatioModel, min_score: float) -> Column:
    text = text_or_empty()

    def measure(words: Column, hashes: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words, hashes),
        }
        longs = (count.cast("long").alias(name) for name, count in counts.items())
        return struct(*longs, model.score(hashes).alias("score"))

    def decide(found: Column) -> Column:
        words = found["n_words"]
        repeated = found["n_repeat_words"]
        failed = (words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words)
        return (
            found.dropFields("score")
            .withField("base_failed", failed)
            .withField("kept", ~failed & (found["score"] >= min_score))
            .withField("score", found["score"])
        )

    measures = let(
        _words(text), lambda words: let(_hash_words(words), lambda h: measure(words, h))
    )
    return let(measures, decide)


def _words(text: Column) -> Column:
    # Splitting at one plain character needs no regular expression per word.
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _hash_words(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _zip_with_lead(
    items: Column, distance: int, combine: Callable[..., Column]
) -> Column:
    """Combine each item with the one ``distance`` places on, which is null beyond the end."""
    return zip_with(items, F.slice(items, distance + 1, size(items)), combine)


def _ngram_buckets(word: Column, following: Column, buckets: int) -> list[Column]:
    """Return the bucket of a word and of the pair that it begins, from the two words' hashes."""
    pair = shiftright(word, 32).bitwiseXOR(following)
    return [ngram.bitwiseAND(buckets - 1) for ngram in (word, pair)]


def _explode_ngram_buckets(
    docs: DataFrame, buckets: int, is_trusted: bool
) -> DataFrame:
    following = get("words", col("place") + 1)
    hashes = xxhash64("word"), when(following.isNotNull(), xxhash64(following))
    return (
        docs.select(explode(array(_words(text_or_empty()))).alias("words"))
        .select("words", posexplode("words").alias("place", "word"))
        .select(stack(lit(2), *_ngram_buckets(*hashes, buckets)).alias("bucket"))
        .dropna()
        .withColumn("is_trusted", lit(is_trusted))
    )


def _count_duplicates(items: Column) -> Column:
    """Count the items that equal an earlier one."""
    return let(items, lambda each: size(each) - size(array_distinct(each)))


def _count_duplicate_lines(text: Column) -> Column:
    return _count_duplicates(
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    )


def _hash_windows(hashes: Column, width: int) -> Column:
    """Hash each window of ``width`` words from the hashes of its two halves."""
    if width == 1:
        return hashes
    step = width // 2

    def joined(halves: Column) -> Column:
        mixed = _zip_with_lead(
            halves, step, lambda a, b: shiftleft(a, step).bitwiseXOR(b)
        )
        return F.slice(mixed, 1, greatest(size(halves) - step, lit(0)))

    return let(_hash_windows(hashes, width - step), joined)


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count exactly, by sorting the windows. Texts whose window hashes all differ need no sort."""
    width = REPEAT_WINDOW

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            before = get(ordered, place - 1)
            after = get(ordered, place + 1)
            return (window["words"] == before["words"]) | (
                window["words"] == after["words"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        return total(
            transform(starts, lambda at, k: least(get(starts, k + 1) - at, lit(width)))
        )

    def window(start: Column) -> Column:
        return struct(
            join_words(words, start, width).alias("words"), start.alias("start")
        )

    exact = let(
        let(sort_array(map_sliding_windows(words, width, window)), repeated_starts),
        covered,
    )
    return when(_count_duplicates(_hash_windows(hashes, width)) > 0, exact).otherwise(0)
