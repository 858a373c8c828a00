"""License notice detection using only built-in Spark expressions.

Texts and templates are lowercased and split into 3-word shingles. Each text is split into
overlapping windows, and each template into fragments short enough to fit entirely within some
window of a text that quotes it. Windows and fragments are joined on MinHash band hashes, so the
cost per word is independent of the number of templates. Each candidate template is then verified
with an exact count of how many of its shingles the text contains.
"""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    xxhash64,
)

from millrace.llm.documents import document_key, select_id_and_text
from millrace.llm.expressions import let, long_array, map_sliding_windows, join_words
from millrace.llm.license_notices import NOTICES
from millrace.operators.groups import broadcast_if_small
from millrace.workspace import materialize

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 8
FRAGMENT_SHINGLES = 3
MIN_CONTAINMENT = 0.8
TARGET_RECALL = 0.999
MAX_HASHES = 96

_WINDOW_STRIDE = WINDOW_SHINGLES - FRAGMENT_SHINGLES + 1
_WORD_PATTERN = r"[\p{L}\p{N}]+"


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters that split a MinHash signature into ``bands`` of ``rows`` hashes each."""

    bands: int
    rows: int

    def collision_probability(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    @classmethod
    def guaranteeing(
        cls, similarity: float, recall: float, max_hashes: int = MAX_HASHES
    ) -> LshBanding:
        """Maximize rows per band within ``max_hashes`` while meeting ``recall`` at ``similarity``.

        Recall takes priority: with one row per band, the band count may exceed ``max_hashes``.
        """

        def with_rows(rows: int) -> LshBanding:
            return cls(
                math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)), rows
            )

        best = with_rows(1)
        while (
            candidate := with_rows(best.rows + 1)
        ).bands * candidate.rows <= max_hashes:
            best = candidate
        return best


def jaccard_lower_bound(num_shingles: int, min_containment: float) -> float:
    """Return a Jaccard similarity lower bound for a quoted template's best fragment-window pair."""
    fragment_size = min(num_shingles, FRAGMENT_SHINGLES)
    missing = num_shingles - math.ceil(round(min_containment * num_shingles, 9))
    # A missing shingle affects at most ``fragment_size`` of the overlapping fragments.
    shared = max(
        1,
        fragment_size
        - min(missing, missing * fragment_size // (num_shingles - fragment_size + 1)),
    )
    return shared / (WINDOW_SHINGLES + fragment_size - shared)


def create_templates_df(
    spark: SparkSession, notices: Mapping[str, Sequence[str]] = NOTICES
) -> DataFrame:
    """Convert ``notices`` to a DataFrame with ``license`` and ``template`` columns."""
    rows = [
        struct(lit(name).alias("license"), lit(text).alias("template"))
        for name, texts in notices.items()
        for text in texts
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*rows)))


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return ``doc_id``, ``license``, ``containment`` and ``template`` for each license found.

    ``containment`` is the fraction of the template's distinct shingles present in the text. The
    best template per license is reported, with ties going to the last in sort order. LSH parameters
    are chosen so that a passage with ``min_containment`` of any template is retrieved with
    probability at least ``recall``. Verification removes all false positives.

    Texts without a notice, including null and empty ones, produce no rows. Rows with duplicate or
    null ids are matched independently, then aggregated by id. Templates with fewer than three
    words never match.
    """
    docs = select_id_and_text(docs).select(document_key().alias("doc"), "text")
    templates = templates.select(
        "license", "template", xxhash64("template").alias("template_id")
    )
    template_sizes = (
        templates.select(F.size(_build_shingles(col("template")))).distinct().collect()
    )
    min_similarity = min(
        (
            jaccard_lower_bound(size, min_containment)
            for (size,) in template_sizes
            if size
        ),
        default=FRAGMENT_SHINGLES / WINDOW_SHINGLES,
    )
    candidates = _find_candidates(
        docs, templates, LshBanding.guaranteeing(min_similarity, recall)
    )
    template_shingles = array_distinct(_build_shingles(col("template")))
    text_shingles = _build_shingles(col("text"))
    containment = let(
        template_shingles,
        lambda shingles: F.size(array_intersect(text_shingles, shingles))
        / F.size(shingles),
    )
    return (
        docs.join(candidates, "doc")
        .join(broadcast_if_small(templates), "template_id")
        .select(
            "doc.doc_id",
            "license",
            "template",
            explode(array(containment)).alias("share"),
        )
        .filter(col("share") >= min_containment)
        .groupBy("doc_id", "license")
        .agg(F.max(struct(col("share").alias("containment"), "template")).alias("best"))
        .select("doc_id", "license", "best.*")
    )


def _find_candidates(
    docs: DataFrame, templates: DataFrame, banding: LshBanding
) -> DataFrame:
    """Return the distinct (``doc``, ``template_id``) pairs that share a band hash."""
    fragments = _compute_band_hashes(
        templates, "template_id", "template", FRAGMENT_SHINGLES, 1, banding
    ).distinct()
    windows = _compute_band_hashes(
        docs, "doc", "text", WINDOW_SHINGLES, _WINDOW_STRIDE, banding
    )
    pairs = windows.join(broadcast_if_small(fragments), "band").select(
        "doc", "template_id"
    )
    return broadcast_if_small(materialize(pairs.distinct(), "license-candidates"))


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def _build_shingles(text: Column) -> Column:
    return let(
        _words(text),
        lambda words: map_sliding_windows(
            words, SHINGLE_WORDS, lambda start: join_words(words, start, SHINGLE_WORDS)
        ),
    )


def _compute_band_hashes(
    df: DataFrame,
    key_col: str,
    text_col: str,
    width: int,
    stride: int,
    banding: LshBanding,
) -> DataFrame:
    """Return ``key_col`` and a ``band`` hash for each band of each window of ``width`` shingles.

    Shingles are expanded into columns and bands into rows, so the MinHash computation benefits
    from Spark's code generation.
    """
    hashes = col("hashes")
    num_shingles = F.size("hashes")
    shingle_hashes = transform(
        _build_shingles(col(text_col)), lambda shingle: F.hash(shingle).cast("long")
    )
    starts = sequence(
        lit(0), greatest(num_shingles - width + stride - 1, lit(0)), lit(stride)
    )
    shingle_exprs = [
        hashes[least(col("start") + offset, num_shingles - 1)].alias(
            f"shingle_{offset}"
        )
        for offset in range(width)
    ]
    bands_df = (
        df.select(key_col, explode(array(shingle_hashes)).alias("hashes"))
        .filter(num_shingles > 0)
        .select(key_col, hashes, explode(starts).alias("start"))
        .select(key_col, *shingle_exprs)
        .select("*", explode(long_array(range(banding.bands))).alias("number"))
    )
    shingle_cols = [col(f"shingle_{offset}") for offset in range(width)]

    def compute_minhash(row: int) -> Column:
        # Multiplying by an odd number permutes the 32-bit values.
        rng = random.Random(row)
        multiplier = long_array(rng.getrandbits(31) | 1 for _ in range(banding.bands))[
            col("number")
        ]
        return least(
            *((shingle * multiplier).bitwiseAND(2**32 - 1) for shingle in shingle_cols)
        )

    return bands_df.select(
        key_col,
        xxhash64("number", *map(compute_minhash, range(banding.rows))).alias("band"),
    )
