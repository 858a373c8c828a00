"""Near-duplicate documents by SimHash: texts whose fingerprints differ in only a few bits.

Equal fingerprints are merged before any search, so a group of exact copies costs one entry however
large it is. ``millrace.llm.hamming`` links the distinct fingerprints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lower,
    lpad,
    row_number,
    struct,
    to_json,
)
from xxhash import xxh64_intdigest

from millrace.llm.documents import document_key, select_id_and_text, unique_column_name
from millrace.llm.hamming import FINGERPRINT_BITS, find_spanning_edges
from millrace.llm.tasks import Batches, map_batches, split_batches, staged, materialize
from millrace.operators.graph import connected_components
from millrace.sinks.catalog import identifier

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bits that are set in the XXH64 of over half a text's shingles.

    A to Z are lower-cased and words are split at ASCII white space. Repeated shingles all count. A
    text of fewer words is one shingle, and a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[step:] for step in range(width))))
    hashes = np.array([xxh64_intdigest(shingle, SEED) for shingle in shingles], ">u8")
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return int.from_bytes(np.packbits(votes > len(hashes) // 2).tobytes())


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row.

    Fingerprints within ``max_distance`` bits are linked, and ``component_id`` is the smallest id
    that can be reached over links. Null and empty texts have fingerprint zero and link like any
    other. Repeated rows keep their own rows. A row without an id links others but names no group.
    """
    digits = lower(lpad(F.hex("fingerprint"), FINGERPRINT_BITS // 4, "0")).alias(
        "fingerprint"
    )
    prints = materialize(_fingerprint_documents(docs, shingle_words), "fingerprints")
    return prints.join(
        _select_representatives(prints, max_distance), "fingerprint"
    ).select("doc.doc_id", digits, col("keeper.doc_id").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row of each group, with all its columns: the one with the smallest id.

    Null ids come last. Ties go by the hash of the text, and then by the other columns.
    """
    key = unique_column_name(docs, "doc")
    place = unique_column_name(docs, "place")
    groups = _select_representatives(
        _fingerprint_documents(docs, shingle_words), max_distance
    )
    keepers = groups.select(col("keeper").alias(key)).distinct()
    rest = [identifier(name) for name in docs.columns if name != "text"]
    among_repeats = Window.partitionBy(key).orderBy(to_json(struct(*rest)))
    # With keys of exactly one type, the window and the join share a single shuffle of the texts.
    return (
        docs.withColumn(key, document_key().cast(keepers.schema[key].dataType))
        .withColumn(place, row_number().over(among_repeats))
        .filter(col(place) == 1)
        .join(keepers, key)
        .drop(key, place)
    )


def _select_representatives(prints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with the first document of its group, as ``keeper``."""
    ranked = struct(isnull("doc.doc_id").alias("is_nameless"), "doc")
    with staged(
        prints.groupBy("fingerprint").agg(F.min(ranked).alias("first")), "prints"
    ) as nodes:
        with staged(
            find_spanning_edges(nodes.select("fingerprint"), max_distance), "links"
        ) as links:
            roots = connected_components(links).toDF("fingerprint", "root")
        root = coalesce("root", "fingerprint")
        members = nodes.join(roots, "fingerprint", "left").withColumn("root", root)
        # Against a stored table, the join can be split where a large group inflates it.
        with staged(
            members.groupBy("root").agg(F.min("first").alias("best")), "firsts"
        ) as firsts:
            keeper = col("best.doc").alias("keeper")
            return materialize(
                members.join(firsts, "root").select("fingerprint", keeper), "groups"
            )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    def work(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            values = np.array(
                [compute_fingerprint(text, shingle_words) for text in texts], np.uint64
            )
            yield pa.record_batch(
                {"doc": batch["doc"], "fingerprint": values.view(np.int64)}
            )

    rows = select_id_and_text(docs).select(document_key().alias("doc"), "text")
    return map_batches(
        rows, work, "doc struct<doc_id: long, variant: int>, fingerprint long"
    )
