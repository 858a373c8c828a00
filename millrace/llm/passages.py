"""Substring deduplication: remove passages that exactly or nearly match an earlier document.

1. Text that overlaps too little with every other document is filtered out
   (``millrace.llm.screening``). All word k-mers of the rest become seeds (``millrace.llm.seeds``).
2. A shuffle matches each occurrence of a seed with its first occurrence. A passage in a million
   documents therefore produces a million document pairs rather than all pairs.
3. The matches of each pair are chained in order, with gap costs (``millrace.llm.chaining``).
4. A join fetches the words around each chain, in short blocks, and the chain is aligned.
5. These steps miss a passage whose seeds first occur in shorter fragments elsewhere. An exact-match
   pass therefore compares every remaining minimum-length n-gram that was not filtered out.
6. Edited passages can be missed for the same reason. Seeds that are still uncut are matched with
   the first document that has them uncut, which resolves a large group of duplicates at once.
7. The remainder is matched with every earlier document. A passage shares many seeds with its
   source, so the most frequent few in each span can be left out of this join without losing recall.
   Rarer nearby words act as proxies for its other frequent seeds (``millrace.llm.stand_ins``).
   A repeated word is joined together with its neighbors (``millrace.llm.stutters``).
   A vectorized prefilter then discards most candidate block pairs (``millrace.llm.lockstep``).

As a result, among documents that share a minimum-length n-gram, at most one keeps any of its words.
Uncut text is aligned with every sufficiently similar earlier text, regardless of what other
documents contain.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from millrace.llm import screening
from millrace.llm.arrays import (
    build_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    parent_indices,
    ranges,
    assign_group_ids,
    find_group_starts,
)
from millrace.llm.chaining import (
    Alignment,
    Match,
    align_chain,
    collinear_chains,
    find_maximal_matches,
    may_align,
    trim_to_candidate_spans,
)
from millrace.llm.documents import document_key, unique_column_name
from millrace.llm.lockstep import align_matches, prefilter_window_pairs
from millrace.llm.packs import DOC_KEY, WORD_ID_DTYPE, PackedCorpus
from millrace.llm.seeds import (
    SOURCE_IS_EARLIER,
    SOURCE_KEY,
    find_unresolved_seeds,
    first_matches,
    intact_runs,
    map_first_matches,
    filter_rare_seeds,
    choose_seed_length,
    extract_seeds,
    extract_uncut_ngrams,
    filter_uncut_seeds,
    add_cut_spans,
)
from millrace.llm.stand_ins import RARE_DOC_FREQUENCY, possible_sources
from millrace.llm.stutters import find_sources_by_transition, list_word_transitions
from millrace.llm.tasks import (
    Batches,
    map_batches,
    split_batches,
    staged,
    materialize,
    rebatch_by_key,
    deduplicate_sorted,
)
from millrace.llm.words import WordSpans
from millrace.session import NO_BROADCAST_SETTINGS, scoped_settings

MIN_WORDS = 50
MIN_SIMILARITY = 0.8
BLOCK_WORDS = 64

# Bytes of words to chain per batch. Kept small because each word can start many matches.
_CHAINED_BYTES = 128 * 1024
_PAIR_KEY = (*DOC_KEY, *SOURCE_KEY)
_PAIR_FIELDS = list(zip(_PAIR_KEY, 2 * (pa.int64(), pa.int32())))
_SPAN_FIELDS = [
    (name, pa.int32()) for name in ("start", "end", "source_start", "source_end")
]
_CHAIN_TYPE = pa.list_(pa.list_(pa.int32()))
_CHAINS_SCHEMA = pa.schema(
    [*_PAIR_FIELDS, *_SPAN_FIELDS, ("matches", pa.list_(_CHAIN_TYPE))]
)
_PASSAGES_SCHEMA = pa.schema(
    [*_PAIR_FIELDS, *_SPAN_FIELDS, ("similarity", pa.float64())]
)


def find_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Find passages of at least ``min_words`` words that also occur in a document with a lower id.

    Words ``start`` to ``end`` (exclusive) of ``doc_id`` align with ``source_start`` to
    ``source_end`` of ``source_id``. ``similarity`` is 1 minus the word-level edit distance per
    word. Words are split on ASCII whitespace and compared exactly. Passages may overlap.
    """
    passages = _find_passages(docs, min_words, min_similarity)
    return passages.drop("variant", "source_variant").distinct()


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    report_in: str | None = None,
) -> DataFrame:
    """Remove repeated passages from ``text``, preserving all rows and columns.

    The first document containing a passage keeps it. If ``report_in`` is set, that column lists the
    removed passages. Null and empty texts, rows with a null id and repeats within a single text are
    left unchanged. Rows with the same id and text count as one document and have the same passages
    removed. Different texts with the same id are ordered by hash.
    """
    key_col = unique_column_name(docs, "doc")
    passages_col = unique_column_name(docs, "found")
    passage = struct("start", "end", "source_id", "similarity")
    passages_by_doc = (
        _find_passages(docs, min_words, min_similarity)
        .groupBy(struct(*DOC_KEY).alias(key_col))
        .agg(sort_array(collect_set(passage)).alias(passages_col))
    )
    report_cols = {report_in: coalesce(passages_col, array())} if report_in else {}
    return (
        docs.withColumn(key_col, document_key())
        .join(passages_by_doc.hint("merge"), key_col, "left")
        .withColumns(
            {"text": _remove_spans(col("text"), col(passages_col)), **report_cols}
        )
        .drop(*({key_col, passages_col} - {report_in}))
    )


def _find_passages(docs: DataFrame, min_words: int, min_similarity: float) -> DataFrame:
    texts = (
        docs.select(document_key().alias("doc"), "text")
        .select("doc.*", "text")
        .dropna()
    )
    thresholds = min_words, min_similarity
    with (
        scoped_settings(docs.sparkSession, NO_BROADCAST_SETTINGS),
        screening.suspects(PackedCorpus.of(texts), *thresholds) as corpus,
    ):
        with staged(_build_chains(corpus, *thresholds), "chains") as chains:
            passages = materialize(
                _align_chains(chains, corpus.rows, *thresholds), "passages"
            )
        cut_corpus = corpus.holding(add_cut_spans(corpus.rows, passages))
        with staged(
            screening.flag_possible_repeats(cut_corpus, *thresholds), "doubts"
        ) as flagged:
            exact_passages = materialize(
                _find_exact_passages(corpus.holding(flagged), min_words),
                "exact-passages",
            )
            return _add_fallback_passages(
                passages.union(exact_passages), corpus.holding(flagged), *thresholds
            )


def _add_fallback_passages(
    passages: DataFrame, corpus: PackedCorpus, *thresholds: float
) -> DataFrame:
    """Add passages in flagged text whose source is not the first document with their seeds."""
    with (
        staged(
            find_unresolved_seeds(corpus, choose_seed_length(*thresholds)),
            "shared-seeds",
        ) as shared_seeds,
        first_matches(shared_seeds) as matches,
        staged(
            filter_uncut_seeds(matches.filter("is_open"), passages), "uncut-seeds"
        ) as uncut_seeds,
    ):
        passages = passages.union(
            _match_first_uncut_docs(uncut_seeds, corpus.rows, *thresholds)
        )
        return passages.union(
            _match_all_candidate_docs(
                filter_uncut_seeds(uncut_seeds, passages),
                shared_seeds,
                corpus,
                *thresholds,
            )
        )


def _match_first_uncut_docs(
    uncut_seeds: DataFrame, texts: DataFrame, *thresholds: float
) -> DataFrame:
    """Find passages by matching each uncut seed with the first document that has it uncut."""
    with staged(_aggregate_seeds_by_doc(uncut_seeds), "uncut-holders") as probes:
        earliest = probes.groupBy("seed").agg(
            F.min(struct(*DOC_KEY, "times", "blocks")).alias("it")
        )
        with staged(earliest.select("seed", "it.*"), "next-holders") as postings:
            return _align_candidates(
                _join_on_seed(probes, postings), texts, *thresholds
            )


def _match_all_candidate_docs(
    uncut_seeds: DataFrame,
    shared_seeds: DataFrame,
    corpus: PackedCorpus,
    min_words: int,
    min_similarity: float,
) -> DataFrame:
    """Find passages by matching the rarer uncut seeds with every candidate source document.

    Every passage contains a span under twice the minimum length that is similar enough on its own.
    """
    thresholds = min_words, min_similarity
    max_skipped = intact_runs(
        choose_seed_length(*thresholds), *thresholds
    ) - _min_seed_matches(*thresholds)
    is_frequent = col("holders") > RARE_DOC_FREQUENCY
    seed_aggs = F.count("*").alias("holders"), bit_xor(xxhash64(*DOC_KEY)).alias(
        "circle"
    )
    with (
        staged(uncut_seeds, "uncut-seeds") as seeds,
        staged(
            _aggregate_seeds_by_doc(shared_seeds.join(seeds, "seed", "left_semi")),
            "holders",
        ) as postings,
        staged(postings.groupBy("seed").agg(*seed_aggs), "counts") as seed_stats,
    ):
        rarer_seeds = filter_rare_seeds(
            seeds.join(seed_stats, "seed"), max_skipped, reach=2 * min_words
        )
        with staged(rarer_seeds, "probes") as probes:
            rare_probes = probes.filter(~is_frequent)
            frequent_probes = probes.filter(is_frequent)
            frequent_seeds = frequent_probes.select("seed", "circle").distinct()
            rare_hits = _join_on_seed(_aggregate_seeds_by_doc(rare_probes), postings)
            occurrences = shared_seeds.join(frequent_seeds, "seed")
            with _find_frequent_seed_pairs(
                frequent_probes, occurrences, rare_hits, corpus, *thresholds
            ) as pairs:
                frequent_hits = _join_on_candidate_pairs(
                    pairs,
                    _aggregate_seeds_by_doc(frequent_probes),
                    postings.join(frequent_seeds, "seed"),
                )
                return _align_candidates(
                    frequent_hits.unionByName(rare_hits), corpus.rows, *thresholds
                )


@contextmanager
def _find_frequent_seed_pairs(
    probes: DataFrame,
    occurrences: DataFrame,
    rare_hits: DataFrame,
    corpus: PackedCorpus,
    *thresholds: float,
) -> Iterator[DataFrame]:
    """Yield the document pairs that may share a passage around one of the frequent ``probes``.

    If all probes of a passage are repetitive (``stutters``), both texts have many such seeds.
    Otherwise another probe finds the pair: a frequent one through its proxy words, or a rare one
    through ``rare_hits``.
    """
    non_repetitive = (seeds.filter("NOT stutters") for seeds in (probes, occurrences))
    repetitive = [seeds.filter("stutters") for seeds in (probes, occurrences)]
    transitions = list_word_transitions(
        *repetitive, corpus.rows, _min_seed_matches(*thresholds), *thresholds
    )
    mixed_pairs = rare_hits.join(repetitive[0], list(DOC_KEY), "left_semi").select(
        *_PAIR_KEY
    )
    with (
        staged(transitions, "steps") as staged_transitions,
        possible_sources(*non_repetitive, corpus, *thresholds) as pairs,
    ):
        yield pairs.union(find_sources_by_transition(staged_transitions)).union(
            mixed_pairs
        ).distinct()


def _min_seed_matches(*thresholds: float) -> int:
    """Return how many of a passage's seeds must match in a join. The fraction affects only cost."""
    return max(1, intact_runs(choose_seed_length(*thresholds), *thresholds) // 3)


def _aggregate_seeds_by_doc(seeds: DataFrame) -> DataFrame:
    """Return one posting per seed and document, with the seed's occurrence count and blocks."""
    blocks = collect_set((col("start") / BLOCK_WORDS).cast("int")).alias("blocks")
    return seeds.groupBy("seed", *DOC_KEY).agg(F.count("*").alias("times"), blocks)


def _join_on_seed(probes: DataFrame, holders: DataFrame) -> DataFrame:
    """Join probes to earlier postings in ``holders``, returning shared seed counts and blocks."""
    sources = holders.select("seed", *DOC_KEY, "times", "blocks")
    sources = sources.toDF("seed", *SOURCE_KEY, "source_times", "source_blocks")
    shared_count = least("times", "source_times").alias("in_common")
    block_sets = array(struct("blocks", "source_blocks")).alias("block_sets")
    return (
        probes.join(sources, "seed")
        .filter(SOURCE_IS_EARLIER)
        .select(*_PAIR_KEY, shared_count, block_sets)
    )


def _join_on_candidate_pairs(
    pairs: DataFrame, probes: DataFrame, holders: DataFrame
) -> DataFrame:
    """Return shared seed counts and blocks for the given ``pairs`` only, one row per pair."""

    def collect_seed_maps(seeds: DataFrame) -> DataFrame:
        entries = collect_list(struct("seed", struct("times", "blocks")))
        return seeds.groupBy(*DOC_KEY).agg(map_from_entries(entries).alias("seeds"))

    def match_entries(_: Column, doc_entry: Column, source_entry: Column) -> Column:
        blocks = struct(
            doc_entry["blocks"].alias("blocks"),
            source_entry["blocks"].alias("source_blocks"),
        )
        count = least(doc_entry["times"], source_entry["times"]).alias("times")
        return when(
            doc_entry.isNotNull() & source_entry.isNotNull(),
            struct(count, blocks.alias("sets")),
        )

    hits = array_compact(
        map_values(map_zip_with("seeds", "source_seeds", match_entries))
    )
    shared_count = aggregate("met.times", lit(0).cast("long"), lambda acc, x: acc + x)
    return (
        pairs.join(
            collect_seed_maps(holders).toDF(*SOURCE_KEY, "source_seeds"),
            list(SOURCE_KEY),
        )
        .join(collect_seed_maps(probes), list(DOC_KEY))
        .select(*_PAIR_KEY, hits.alias("met"))
        .withColumns(
            {"in_common": shared_count, "block_sets": array_distinct("met.sets")}
        )
        .drop("met")
    )


def _align_candidates(
    seed_hits: DataFrame, texts: DataFrame, *thresholds: float
) -> DataFrame:
    """Align the matching blocks of documents that share enough seeds with an earlier document."""
    shared_count = F.sum("in_common").alias("in_common")
    block_sets = array_distinct(flatten(collect_set("block_sets"))).alias("block_sets")
    block_pairs = (
        seed_hits.filter(SOURCE_IS_EARLIER)
        .groupBy(*_PAIR_KEY)
        .agg(shared_count, block_sets)
        .filter(col("in_common") >= _min_seed_matches(*thresholds))
        .select(*_PAIR_KEY, inline("block_sets"))
        .withColumn("block", explode("blocks"))
        .withColumn("source_block", explode("source_blocks"))
        .select(*_PAIR_KEY, "block", "source_block")
        .distinct()
    )
    with (
        staged(block_pairs, "places") as staged_pairs,
        staged(
            _fetch_block_windows(staged_pairs, texts, _alignment_margin(*thresholds)),
            "windows",
        ) as windows,
    ):
        return materialize(
            _drop_nested_passages(_align_blocks(staged_pairs, windows, *thresholds)),
            "further-passages",
        )


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another passage. For equal spans, keep the earliest source."""
    order = (
        "start",
        desc("end"),
        *SOURCE_KEY,
        desc("similarity"),
        "source_start",
        "source_end",
    )
    preceding_rows = (
        Window.partitionBy(*DOC_KEY)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_max_end = passages.withColumn(
        "reached", zeroifnull(F.max("end").over(preceding_rows))
    )
    return with_max_end.filter("end > reached").drop("reached")


def _find_exact_passages(corpus: PackedCorpus, min_words: int) -> DataFrame:
    """Merge exact matches of ``min_words`` words into passages, which need no alignment."""

    def merge_matches(matches: pa.RecordBatch) -> pa.RecordBatch:
        first_rows, pair_ids, merged = _merge_overlaps(matches)
        start, source_start, length = merged.T
        keys = [matches[name].take(first_rows[pair_ids]) for name in _PAIR_KEY]
        span = start, start + length, source_start, source_start + length
        return pa.record_batch(
            [*keys, *span, np.ones(len(pair_ids))], schema=_PASSAGES_SCHEMA
        )

    return map_first_matches(
        corpus,
        lambda pack: extract_uncut_ngrams(pack, min_words),
        merge_matches,
        _PASSAGES_SCHEMA,
    )


def _build_chains(corpus: PackedCorpus, *thresholds: float) -> DataFrame:
    """Chain the matches of each document pair that shares enough seeds to contain a passage."""
    seed_length = choose_seed_length(*thresholds)
    margin = _alignment_margin(*thresholds)
    min_seeds = intact_runs(seed_length, *thresholds)

    def chain_matches(matches: pa.RecordBatch) -> pa.RecordBatch:
        first_rows, pair_ids, merged = _merge_overlaps(matches)
        pair_offsets = np.append(find_group_starts(pair_ids), len(pair_ids))
        has_enough_seeds = (
            np.bincount(pair_ids, merged[:, 2] - seed_length + 1) >= min_seeds
        )
        # Matches that all overlap in the source, such as those of a repeated word, cannot be chained.
        min_source_ends = np.minimum.reduceat(
            merged[:, 1] + merged[:, 2], pair_offsets[:-1]
        )
        all_overlap = (
            np.maximum.reduceat(merged[:, 1], pair_offsets[:-1]) < min_source_ends
        )
        single_indices = np.flatnonzero((has_enough_seeds & all_overlap)[pair_ids])
        chain_pair_ids = []
        sizes = []
        chained = []
        for pair_id in np.flatnonzero(has_enough_seeds & ~all_overlap).tolist():
            pair_matches = map(
                Match._make,
                merged[pair_offsets[pair_id] : pair_offsets[pair_id + 1]].tolist(),
            )
            for chain in collinear_chains(list(pair_matches)):
                chain_pair_ids.append(pair_id)
                sizes.append(len(chain))
                chained += chain
        return _build_chain_batch(
            matches.select(_PAIR_KEY).take(first_rows),
            np.concatenate([pair_ids[single_indices], np.array(chain_pair_ids, int)]),
            np.concatenate([np.ones_like(single_indices), np.array(sizes, int)]),
            np.concatenate(
                [merged[single_indices], np.array(chained, int).reshape(-1, 3)]
            ),
            margin,
        )

    return map_first_matches(
        corpus,
        lambda pack: extract_seeds(pack, *thresholds),
        chain_matches,
        _CHAINS_SCHEMA,
    )


def _build_chain_batch(
    pairs: pa.RecordBatch,
    pair_ids: np.ndarray,
    sizes: np.ndarray,
    matches: np.ndarray,
    margin: int,
) -> pa.RecordBatch:
    """Build a batch of chains, where chain ``i`` has the next ``sizes[i]`` of ``matches``.

    ``pair_ids`` holds each chain's row index in ``pairs``. Chains that need the same word blocks
    share an output row, which takes the span of the first chain.
    """
    offsets = lengths_to_offsets(sizes)
    first = matches[offsets[:-1]]
    last = matches[offsets[1:] - 1]
    spans = np.stack([first[:, :2], last[:, :2] + last[:, 2:]], axis=2).reshape(-1, 4)
    keys = np.column_stack([(spans + 2 * [-margin, margin]) // BLOCK_WORDS, pair_ids])
    order = np.lexsort(keys.T)
    group_starts = find_group_starts(*keys[order].T)
    sorted_matches = matches[ranges(offsets[order], sizes[order])]
    nested = pa.array(sorted_matches.ravel(), pa.int32())
    for counts in (
        np.full(len(sorted_matches), 3),
        sizes[order],
        np.diff(group_starts, append=len(order)),
    ):
        nested = pa.ListArray.from_arrays(lengths_to_offsets(counts), nested)
    key_columns = pairs.take(pair_ids[order[group_starts]]).columns
    return pa.record_batch(
        [*key_columns, *spans[order[group_starts]].T, nested], schema=_CHAINS_SCHEMA
    )


def _merge_overlaps(
    matches: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent matches on the same diagonal.

    Return the first row index of each pair, and each merged match's pair id and ``Match`` fields.
    """
    pair_ids = assign_group_ids(*(matches[name].to_numpy() for name in _PAIR_KEY))
    start, source_start, length = (matches[name].to_numpy() for name in Match._fields)
    position = (assign_group_ids(pair_ids, source_start - start) << 32) + start
    prev_max_end = np.append(-1, np.maximum.accumulate(position + length))[:-1]
    group_starts = np.flatnonzero(position > prev_max_end)
    lengths = np.maximum.reduceat(start + length, group_starts) - start[group_starts]
    merged = np.column_stack([start[group_starts], source_start[group_starts], lengths])
    return find_group_starts(pair_ids), pair_ids[group_starts], merged


def _split_word_blocks(texts: DataFrame) -> DataFrame:
    """Split the hashed ``words`` of each text into blocks of ``BLOCK_WORDS``."""

    def split_partition(batches: Batches) -> Batches:
        for batch in split_batches(batches, "words"):
            data, offsets = flatten_bytes(batch["words"])
            block_bytes = BLOCK_WORDS * WORD_ID_DTYPE.itemsize
            block_counts = (np.diff(offsets) + block_bytes - 1) // block_bytes
            row_ids, block_ids = parent_indices(block_counts), ranges(0, block_counts)
            block_offsets = np.append(
                offsets[row_ids] + block_ids * block_bytes, offsets[-1]
            )
            columns = [
                *(batch[name].take(row_ids) for name in DOC_KEY),
                block_ids,
                build_binary_array(data, block_offsets),
            ]
            yield pa.record_batch(
                columns, names=["text_id", "text_variant", "block", "words"]
            )

    schema = "text_id long, text_variant int, block long, words binary"
    return map_batches(texts.select(*DOC_KEY, "words"), split_partition, schema)


def _join_word_blocks(chains: DataFrame, texts: DataFrame, margin: int) -> DataFrame:
    """Join each chain to the document and source word blocks within ``margin``, one row each."""

    def build_block_keys(is_source: bool) -> Column:
        prefix, (text_id, variant) = (
            ("source_", _PAIR_KEY[2:]) if is_source else ("", DOC_KEY)
        )
        first_block = floor(
            greatest(col(f"{prefix}start") - margin, lit(0)) / BLOCK_WORDS
        )
        last_block = floor((col(f"{prefix}end") + margin) / BLOCK_WORDS)
        text_key = col(text_id).alias("text_id"), col(variant).alias("text_variant")
        return transform(
            sequence(first_block, last_block),
            lambda block: struct(
                lit(is_source).alias("is_source"), *text_key, block.alias("block")
            ),
        )

    block_keys = posexplode(
        concat(build_block_keys(False), build_block_keys(True))
    ).alias("part", "need")
    chain_id = xxhash64(*_PAIR_KEY, "start", "source_start").alias("chain")
    first_row_matches = when(col("part") == 0, col("matches")).alias("matches")
    return (
        chains.select("*", block_keys)
        .select(*_PAIR_KEY, chain_id, "part", "need.*", first_row_matches)
        .join(_split_word_blocks(texts), ["text_id", "text_variant", "block"])
        .drop("text_id", "text_variant")
    )


def _align_chains(chains: DataFrame, texts: DataFrame, *thresholds: float) -> DataFrame:
    """Align the words around each chain."""

    def align_partition(batches: Batches) -> Batches:
        # Duplicate input rows produce duplicate blocks in the join.
        batches = deduplicate_sorted(batches, ("doc_id", "chain", "part"))
        for batch, bounds in rebatch_by_key(batches, ("doc_id", "chain")):
            data, offsets = flatten_bytes(batch["words"])
            side_offsets = np.append(
                find_group_starts(np.asarray(batch["is_source"])), len(batch)
            )
            word_offsets = offsets[side_offsets] // WORD_ID_DTYPE.itemsize
            windows = np.column_stack([word_offsets[:-1], word_offsets[1:]]).reshape(
                -1, 4
            )
            window_starts = (
                batch["block"].to_numpy()[side_offsets[:-1]].reshape(-1, 2)
                * BLOCK_WORDS
            )
            rows = batch.select([*_PAIR_KEY, "matches"]).take(bounds[:-1])
            yield _align_chain_batch(
                rows, data.view(WORD_ID_DTYPE), windows, window_starts, *thresholds
            )

    blocks = _join_word_blocks(
        chains, texts, _alignment_margin(*thresholds)
    ).repartition("doc_id", "chain")
    return map_batches(
        blocks.sortWithinPartitions("doc_id", "chain", "part"),
        align_partition,
        _PASSAGES_SCHEMA,
    )


def _fetch_block_windows(
    block_pairs: DataFrame, texts: DataFrame, margin: int
) -> DataFrame:
    """Return the ``words`` in and around each distinct block, and their ``start`` position."""

    def extract_windows(batches: Batches) -> Batches:
        for batch in split_batches(deduplicate_sorted(batches, DOC_KEY), "words"):
            data, offsets = flatten_bytes(batch["words"])
            words = data.view(WORD_ID_DTYPE)
            offsets = offsets // WORD_ID_DTYPE.itemsize
            row_ids = parent_indices(pc.list_value_length(batch["blocks"]).to_numpy())
            block_ids = batch["blocks"].flatten().to_numpy()
            start = (
                np.maximum(block_ids - math.ceil(margin / BLOCK_WORDS), 0) * BLOCK_WORDS
            )
            end = (block_ids + margin // BLOCK_WORDS + 2) * BLOCK_WORDS
            sizes = np.minimum(end, np.diff(offsets)[row_ids]) - start
            window_words = build_binary_array(
                words[ranges(offsets[row_ids] + start, sizes)],
                lengths_to_offsets(sizes),
            )
            key_columns = {name: batch[name].take(row_ids) for name in DOC_KEY}
            yield pa.record_batch(
                key_columns
                | {"block": block_ids, "start": start, "words": window_words}
            )

    block_keys = (
        block_pairs.select(*DOC_KEY, "block")
        .union(block_pairs.select(*SOURCE_KEY, "source_block"))
        .distinct()
    )
    blocks_by_doc = block_keys.groupBy(*DOC_KEY).agg(
        collect_list("block").alias("blocks")
    )
    schema = "doc_id long, variant int, block int, start int, words binary"
    return map_batches(
        texts.select(*DOC_KEY, "words").join(blocks_by_doc, list(DOC_KEY)),
        extract_windows,
        schema,
    )


def _align_blocks(
    block_pairs: DataFrame, block_windows: DataFrame, *thresholds: float
) -> DataFrame:
    """Find, chain and align all matches between the word windows of each block pair."""

    def flatten_windows(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(
            pa.concat_arrays([rows["words"], rows["source_words"]])
        )
        spans = np.column_stack([offsets[:-1], offsets[1:]]) // WORD_ID_DTYPE.itemsize
        return data.view(WORD_ID_DTYPE), np.hstack(np.split(spans, 2))

    def prefilter_partition(batches: Batches) -> Batches:
        return (
            rows.filter(prefilter_window_pairs(*flatten_windows(rows), *thresholds))
            for rows in batches
        )

    def align_partition(batches: Batches) -> Batches:
        for rows in split_batches(batches, "words", _CHAINED_BYTES):
            words, windows = flatten_windows(rows)
            window_starts = np.column_stack([rows["start"], rows["source_start"]])
            matches = []
            for window, (doc_offset, source_offset) in zip(
                windows, window_starts.tolist()
            ):
                chains = _filter_candidate_chains(
                    *_slice_window_pair(words, window), [], *thresholds
                )
                matches.append(
                    [
                        [(x + doc_offset, y + source_offset, n) for x, y, n in chain]
                        for chain in chains
                    ]
                )
            rows = rows.append_column(
                "matches", pa.array(matches, pa.list_(_CHAIN_TYPE))
            )
            yield _align_chain_batch(rows, words, windows, window_starts, *thresholds)

    source_windows = block_windows.toDF(
        *SOURCE_KEY, "source_block", "source_start", "source_words"
    )
    # One source can match many documents, so join on the document key last to avoid partition skew.
    pairs = block_pairs.join(source_windows, [*SOURCE_KEY, "source_block"]).join(
        block_windows, [*DOC_KEY, "block"]
    )
    # Deduplicate sources with identical words: they yield the same passages, and only the earliest is kept.
    candidates = (
        map_batches(pairs, prefilter_partition, pairs.schema.toDDL())
        .groupBy(*DOC_KEY, "start", "words", "source_words")
        .agg(F.min(struct(*SOURCE_KEY, "source_start")).alias("earliest"))
        .select(*DOC_KEY, "start", "words", "source_words", "earliest.*")
    )
    # Candidates are few but expensive, and can be skewed toward a few blocks. Repartition with an
    # explicit partition count so that AQE does not coalesce the small partitions.
    num_partitions = int(
        block_pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = candidates.repartition(
        num_partitions, *_PAIR_KEY, "start", "source_start"
    )
    return map_batches(repartitioned, align_partition, _PASSAGES_SCHEMA)


def _align_chain_batch(
    rows: pa.RecordBatch,
    words: np.ndarray,
    windows: np.ndarray,
    window_starts: np.ndarray,
    *thresholds: float,
) -> pa.RecordBatch:
    """Align the chains in each row's ``matches``, using a vectorized path for single-match chains.

    Each row has two ``windows``, which are spans of ``words``. ``window_starts`` holds their start
    positions within their documents.
    """
    chains = rows["matches"].flatten()
    shifts = windows[:, ::2] - window_starts
    row_ids = parent_indices(pc.list_value_length(rows["matches"]).to_numpy())
    sizes = pc.list_value_length(chains).to_numpy()
    matches = chains.flatten().flatten().to_numpy().astype(np.int64).reshape(-1, 3)
    matches[:, :2] -= window_starts[np.repeat(row_ids, sizes)]
    chain_offsets = lengths_to_offsets(sizes)
    is_single = sizes == 1

    single_matches = matches[chain_offsets[:-1][is_single]]
    single_row_ids = row_ids[is_single]
    spans = np.repeat(
        single_matches[:, :2] + windows[single_row_ids, ::2], 2, axis=1
    ) + single_matches[:, 2:] * [0, 1, 0, 1]
    single_row_ids, spans, similarity = align_matches(
        words, windows, single_row_ids, spans, *thresholds
    )
    spans -= np.repeat(shifts[single_row_ids], 2, axis=1)
    keys = rows.select(_PAIR_KEY).take(single_row_ids).columns
    single_match_passages = pa.record_batch(
        [*keys, *spans.T, similarity], schema=_PASSAGES_SCHEMA
    )

    chains_by_row = defaultdict(list)
    multi_match_passages = []
    for i in np.flatnonzero(~is_single):
        chains_by_row[row_ids[i]].append(
            list(
                map(
                    Match._make,
                    matches[chain_offsets[i] : chain_offsets[i + 1]].tolist(),
                )
            )
        )
    for pair, (i, row_chains) in zip(
        _iter_row_tuples(rows, np.fromiter(chains_by_row, int), _PAIR_KEY),
        chains_by_row.items(),
    ):
        doc_offset, source_offset = window_starts[i].tolist()
        for passage in _iter_alignments(
            *_slice_window_pair(words, windows[i]), row_chains, *thresholds
        ):
            span = (
                bound + shift
                for bound, shift in zip(
                    passage, (doc_offset, doc_offset, source_offset, source_offset)
                )
            )
            multi_match_passages.append((*pair, *span, passage.similarity))
    return pa.concat_batches(
        [
            single_match_passages,
            _to_record_batch(multi_match_passages, _PASSAGES_SCHEMA),
        ]
    )


def _slice_window_pair(
    words: np.ndarray, window: np.ndarray
) -> tuple[list[int], list[int]]:
    start, end, source_start, source_end = window.tolist()
    return words[start:end].tolist(), words[source_start:source_end].tolist()


def _alignment_margin(min_words: int, min_similarity: float) -> int:
    """Return the number of context words to fetch on each side of a chain for alignment."""
    return math.ceil(min_words / max(min_similarity, 0.5))


def _filter_candidate_chains(
    words: list[int], source: list[int], chains: list[list[Match]], *thresholds: float
) -> Iterable[list[Match]]:
    """Return the ``chains`` that may be part of a passage, computing them if none are given."""
    long_chains = [
        chain
        for chain in chains
        if sum(match.length for match in chain) >= thresholds[0]
    ]
    if chains and len(long_chains) == len(chains):
        return chains
    if not may_align(*trim_to_candidate_spans(words, source, *thresholds), *thresholds):
        return long_chains
    return chains or collinear_chains(
        find_maximal_matches(words, source, choose_seed_length(*thresholds))
    )


def _iter_alignments(
    words: list[int], source: list[int], chains: list[list[Match]], *thresholds: float
) -> Iterator[Alignment]:
    """Yield alignments that meet the thresholds, computing ``chains`` if none are given."""
    min_words, min_similarity = thresholds
    for chain in _filter_candidate_chains(words, source, chains, *thresholds):
        for alignment in align_chain(words, source, chain, min_similarity, min_words):
            if (
                alignment.end - alignment.start >= min_words
                and alignment.similarity >= min_similarity
            ):
                yield alignment


def _remove_spans(text: Column, passages: Column) -> Column:
    """Remove each passage and its trailing whitespace, preserving all other bytes."""

    def remove_from_batch(rows: pa.RecordBatch) -> pa.Array:
        words = WordSpans.of(rows["text"])
        spans = rows["spans"].flatten()
        text_offsets = lengths_to_offsets(pc.binary_length(rows["text"]).to_numpy())
        row_ids = parent_indices(pc.list_value_length(rows["spans"]).to_numpy())
        # Each text has one position per word, plus a sentinel for the end of the text.
        positions = np.insert(words.starts, words.offsets[1:], text_offsets[1:])
        word_offsets = words.offsets[row_ids]
        starts, ends = (
            positions[word_offsets + row_ids + spans.field(name).to_numpy()]
            for name in ("start", "end")
        )
        order = np.argsort(starts)
        boundaries = np.maximum.accumulate(
            np.column_stack([starts[order], ends[order]]).ravel()
        )
        sizes = np.diff(boundaries, prepend=0, append=len(words.data))
        retained_bytes = words.data[np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)]
        removed_sizes = np.bincount(row_ids[order], sizes[1::2], len(rows)).astype(
            np.int64
        )
        return build_binary_array(
            retained_bytes, text_offsets - lengths_to_offsets(removed_sizes)
        ).cast(rows["text"].type)

    @arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = pa.record_batch({"text": texts, "spans": spans}).filter(spans.is_valid())
        if not len(rows):
            return texts
        cleaned_texts = pa.concat_arrays(
            [remove_from_batch(batch) for batch in split_batches([rows], "text")]
        )
        return pc.replace_with_mask(texts, spans.is_valid(), cleaned_texts)

    return remove_spans_udf(text, passages)


def _iter_row_tuples(
    batch: pa.RecordBatch, rows: np.ndarray, names: tuple[str, ...]
) -> Iterator[tuple]:
    return zip(*(batch[name].take(rows).to_pylist() for name in names))


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
