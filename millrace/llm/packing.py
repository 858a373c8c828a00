"""Pack documents into fixed-capacity training sequences using sum-of-squares bin packing.

Let N(g) be the number of sequences with room for exactly g more tokens. Each piece is placed to
minimize the sum of N(g) squared, following Csirik et al., "On the Sum-of-Squares Algorithm for
Bin Packing" (2006). This keeps many gap sizes available, so most pieces fill a gap exactly.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from millrace.llm.arrays import (
    TOKEN_ID_DTYPE,
    build_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    parent_indices,
    ranges,
)
from millrace.llm.chunks import LOOKUP_BYTES
from millrace.llm.documents import select_id_and_text, compute_shard_count
from millrace.llm.tasks import Batches, map_batches, split_batches
from millrace.llm.tokenizer import Tokenizer

MAX_SEQUENCE_LENGTH = 4096
SHARD_BYTES = 48 * 1024**2

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SEQUENCES_PER_SHARD = 2**32


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = MAX_SEQUENCE_LENGTH,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize ``docs`` and bin-pack them into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, into full pieces and a remainder. Each piece
    is a row with ``doc_id``, ``piece`` (zero-based), ``start`` (within its document), ``length``,
    packed ``ids``, ``sequence_id`` and ``offset`` (within the sequence; pieces are contiguous).

    Pieces are hash-partitioned into shards of about ``shard_bytes`` of text, regardless of source,
    and each shard is packed longest piece first. The result is independent of input partitioning,
    so task retries produce the same rows. A null or empty text becomes one piece containing the
    end token id. Duplicate rows and null ids are packed normally. Empty input gives empty output.
    """
    num_shards = compute_shard_count(docs, shard_bytes)
    shard_id = pmod(xxhash64("doc_id", "piece", "length"), lit(num_shards)).cast("int")
    sorted_df = (
        _tokenize_and_split(docs, tokenizer, capacity)
        .withColumn("shard", shard_id)
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("shard", desc("length"), "doc_id", "piece", "ids")
    )

    def pack_partition(batches: Batches) -> Batches:
        sequences_by_shard = defaultdict(lambda: OpenSequences(capacity))
        for batch in split_batches(batches, "ids"):
            pieces = zip(batch["shard"].to_pylist(), batch["length"].to_pylist())
            local_ids, offsets = np.array(
                [sequences_by_shard[shard].place(length) for shard, length in pieces]
            ).T
            base_ids = batch["shard"].to_numpy().astype(np.int64) * _SEQUENCES_PER_SHARD
            packed_batch = batch.drop_columns("shard").append_column(
                "sequence_id", base_ids + local_ids
            )
            yield packed_batch.append_column("offset", offsets)

    return map_batches(
        sorted_df, pack_partition, f"{_PIECES_SCHEMA}, sequence_id long, offset long"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, ready for a training loop.

    Each row has the packed ``ids``, plus ``doc_ids`` and ``offsets`` marking each document's start.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


class OpenSequences:
    """The partially filled sequences of one shard, indexed by gap (remaining capacity)."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._counts = np.zeros(capacity, np.int64)
        self._numbers: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the shard-local sequence id and the offset."""
        gap = self._best_gap(length)
        if gap == self._capacity:
            local_id, self._opened = self._opened, self._opened + 1
        else:
            local_id = self._numbers[gap].pop()
            self._counts[gap] -= 1
        if gap > length:
            self._numbers[gap - length].append(local_id)
            self._counts[gap - length] += 1
        return local_id, self._capacity - gap

    def _best_gap(self, length: int) -> int:
        """Return the gap that minimizes the sum of squares, breaking ties by tightest fit.

        A gap equal to the capacity means a new sequence. Full sequences are excluded from the sum.
        """
        if length == self._capacity:
            return self._capacity
        old_gap_counts = self._counts[length:]
        new_gap_counts = self._counts[:-length]
        delta = 2 * (new_gap_counts - old_gap_counts + 1)
        delta[0] -= 1
        delta_if_new = 2 * self._counts[-length] + 1
        best = int(np.where(old_gap_counts > 0, delta, delta_if_new + 1).argmin())
        return (
            best + length
            if old_gap_counts[best] and delta[best] <= delta_if_new
            else self._capacity
        )


def _tokenize_and_split(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int
) -> DataFrame:
    def tokenize_partition(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", LOOKUP_BYTES):
            ids, offsets = flatten_bytes(tokenizer.encode(batch["text"]))
            token_counts = np.diff(offsets) // TOKEN_ID_DTYPE.itemsize
            piece_counts = (token_counts + capacity - 1) // capacity
            row_idx = parent_indices(piece_counts)
            piece_idx = ranges(0, piece_counts)
            lengths = np.minimum(capacity, token_counts[row_idx] - piece_idx * capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": build_binary_array(
                        ids.view(TOKEN_ID_DTYPE), lengths_to_offsets(lengths)
                    ),
                }
            )

    return map_batches(select_id_and_text(docs), tokenize_partition, _PIECES_SCHEMA)
