"""Read and write a corpus's token ids in document order, using one or two bytes for most tokens.

Ids are replaced by their frequency rank in the corpus, most frequent first. Each rank takes one to
four little-endian ``data`` bytes. Its width is stored separately in two bits of a ``control`` byte,
lowest bits first, so readers can decode widths with a lookup table and no per-token branching. This
is the layout of Lemire, Kurz and Rupp, "Stream VByte" (2018). The directory layout is::

    ranks/                rank, token_id, occurrences
    tokens/shard=NNNNNNN/ doc_id, start, n_tokens, control, data

Both use Parquet as the container format: Spark commits it on any file system despite task failures,
and its column statistics let readers locate a ``doc_id`` or ``start`` without a full scan.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, spark_partition_id, xxhash64

from millrace.llm.arrays import (
    TOKEN_ID_DTYPE,
    build_binary_array,
    flatten_bytes,
    unpack_integers,
    lengths_to_offsets,
    ranges,
)
from millrace.llm.chunks import LOOKUP_BYTES
from millrace.llm.documents import select_id_and_text, compute_shard_count
from millrace.llm.tasks import Batches, map_batches, split_batches, staged
from millrace.llm.tokenizer import Tokenizer

SHARD_BYTES = 32 * 1024**2

_RANKS_SCHEMA = "rank long, token_id long, occurrences long"
_POSITION_SCHEMA = "doc_id long, start long, n_tokens long"
_ENCODED_SCHEMA = f"{_POSITION_SCHEMA}, control binary, data binary"
_WIDTHS_BY_CONTROL_BYTE = ((np.arange(256)[:, None] >> [0, 2, 4, 6]) % 4 + 1).astype(
    np.uint8
)


def write_token_files(
    docs: DataFrame, tokenizer: Tokenizer, path: str, shard_bytes: int = SHARD_BYTES
) -> None:
    """Tokenize ``docs`` once and write them to a new directory, in ascending ``doc_id`` order.

    Each shard covers about ``shard_bytes`` of text. ``start`` is the total token count of all
    earlier documents. Null document ids sort first, rows with the same id are ordered by text hash,
    and duplicate rows are kept. A null or empty text produces only the end token. Frequency ties
    are broken by token id. Empty input produces a directory that reads back as empty.
    """
    sort_keys = col("doc_id"), xxhash64("text")
    texts = select_id_and_text(docs).repartitionByRange(
        compute_shard_count(docs, shard_bytes), *sort_keys
    )
    with staged(
        _tokenize(texts.sortWithinPartitions(*sort_keys), tokenizer), "tokens"
    ) as tokens:
        ranks = _rank_ids_by_frequency(tokens)
        docs.sparkSession.createDataFrame(ranks, _RANKS_SCHEMA).coalesce(
            1
        ).write.parquet(f"{path}/ranks")
        encoded = _encode_tokens(
            tokens, ranks["token_id"].to_numpy(), _compute_shard_offsets(tokens)
        )
        (
            encoded.withColumn("shard", format_string("%07d", "shard"))
            .sortWithinPartitions("shard", "start")
            .write.partitionBy("shard")
            .parquet(f"{path}/tokens", compression="none")
        )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and the packed ``ids`` of each stored document."""
    ranks = (
        spark.read.schema(_RANKS_SCHEMA)
        .parquet(f"{path}/ranks")
        .toArrow()
        .sort_by("rank")
    )
    rank_to_id = ranks["token_id"].to_numpy().astype(TOKEN_ID_DTYPE)

    def decode_partition(batches: Batches) -> Batches:
        for batch in split_batches(batches, "data"):
            counts = batch["n_tokens"].to_numpy()
            ids = rank_to_id[decode_integers(batch["control"], batch["data"], counts)]
            position_columns = batch.drop_columns(["control", "data"])
            yield position_columns.append_column(
                "ids", build_binary_array(ids, lengths_to_offsets(counts))
            )

    reader = spark.read.schema(_ENCODED_SCHEMA).option("recursiveFileLookup", "true")
    return map_batches(
        reader.parquet(f"{path}/tokens"),
        decode_partition,
        f"{_POSITION_SCHEMA}, ids binary",
    )


def encode_integers(
    values: np.ndarray, counts: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Encode concatenated 32-bit integer lists of lengths ``counts`` as control and data bytes."""
    extra_bytes = sum((values >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control_offsets = lengths_to_offsets((counts + 3) // 4)
    fields = np.zeros(4 * control_offsets[-1], np.uint8)
    fields[ranges(4 * control_offsets[:-1], counts)] = extra_bytes
    control = fields[0::4] | fields[1::4] << 2 | fields[2::4] << 4 | fields[3::4] << 6
    is_used = np.tri(4, dtype=bool).view(np.uint32)[extra_bytes, 0].view(bool)
    data = values.astype(TOKEN_ID_DTYPE).view(np.uint8)[is_used]
    data_offsets = lengths_to_offsets(extra_bytes + 1)[lengths_to_offsets(counts)]
    return build_binary_array(control, control_offsets), build_binary_array(
        data, data_offsets
    )


def decode_integers(
    control: pa.Array, data: pa.Array, counts: np.ndarray
) -> np.ndarray:
    """Decode Stream VByte lists into one flat array of values."""
    control_bytes, control_offsets = flatten_bytes(control)
    widths = _WIDTHS_BY_CONTROL_BYTE[control_bytes].ravel()[
        ranges(4 * control_offsets[:-1], counts)
    ]
    return unpack_integers(
        flatten_bytes(data)[0], lengths_to_offsets(widths)[:-1], widths
    )


def _tokenize(shards: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each partition as one shard, with ``start`` relative to that shard."""

    def tokenize_partition(batches: Batches) -> Batches:
        offset = 0
        for batch in split_batches(batches, "text", LOOKUP_BYTES):
            ids = tokenizer.encode(batch["text"])
            counts = (
                pc.binary_length(ids).to_numpy().astype(np.int64)
                // TOKEN_ID_DTYPE.itemsize
            )
            starts = offset + lengths_to_offsets(counts)
            offset = starts[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "start": starts[:-1],
                    "n_tokens": counts,
                    "ids": ids,
                }
            )

    tokens = map_batches(shards, tokenize_partition, f"{_POSITION_SCHEMA}, ids binary")
    return tokens.withColumn("shard", spark_partition_id())


def _rank_ids_by_frequency(tokens: DataFrame) -> pa.Table:
    """Rank token ids by corpus frequency. The result is bounded by the vocabulary size."""

    def count_tokens(batches: Batches) -> Batches:
        totals = np.zeros(0, np.int64)
        for batch in split_batches(batches, "ids"):
            counts = np.bincount(
                flatten_bytes(batch["ids"])[0].view(TOKEN_ID_DTYPE),
                minlength=len(totals),
            )
            counts[: len(totals)] += totals
            totals = counts
        seen_ids = np.flatnonzero(totals)
        yield pa.record_batch({"token_id": seen_ids, "occurrences": totals[seen_ids]})

    ranked = (
        map_batches(
            tokens.select("ids"), count_tokens, "token_id long, occurrences long"
        )
        .groupBy("token_id")
        .agg(F.sum("occurrences").alias("occurrences"))
        .toArrow()
        .sort_by([("occurrences", "descending"), ("token_id", "ascending")])
    )
    return ranked.add_column(0, "rank", pa.array(np.arange(len(ranked))))


def _compute_shard_offsets(tokens: DataFrame) -> np.ndarray:
    totals = dict(tokens.groupBy("shard").sum("n_tokens").collect())
    shards = range(max(totals, default=0) + 1)
    return lengths_to_offsets(np.array([totals.get(shard, 0) for shard in shards]))


def _encode_tokens(
    tokens: DataFrame, rank_to_id: np.ndarray, shard_offsets: np.ndarray
) -> DataFrame:
    id_to_rank = np.zeros(rank_to_id.max(initial=0) + 1, TOKEN_ID_DTYPE)
    id_to_rank[rank_to_id] = np.arange(len(rank_to_id))

    def encode_partition(batches: Batches) -> Batches:
        for batch in split_batches(batches, "ids"):
            ranks = id_to_rank[flatten_bytes(batch["ids"])[0].view(TOKEN_ID_DTYPE)]
            control, data = encode_integers(ranks, batch["n_tokens"].to_numpy())
            starts = (
                batch["start"].to_numpy() + shard_offsets[batch["shard"].to_numpy()]
            )
            position_columns = {
                "doc_id": batch["doc_id"],
                "start": starts,
                "n_tokens": batch["n_tokens"],
            }
            yield pa.record_batch(
                {
                    **position_columns,
                    "control": control,
                    "data": data,
                    "shard": batch["shard"],
                }
            )

    return map_batches(tokens, encode_partition, f"{_ENCODED_SCHEMA}, shard int")
