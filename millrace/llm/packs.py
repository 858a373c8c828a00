"""Grouping by seed over a whole corpus without a shuffled row per word.

Documents are dealt into packs of a few megabytes. A pack sends its seeds to hash buckets, as one
row per bucket, and gets an answer to each back. It combines equal seeds first, so a frequent one
inflates no bucket. The numbers of packs and buckets grow with the corpus, and their sizes do not.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from millrace.llm.arrays import (
    build_binary_array,
    flatten_bytes,
    parent_indices,
    ranges,
    find_group_starts,
)
from millrace.llm.documents import compute_shard_count
from millrace.llm.tasks import Batches, map_batches, reuse_freed_memory, split_batches
from millrace.llm.words import WordSpans, rolling_hashes, mix64

PACK_BYTES = 4 * 1024**2
PACKS_PER_BUCKET = 2

DOC_KEY = ("doc_id", "variant")
WORD_ID_DTYPE = np.dtype("<u4")
_SHUFFLE_BLOCK_SCHEMA = "pack long, bucket long, data binary"
# So many words are hashed at a time, which keeps all steps in the processor's cache.
_CACHED_WORDS = 2**14


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the stable order of 64-bit hashes.

    Sorting values is much faster than sorting indexes, so each index rides in the low bits.
    """
    bits = len(hashes).bit_length()
    keys = hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    return repair_sort_order(keys.view(np.int64) & (2**bits - 1), hashes)


def repair_sort_order(order: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """Correct an ``order`` that is nearly always that of the ``columns`` already."""
    columns, falls = [column[order] for column in reversed(columns)], False
    for column in columns:
        falls = (column[1:] < column[:-1]) | (column[1:] == column[:-1]) & falls
    return order[np.lexsort(columns)] if falls.any() else order


class DocumentPack:
    """Distinct documents in order, with their words laid end to end."""

    def __init__(self, rows: pa.Table):
        reuse_freed_memory()
        rows = rows.sort_by([(name, "ascending") for name in DOC_KEY])
        distinct = rows.take(
            find_group_starts(*(rows[name].to_numpy() for name in DOC_KEY))
        )
        (self.docs,) = distinct.combine_chunks().to_batches()
        data, offsets = flatten_bytes(self.docs["words"])
        self.words = data.view(WORD_ID_DTYPE)
        self.offsets = offsets // WORD_ID_DTYPE.itemsize
        self.row = parent_indices(np.diff(self.offsets))

    def runs(self, length: int) -> np.ndarray:
        """Hash the run of ``length`` words at each place, also where it leaves its document."""
        firsts = range(0, len(self.words) + 1, _CACHED_WORDS)
        parts = (self.words[at : at + _CACHED_WORDS + length - 1] for at in firsts)
        return np.concatenate(
            [rolling_hashes(mix64(it.astype(np.uint64)), length) for it in parts]
        )

    def places(self, length: int) -> np.ndarray:
        """Return where a run of ``length`` words begins that lies in one document."""
        return ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - length + 1, 0)
        )

    def starts(self, at: np.ndarray) -> np.ndarray:
        """Count places from the beginnings of their documents."""
        return (at - self.offsets[self.row[at]]).astype(np.int32)

    def ids(self, at: np.ndarray) -> dict[str, np.ndarray]:
        return {name: self.docs[name].to_numpy()[self.row[at]] for name in DOC_KEY}

    def flags(self, name: str) -> np.ndarray:
        """Read a column that has one truth value per word."""
        return flatten_bytes(self.docs[name])[0].view(bool)

    def with_flags(self, name: str, flags: np.ndarray) -> pa.RecordBatch:
        """Return the documents with such a column as their last, instead of any of that name."""
        others = self.docs.select(
            [other for other in self.docs.column_names if other != name]
        )
        return others.append_column(
            name, build_binary_array(flags.view(np.uint8), self.offsets)
        )


@dataclass(frozen=True)
class PackedCorpus:
    """A row per document: its ``pack``, which is below ``count``, and its hashed ``words``."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, texts: DataFrame) -> PackedCorpus:
        def work(batches: Batches) -> Batches:
            reuse_freed_memory()
            for batch in split_batches(batches, "text"):
                words = WordSpans.of(batch["text"])
                hashes = build_binary_array(
                    words.hashes().astype(WORD_ID_DTYPE), words.offsets
                )
                yield batch.select(DOC_KEY).append_column("words", hashes)

        count = compute_shard_count(texts, PACK_BYTES)
        rows = map_batches(texts, work, "doc_id long, variant int, words binary")
        return cls(rows.withColumn("pack", pmod(xxhash64(*DOC_KEY), lit(count))), count)

    def holding(self, rows: DataFrame) -> PackedCorpus:
        return replace(self, rows=rows)

    def consult(
        self,
        ask: Callable[[DocumentPack], tuple[np.ndarray, dict[str, np.ndarray]]],
        question: np.dtype,
        answer: Callable[[np.ndarray], np.ndarray],
        conclude: Callable[[DocumentPack, np.ndarray], pa.RecordBatch],
        schema: str | pa.Schema,
    ) -> DataFrame:
        """Bring the questions of all packs together by hash, and the answers back to the packs.

        ``ask`` gives ascending 64-bit hashes, and the fields of a ``question`` for each. ``answer``
        maps a bucket's questions to as many values. ``conclude`` gets the bytes of a pack's values,
        in the order of its questions, and returns rows of ``schema``.
        """
        buckets = math.ceil(self.count / PACKS_PER_BUCKET)
        result = (StructType.fromDDL if isinstance(schema, str) else from_arrow_schema)(
            schema
        )
        types = to_arrow_schema(result)

        def send(rows: pa.Table) -> pa.Table:
            hashes, fields = ask(DocumentPack(rows))
            questions = np.empty(len(hashes), question)
            for name in question.names:
                questions[name] = fields[name]
            bucket = ((hashes >> 32) * np.uint64(buckets) >> 32).view(np.int64)
            firsts = find_group_starts(bucket)
            data = _to_binary_array(questions, np.append(firsts, len(bucket)))
            pack = np.full(len(firsts), rows["pack"][0].as_py())
            return pa.table({"pack": pack, "bucket": bucket[firsts], "data": data})

        def reply(parcels: pa.Table) -> pa.Table:
            data, offsets = flatten_bytes(parcels["data"].combine_chunks())
            values = _to_binary_array(
                answer(data.view(question)), offsets // question.itemsize
            )
            return parcels.drop_columns("data").append_column("data", values)

        def receive(rows: pa.Table, parcels: pa.Table) -> pa.Table:
            data, _ = flatten_bytes(parcels.sort_by("bucket")["data"].combine_chunks())
            return pa.Table.from_batches([conclude(DocumentPack(rows), data)]).cast(
                types
            )

        packs = self.rows.groupBy("pack")
        answers = (
            packs.applyInArrow(send, _SHUFFLE_BLOCK_SCHEMA)
            .groupBy("bucket")
            .applyInArrow(reply, _SHUFFLE_BLOCK_SCHEMA)
        )
        return packs.cogroup(answers.groupBy("pack")).applyInArrow(receive, result)


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return build_binary_array(values.view(np.uint8), offsets * values.itemsize)
