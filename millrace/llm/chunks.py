"""Cached tokenization that avoids re-encoding repeated words.

Subword tokenizers never merge across the space before a word, so a text can be split there into
chunks that are tokenized independently. Most chunks in a batch are cache hits, and Arrow looks up
and copies their token ids without a per-word Python loop.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.arrays import (
    TOKEN_ID_DTYPE,
    build_binary_array,
    flatten_bytes,
    lengths_to_offsets,
)

SPACE_BYTE = ord(" ")
CACHE_BYTES = 16 * 1024**2
# Each lookup rebuilds the cache index, so use large batches to amortize the cost.
LOOKUP_BYTES = 4 * 1024**2

_CHUNKS_PER_CALL = 4096


class ChunkEncoder:
    """Encodes texts chunk by chunk, with an LFU cache of up to ``cache_bytes``.

    ``begins_chunk`` returns a mask of the bytes at which a chunk may start, and ``encode_chunks``
    returns the token ids of uncached chunks.
    """

    def __init__(
        self,
        begins_chunk: Callable[[np.ndarray], np.ndarray],
        encode_chunks: Callable[[list[str]], Iterable[list[int]]],
        cache_bytes: int = CACHE_BYTES,
    ):
        self._begins_chunk = begins_chunk
        self._encode_chunks = encode_chunks
        self._cache_bytes = cache_bytes
        self._chunks = self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.append(self._begins_chunk(data), True)
        # A boundary at a text's last byte must not depend on the first byte of the next text.
        is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        ids, id_offsets = flatten_bytes(
            self._look_up(build_binary_array(data, chunk_offsets))
        )
        return build_binary_array(
            ids, id_offsets[np.searchsorted(chunk_offsets, offsets)]
        )

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        num_cached = len(self._chunks)
        dict_array = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        distinct = dict_array.dictionary
        indices = dict_array.indices[num_cached:]
        miss_starts = range(num_cached, len(distinct), _CHUNKS_PER_CALL)
        encoded = (
            self._encode(distinct[start : start + _CHUNKS_PER_CALL])
            for start in miss_starts
        )
        ids = pa.concat_arrays([self._ids, *encoded])
        counts = np.bincount(indices.to_numpy(), minlength=len(distinct))
        counts[:num_cached] += self._uses
        self._remember(distinct, ids, counts)
        return ids.take(indices)

    def _encode(self, chunks: pa.Array) -> pa.Array:
        ids = list(self._encode_chunks(chunks.cast(pa.string()).to_pylist()))
        flat_ids = np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE)
        return build_binary_array(
            flat_ids, lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
        )

    def _remember(self, chunks: pa.Array, ids: pa.Array, counts: np.ndarray) -> None:
        sizes = pc.add(pc.binary_length(chunks), pc.binary_length(ids)).to_numpy()
        if sizes.sum() > self._cache_bytes:
            order = np.argsort(-counts, kind="stable")
            retained = order[np.cumsum(sizes[order]) <= self._cache_bytes * 3 // 4]
            chunks = chunks.take(retained)
            ids = ids.take(retained)
            counts = counts[retained]
        self._chunks, self._ids, self._uses = chunks, ids, counts


def enclose(
    ids: pa.Array, before: Iterable[int] = (), after: Iterable[int] = ()
) -> pa.Array:
    """Prepend ``before`` and append ``after`` to each sequence of packed token ids."""
    prefix, suffix = (
        np.fromiter(affix, TOKEN_ID_DTYPE).tobytes() for affix in (before, after)
    )
    return pc.binary_join_element_wise(prefix, ids, suffix, b"")
