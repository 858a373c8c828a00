"""SentencePiece encoding and decoding for BPE models with byte fallback.

A sequence of pieces is the BPE encoding if and only if every adjacent pair, re-encoded from its
characters, yields the same pair. The encoder therefore needs no priority queue of merges: it takes
the longest piece compatible with the previous one and backtracks when there is none. Each prefix
has only one valid encoding, so failed positions can be memoized and encoding takes linear time.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from millrace.llm.arrays import TOKEN_ID_DTYPE, build_binary_array, flatten_bytes
from millrace.llm.chunks import LOOKUP_BYTES, SPACE_BYTE, ChunkEncoder, enclose
from millrace.llm.documents import select_id_and_text
from millrace.llm.tasks import Batches, map_batches, split_batches

SPACE_MARK = "▁"

_PAIR_CACHE_SIZE = 2**17
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode(docs: DataFrame, model_path: str, with_decoded: bool = False) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens`` and packed ``ids``, including BOS and EOS.

    A null or empty text yields only BOS and EOS. Duplicate rows and rows with a null ``doc_id`` are
    preserved, and empty input gives empty output. ``with_decoded`` adds a ``decoded`` column with
    the round-tripped text in the same pass. No shuffle is needed.
    """
    proto = _read_model(model_path)

    def encode_batches(batches: Batches) -> Batches:
        encoder, decoder = _get_codec(proto)
        for batch in split_batches(batches, "text", LOOKUP_BYTES):
            ids = encoder.encode(batch["text"])
            counts = pc.divide(
                pc.binary_length(ids).cast(pa.int64()), TOKEN_ID_DTYPE.itemsize
            )
            encoded = pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": counts, "ids": ids}
            )
            for part in split_batches([encoded], "ids"):
                if with_decoded:
                    part = part.append_column("decoded", decoder.decode(part["ids"]))
                yield part

    schema = (
        "doc_id long, n_tokens long, ids binary" + ", decoded string" * with_decoded
    )
    return map_batches(select_id_and_text(docs), encode_batches, schema)


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's packed ``ids``, returning ``doc_id`` and ``text``.

    Null ``ids`` decode to an empty string. Each byte piece that is invalid UTF-8 becomes U+FFFD.
    """
    proto = _read_model(model_path)

    def decode_batches(batches: Batches) -> Batches:
        _, decoder = _get_codec(proto)
        for batch in split_batches(batches, "ids"):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": decoder.decode(batch["ids"])}
            )

    rows = encoded.select(col("doc_id").cast("long").alias("doc_id"), "ids")
    return map_batches(rows, decode_batches, "doc_id long, text string")


def _read_model(path: str) -> bytes:
    """Read a serialized model, raising ``ValueError`` if this module does not support it."""
    proto = Path(path).read_bytes()
    model = SentencePieceProcessor(model_proto=proto)
    probe = "Ａ  ﬁ\t "
    if model.normalize(probe) != f" {probe}".replace(" ", SPACE_MARK):
        raise ValueError(
            f"the model in {path} must add a leading space and change nothing else"
        )
    if not model.is_byte(model.piece_to_id("<0x00>")):
        raise ValueError(f"the model in {path} has no byte fallback")
    if any(" " in piece.lstrip(" ") for piece in _get_normal_pieces(model)):
        raise ValueError(f"the model in {path} has pieces that span words")
    return proto


def _get_normal_pieces(model: SentencePieceProcessor) -> dict[str, int]:
    """Map each non-special piece to its id, replacing ``SPACE_MARK`` with a plain space."""
    ids = list(range(len(model)))
    flags = (
        model.is_control(ids),
        model.is_unknown(ids),
        model.is_byte(ids),
        model.is_unused(ids),
    )
    return {
        piece.replace(SPACE_MARK, " "): piece_id
        for piece_id, piece, *special in zip(ids, model.id_to_piece(ids), *flags)
        if not any(special)
    }


@lru_cache(maxsize=1)
def _get_codec(proto: bytes) -> tuple[PieceEncoder, PieceDecoder]:
    """Return the encoder and decoder, cached per worker process.

    The ``sentencepiece`` library is used only to read the model's vocabulary.
    """
    model = SentencePieceProcessor(model_proto=proto)
    return PieceEncoder(model), PieceDecoder(model)


class PieceEncoder:
    def __init__(self, model: SentencePieceProcessor):
        self._ids = _get_normal_pieces(model)
        self._scores = dict(zip(self._ids, model.get_score(list(self._ids.values()))))
        self._byte_ids = model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        self._begin_id = model.bos_id()
        self._end_id = model.eos_id()
        self._shorter = {
            piece: self._prefix_of(piece) for piece in self._ids if len(piece) > 1
        }
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for piece in self._ids:
            self._automaton.add_word(piece)
        self._automaton.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._merge_back)
        self._words = ChunkEncoder(
            _is_first_space, lambda words: map(self._word_ids, words)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        prefixed = pc.binary_join_element_wise(
            " ", pc.replace_substring(texts, SPACE_MARK, " "), ""
        )
        ids = self._words.encode(pc.if_else(pc.equal(texts, ""), "", prefixed))
        return enclose(ids, [self._begin_id], [self._end_id])

    def _word_ids(self, word: str) -> list[int]:
        ids = []
        for piece in self._split(word):
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
        return ids

    def _split(self, word: str) -> list[str]:
        """Split a word into pieces. An out-of-vocabulary character becomes its own piece."""
        longest = [1] * len(word)
        for last, length in self._automaton.iter(word):
            longest[last - length + 1] = length
        failed = bytearray(len(word) // 8 + 1)
        pieces, start, piece = [""], 0, word[: longest[0]]
        while True:
            end = start + len(piece)
            if not failed[end >> 3] >> (end & 7) & 1 and self._compatible(
                pieces[-1], piece
            ):
                pieces.append(piece)
                if end == len(word):
                    return pieces[1:]
                start, piece = end, word[end : end + longest[end]]
            elif len(piece) > 1:
                piece = self._shorter[piece]
            else:
                failed[start >> 3] |= 1 << (start & 7)
                piece = pieces.pop()
                start -= len(piece)

    def _merge_back(self, left: str, right: str) -> bool:
        """Return whether running BPE on the characters of two pieces yields the same two pieces.

        The highest-scoring pair merges first, and ties go to the leftmost. ``left`` is empty at the
        start of a word.
        """
        symbols = list(left + right)
        while len(symbols) > 1:
            scores = [self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)]
            if (best := max(scores)) == -math.inf:
                break
            idx = scores.index(best)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
        return symbols == ([left, right] if left else [right])

    def _prefix_of(self, piece: str) -> str:
        prefixes = (piece[:length] for length in range(len(piece) - 1, 1, -1))
        return next((prefix for prefix in prefixes if prefix in self._ids), piece[0])


def _is_first_space(data: np.ndarray) -> np.ndarray:
    is_space = data == SPACE_BYTE
    return is_space & ~np.roll(is_space, 1)


class PieceDecoder:
    def __init__(self, model: SentencePieceProcessor):
        ids = list(range(len(model)))
        self._is_control = np.array(model.is_control(ids))
        # The second half holds the start-of-text form of each piece, without its leading space.
        self._surfaces = pa.array(
            [
                _piece_to_bytes(model, piece_id, is_first)
                for is_first in (False, True)
                for piece_id in ids
            ]
        )

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode each sequence of packed token ids to text."""
        data, offsets = flatten_bytes(packed)
        ids = data.view(TOKEN_ID_DTYPE).astype(np.int64)
        offsets = offsets // TOKEN_ID_DTYPE.itemsize
        is_control = self._is_control[ids]
        non_control = np.append(np.flatnonzero(~is_control), len(ids))
        first_idx = non_control[np.searchsorted(non_control, offsets[:-1])]
        ids[first_idx[first_idx < offsets[1:]]] += len(self._is_control)
        text, byte_offsets = flatten_bytes(self._surfaces.take(ids))
        # Split at control pieces so that byte pieces cannot form a character across them.
        bounds = np.union1d(offsets, np.flatnonzero(is_control))
        parts = pa.array(
            map(
                _decode_utf8, build_binary_array(text, byte_offsets[bounds]).to_pylist()
            ),
            pa.string(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(np.searchsorted(bounds, offsets), parts), ""
        )


def _piece_to_bytes(
    model: SentencePieceProcessor, piece_id: int, is_first: bool
) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes([int(piece[1:-1], 16)])
    if model.is_control(piece_id) or model.is_unknown(piece_id):
        return model.decode([piece_id]).encode()
    return (
        (piece.removeprefix(SPACE_MARK) if is_first else piece)
        .replace(SPACE_MARK, " ")
        .encode()
    )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))
