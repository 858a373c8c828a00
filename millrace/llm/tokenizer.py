"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library.

The vocabulary must not merge letters, punctuation and whitespace. GPT-2 and CLIP both qualify.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers

from millrace.llm.arrays import TOKEN_ID_DTYPE
from millrace.llm.chunks import SPACE_BYTE, ChunkEncoder, enclose

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_PRINTABLE = np.array([SPACE_BYTE < byte < 127 for byte in range(256)])
_IS_WORD_START = _IS_LETTER | [
    byte > 127 and byte not in _UNICODE_SPACE_LEAD_BYTES for byte in range(256)
]
_IS_SEPARATOR = np.isin(np.arange(256), list(b" \n"))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&()*,.:;?'))
_PROBE_TEXT = "It's  one of the 1 000 words ,\n\n of a text \t. New York.\n\nSee a.com, it says:\nend"


@dataclass(frozen=True)
class Tokenizer:
    """A serializable tokenizer that embeds its vocabulary and appends ``end_id`` to each text.

    By default, a special token's string in the input is encoded as that token, as in the library.
    With ``specials_as_text`` it is encoded as ordinary text, which is safer for untrusted input.
    """

    definition: str = field(repr=False)
    end_id: int
    specials_as_text: bool = False

    @classmethod
    def from_file(
        cls, path: str, end_id: int, specials_as_text: bool = False
    ) -> Tokenizer:
        """Load a tokenizer, raising ``ValueError`` if its tokens depend on neighboring words."""
        definition = Path(path).read_text(encoding="utf-8")
        model = _load_model(definition, specials_as_text)
        probe_text = _PROBE_TEXT + "".join(
            map(str, model.get_added_tokens_decoder().values())
        )
        expected_ids = np.array(
            model.encode(probe_text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )
        if (
            _build_chunk_encoder(model).encode(pa.array([probe_text]))[0].as_py()
            != expected_ids.tobytes()
        ):
            raise ValueError(
                f"the tokenizer in {path} does not treat words independently"
            )
        return cls(definition, end_id, specials_as_text)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text. Null or empty text produces only ``end_id``."""
        ids = _get_cached_encoder(self.definition, self.specials_as_text).encode(texts)
        return enclose(ids, after=[self.end_id])


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str, specials_as_text: bool) -> ChunkEncoder:
    """Return the worker process's shared encoder, so its cache is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _build_chunk_encoder(_load_model(definition, specials_as_text))


def _load_model(definition: str, specials_as_text: bool) -> tokenizers.Tokenizer:
    model = tokenizers.Tokenizer.from_str(definition)
    model.encode_special_tokens = specials_as_text
    model.no_truncation()
    model.no_padding()
    return model


def _build_chunk_encoder(model: tokenizers.Tokenizer) -> ChunkEncoder:
    def encode_chunks(chunks: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in model.encode_batch_fast(chunks, add_special_tokens=False)
        ]

    return ChunkEncoder(_begins_chunk, encode_chunks)


def _begins_chunk(data: np.ndarray) -> np.ndarray:
    """Flag chunk starts: spaces and newlines adjacent to a word, and punctuation after a letter."""
    mask = np.zeros(len(data), bool)
    positions = np.flatnonzero(data[1:-1] < ord("A")) + 1
    prev_byte = data[positions - 1]
    curr_byte = data[positions]
    next_byte = data[positions + 1]
    is_word_adjacent = _IS_PRINTABLE[prev_byte] | _IS_WORD_START[next_byte]
    mask[positions] = (_IS_SEPARATOR[curr_byte] & is_word_adjacent) | (
        _IS_LETTER[prev_byte] & _IS_PUNCTUATION[curr_byte]
    )
    return mask
