"""Test SentencePiece encoding, token files and sequence packing against reference tokenizers."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from millrace.llm import packing, sentence_pieces, token_files
from millrace.llm.chunks import SPACE_BYTE, ChunkEncoder
from millrace.llm.queries import load_packing_tokenizer, get_vocabulary_path
from millrace.llm.tokenizer import Tokenizer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    get_physical_plan,
    generate_text,
    unpacked,
)

SENTENCEPIECE_MODEL_PATH = get_vocabulary_path("piece_bpe_32k.model")
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=SENTENCEPIECE_MODEL_PATH)

fragments = st.sampled_from(
    [*" ▁\n\r\t  \x1c'sa=é1.;", "   ", "ing", " the", "====", "aaa"]
)
fragments |= st.sampled_from(["<|endoftext|>", "'ll", "\u0301", "\n\n", "A!", "z,"])
texts = st.lists(fragments | st.text(max_size=4), max_size=30).map("".join)
many_examples = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def encode_with_reference(vocab_name, batch):
    model = tokenizers.Tokenizer.from_file(get_vocabulary_path(vocab_name))
    return [
        encoding.ids for encoding in model.encode_batch(batch, add_special_tokens=False)
    ]


@pytest.fixture(scope="module")
def codec():
    return sentence_pieces.PieceEncoder(
        REFERENCE_TOKENIZER
    ), sentence_pieces.PieceDecoder(REFERENCE_TOKENIZER)


@many_examples
@given(batch=st.lists(texts, min_size=1, max_size=4))
def test_backtracking_encoder_matches_reference_bpe(codec, batch):
    actual = map(unpacked, codec[0].encode(pa.array(batch)).to_pylist())
    assert list(actual) == REFERENCE_TOKENIZER.encode(batch, add_bos=True, add_eos=True)


def test_space_runs_with_tied_scores_merge_left_to_right(codec):
    batch = [" " * count + suffix for count in range(70) for suffix in ("", "a", "\n")]
    actual = map(unpacked, codec[0].encode(pa.array(batch)).to_pylist())
    assert list(actual) == REFERENCE_TOKENIZER.encode(batch, add_bos=True, add_eos=True)


@many_examples
@given(
    batch=st.lists(
        st.lists(st.integers(0, 3) | st.integers(130, 270)), min_size=1, max_size=3
    )
)
def test_decoding_arbitrary_ids_matches_reference(codec, batch):
    packed = pa.array([np.array(ids, "<u4").tobytes() for ids in batch])
    assert codec[1].decode(packed).to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids) for ids in batch
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_documents_encode_and_decode_without_a_shuffle(spark, rows):
    encoded_df = sentence_pieces.encode(
        make_documents_df(spark, rows), SENTENCEPIECE_MODEL_PATH, with_decoded=True
    )
    ids_per_doc = [
        REFERENCE_TOKENIZER.encode(text or "", add_bos=True, add_eos=True)
        for _, text in rows
    ]
    expected = [
        (row[0], len(ids), ids, REFERENCE_TOKENIZER.decode(ids))
        for row, ids in zip(rows, ids_per_doc)
    ]
    actual = [
        (r.doc_id, r.n_tokens, unpacked(r.ids), r.decoded) for r in encoded_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)
    decoded_df = sentence_pieces.decode(encoded_df, SENTENCEPIECE_MODEL_PATH)
    assert sort_rows(decoded_df.collect()) == sort_rows(
        (row[0], row[3]) for row in expected
    )
    assert "hashpartitioning" not in get_physical_plan(decoded_df)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_tokenizers(request):
    path = get_vocabulary_path(request.param)
    tokenizer = Tokenizer.from_file(path, end_id=0)
    reference = tokenizers.Tokenizer.from_file(path)
    return (
        lambda batch: list(
            map(unpacked, tokenizer.encode(pa.array(batch)).to_pylist())
        ),
        lambda batch: [
            reference.encode(text, add_special_tokens=False).ids + [0] for text in batch
        ],
    )


@many_examples
@example(batch=["\n\n<|endoftext|>", "a\n <|endoftext|> b.\n\nC"])
@given(batch=st.lists(texts, min_size=1, max_size=4))
def test_chunked_encoding_matches_reference(both_tokenizers, batch):
    encode, reference_encode = both_tokenizers
    assert encode(batch) == reference_encode(batch)


def test_special_tokens_can_be_encoded_as_plain_text():
    path = get_vocabulary_path("byte_bpe_50k.json")
    text = pa.array(["<|endoftext|>"])
    assert unpacked(Tokenizer.from_file(path, 0).encode(text)[0].as_py()) == [50256, 0]
    assert 50256 not in unpacked(
        Tokenizer.from_file(path, 0, True).encode(text)[0].as_py()
    )


def test_rejects_tokenizer_that_cannot_encode_words_independently(tmp_path):
    model = tokenizers.Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    model.normalizer = tokenizers.normalizers.Strip()
    model.save(str(tmp_path / "stripping.json"))
    with pytest.raises(ValueError, match="independently"):
        Tokenizer.from_file(str(tmp_path / "stripping.json"), 0)


def test_cache_eviction_keeps_most_frequently_used_chunks():
    cache_misses = []

    def encode_chunks(chunks):
        cache_misses.extend(chunks)
        return [list(chunk.encode()) for chunk in chunks]

    encoder = ChunkEncoder(
        lambda data: data == SPACE_BYTE, encode_chunks, cache_bytes=100
    )
    for seed in range(3):
        text = generate_text(seed, 200)
        assert (
            bytes(unpacked(encoder.encode(pa.array([text]))[0].as_py()))
            == text.encode()
        )
    assert cache_misses.count(" the") == 1 and len(cache_misses) > len(
        set(cache_misses)
    )


def test_integer_encoding_byte_layout():
    values = np.array([1, 256, 65536, 2**32 - 1, 255, 0], "<u4")
    counts = np.array([5, 0, 1])
    control, data = token_files.encode_integers(values, counts)
    assert control.to_pylist() == [bytes([0b11_10_01_00, 0]), b"", b"\0"]
    assert data.to_pylist() == [bytes.fromhex("01 0001 000001 ffffffff ff"), b"", b"\0"]
    assert (
        token_files.decode_integers(control, data, counts).tolist() == values.tolist()
    )


@pytest.mark.parametrize("count", [60, 0])
def test_token_files_round_trip_all_ids_in_order(spark, tmp_path, count):
    rows = [
        (100 + n, generate_text(n, 5 * n)) for n in range(count)
    ] + EDGE_CASE_ROWS * bool(count)
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"), end_id=0)
    token_files.write_token_files(
        make_documents_df(spark, rows), tokenizer, str(tmp_path), 50_000
    )
    actual = (
        token_files.read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    )

    ids_per_doc = [
        ids + [0]
        for ids in encode_with_reference(
            "byte_bpe_50k.json", [text or "" for _, text in rows]
        )
    ]
    expected = [(row[0], ids) for row, ids in zip(rows, ids_per_doc)]
    assert sort_rows((row.doc_id, unpacked(row.ids)) for row in actual) == sort_rows(
        expected
    )
    starts = list(accumulate((row.n_tokens for row in actual), initial=0))[:-1]
    assert [row.start for row in actual] == starts
    doc_ids = [row.doc_id for row in actual]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is not None, doc_id))

    files = sorted(tmp_path.glob("tokens/*/*.parquet"))
    assert (
        sum((pq.ParquetFile(file).read()["start"].to_pylist() for file in files), [])
        == starts
    )
    assert len(files) > 3 or not count
    expected_counts = sorted(
        Counter(sum(ids_per_doc, [])).items(), key=lambda entry: (-entry[1], entry[0])
    )
    ranks = spark.read.parquet(str(tmp_path / "ranks")).orderBy("rank").collect()
    assert [(row.token_id, row.occurrences) for row in ranks] == expected_counts


def test_piece_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps.values()).items() if gap)

    rng = random.Random(0)
    sequences = packing.OpenSequences(12)
    gaps = {}
    for _ in range(400):
        length = rng.choice([2, 3, 3, 5, 7, 8, 12])
        candidates = {
            sequence_id: (sum_of_squares({**gaps, sequence_id: gap - length}), gap)
            for sequence_id, gap in {**gaps, len(gaps): 12}.items()
            if gap >= length
        }
        sequence_id, offset = sequences.place(length)
        assert (
            candidates[sequence_id] == min(candidates.values())
            and offset == 12 - candidates[sequence_id][1]
        )
        gaps[sequence_id] = 12 - offset - length


def test_packing_is_lossless_dense_and_independent_of_partitioning(spark):
    rows = EDGE_CASE_ROWS + [(100 + n, generate_text(n, n % 97)) for n in range(1500)]
    docs_df = make_documents_df(spark, rows)
    packed_df = packing.pack_documents(
        docs_df, load_packing_tokenizer(), 256, shard_bytes=300_000
    )
    pieces = packed_df.collect()
    ids_per_doc = [
        ids + [1]
        for ids in encode_with_reference(
            "word_bpe_49k.json", [text or "" for _, text in rows]
        )
    ]
    expected = [
        (
            row[0],
            start // 256,
            start,
            len(ids[start : start + 256]),
            ids[start : start + 256],
        )
        for row, ids in zip(rows, ids_per_doc)
        for start in range(0, len(ids), 256)
    ]
    assert sort_rows((*row[:4], unpacked(row.ids)) for row in pieces) == sort_rows(
        expected
    )

    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == len(sequences[piece.sequence_id])
        sequences[piece.sequence_id] += unpacked(piece.ids)
    assert max(map(len, sequences.values())) == 256
    assert len(sequences) <= 1.01 * sum(map(len, ids_per_doc)) / 256
    assembled = packing.assemble_sequences(packed_df).collect()
    assert {row.sequence_id: unpacked(row.ids) for row in assembled} == sequences

    repacked_df = packing.pack_documents(
        docs_df.coalesce(1), load_packing_tokenizer(), 256, shard_bytes=300_000
    )
    assert sort_rows(repacked_df.collect()) == sort_rows(pieces)


def test_packing_empty_input_returns_no_sequences(spark):
    assert packing.pack_documents(
        make_documents_df(spark, []), load_packing_tokenizer()
    ).isEmpty()
