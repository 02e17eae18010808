"""The rebuilt SentencePiece models against the sentencepiece library."""

from __future__ import annotations

import struct
from dataclasses import replace
from itertools import product
from random import Random
from unicodedata import normalize
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from starassay.llm.arrays import lengths_to_offsets
from starassay.llm.queries import read_table, sentencepiece_ids
from starassay.llm.tokens import encoding
from starassay.llm.tokens.codec import Codec
from starassay.llm.tokens.encoding import decode_ids, encode_texts
from starassay.llm.tokens.piece_model import PieceType, PieceModel
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    batch,
    generate_text,
    table,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"abc .\n\t▁é日🙂ﬁＡ",
    "   ",
    " " * 17,
    "the",
    "====",
    "<s>",
    "<0x41>",
    "<sep>",
]
# Combining marks, half-width kana, Hangul jamo, and characters normalised to a space or removed.
FRAGMENTS += "e\u0301\u0302\u0323ｶﾞ\u1112\u1161\u11ab\u00a8\u3000\x01"
FORMS = ("NFC", "NFD")
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4
)


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + encode_varint(value // 128)
    )


def encode_proto_field(field_number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, bytes):
        return encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(8 * field_number + 5) + struct.pack("<f", value)
    return encode_varint(8 * field_number) + encode_varint(value)


def build_unigram_proto(byte_fallback: bool, use_normalizer: bool) -> bytes:
    """Build a serialised unigram model with a synthetic vocabulary and random scores."""
    rng = Random(0)
    char_ngrams = [
        "".join(letters) for n in (1, 2, 3) for letters in product("▁abc", repeat=n)
    ]
    pieces = [
        ("<unk>", PieceType.UNKNOWN),
        ("<s>", PieceType.CONTROL),
        ("<sep>", PieceType.USER_DEFINED),
    ]
    pieces += [
        (f"<0x{byte:02X}>", PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    # Exclude pieces with repeated letters, which would produce segmentations with tied scores.
    pieces += [
        (text, PieceType.NORMAL) for text in char_ngrams if len(set(text)) == len(text)
    ]
    pieces += [
        (text, PieceType.NORMAL) for text in [*"<>sx014.é", "<s", "s>", "<0x", "x41>"]
    ]
    entries = [
        encode_proto_field(
            1,
            encode_proto_field(1, text.encode())
            + encode_proto_field(2, -rng.uniform(1, 9))
            + encode_proto_field(3, piece_type),
        )
        for text, piece_type in pieces
    ]
    normalizer = encode_proto_field(4, 0)
    if use_normalizer:
        normalizer = SentencePieceNormalizer(
            rule_name="nmt_nfkc"
        ).serialized_normalizer_spec()
        normalizer += (
            encode_proto_field(3, 1)
            + encode_proto_field(4, 1)
            + encode_proto_field(5, 1)
        )
    return (
        b"".join(entries)
        + encode_proto_field(
            2, encode_proto_field(3, 1) + encode_proto_field(35, byte_fallback)
        )
        + encode_proto_field(3, normalizer)
    )


@pytest.fixture(
    scope="module", params=["bpe", (True, False), (True, True), (False, True)], ids=str
)
def both(request) -> tuple[Codec, SentencePieceProcessor]:
    use_public_model = request.param == "bpe"
    proto = (
        request.getfixturevalue("model_proto")
        if use_public_model
        else build_unigram_proto(*request.param)
    )
    return Codec(proto, threads=2), SentencePieceProcessor(model_proto=proto)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(TEXTS)
def test_encode_and_decode_match_sentencepiece(both, texts):
    codec, processor = both
    ids, offsets = encoded = codec.encode(batch(texts))
    expected = processor.encode(texts)
    assert [sequence.tolist() for sequence in np.split(ids, offsets[1:-1])] == expected
    assert all(codec.parity(batch(texts), encoded))
    assert codec.decode(ids, offsets).to_pylist() == [
        processor.decode(sequence) for sequence in expected
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 2, 13, 35, 68, 259, 272, 28705])), min_size=1
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(both, sequences):
    codec, processor = both
    sequences = [
        [token_id % processor.vocab_size() for token_id in ids] for ids in sequences
    ]
    flat_ids = np.array(sum(sequences, []), int)
    offsets = lengths_to_offsets(list(map(len, sequences)))
    assert codec.decode(flat_ids, offsets).to_pylist() == [
        processor.decode(ids) for ids in sequences
    ]


def test_encoding_decomposed_half_width_and_malformed_text_matches_sentencepiece(both):
    codec, processor = both
    samples = [
        "Việt Nam",
        "한국어 문장",
        "ｶﾞｷﾞ ﾊﾟ",
        "Ａ\u0301",
        "\x01",
        " \x01 ",
        "a<sep>\u0338",
    ]
    unicode_chars = "".join(map(chr, [*range(0x3400), *range(0xF900, 0x10000)]))
    texts = [
        normalize(form, text).encode()
        for text in [*samples, unicode_chars]
        for form in FORMS
    ]
    # These inputs deliberately include invalid UTF-8.
    texts += [b"a\xe2\x82b", b"\xff\xcc\x81", b"e", b"\xcc\x81"]
    ids, offsets = codec.encode(pa.array(texts))
    assert [
        sequence.tolist() for sequence in np.split(ids, offsets[1:-1])
    ] == processor.encode(texts)


def test_parity_mismatch_is_reported_on_repeated_calls():
    codec = Codec(build_unigram_proto(True, False))
    texts = batch(["abc", "", "a."])
    pieces = codec.model.pieces
    pieces[-5], pieces[-6] = pieces[-6], pieces[-5]
    for _ in range(2):
        assert codec.parity(texts, codec.encode(texts)) == [True, True, False]


@pytest.mark.parametrize(("fault", "spoiled"), [("normalising", 2), ("cutting", 3)])
def test_parity_check_detects_normalization_and_splitting_faults(spark, fault, spoiled):
    codec = Codec(build_unigram_proto(True, True))
    if fault == "normalising":
        codec.model = replace(codec.model, character_map=b"")
    else:
        codec._separable = np.arange(2**16) & 0xC0 != 0x80
    docs_df = table(spark, [(1, "."), (2, "．"), (3, "abc cab bca")])
    with patch.object(
        encoding, "shared_codec", return_value=spark.sparkContext.broadcast(codec)
    ):
        assert encode_texts(docs_df).where("NOT parity").select("doc_id").collect() == [
            (spoiled,)
        ]


def test_unset_tokenizer_dir_raises_descriptive_error(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        encode_texts(table(spark, []))


@pytest.mark.parametrize(
    "proto", [b"", b"not a model", build_unigram_proto(False, False)[:-1]]
)
def test_rejects_invalid_model_files(proto):
    with pytest.raises(ValueError, match="not a SentencePiece model"):
        PieceModel.parse(proto)


def test_edge_case_and_very_long_texts_round_trip(spark, library):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(Random(0), 150_000))]
    encoded_df = encode_texts(
        with_conflicting_columns(table(spark, rows))
    ).withColumnRenamed("text", "given")
    results = decode_ids(encoded_df).collect()
    assert to_multiset((row.doc_id, row.given) for row in results) == to_multiset(rows)
    for row in results:
        assert (row.text, row.parity, row.round_trip) == (row.given or "", True, True)
        assert row.token_ids == library.encode(row.text)
        assert row.n_tokens == len(row.token_ids)


def test_lossy_model_from_path_passes_parity_but_fails_round_trip(spark, tmp_path):
    (model_path := tmp_path / "made-up.model").write_bytes(
        build_unigram_proto(False, True)
    )
    docs_df = table(spark, [(1, "ab c"), (2, " ab  c"), (3, "a 日 b")])
    result_df = encode_texts(docs_df, str(model_path)).select(
        "doc_id", "parity", "round_trip"
    )
    assert sorted(result_df.collect()) == [
        (1, True, True),
        (2, True, False),
        (3, True, False),
    ]
    assert all(
        row.parity
        for row in encode_texts(table(spark, EDGE_CASE_ROWS), str(model_path)).collect()
    )


def test_decodes_null_and_out_of_vocabulary_ids(spark, library):
    rows = [
        (1, None),
        (2, []),
        (3, [1, None, 99_999, 2]),
        (4, [library.piece_to_id("<0xFF>")]),
    ]
    decoded_df = decode_ids(table(spark, rows, "n int, token_ids array<int>")).orderBy(
        "n"
    )
    assert [row.text for row in decoded_df.collect()] == ["", "", " ⁇  ⁇ ", "�"]
    assert decode_ids(encode_texts(table(spark, []))).count() == 0


def test_query_matches_sentencepiece_on_sample_data(spark, sample_dir, library):
    docs = read_table(spark, sample_dir, "documents").collect()
    ids_by_doc = {doc.doc_id: library.encode(doc.text) for doc in docs}
    expected = [
        (doc_id, ids_by_doc[doc_id], len(ids_by_doc[doc_id]), True, True)
        for doc_id in sorted(ids_by_doc)
    ]
    assert sorted(sentencepiece_ids(spark, sample_dir).collect()) == expected
