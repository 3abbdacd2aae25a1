"""Tests for the Viterbi encoder: parity with the SentencePiece library and round-trip decoding."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tests.llm.corpus import collect_by_id, documents, edge_case_rows, sample_rows
from tests.support import assert_rows_equal, make_df
from tradewind.llm.tokenization.pieces import (
    Encoder,
    decode,
    decode_documents,
    default_model_path,
    encode_documents,
    sentence_pieces_query,
)
from tradewind.llm.tokenization.vocabulary import load_vocabulary

TEXTS = st.lists(
    st.text() | st.text("aeint  ▁=-.\r\n漢🙂", max_size=80) | st.text(" =", max_size=80)
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(default_model_path())


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=default_model_path())


@settings(deadline=None, database=None)
@given(TEXTS)
def test_encode_and_decode_match_sentencepiece(encoder, vocabulary, library, texts):
    ids = encoder.encode(texts)
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert decode(ids, vocabulary).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def test_unigram_encoding_matches_sentencepiece(tmp_path):
    # Convert the default model to a unigram model without byte fallback.
    model = sentencepiece_model_pb2.ModelProto.FromString(
        Path(default_model_path()).read_bytes()
    )
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    model.trainer_spec.byte_fallback = False
    del model.pieces[3:259]
    for piece in model.pieces:
        piece.score = max(piece.score, -40_000) - 10_000
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    unigram = SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))
    texts = [
        *sample_rows("documents")[0]["text"].split(","),
        "a\U0010ffff\U0010ffff",
        "\U0010ffff",
    ]
    ids = Encoder(load_vocabulary(str(tmp_path / "unigram.model"))).encode(texts)
    assert ids.to_pylist() == unigram.encode(texts)


def test_query_matches_sentencepiece_on_sample(spark, sample, library):
    rows_by_id = collect_by_id(sentence_pieces_query(spark, sample.data_dir))
    for doc in sample_rows("documents"):
        ids = library.encode(doc["text"])
        assert rows_by_id[doc["doc_id"]][1:] == (ids, len(ids), True)


def test_edge_case_rows_round_trip(odd_docs):
    decoded_df = decode_documents(encode_documents(odd_docs))
    assert_rows_equal(
        decoded_df, [(doc_id, text or "") for doc_id, text in edge_case_rows()]
    )


def test_lossy_round_trip_is_flagged(spark):
    assert not encode_documents(documents(spark, [(1, "a▁b")])).first().round_trip


def test_decode_handles_null_special_and_invalid_ids(spark, vocabulary):
    ids = pa.array(
        [None, [], [1, 264, 2], [None, -1, 32_000], [3 + 0xFF]], pa.list_(pa.int32())
    )
    assert decode(ids, vocabulary).to_pylist() == ["", "", "a", "⁇  ⁇  ⁇ ", "\ufffd"]
    encoded_df = make_df(spark, "doc_id long, token_ids array<int>", [(1, None)])
    assert_rows_equal(decode_documents(encoded_df), [(1, "")])


def test_empty_table(no_docs):
    assert decode_documents(encode_documents(no_docs)).count() == 0
