"""Encode documents to SentencePiece ids and decode them back. Neither step needs a shuffle."""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tradewind.llm.core.arrays import (
    SLICE_BYTES,
    binary_array,
    flat_bytes,
    list_array,
    lengths_to_offsets,
    slices_by_size,
    split_batches,
)
from tradewind.llm.core.tables import read_table, select_id_and_text
from tradewind.llm.tokenization.viterbi import Segmenter
from tradewind.llm.tokenization.vocabulary import Vocabulary, load_vocabulary

# Each distinct word is segmented once per slice, so larger slices trade memory for speed.
_ENCODING_BYTES = 3 * SLICE_BYTES


def default_model_path(model_dir: str | None = None) -> str:
    """Return the path of the 32,000-piece model in `model_dir` (default: `$TOKENIZER_DIR`)."""
    return os.path.join(model_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize documents, returning `doc_id`, `token_ids`, `n_tokens` and a `round_trip` flag.

    Ids match SentencePiece's output, without BOS or EOS tokens. `round_trip` is false when decoding
    does not restore the text, due to normalization, unknown characters or a literal "▁",
    which the model treats as a space.

    Each input row yields one output row, even with a null or duplicate id. Texts are not truncated;
    null or empty ones have no tokens. Other columns are ignored. Empty input gives an empty result.
    """
    vocabulary = load_vocabulary(model_path or default_model_path())

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in split_batches(batches, limit=_ENCODING_BYTES):
            token_ids = encoder.encode(batch["text"].to_pylist())
            columns = {
                "doc_id": batch["doc_id"],
                "token_ids": token_ids,
                "n_tokens": token_ids.value_lengths().cast(pa.int64()),
                "round_trip": pc.equal(decode(token_ids, vocabulary), batch["text"]),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, token_ids array<int>, n_tokens long, round_trip boolean"
    return select_id_and_text(docs).mapInArrow(encode_partition, schema)


def decode_documents(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's `token_ids`, returning `doc_id` and `text`.

    A null list decodes to an empty string. Control ids are dropped, null or out-of-vocabulary ids
    decode to the model's unknown-token text, and invalid UTF-8 is replaced with U+FFFD.
    """
    vocabulary = load_vocabulary(model_path or default_model_path())

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_counts = batch["token_ids"].value_lengths().fill_null(0).to_numpy()
            for row_slice in slices_by_size(token_counts, SLICE_BYTES):
                texts = decode(batch["token_ids"][row_slice], vocabulary)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "text": texts}
                )

    token_lists = encoded.select(F.col("doc_id").cast("long"), "token_ids")
    return token_lists.mapInArrow(decode_partition, "doc_id long, text string")


def sentence_pieces_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every document and check whether it round-trips."""
    return encode_documents(read_table(spark, data_dir, "documents"))


class Encoder:
    """Encodes batches of text within a single Spark task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._segmenter = Segmenter(vocabulary)
        self._normalise = SentencePieceProcessor(model_proto=vocabulary.model).normalize

    def encode(self, texts: list[str]) -> pa.Array:
        """Return the token ids for each text."""
        texts = [self._normalise(text) for text in texts]
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")

        # Split at boundaries that no piece can span, so words can be segmented independently.
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._vocabulary.may_join(code_points)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(code_points, boundaries).dictionary_encode()

        tokens = self._encode_words(words.dictionary).take(words.indices)
        offsets = tokens.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)]
        if self._vocabulary.byte_ids is None:
            return self._with_unknowns_merged(tokens.values.to_numpy(), offsets)
        return list_array(tokens.values, offsets)

    def _with_unknowns_merged(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Collapse consecutive unknown tokens into one, for models without byte fallback."""
        is_unknown = ids == self._vocabulary.unknown_id
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = ~(is_unknown[1:] & is_unknown[:-1])
        keep_mask[offsets] = True
        return list_array(ids[keep_mask[:-1]], lengths_to_offsets(keep_mask)[offsets])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = flat_bytes(words)
        code_points = data.view("<u4")
        offsets = offsets // 4
        ids_by_end = self._segmenter.segment(code_points, offsets)
        repeats = (ids_by_end >= 0).astype(np.int64)
        byte_ids = self._vocabulary.byte_ids
        if byte_ids is None:
            return list_array(
                ids_by_end[ids_by_end >= 0], lengths_to_offsets(repeats)[offsets]
            )

        is_unknown = ids_by_end == self._vocabulary.unknown_id
        repeats[is_unknown] = 1 + np.searchsorted(
            [0x7F, 0x7FF, 0xFFFF], code_points[is_unknown]
        )
        fallback_bytes = code_points[is_unknown].tobytes().decode("utf-32-le").encode()
        ids = np.repeat(ids_by_end, repeats)
        ids[ids == self._vocabulary.unknown_id] = byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return list_array(ids, lengths_to_offsets(repeats)[offsets])


def decode(token_ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of token ids to text."""
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    ids = np.where(
        (ids >= 0) & (ids < len(vocabulary.surfaces)), ids, vocabulary.unknown_id
    )
    data, offsets = flat_bytes(vocabulary.surfaces.take(ids))
    offsets = offsets[
        lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
    ]
    prefix = " " if vocabulary.dummy_prefix else ""
    texts = (
        text.decode(errors="replace")
        for text in binary_array(data, offsets).to_pylist()
    )
    return pa.array([text.removeprefix(prefix) for text in texts], pa.string())
