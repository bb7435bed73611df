"""SentencePiece encoding and decoding of documents. Neither requires a shuffle."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetrics.llm.batches import (
    Batches,
    to_binary_array,
    flatten_to_bytes,
    to_list_array,
    lengths_to_offsets,
    chunk_by_size,
    chunk_by_text_bytes,
)
from gridmetrics.llm.frames import document_id, text_bytes
from gridmetrics.llm.piece_model import PieceModel
from gridmetrics.llm.viterbi import ViterbiSegmenter

# Each distinct word in a chunk is segmented once, so larger chunks save work but use more memory.
_CHUNK_BYTES = 2 * 1024 * 1024
_CHUNK_IDS = 1 << 20


def encode(docs: DataFrame, model: PieceModel, *, verify: bool = False) -> DataFrame:
    """Tokenize each input row and return its ``doc_id`` and token ``ids``.

    With ``verify``, the ids are also decoded, and ``round_trip`` indicates whether the result matches the text.
    Token ids match the SentencePiece library with one exception: the library treats U+2581 as a space, which
    is lossy, whereas this encoder uses byte fallback, as for any other out-of-vocabulary character.

    Null and empty texts produce no tokens. Invalid UTF-8 is replaced with U+FFFD. Long texts and words are not
    truncated. Ties between unigram paths are broken by the longer final piece. Null and duplicate document ids
    are preserved, and empty input produces empty output. Only the ``doc_id`` and ``text`` columns are read.
    """
    texts_df = docs.select(
        document_id(),
        F.make_valid_utf8(text_bytes().cast("string")).cast("binary").alias("text"),
    )
    schema = "doc_id long, ids array<int>" + ", round_trip boolean" * verify
    return texts_df.mapInArrow(
        partial(_encode_batches, model=model, verify=verify), schema
    )


def decode(tokens: DataFrame, model: PieceModel) -> DataFrame:
    """Decode the token ``ids`` of each input row and return its ``doc_id`` and ``text``.

    Null and empty lists decode to an empty string. Control tokens are skipped, null and out-of-range ids decode
    to the unknown piece, and invalid UTF-8 is replaced with U+FFFD. Only ``doc_id`` and ``ids`` are read.
    """
    ids_df = tokens.select(
        document_id(), F.col("ids").try_cast("array<int>").alias("ids")
    )
    decoded_df = ids_df.mapInArrow(
        partial(_decode_batches, model=model), "doc_id long, text binary"
    )
    return decoded_df.withColumn(
        "text", F.make_valid_utf8(F.col("text").cast("string"))
    )


def _encode_batches(
    batches: Batches, model: PieceModel, verify: bool
) -> Iterator[pa.RecordBatch]:
    segmenter = ViterbiSegmenter(model)
    for chunk in chunk_by_text_bytes(batches, _CHUNK_BYTES):
        words, word_offsets = _split_words(chunk["text"], model)
        encoded_words = _encode_words(words.dictionary, model, segmenter).take(
            words.indices
        )
        ids = to_list_array(
            encoded_words.values, encoded_words.offsets.to_numpy()[word_offsets]
        )
        columns = {"doc_id": chunk["doc_id"], "ids": ids}
        if verify:
            columns["round_trip"] = pc.equal(_join_pieces(ids, model), chunk["text"])
        yield pa.record_batch(columns)


def _decode_batches(batches: Batches, model: PieceModel) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_size(
        batches, lambda batch: pc.list_value_length(batch["ids"]), _CHUNK_IDS
    ):
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "text": _join_pieces(chunk["ids"], model)}
        )


def _split_words(
    texts: pa.Array, model: PieceModel
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at boundaries no piece can span. Return the words and each text's offset into them."""
    data, offsets = flatten_to_bytes(texts)
    if model.leading_space:
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        offsets = offsets + lengths_to_offsets(non_empty)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~model.joined[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def _encode_words(
    words: pa.Array, model: PieceModel, segmenter: ViterbiSegmenter
) -> pa.Array:
    """Return the token ids for each word. Out-of-vocabulary characters fall back to one id per byte."""
    data, offsets = flatten_to_bytes(words)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    is_lead_byte = data & 0xC0 != 0x80
    char_offsets = lengths_to_offsets(is_lead_byte)
    piece_ids = segmenter.piece_ends(code_points, char_offsets[offsets])[
        char_offsets[1:] - 1
    ]
    is_unknown = piece_ids == model.unknown_id
    emit_mask = is_unknown | is_lead_byte & (piece_ids >= 0)
    return to_list_array(
        np.where(is_unknown, model.byte_ids[data], piece_ids)[emit_mask],
        lengths_to_offsets(emit_mask)[offsets],
    )


def _join_pieces(ids: pa.Array, model: PieceModel) -> pa.Array:
    flat_ids = ids.flatten().fill_null(model.unknown_id).to_numpy()
    valid_ids = np.where(
        (flat_ids >= 0) & (flat_ids < len(model.surfaces)), flat_ids, model.unknown_id
    )
    data, offsets = flatten_to_bytes(model.surfaces.take(valid_ids))
    texts = to_binary_array(
        data,
        offsets[lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())],
    )
    if not model.leading_space:
        return texts
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
    )
