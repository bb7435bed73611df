"""A SentencePiece model stored as sorted NumPy lookup tables. Its size depends only on the vocabulary."""

import os
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
# Odd base of the polynomial hash used for string keys. Each coefficient is a code point plus one.
KEY_BASE = 0x9E3779B97F4A7C15

_SPACE_SYMBOL = "\u2581"
_UNKNOWN_PENALTY = 10.0


class MergeHistory(NamedTuple):
    """The sequence of byte-pair encoding (BPE) merges that builds each piece from its characters.

    ``first``, ``last`` and ``score`` are indexed by piece and step. They hold the current first and last symbols and
    the next merge's score (-inf once the piece is complete). ``pairs`` holds the sorted keys of all mergeable id pairs.
    """

    first: np.ndarray
    last: np.ndarray
    score: np.ndarray
    pairs: np.ndarray
    pair_scores: np.ndarray


class PieceModel(NamedTuple):
    """Tokenizer lookup tables. ``surfaces`` (decoded bytes), ``scores`` and ``lengths`` (characters) are indexed by id.

    ``keys`` holds the sorted hash keys of all piece prefixes, starting with the empty prefix. For each prefix,
    ``parents`` holds the index of the prefix one character shorter, and ``ids`` its piece id, or -1 if it is not a piece.
    ``joined`` marks the adjacent byte pairs that occur within a piece. ``merges`` is None for unigram models.
    """

    surfaces: pa.Array
    scores: np.ndarray
    lengths: np.ndarray
    keys: np.ndarray
    parents: np.ndarray
    ids: np.ndarray
    joined: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    leading_space: bool
    merges: MergeHistory | None


def load_model(path: str | Path | None = None) -> PieceModel:
    """Load a unigram or BPE model file, by default ``$TOKENIZER_DIR/piece_bpe_32k.model``.

    The model must be lossless: byte fallback enabled, with no normalisation or user-defined symbols.
    """
    path = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        if path is None
        else Path(path)
    )
    proto = ModelProto.FromString(path.read_bytes())
    _require_lossless(proto)
    piece_types = proto.SentencePiece
    surfaces = [_get_surface_bytes(entry, proto) for entry in proto.pieces]
    scores = [entry.score for entry in proto.pieces]
    vocab = {
        surfaces[id_].decode(): id_
        for id_, entry in enumerate(proto.pieces)
        if entry.type == piece_types.NORMAL
    }
    byte_ids = {
        surfaces[id_][0]: id_
        for id_, entry in enumerate(proto.pieces)
        if entry.type == piece_types.BYTE
    }
    scores[proto.trainer_spec.unk_id] = min(scores) - _UNKNOWN_PENALTY
    lengths = np.ones(len(scores), np.int64)
    lengths[list(vocab.values())] = [len(piece) for piece in vocab]

    merges = None
    if proto.trainer_spec.model_type == proto.trainer_spec.BPE:
        merges, vocab = _trace_merges(vocab, scores)
    keys, parents, ids = _build_prefix_table(vocab)
    return PieceModel(
        surfaces=pa.array(surfaces, pa.binary()),
        scores=np.array(scores),
        lengths=lengths,
        keys=keys,
        parents=parents,
        ids=ids,
        joined=_build_byte_pair_table(vocab),
        byte_ids=np.array([byte_ids[value] for value in range(256)], np.int32),
        unknown_id=proto.trainer_spec.unk_id,
        leading_space=proto.normalizer_spec.add_dummy_prefix,
        merges=merges,
    )


def _require_lossless(proto: ModelProto) -> None:
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    if (
        trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
        or not trainer.byte_fallback
    ):
        raise ValueError("the model must be a unigram or BPE model with byte fallback")
    if (
        normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
        or trainer.treat_whitespace_as_suffix
    ):
        raise ValueError("the model must leave text and white space as they are")
    if any(entry.type in (entry.USER_DEFINED, entry.UNUSED) for entry in proto.pieces):
        raise ValueError("the model must not have user-defined or unused symbols")


def _get_surface_bytes(entry: ModelProto.SentencePiece, proto: ModelProto) -> bytes:
    if entry.type == entry.BYTE:
        return bytes([int(entry.piece.strip("<>"), 16)])
    if entry.type == entry.UNKNOWN:
        return proto.trainer_spec.unk_surface.encode()
    return (
        b""
        if entry.type == entry.CONTROL
        else entry.piece.replace(_SPACE_SYMBOL, " ").encode()
    )


def _build_prefix_table(
    vocab: dict[str, int],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    prefix_keys = {"": 0}
    for prefix in sorted(
        {piece[:end] for piece in vocab for end in range(1, len(piece) + 1)}
    ):
        prefix_keys[prefix] = (
            prefix_keys[prefix[:-1]] * KEY_BASE + ord(prefix[-1]) + 1
        ) % 2**64
    if len(set(prefix_keys.values())) < len(prefix_keys):
        raise ValueError("two pieces of the model have the same key")
    prefix_indices = {
        prefix: i for i, prefix in enumerate(sorted(prefix_keys, key=prefix_keys.get))
    }
    return (
        np.array([prefix_keys[prefix] for prefix in prefix_indices], np.uint64),
        np.array(
            [
                prefix_indices[prefix[:-1]] if prefix else -1
                for prefix in prefix_indices
            ],
            np.int32,
        ),
        np.array([vocab.get(prefix, -1) for prefix in prefix_indices]),
    )


def _build_byte_pair_table(vocab: dict[str, int]) -> np.ndarray:
    is_joined = np.zeros((256, 256), bool)
    # A UTF-8 continuation byte never starts a character.
    is_joined[:, 0x80:0xC0] = True
    for pair in {pair for piece in vocab for pair in pairwise(piece.encode())}:
        is_joined[pair] = True
    return is_joined.ravel()


def _trace_merges(
    vocab: dict[str, int], scores: list[float]
) -> tuple[MergeHistory, dict[str, int]]:
    """Return the BPE merge history and the pieces that are reachable by merging."""
    shape = len(scores), max(map(len, vocab))
    first_ids = np.zeros(shape, np.int32)
    last_ids = np.zeros(shape, np.int32)
    merge_scores = np.full(shape, -np.inf, np.float32)
    first_ids[:, 0] = last_ids[:, 0] = np.arange(len(scores))
    reachable, pair_scores = {}, {-1: -np.inf}
    for piece, id_ in vocab.items():
        symbols = list(piece)
        if not all(symbol in vocab for symbol in symbols):
            continue
        for step in range(len(piece)):
            first_ids[id_, step], last_ids[id_, step] = (
                vocab[symbols[0]],
                vocab[symbols[-1]],
            )
            candidates = [
                (-scores[vocab[a + b]], pos)
                for pos, (a, b) in enumerate(pairwise(symbols))
                if a + b in vocab
            ]
            if not candidates:
                break
            cost, pos = min(candidates)
            merge_scores[id_, step] = pair_scores[
                vocab[symbols[pos]] * len(scores) + vocab[symbols[pos + 1]]
            ] = -cost
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        if len(symbols) == 1:
            reachable[piece] = id_
    pairs = sorted(pair_scores)
    return (
        MergeHistory(
            first_ids,
            last_ids,
            merge_scores,
            np.array(pairs),
            np.float32([pair_scores[p] for p in pairs]),
        ),
        reachable,
    )
