"""Vectorized sentence splitting and word hashing for batches of texts, with no per-word Python loop."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gridmetrics.llm.batches import lengths_to_offsets, find_run_starts

# A word's prefix is used as a second feature, which it shares with its inflections and compounds.
STEM_LETTERS = 5

# Latin and CJK sentence-ending punctuation, plus line breaks.
_SENTENCE_TERMINATORS = ".!?。！？\n\r"
# Base of the polynomial rolling hash. It is odd, so it is invertible modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
_SEPARATOR, _SENTENCE_END = 0, 1


class Sentences(NamedTuple):
    """Per sentence: the ``row`` index and the ``start`` and ``end`` code point offsets, from first word to last.

    Per word: the ``sentence`` index and ``features``, which has one row of word hashes and one of stem hashes.
    """

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    sentence: np.ndarray
    features: np.ndarray


class SentenceSplitter:
    """Splits texts into sentences of hashed words. A word is a lowercased alphanumeric run in any script."""

    def __init__(self):
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def split(self, texts: pa.Array) -> Sentences:
        """Split UTF-8 texts into sentences, skipping sentences with no words."""
        decoded = [text.decode(errors="replace") + "\n" for text in texts.to_pylist()]
        offsets = lengths_to_offsets([len(text) for text in decoded])
        code_points = _fold(
            np.frombuffer("".join(decoded).encode("utf-32-le"), np.int32)
        )

        word_boundaries = np.flatnonzero(
            np.diff(code_points > _SENTENCE_END, prepend=False)
        )
        starts = word_boundaries[0::2]
        ends = word_boundaries[1::2]
        first_word_idx = find_run_starts(
            np.searchsorted(np.flatnonzero(code_points == _SENTENCE_END), starts)
        )
        word_counts = np.diff(first_word_idx, append=len(starts))
        row_idx = np.searchsorted(offsets, starts[first_word_idx], "right") - 1
        return Sentences(
            row=row_idx,
            start=starts[first_word_idx] - offsets[row_idx],
            end=ends[first_word_idx + word_counts - 1] - offsets[row_idx],
            sentence=np.repeat(np.arange(len(first_word_idx)), word_counts),
            features=self._hashes(code_points, starts, ends),
        )

    def _hashes(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        if len(self._powers) < len(code_points):
            self._powers, self._inverse_powers = (
                np.cumprod(np.full(len(code_points), base, np.uint64))
                for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
            )
        prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(code_points * self._powers[: len(code_points)], out=prefix_sums[1:])
        feature_ends = np.stack([ends, np.minimum(ends, starts + STEM_LETTERS)])
        hashes = (
            (prefix_sums[feature_ends] - prefix_sums[starts])
            * self._inverse_powers[starts]
            * np.uint64(_HASH_BASE)
        )
        hashes[1] = ~hashes[1]
        return hashes


def _fold(code_points: np.ndarray) -> np.ndarray:
    """Lowercase alphanumeric code points and map all others to the separator or sentence-end marker."""
    counts = np.bincount(code_points)
    lookup = np.full(len(counts), _SEPARATOR, np.uint32)
    for code_point in np.flatnonzero(counts):
        character = chr(code_point)
        if character.isalnum():
            lookup[code_point] = ord(character.lower()[0])
        elif character in _SENTENCE_TERMINATORS:
            lookup[code_point] = _SENTENCE_END
    return lookup[code_points]
