"""Vectorized Viterbi segmentation of a batch of words.

Words are sorted by length, and each step advances all unfinished words by one character, so words of equal
length advance and finish together. At each step, the hashes of the substrings ending at that position are looked
up in the sorted piece keys, and an argmax over each word's lattice row gives its backpointer.

For a unigram model, the best path is the encoding. BPE scores are merge priorities, not log-probabilities, so
the lattice has an extra constraint: a piece may follow another only if running BPE on their concatenation yields
exactly those two pieces. A sequence is the BPE encoding of its text if and only if every adjacent pair passes
this check, so the only remaining path has the ids that the model was trained with.
"""

from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np

from gridmetrics.llm.batches import lengths_to_offsets
from gridmetrics.llm.piece_model import KEY_BASE, MergeHistory, PieceModel

_CACHE_BITS = 20
# A step costs the same for one word as for dozens, so the longest few run unbatched if they exceed the threshold.
_MAX_UNBATCHED_WORDS = 32
_UNBATCHED_LENGTH_THRESHOLD = 256
_BLOCK_CHARACTERS = 1 << 14


class ViterbiSegmenter:
    """Segments words into pieces using a unigram or BPE model."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._neighbours = _BpeAdjacencyChecker(model.merges) if model.merges else None

    def piece_ends(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the id of the piece ending at each code point, or -1 where no piece ends."""
        order = np.argsort(-np.diff(offsets), kind="stable")
        starts, ends = offsets[order], offsets[order + 1]
        symbols = code_points.astype(np.uint64) + 1
        num_unbatched = np.count_nonzero(
            (ends - starts)[:_MAX_UNBATCHED_WORDS] > _UNBATCHED_LENGTH_THRESHOLD
        )
        backpointers = self._forward(
            symbols, starts[num_unbatched:], (ends - starts)[num_unbatched:]
        )
        for start, end in zip(starts[:num_unbatched], ends[:num_unbatched]):
            backpointers[start:end] = np.fromiter(
                self._forward_alone(symbols[start:end]), np.int32
            )

        piece_ids = np.full(len(code_points), -1, np.int32)
        cursor = ends - 1
        while len(cursor):
            piece_ids[cursor] = backpointers[cursor]
            cursor = cursor - self._model.lengths[piece_ids[cursor]]
            cursor, starts = cursor[cursor >= starts], starts[cursor >= starts]
        return piece_ids

    def _forward(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run the batched forward pass and return the last piece of the best path ending at each character."""
        model = self._model
        max_piece_length = self._model.lengths.max()
        best_scores = np.zeros(len(symbols))
        backpointers = np.zeros(len(symbols), np.int32)
        # Word and key index of each substring that ends at the current position and is a prefix of some piece.
        word_idx = key_idx = np.empty(0, np.int64)
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        for position, num_active in enumerate(active_counts):
            active_idx = np.arange(num_active)
            char_idx = starts[:num_active] + position
            is_active = word_idx < num_active
            word_idx = np.concatenate([word_idx[is_active], active_idx])
            parents = np.concatenate([key_idx[is_active], 0 * active_idx])
            key_idx, found = self._probe(parents, symbols[char_idx][word_idx])
            word_idx = word_idx[found]
            key_idx = key_idx[found]

            piece_ids = model.ids[key_idx]
            piece_word_idx = word_idx[piece_ids >= 0]
            piece_ids = piece_ids[piece_ids >= 0]
            piece_lengths = model.lengths[piece_ids]
            path_scores = model.scores[piece_ids]
            non_initial = (piece_lengths <= position).nonzero()[0]
            prev_ends = (
                char_idx[piece_word_idx[non_initial]] - piece_lengths[non_initial]
            )
            path_scores[non_initial] += best_scores[prev_ends]
            if self._neighbours:
                path_scores[
                    non_initial[
                        ~self._neighbours.allows(
                            backpointers[prev_ends], piece_ids[non_initial]
                        )
                    ]
                ] = -np.inf

            # Longer pieces come first, so they win ties. An out-of-vocabulary character falls back to the unknown piece.
            width = min(position + 1, max_piece_length)
            lattice = np.full((num_active, width), -np.inf)
            candidates = np.full((num_active, width), model.unknown_id, np.int32)
            lattice[:, -1] = model.scores[model.unknown_id] + (
                best_scores[char_idx - 1] if position else 0.0
            )
            cells = (piece_word_idx + 1) * width - piece_lengths
            lattice.ravel()[cells], candidates.ravel()[cells] = path_scores, piece_ids
            best_cells = active_idx * width + lattice.argmax(axis=1)
            best_scores[char_idx], backpointers[char_idx] = (
                lattice.ravel()[best_cells],
                candidates.ravel()[best_cells],
            )
        return backpointers

    def _probe(
        self, parents: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend each substring by one character and return its key index and whether it is still a piece prefix."""
        model = self._model
        hashes = model.keys[parents] * np.uint64(KEY_BASE) + symbols
        key_idx = model.keys.searchsorted(hashes, "right") - 1
        # If both the parent and the hash match, so does the last character, which rules out hash collisions.
        return key_idx, (model.keys[key_idx] == hashes) & (
            model.parents[key_idx] == parents
        )

    def _forward_alone(self, symbols: np.ndarray) -> Iterator[int]:
        """Yield the same backpointers as ``_forward`` for a single word, looking up substrings block by block."""
        scores = self._model.scores.tolist()
        lengths = self._model.lengths.tolist()
        checker = self._neighbours
        paths = deque([(0.0, None)], max(lengths))
        for block_start in range(0, len(symbols), _BLOCK_CHARACTERS):
            overlap = min(block_start, paths.maxlen - 1)
            for candidates in self._pieces_ending(
                symbols[block_start - overlap : block_start + _BLOCK_CHARACTERS]
            )[overlap:]:
                best = -np.inf, candidates[-1]
                for piece in candidates:
                    prev_score, prev_piece = paths[-lengths[piece]]
                    if prev_score + scores[piece] > best[0] and (
                        not checker
                        or prev_piece is None
                        or checker.allows_one(prev_piece, piece)
                    ):
                        best = prev_score + scores[piece], piece
                paths.append(best)
                yield best[1]

    def _pieces_ending(self, symbols: np.ndarray) -> list[list[int]]:
        """Return the candidate pieces ending at each character, longest first."""
        table = np.full((len(symbols), self._model.lengths.max()), -1)
        ends = np.arange(len(symbols))
        key_idx = np.zeros(len(symbols), np.int64)
        for length in range(1, table.shape[1] + 1):
            key_idx, found = self._probe(key_idx, symbols[ends])
            table[ends[found], -length] = self._model.ids[key_idx[found]]
            can_extend = found & (ends + 1 < len(symbols))
            ends = ends[can_extend] + 1
            key_idx = key_idx[can_extend]
        table[table[:, -1] < 0, -1] = self._model.unknown_id
        piece_ids = table[table >= 0].tolist()
        return [
            piece_ids[start:end]
            for start, end in pairwise(
                lengths_to_offsets((table >= 0).sum(axis=1)).tolist()
            )
        ]


class _BpeAdjacencyChecker:
    """Checks which pieces can be adjacent in a BPE encoding, keeping the results in a bounded cache."""

    def __init__(self, merges: MergeHistory):
        self._merges = merges
        self._vocabulary = len(merges.score)
        # Each cache entry is packed as 2 * pair id + result bit.
        self._memo = np.full(1 << _CACHE_BITS, -1)
        self.allows_one = lru_cache(1 << 16)(
            lambda left, right: self.allows(np.array([left]), np.array([right]))[0]
        )

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each ``right`` piece may follow the corresponding ``left`` piece."""
        pair_ids = left.astype(np.int64) * self._vocabulary + right
        slots = (
            pair_ids.view(np.uint64) * np.uint64(KEY_BASE) >> (64 - _CACHE_BITS)
        ).view(np.int64)
        entries = self._memo[slots]
        misses = (entries >> 1 != pair_ids).nonzero()[0]
        if len(misses):
            uncached_ids, inverse = np.unique(pair_ids[misses], return_inverse=True)
            new_entries = 2 * uncached_ids + self._stay_apart(
                *np.divmod(uncached_ids, self._vocabulary)
            )
            entries[misses] = self._memo[slots[misses]] = new_entries[inverse]
        return entries & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges by priority, leftmost first, and return True where none crosses the boundary."""
        merges = self._merges
        allowed = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(pending):
            boundary_pair = (
                merges.last[left, left_step].astype(np.int64) * self._vocabulary
                + merges.first[right, right_step]
            )
            pair_idx = merges.pairs.searchsorted(boundary_pair, "right") - 1
            boundary_score = np.where(
                merges.pairs[pair_idx] == boundary_pair,
                merges.pair_scores[pair_idx],
                -np.inf,
            )
            left_score = merges.score[left, left_step]
            right_score = merges.score[right, right_step]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            allowed[pending[crosses_boundary]] = False
            unresolved = ~crosses_boundary & (
                np.maximum(left_score, right_score) > -np.inf
            )
            state = (
                pending,
                left,
                right,
                left_step + (left_score >= right_score),
                right_step + (left_score < right_score),
            )
            pending, left, right, left_step, right_step = (
                column[unresolved] for column in state
            )
        return allowed
