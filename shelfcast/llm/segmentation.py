"""Vectorized forward-backward algorithm over all subword segmentations of a batch of words."""

import base64
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from shelfcast.llm.batches import flatten_bytes

MAX_WORD_BYTES = 64
# Per-byte scaling factor for path weights. Keeps sums over MAX_WORD_BYTES bytes within float64 range.
BYTE_GAIN = 1e4

# Sorted arc keys (`node * 256 + byte`) and the id of the piece each arc completes, or -1. Arc i leads to node i + 1.
Trie = tuple[np.ndarray, np.ndarray]


def read_pieces(path: str) -> list[bytes]:
    """Read pieces from a rank file (base64 and rank per line), adding all single bytes so any text can be segmented."""
    pieces = (
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
        if line.strip()
    )
    return sorted({*filter(None, pieces), *(bytes([byte]) for byte in range(256))})


def build_trie(pieces: Sequence[bytes]) -> Trie:
    prefixes = sorted(
        {piece[:end] for piece in pieces for end in range(len(piece) + 1)},
        key=lambda p: (len(p), p),
    )
    node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
    arcs = [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]]
    return np.array(arcs, np.int32), np.array(
        [piece_ids.get(prefix, -1) for prefix in prefixes[1:]], np.int32
    )


class Lattice:
    """Segmentation lattice of all piece matches in a batch of words. An n-byte word has n + 1 boundary states."""

    def __init__(self, words: pa.Array, trie: Trie):
        data, offsets = flatten_bytes(words)
        self._first = offsets[:-1] + np.arange(len(words))
        self._last = self._first + np.diff(offsets)
        self._n_states = len(data) + len(words)
        self._edges = list(self._match(data, offsets, trie))

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return log-likelihoods of shape (words, languages), given `probabilities` of shape (pieces, languages)."""
        forward = np.zeros((self._n_states, probabilities.shape[1]))
        forward[self._first] = 1
        for _, state, size, piece_id in self._edges:
            forward[state + size] += (
                forward.take(state, axis=0)
                * probabilities.take(piece_id, axis=0)
                * BYTE_GAIN**size
            )
        return (
            np.log(forward[self._last])
            - np.log(BYTE_GAIN) * (self._last - self._first)[:, None]
        )

    def add_expected_uses(
        self,
        totals: np.ndarray,
        probabilities: np.ndarray,
        languages: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        """Accumulate expected piece counts, weighted by word `counts`, into `totals` of shape (pieces, languages)."""
        weights = [
            probabilities[piece_id, languages[word_idx]] * BYTE_GAIN**size
            for word_idx, _, size, piece_id in self._edges
        ]
        forward = np.zeros(self._n_states)
        backward = np.zeros(self._n_states)
        forward[self._first] = 1
        for (_, state, size, _), weight in zip(self._edges, weights):
            forward[state + size] += forward[state] * weight
        backward[self._last] = counts / forward[self._last]
        for (word_idx, state, size, piece_id), weight in zip(
            reversed(self._edges), reversed(weights)
        ):
            suffix_weight = weight * backward[state + size]
            backward[state] += suffix_weight
            np.add.at(
                totals, (piece_id, languages[word_idx]), forward[state] * suffix_weight
            )

    @staticmethod
    def _match(data: np.ndarray, offsets: np.ndarray, trie: Trie) -> Iterator[tuple]:
        """Yield edges as (word indices, states, size, piece ids), grouped by start position in the word and size."""
        arcs, piece_ids = trie
        lengths = np.diff(offsets)
        for start in range(lengths.max(initial=0)):
            word_idx = np.flatnonzero(lengths > start)
            node, size = np.zeros(len(word_idx), np.int32), 0
            while len(word_idx):
                arc_key = node * 256 + data[offsets[word_idx] + start + size]
                arc = np.searchsorted(arcs, arc_key).clip(max=len(arcs) - 1)
                has_arc = arcs[arc] == arc_key
                word_idx = word_idx[has_arc]
                arc = arc[has_arc]
                size = size + 1
                is_terminal = piece_ids[arc] >= 0
                matched_idx = word_idx[is_terminal]
                yield matched_idx, offsets[
                    matched_idx
                ] + matched_idx + start, size, piece_ids[arc[is_terminal]]
                has_next_byte = lengths[word_idx] > start + size
                word_idx = word_idx[has_next_byte]
                node = arc[has_next_byte].astype(np.int32) + 1
