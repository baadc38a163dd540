"""Word shingling, MinHash signatures and exact intersection sizes for batches of texts."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    ranges,
    run_offsets,
    mix_hash64,
    sorted_distinct,
    window_hashes,
)
from shelfcast.llm.batches import split_words

DIGIT_TYPE = np.dtype(">u2")
SHINGLES_PER_BATCH = 2048


def shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return each text's distinct word n-grams as sorted 64-bit hashes.

    A text with at least one word but fewer than `n_words` produces a single shingle.
    """
    words = split_words(texts)
    offsets = lengths_to_offsets(
        np.where(words.counts > 0, np.maximum(words.counts, n_words), 0)
    )
    padded = np.zeros(offsets[-1], np.uint64)
    padded[ranges(offsets[:-1], words.counts)] = words.hashes()[words.codes]
    hashes = mix_hash64(window_hashes(padded, n_words))
    return [
        sorted_distinct(hashes[start : max(start, end - n_words + 1)])
        for start, end in pairwise(offsets.tolist())
    ]


def minhash_signatures(sets: Sequence[np.ndarray], n_hashes: int) -> np.ndarray:
    """Return MinHash signatures of shape (sets, n_hashes).

    Two sets collide at a given position with probability equal to, or slightly above, their Jaccard similarity.
    """
    values = np.concatenate(sets).astype(np.uint32)
    starts = lengths_to_offsets([len(shingles) for shingles in sets])[:-1]
    multipliers = mix_hash64(np.arange(1, n_hashes + 1)).astype(np.uint32) | 1
    min_hashes = np.array(
        [np.minimum.reduceat(values * multiplier, starts) for multiplier in multipliers]
    )
    return mix_hash64(min_hashes.T).astype(DIGIT_TYPE, order="C")


def intersection_sizes(
    sets: Sequence[np.ndarray], left: slice, right: slice
) -> np.ndarray:
    """Compute pairwise intersection sizes of the `left` and `right` sets by multiplying incidence matrices."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    offsets = run_offsets(shingles[order])
    doc_freqs = np.diff(offsets)
    run_starts = offsets[:-1][doc_freqs > 1]
    doc_freqs = doc_freqs[doc_freqs > 1]
    set_idx = lengths_to_run_ids([len(shingle_set) for shingle_set in sets])[order]

    sizes = np.zeros((len(sets[left]), len(sets[right])))
    for start in range(0, len(run_starts), SHINGLES_PER_BATCH):
        chunk = slice(start, start + SHINGLES_PER_BATCH)
        incidence = np.zeros((len(sets), len(run_starts[chunk])), np.float32)
        incidence[
            set_idx[ranges(run_starts[chunk], doc_freqs[chunk])],
            lengths_to_run_ids(doc_freqs[chunk]),
        ] = 1
        sizes += incidence[left] @ incidence[right].T
    return sizes
