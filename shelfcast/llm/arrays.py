"""Small NumPy idioms for ragged data and hashing, used inside tasks."""

import math
from itertools import accumulate

import numpy as np

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several runs laid end to end begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """A mask of the elements that differ from their predecessor in any key."""
    starts = np.zeros(len(keys[0]), bool)
    starts[:1] = True
    for key in keys:
        starts[1:] |= key[1:] != key[:-1]
    return starts


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins, and where the last one ends."""
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """For runs laid end to end, the number of the run that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """For each start, `length` numbers from it on, all end to end."""
    bounds = lengths_to_offsets(lengths)
    return (
        np.repeat(starts - bounds[:-1] * step, lengths) + np.arange(bounds[-1]) * step
    )


def split_long_runs(bounds: np.ndarray, longest: int) -> np.ndarray:
    """The bounds with further cuts, so that no run is empty or has more than `longest` elements."""
    return np.append(
        ranges(bounds[:-1], -(-np.diff(bounds) // longest), longest), bounds[-1]
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit numbers in which every bit of the result depends on all bits of the input."""
    mixed = values.astype(np.uint64)
    for _ in range(2):
        mixed ^= mixed >> np.uint64(32)
        mixed *= _ODD_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every `width` consecutive hashed values, built by doubling the covered width."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    hashes, covered = values, 1
    while covered < width:
        shift = min(covered, width - covered)
        combined = hashes[:-shift] * (mix_hash64(np.array([covered]))[0] | np.uint64(1))
        combined += hashes[shift:]
        hashes, covered = combined, covered + shift
    return hashes


def byte_window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the `width` bytes from each position on."""
    return window_hashes(mix_hash64(np.arange(1, 257))[data], width)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def min_successes(trials: int, chance: float, confidence: float) -> int:
    """The largest number of successes that independent trials reach with at least the given confidence."""
    exactly = (
        math.comb(trials, n) * chance**n * (1 - chance) ** (trials - n)
        for n in range(trials)
    )
    return sum(at_most <= 1 - confidence for at_most in accumulate(exactly))
