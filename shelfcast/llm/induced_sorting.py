"""Build the suffix array and longest common prefix (LCP) array of one shard by external-memory induced sorting.

This follows SA-IS (Nong, Zhang and Chan, 2009) in the priority-queue form of Bingmann, Fischer and Osipov (2013).
A suffix is *S-type* if it is smaller than the next one and *L-type* otherwise. An S-type suffix that follows an L-type
one is *LMS* (leftmost S-type, or a "valley"). Sorted LMS suffixes induce the order of the L-type suffixes, which in
turn induce the full order. The LMS suffixes are sorted by naming each LMS substring with its rank and recursively
sorting the reduced text of names.

Suffixes are buffered in a disk-backed queue as (position, symbol, LCP) tuples and dequeued one block of symbols at a
time, so the work can be vectorised with NumPy. Text-sized arrays are memory-mapped and processed in chunks.
"""

from bisect import bisect_right
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy import ndarray

from shelfcast.llm.arrays import run_offsets, run_start_mask
from shelfcast.llm.spilling import ScratchSpace, SpillingQueue

MIN_BLOCKS = 32
MAX_BLOCKS = 4096
MIN_BLOCK_SIZE = 1024
UNKNOWN = -1
# Order within a symbol's bucket: queued suffixes, then those induced within the current block, then the seeds.
QUEUED, NEARBY, SEED = range(3)


class SuffixArray(NamedTuple):
    """Suffix `positions` in sorted order. `common` holds the LCP length of each suffix with the previous entry."""

    positions: ndarray
    common: ndarray


def sort_suffixes(
    text: ndarray, n_symbols: int, longest: int, scratch: ScratchSpace = ScratchSpace()
) -> SuffixArray:
    """Build the suffix array of a text with symbols below `n_symbols`. LCP lengths are capped at `longest`."""
    if not len(text):
        return SuffixArray(np.empty(0, np.int32), np.empty(0, np.int32))
    level = _RecursionLevel(text, n_symbols, scratch)
    lms_positions, names, n_names = level.name_valleys()
    if n_names < len(names):
        # Each name covers at least two symbols, so the LCP cap can be halved.
        reduced_sa = sort_suffixes(names, n_names, -(-longest // 2), scratch)
    else:
        reduced_sa = SuffixArray(
            scratch.zeros(len(names), level.index_type),
            scratch.zeros(len(names), np.uint8),
        )
        for chunk in scratch.steps(len(names)):
            reduced_sa.positions[names[chunk]] = np.arange(chunk.start, chunk.stop)
    return level.induce(level.expand(lms_positions, reduced_sa, longest), longest)


def common_prefix_lengths(
    text: ndarray, first: ndarray, second: ndarray, longest: ndarray | int
) -> ndarray:
    """Compute the LCP length of each suffix pair by direct comparison, capped at `longest`."""
    lcp = np.minimum(longest, len(text) - np.maximum(first, second)).astype(np.int64)
    pending, depth = np.flatnonzero(lcp > 0), 0
    while len(pending):
        mismatch = text[first[pending] + depth] != text[second[pending] + depth]
        lcp[pending[mismatch]] = depth
        depth += 1
        pending = pending[lcp[pending] > depth]
    return lcp


class _RecursionLevel:
    """One level of the SA-IS recursion. Symbols are grouped into blocks of one frequent symbol or several rare ones."""

    def __init__(self, text: ndarray, n_symbols: int, scratch: ScratchSpace):
        self.text, self.scratch = text, scratch
        self.index_type = np.int32 if len(text) < 2**31 else np.int64
        block_size = max(
            min(scratch.step, max(len(text) // MIN_BLOCKS, MIN_BLOCK_SIZE)),
            len(text) // MAX_BLOCKS,
        )
        counts = scratch.zeros(n_symbols, np.int64)
        for chunk in scratch.steps(len(text)):
            np.add.at(counts, text[chunk], 1)
        self.block_of = scratch.zeros(n_symbols, np.int16)
        offset = 0
        for chunk in scratch.steps(n_symbols):
            ends = offset + np.cumsum(counts[chunk])
            self.block_of[chunk], offset = (
                ends - counts[chunk] // 2
            ) // block_size, ends[-1]
        self.blocks = range(int(self.block_of[-1]) + 1)

    def name_valleys(self) -> tuple[ndarray, ndarray, int]:
        """Return the LMS positions plus an end sentinel, each LMS substring's rank, and the distinct rank count."""
        lms_positions = self._find_valleys()
        n_lms = len(lms_positions) - 1
        lms_lookup = self.scratch.zeros(len(self.text), self.index_type)
        for chunk in self.scratch.steps(n_lms):
            lms_lookup[lms_positions[chunk]] = np.arange(chunk.start, chunk.stop) + 1

        # Inducing from LMS suffixes sorted only by their first symbol is enough to sort the LMS substrings.
        order = self.induce(self._by_first_symbol(lms_positions[:-1]), 0).positions
        names = self.scratch.zeros(n_lms, self.index_type)
        n_names = 0
        prev_index = n_lms - 1
        for chunk in self.scratch.steps(len(order)):
            lms_indices = lms_lookup[order[chunk]]
            lms_indices = np.append(prev_index, lms_indices[lms_indices > 0] - 1)
            starts = lms_positions[lms_indices]
            lengths = lms_positions[lms_indices + 1] - starts + 1
            compare_lengths = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
            is_new = (
                common_prefix_lengths(
                    self.text, starts[:-1], starts[1:], compare_lengths
                )
                < lengths[1:]
            )
            names[lms_indices[1:]] = n_names + np.cumsum(is_new) - 1
            n_names = n_names + int(is_new.sum())
            prev_index = lms_indices[-1]
        return lms_positions, names, n_names

    def expand(
        self, lms_positions: ndarray, reduced_sa: SuffixArray, longest: int
    ) -> SuffixArray:
        """Map the reduced suffix array back to sorted LMS suffixes, with LCP lengths in this level's symbols."""
        expanded = self._room_for(len(reduced_sa.positions), longest)
        for chunk in self.scratch.steps(len(reduced_sa.positions)):
            lms_indices = reduced_sa.positions[chunk]
            n_shared = reduced_sa.common[chunk]
            prev_indices = np.append(
                reduced_sa.positions[max(chunk.start - 1, 0)], lms_indices[:-1]
            )
            expanded.positions[chunk] = lms_positions[lms_indices]
            tails = lms_positions[lms_indices + n_shared]
            prev_tails = lms_positions[prev_indices + n_shared]
            base_lcp = np.minimum(tails - expanded.positions[chunk], longest)
            expanded.common[chunk] = base_lcp + common_prefix_lengths(
                self.text, tails, prev_tails, longest - base_lcp
            )
        return expanded

    def induce(self, lms_suffixes: SuffixArray, longest: int) -> SuffixArray:
        """Induce the full suffix array from the sorted LMS suffixes."""
        l_suffixes = self._reversed(
            _InductionPass(self, longest, upward=True).run(lms_suffixes), longest
        )
        return self._reversed(
            _InductionPass(self, longest, upward=False).run(l_suffixes), longest
        )

    def push(self, queue: SpillingQueue, entries: ndarray) -> None:
        """Enqueue entries by block. They must already be sorted by symbol, their second field."""
        blocks = self.block_of[entries[:, 1]]
        for start, end in pairwise(run_offsets(blocks).tolist()):
            queue.push(int(blocks[start]), entries[start:end])

    def is_one_symbol(self, block: int) -> bool:
        start, end = np.searchsorted(
            self.block_of, np.array([block, block + 1], np.int16)
        )
        return end - start <= 1

    def _find_valleys(self) -> ndarray:
        buffer = self.scratch.zeros(len(self.text) // 2 + 1, self.index_type)
        buffer[-1], start, next_is_s_type = len(self.text), len(buffer) - 1, False
        for chunk in reversed(self.scratch.steps(len(self.text) - 1)):
            symbols = self.text[chunk.start : chunk.stop + 1]
            run_starts = run_offsets(symbols)[:-1]
            is_s_type = np.append(
                symbols[run_starts[:-1]] < symbols[run_starts[1:]], next_is_s_type
            )
            lms_positions = (
                run_starts[1:][is_s_type[1:] & ~is_s_type[:-1]] + chunk.start
            )
            buffer[start - len(lms_positions) : start] = lms_positions
            start = start - len(lms_positions)
            next_is_s_type = is_s_type[0]
        return buffer[start:]

    def _by_first_symbol(self, positions: ndarray) -> SuffixArray:
        result = self._room_for(len(positions), 0)
        n_written = 0
        with SpillingQueue(self.scratch) as queue:
            for chunk in self.scratch.steps(len(positions)):
                symbols = self.text[positions[chunk]]
                self.push(
                    queue,
                    np.column_stack([positions[chunk], symbols]).take(
                        _stable_argsort(symbols), axis=0
                    ),
                )
            for block in self.blocks:
                start = n_written
                for entries in queue.drain(block):
                    result.positions[n_written : n_written + len(entries)] = entries[
                        :, 0
                    ]
                    n_written += len(entries)
                if not self.is_one_symbol(block):
                    block_positions = result.positions[start:n_written]
                    block_positions[:] = block_positions[
                        _stable_argsort(self.text[block_positions])
                    ]
        return result

    def _room_for(self, size: int, longest: int) -> SuffixArray:
        lcp_dtype = np.min_scalar_type(longest)
        return SuffixArray(
            self.scratch.zeros(size, self.index_type),
            self.scratch.zeros(size, lcp_dtype),
        )

    def _reversed(self, chunks: Iterator[SuffixArray], longest: int) -> SuffixArray:
        """Collect and reverse a pass's output, shifting each LCP value to the other suffix of its pair."""
        buffer = self._room_for(len(self.text) + 1, longest)
        n_written = 0
        for positions, lcp in chunks:
            buffer.positions[n_written : n_written + len(positions)] = positions
            buffer.common[n_written : n_written + len(positions)] = lcp
            n_written += len(positions)
        return SuffixArray(
            buffer.positions[:n_written][::-1], buffer.common[1 : n_written + 1][::-1]
        )


class _InductionPass:
    """One scan over the buckets, in which each suffix enqueues its predecessor if that comes later in the scan.

    The upward pass is seeded with the LMS suffixes and yields the L-type suffixes. The downward pass is seeded with
    the L-type suffixes and yields all suffixes.
    """

    def __init__(self, level: _RecursionLevel, longest: int, upward: bool):
        self._level = level
        self._text = level.text
        self._longest = longest
        self._upward = upward
        self._queue = SpillingQueue(level.scratch)
        self._last_met = len(level.text)

    def run(self, seeds: SuffixArray) -> Iterator[SuffixArray]:
        level = self._level
        direction = 1 if self._upward else -1
        start = 0

        def block_sort_key(position: int) -> int:
            return direction * int(level.block_of[self._text[position]])

        with self._queue:
            if self._upward:
                level.push(
                    self._queue,
                    np.array(
                        [[len(self._text) - 1, self._text[-1], 0]], level.index_type
                    ),
                )
            for block in level.blocks[::direction]:
                end = bisect_right(
                    seeds.positions, direction * block, lo=start, key=block_sort_key
                )
                block_seeds, start = (
                    SuffixArray(seeds.positions[start:end], seeds.common[start:end]),
                    end,
                )
                scan_block = (
                    self._in_arrival_order
                    if level.is_one_symbol(block)
                    else self._interleaved
                )
                for positions, lcp, origin in scan_block(block, block_seeds):
                    lcp = self._meet(positions, lcp, origin)
                    induced = origin != SEED if self._upward else slice(None)
                    yield SuffixArray(positions[induced], lcp[induced])

    def _in_arrival_order(self, block: int, seeds: SuffixArray) -> Iterator[tuple]:
        """Stream a single-symbol bucket of any size in FIFO order, followed by its seeds."""
        for entries in self._queue.drain(block):
            yield entries[:, 0].astype(np.int64), entries[:, 2].copy(), np.full(
                len(entries), QUEUED, np.uint8
            )
        for chunk in self._level.scratch.steps(len(seeds.positions)):
            positions = seeds.positions[chunk].astype(np.int64)
            yield positions, seeds.common[chunk].astype(np.int32), np.full(
                len(positions), SEED, np.uint8
            )

    def _interleaved(self, block: int, seeds: SuffixArray) -> Iterator[tuple]:
        """Sort a block's small buckets as one batch, including the suffixes induced within the block."""
        queued = np.concatenate([np.empty((0, 3), np.int32), *self._queue.drain(block)])
        frontiers = [np.concatenate([queued[:, 0], seeds.positions], dtype=np.int64)]
        successors = []
        offset = 0
        origins = [
            np.repeat(np.uint8([QUEUED, SEED]), [len(queued), len(seeds.positions)])
        ]
        while len(frontier := frontiers[-1]):
            inducing, prev_symbols = self._inducing(
                frontier, self._text[frontier], origins[-1]
            )
            inducing = inducing[self._level.block_of[prev_symbols] == block]
            frontiers.append(frontier[inducing] - 1)
            origins.append(np.full(len(inducing), NEARBY, np.uint8))
            successors.append(inducing + offset)
            offset += len(frontier)
        if not offset:
            return

        positions, origin, successor = map(
            np.concatenate, (frontiers, origins, successors)
        )
        keys = self._text[positions].astype(np.int64)
        keys = keys - keys.min() if self._upward else keys.max() - keys
        order = _stable_argsort(keys * 3 + origin)
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        # NEARBY suffixes with the same symbol are ordered by successor rank. Iterate, as successors may be NEARBY too.
        slots = np.sort(rank[len(frontiers[0]) :])
        for _ in successors[1:]:
            nearby = order[slots]
            sort_keys = (
                keys[nearby] * len(order) + rank[successor[nearby - len(frontiers[0])]]
            )
            if (sort_keys[:-1] < sort_keys[1:]).all():
                break
            order[slots] = nearby[np.argsort(sort_keys, kind="stable")]
            rank[order[slots]] = slots

        lcp = np.concatenate(
            [queued[:, 2], seeds.common, np.full(len(slots), UNKNOWN, np.int32)]
        )
        yield positions[order], lcp[order], origin[order]

    def _inducing(
        self, positions: ndarray, symbols: ndarray, origin: ndarray
    ) -> tuple[ndarray, ndarray]:
        """Return the indices of suffixes whose predecessors come later in this pass, and the predecessors' symbols."""
        prev_symbols = self._text[positions - 1]
        is_later = prev_symbols > symbols if self._upward else prev_symbols < symbols
        inducing = np.flatnonzero(
            (is_later | (prev_symbols == symbols) & (origin != SEED)) & (positions > 0)
        )
        return inducing, prev_symbols[inducing]

    def _meet(self, positions: ndarray, lcp: ndarray, origin: ndarray) -> ndarray:
        """Enqueue the predecessors of suffixes already in their final order, and return the suffixes' LCP values."""
        symbols = self._text[positions]
        inducing, prev_symbols = self._inducing(positions, symbols, origin)
        order = _stable_argsort(prev_symbols)
        inducing = inducing[order]
        prev_symbols = prev_symbols[order]
        entries = np.zeros((len(inducing), 3), self._level.index_type)
        entries[:, 0], entries[:, 1] = positions[inducing] - 1, prev_symbols
        if self._longest:
            lcp = self._settled(positions, symbols, lcp, origin)
            # The LCP of adjacent suffixes in a bucket is 1 (their symbol) plus the minimum LCP between their successors.
            entries[:, 2] = UNKNOWN if lcp[0] else 1
            same_bucket = np.flatnonzero(~run_start_mask(prev_symbols))
            min_lcp = _range_minima(
                lcp, inducing[same_bucket - 1] + 1, inducing[same_bucket] + 1
            )
            entries[same_bucket, 2] = np.minimum(min_lcp, self._longest - 1) + 1
        self._level.push(self._queue, entries)
        return lcp

    def _settled(
        self, positions: ndarray, symbols: ndarray, lcp: ndarray, origin: ndarray
    ) -> ndarray:
        """Reuse LCP values that refer to the previous entry, and recompute the few at boundaries from the text."""
        lcp[run_start_mask(origin)] = UNKNOWN
        lcp[1:][symbols[1:] != symbols[:-1]] = 0
        boundaries = np.flatnonzero(lcp == UNKNOWN)
        prev_positions = positions[boundaries - 1]
        prev_positions[0], self._last_met = self._last_met, positions[-1]
        lcp[boundaries] = common_prefix_lengths(
            self._text, positions[boundaries], prev_positions, self._longest
        )
        return lcp.astype(np.min_scalar_type(self._longest))


def _stable_argsort(keys: ndarray) -> ndarray:
    """Return the indices that stably sort `keys`, which must be below 2**32."""
    if keys.itemsize <= 2:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.uint64) << np.uint64(32) | np.arange(
        len(keys), dtype=np.uint64
    )
    packed.sort()
    return packed.view(np.int64) & 0xFFFFFFFF


def _range_minima(values: ndarray, starts: ndarray, ends: ndarray) -> ndarray:
    """Answer a range minimum query for each [start, end) using a sparse table."""
    powers = np.frexp(ends - starts)[1] - 1
    table = np.empty((powers.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for power in range(1, len(table)):
        half = 1 << power - 1
        np.minimum(
            table[power - 1, :-half], table[power - 1, half:], out=table[power, :-half]
        )
    row_offsets = powers.astype(np.int64) * len(values)
    return np.minimum(
        table.take(row_offsets + starts), table.take(row_offsets + ends - (1 << powers))
    )
