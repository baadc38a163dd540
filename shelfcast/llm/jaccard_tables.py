"""Compare documents within each comparison block (the `table` column), first by signature and then by shingle set."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.llm.arrays import lengths_to_offsets
from shelfcast.llm.batches import (
    Batches,
    flatten_bytes,
    split_batches_by_size,
    align_batches_to_groups,
)
from shelfcast.llm.shingles import intersection_sizes, shingle_sets

ROWS_PER_BATCH = 16
ASSIGNMENT_COLUMNS = ["table", "side", "doc_id", "n_copies"]


def screen_seats(
    seats: DataFrame, threshold: float, required_agreement: int
) -> DataFrame:
    """Keep the assignments that have a candidate match in their block, based on `size` and `signature`."""

    def filter_batches(batches: Batches) -> Batches:
        for batch, bounds in align_batches_to_groups(batches, "table"):
            signatures = (
                flatten_bytes(batch["signature"])[0]
                .view(np.uint16)
                .reshape(len(batch), -1)
            )
            sizes = batch["size"].to_numpy()
            has_candidate = np.zeros(len(batch), bool)
            for left, right in _get_comparison_slices(batch, bounds):
                right_rows = np.arange(right.start, right.stop)
                for start in range(left.start, left.stop, ROWS_PER_BATCH):
                    rows = np.arange(start, min(start + ROWS_PER_BATCH, left.stop))[
                        :, None
                    ]
                    agree = (signatures[rows] == signatures[right]).sum(
                        axis=2, dtype=np.uint16
                    ) >= required_agreement
                    min_size = np.minimum(sizes[rows], sizes[right])
                    max_size = np.maximum(sizes[rows], sizes[right])
                    is_candidate = (
                        agree
                        & (min_size / max_size >= threshold)
                        & (rows != right_rows)
                    )
                    has_candidate[rows[:, 0]] |= is_candidate.any(axis=1)
                    has_candidate[right] |= is_candidate.any(axis=0)
            yield batch.select(ASSIGNMENT_COLUMNS).filter(has_candidate)

    partitioned = _partition_by_table(
        seats.select(*ASSIGNMENT_COLUMNS, "size", "signature")
    )
    return partitioned.mapInArrow(
        filter_batches, "table string, side boolean, doc_id long, n_copies long"
    )


def verify_candidates(
    seats: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Verify candidates by the exact Jaccard similarity of their `text` shingles.

    Return doc_id, n_links and root for each assignment with links. `root` is the minimum doc_id of the document's
    connected component within the block.
    """

    def verify_batches(batches: Batches) -> Batches:
        for batch, bounds in align_batches_to_groups(batches, "table"):
            sets = [
                s
                for chunk in split_batches_by_size([batch])
                for s in shingle_sets(chunk["text"], shingle_words)
            ]
            sizes = np.array([len(shingles) for shingles in sets])
            ids = batch["doc_id"].to_numpy()
            n_copies = batch["n_copies"].to_numpy()
            n_links = np.zeros(len(batch), np.int64)
            roots = ids.copy()
            for left, right in _get_comparison_slices(batch, bounds):
                n_left = left.stop - left.start
                n_right = right.stop - right.start
                overlap = intersection_sizes(
                    sets[left.start : right.stop], slice(n_left), slice(-n_right, None)
                )
                adjacency = (
                    overlap / (sizes[left, None] + sizes[right] - overlap) >= threshold
                )
                adjacency = np.triu(adjacency, 1) if left == right else adjacency
                n_links[left] += adjacency @ n_copies[right]
                n_links[right] += n_copies[left] @ adjacency
                _propagate_min_roots(roots, adjacency, left, right)
            yield pa.record_batch(
                {"doc_id": ids, "n_links": n_links, "root": roots}
            ).filter(n_links > 0)

    return _partition_by_table(seats).mapInArrow(
        verify_batches, "doc_id long, n_links long, root long"
    )


def _partition_by_table(seats: DataFrame) -> DataFrame:
    return seats.repartition("table").sortWithinPartitions("table", "side")


def _get_comparison_slices(
    batch: pa.RecordBatch, bounds: np.ndarray
) -> list[tuple[slice, slice]]:
    """Return (left, right) row slices per block: two non-empty cells, or one cell compared with itself."""
    is_self_join = batch["side"].is_null().to_numpy(zero_copy_only=False)
    right_offsets = lengths_to_offsets(
        batch["side"].fill_null(False).to_numpy(zero_copy_only=False)
    )
    splits = bounds[1:] - np.diff(right_offsets[bounds])
    return [
        (slice(start, split), slice(start if is_self_join[start] else split, end))
        for (start, end), split in zip(pairwise(bounds.tolist()), splits.tolist())
        if is_self_join[start] or start < split < end
    ]


def _propagate_min_roots(
    roots: np.ndarray, adjacency: np.ndarray, left: slice, right: slice
) -> None:
    """Update `roots` in place to the minimum root of each connected component within one block."""
    src, dst = np.nonzero(adjacency)
    src, dst = src + left.start, dst + right.start
    while (mismatch := roots[src] != roots[dst]).any():
        np.minimum.at(roots, src[mismatch], roots[dst[mismatch]])
        np.minimum.at(roots, dst[mismatch], roots[src[mismatch]])
