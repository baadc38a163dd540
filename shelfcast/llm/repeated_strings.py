"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A *window* is a substring of `min_bytes` bytes. Its *anchor* is its minimizer: the minimum hash over its substrings of
a quarter of that length. Equal windows have equal anchors, and adjacent windows usually do. A *segment* is a run of
windows with the same anchor. Segments whose anchor is unique in the corpus cannot be duplicates and are not shuffled.
The rest are deduplicated and sharded by anchor. Each shard's suffix and LCP arrays then identify the first occurrence
of each window, and all other occurrences are removed. Hashes are only used for routing; matches compare actual bytes.

Edge cases: null text is treated as empty, and text shorter than a window is unchanged. Texts may have any length. The
occurrence with the smallest doc_id, then the smallest offset, is kept. Rows with a null doc_id are dropped and the
rest are deduplicated by doc_id. Empty input produces an empty result. Other columns are ignored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.errors import ConfigurationError
from shelfcast.kernels.arrow import build_struct_lists
from shelfcast.llm.arrays import (
    lengths_to_offsets,
    byte_window_hashes,
    lengths_to_run_ids,
    ranges,
    run_offsets,
    run_start_mask,
)
from shelfcast.llm.batches import (
    Batches,
    binary_array,
    flatten_bytes,
    split_batches_by_size,
    align_batches_to_groups,
)
from shelfcast.llm.corpus import (
    deduplicate_by_key,
    materialize,
    materialize_for_join,
    text_or_empty,
)
from shelfcast.llm.induced_sorting import sort_suffixes
from shelfcast.llm.spilling import ScratchSpace, SpillingQueue
from shelfcast.sources.staging import counting
from shelfcast.sources.workspace import shared_folder

WINDOWS_PER_BATCH = 1 << 17
MAX_SEGMENT_WINDOWS = 128
MAX_CACHED_ANCHORS = 1 << 14
POSITION_BITS = 24
# Approximate memory needed for suffix sorting, per byte of text, when spilling is unavailable.
SORTING_BYTES = 24
# Spill queue priorities used while loading a shard: segment bytes and segment locations.
BYTES, PLACES = range(2)


@dataclass(frozen=True)
class ShardSettings:
    """Sharding and spill settings. These do not affect the result.

    There is one shard per shuffle partition, or more to keep shards near `shard_bytes`. To limit skew, an anchor with
    more than `hot_anchor_bytes` of distinct segments is partitioned by individual window. Data over `memory_bytes`
    spills to `spill_dir`, which defaults to the shared folder if it is mounted on the executors. If neither is
    available (e.g. on an object store), each shard is sorted in chunks that use about `memory_bytes` each, or as much
    as their largest anchor requires.
    """

    shard_bytes: int = 64 << 20
    hot_anchor_bytes: int = 16 << 20
    memory_bytes: int = 64 << 20
    spill_dir: str | None = None

    def scratch(self, spark: SparkSession) -> ScratchSpace:
        shared_uri = urlparse(shared_folder(spark))
        mount_path = (
            unquote(shared_uri.path) if shared_uri.scheme in ("", "file") else None
        )
        return ScratchSpace(self.spill_dir or mount_path, self.memory_bytes)


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 100, settings: ShardSettings = ShardSettings()
) -> DataFrame:
    """Return doc_id, n_bytes, the maximal removed `spans` (start, end) and the `kept` UTF-8 bytes of each document.

    A span may split a multi-byte character; use `make_valid_utf8` to convert the kept bytes back to text.
    """
    if not 2 <= min_bytes <= WINDOWS_PER_BATCH:
        raise ConfigurationError(f"min_bytes must be from 2 to {WINDOWS_PER_BATCH}")
    texts = deduplicate_by_key(docs).select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    candidates = materialize(_find_candidate_runs(texts, min_bytes), "suspect-runs")
    shards = _build_shards(texts.join(candidates, "doc_id"), min_bytes, settings)
    first_occurrences = materialize(
        _find_first_occurrences(shards, min_bytes, settings.scratch(docs.sparkSession)),
        "first-occurrences",
    )

    candidate_edges = candidates.select(
        "doc_id", F.concat("runs.start", "runs.end").alias("edges")
    )
    edges = (
        candidate_edges.union(first_occurrences)
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("edges")).alias("edges"))
    )

    def remove_spans(batches: Batches) -> Batches:
        return (
            _remove_repeated_spans(batch, min_bytes)
            for batch in split_batches_by_size(batches)
        )

    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return texts.join(edges, "doc_id", "left").mapInArrow(remove_spans, schema)


def iter_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (text index, start, end, anchor) for the runs covering all windows of the concatenated texts."""
    anchor_bytes = -(-width // 4)
    text_edges = np.concatenate([offsets, offsets - width + 1])
    for batch_start in range(0, len(data) - width + 1, WINDOWS_PER_BATCH):
        hashes = byte_window_hashes(
            data[batch_start : batch_start + WINDOWS_PER_BATCH + width - 1],
            anchor_bytes,
        )
        minimizers = hashes >> POSITION_BITS << POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        covered = 1
        while shift := min(covered, width - anchor_bytes + 1 - covered):
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
            covered = covered + shift
        is_start = run_start_mask(minimizers)
        is_start[
            text_edges[
                (text_edges >= batch_start)
                & (text_edges < batch_start + len(minimizers))
            ]
            - batch_start
        ] = True
        run_bounds = np.append(np.flatnonzero(is_start), len(minimizers)) + batch_start
        text_idx = np.searchsorted(offsets, run_bounds[:-1], side="right") - 1
        is_valid = run_bounds[:-1] + width <= offsets[text_idx + 1]
        if is_valid.any():
            anchors = hashes[
                minimizers[run_bounds[:-1][is_valid] - batch_start]
                % (1 << POSITION_BITS)
            ].view(np.int64)
            yield text_idx[is_valid], run_bounds[:-1][is_valid], run_bounds[1:][
                is_valid
            ], anchors


def mark_first_windows(
    text: np.ndarray, is_window: np.ndarray, width: int, scratch: ScratchSpace
) -> np.ndarray:
    """Return a mask of the earliest window in each suffix array interval with a common prefix of `width` bytes."""
    suffixes = sort_suffixes(text, 256, width, scratch)
    sentinel = len(text)
    is_first = scratch.zeros(sentinel + 1, bool)
    carry = sentinel
    for chunk in scratch.steps(len(text)):
        positions = suffixes.positions[chunk]
        windows = np.append(carry, np.where(is_window[positions], positions, sentinel))
        first_positions = np.minimum.reduceat(
            windows, np.flatnonzero(np.append(True, suffixes.common[chunk] < width))
        )
        is_first[first_positions[:-1]], carry = True, first_positions[-1]
    is_first[carry] = True
    return is_first[:sentinel]


def _find_candidate_runs(texts: DataFrame, width: int) -> DataFrame:
    """Return each document's `runs` (start, end, anchor) of windows whose anchor is not unique in the corpus."""

    def extract_runs(batches: Batches) -> Batches:
        repeated_anchors = np.empty(0, np.int64)
        for batch in batches:
            data, offsets = flatten_bytes(batch["text"])
            for text_idx, start, end, anchor in iter_anchor_runs(data, offsets, width):
                unique_anchors, first_idx, inverse, counts = np.unique_all(anchor)
                is_cached = np.searchsorted(
                    repeated_anchors, unique_anchors, side="right"
                ) > np.searchsorted(repeated_anchors, unique_anchors)
                retained_anchors = (
                    repeated_anchors
                    if len(repeated_anchors) < MAX_CACHED_ANCHORS
                    else repeated_anchors[:0]
                )
                repeated_anchors = np.sort(
                    np.append(
                        retained_anchors, unique_anchors[(counts > 1) & ~is_cached]
                    )
                )
                run_idx, start, end = _merge_adjacent_runs(
                    run_offsets(text_idx, anchor),
                    start - offsets[text_idx],
                    end - offsets[text_idx],
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(text_idx[run_idx]),
                        "start": start,
                        "end": end,
                        "anchor": anchor[run_idx],
                        "seen_twice": (is_cached | (counts > 1))[inverse[run_idx]],
                        "seen_before": is_cached[inverse[run_idx]]
                        | (first_idx[inverse[run_idx]] != run_idx),
                    }
                )

    schema = "doc_id long, start int, end int, anchor long, seen_twice boolean, seen_before boolean"
    # Only a task's first run per anchor must be counted across tasks. Salt the rest to avoid skew on hot anchors.
    return (
        texts.mapInArrow(extract_runs, schema)
        .withColumn("salt", F.when(F.col("seen_before"), F.hash("doc_id", "start")))
        .withColumn("n_met", F.count("*").over(Window.partitionBy("anchor", "salt")))
        .filter("seen_twice OR n_met > 1")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end", "anchor")).alias("runs"))
    )


def _merge_adjacent_runs(
    group_offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge each group of adjacent runs (as in periodic text) into bounded segments: (first run index, start, end)."""
    starts = starts[group_offsets[:-1]]
    ends = ends[group_offsets[1:] - 1]
    n_segments = -(-(ends - starts) // MAX_SEGMENT_WINDOWS)
    group_idx = lengths_to_run_ids(n_segments)
    segment_starts = ranges(starts, n_segments, MAX_SEGMENT_WINDOWS)
    segment_ends = np.minimum(segment_starts + MAX_SEGMENT_WINDOWS, ends[group_idx])
    return (
        group_offsets[group_idx],
        segment_starts.astype(np.int32),
        segment_ends.astype(np.int32),
    )


def _build_shards(
    candidates: DataFrame, width: int, settings: ShardSettings
) -> DataFrame:
    """Return the earliest copy of each distinct segment, one shard per partition, sorted by anchor and corpus order."""

    def deduplicate_segments(segments: DataFrame) -> DataFrame:
        first_locations = segments.groupBy("anchor", "segment").agg(
            F.min(F.struct("doc_id", "start")).alias("place")
        )
        return first_locations.select("anchor", "segment", "place.*")

    segment = F.substring(
        "text", F.col("start") + 1, F.col("end") - F.col("start") + (width - 1)
    )
    segments = deduplicate_segments(
        candidates.select("doc_id", "text", F.inline("runs")).withColumn(
            "segment", segment
        )
    )
    segments, size_observation = counting(segments, F.length("segment"))
    segments = materialize(segments, "segments")

    anchor_sizes = segments.groupBy("anchor").agg(
        F.sum(F.length("segment")).alias("n_bytes")
    )
    hot_anchors = materialize_for_join(
        anchor_sizes.filter(F.col("n_bytes") > settings.hot_anchor_bytes).select(
            "anchor"
        ),
        "hot-anchors",
    )
    window = F.substring("segment", F.col("shift") + 1, F.lit(width))
    hot_windows = (
        segments.join(hot_anchors, "anchor", "left_semi")
        .withColumn(
            "shift", F.explode(F.sequence(F.lit(0), F.length("segment") - width))
        )
        .withColumns(
            {
                "anchor": F.xxhash64(window),
                "segment": window,
                "start": F.col("start") + F.col("shift"),
            }
        )
    )
    n_partitions = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        segments.join(hot_anchors, "anchor", "left_anti")
        .unionByName(deduplicate_segments(hot_windows))
        .repartition(
            max(
                n_partitions,
                math.ceil(size_observation.get["total"] / settings.shard_bytes),
            ),
            "anchor",
        )
        .sortWithinPartitions("anchor", "doc_id", "start")
    )


def _find_first_occurrences(
    shards: DataFrame, width: int, scratch: ScratchSpace
) -> DataFrame:
    """Return doc_id and `edges` (start, end) for each run of windows with no earlier occurrence."""

    def search_shard(batches: Batches) -> Batches:
        with SpillingQueue(scratch) as queue:
            text, is_window = _load_shard(batches, width, scratch, queue)
            is_first = mark_first_windows(text, is_window, width, scratch)
            for locations in queue.drain(PLACES):
                offset, end, doc_id, doc_offset = locations.T
                edges = (
                    np.flatnonzero(
                        np.diff(is_first[offset[0] : end[-1]], prepend=False)
                    )
                    + offset[0]
                )
                segment_idx = np.searchsorted(offset, edges, side="right") - 1
                doc_edges = (
                    edges - offset[segment_idx] + doc_offset[segment_idx]
                ).astype(np.int32)
                edge_pairs = pa.ListArray.from_arrays(
                    np.arange(0, len(edges) + 1, 2), doc_edges
                )
                yield pa.record_batch(
                    {"doc_id": doc_id[segment_idx[::2]], "edges": edge_pairs}
                )

    def search_in_chunks(batches: Batches) -> Batches:
        for chunk in _split_at_anchor_boundaries(
            batches, scratch.memory_bytes // SORTING_BYTES
        ):
            yield from search_shard(chunk)

    return shards.mapInArrow(
        search_shard if scratch.folder else search_in_chunks,
        "doc_id long, edges array<int>",
    )


def _split_at_anchor_boundaries(
    batches: Batches, target_bytes: int
) -> Iterator[Batches]:
    """Split a shard into chunks at anchor boundaries, so equal windows stay in the same chunk."""
    chunk, n_bytes = [], 0
    for batch, _ in align_batches_to_groups(batches, "anchor"):
        chunk.append(batch)
        n_bytes += batch["segment"].nbytes
        if n_bytes >= target_bytes:
            yield chunk
            chunk, n_bytes = [], 0
    if chunk:
        yield chunk


def _load_shard(
    batches: Batches, width: int, scratch: ScratchSpace, queue: SpillingQueue
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated segments and a mask of window starts. Segment locations are left in `queue`."""
    size = 0
    for batch in batches:
        data, offsets = flatten_bytes(batch["segment"])
        is_window = ~_ranges_to_mask(offsets[1:] - width + 1, offsets[1:], len(data))
        queue.push(BYTES, np.column_stack([data, is_window]))
        queue.push(
            PLACES,
            np.column_stack(
                [
                    offsets[:-1] + size,
                    offsets[1:] + size,
                    batch["doc_id"],
                    batch["start"],
                ]
            ),
        )
        size += len(data)
    text = scratch.zeros(size, np.uint8)
    is_window = scratch.zeros(size, bool)
    write_pos = 0
    for chunk in queue.drain(BYTES):
        (
            text[write_pos : write_pos + len(chunk)],
            is_window[write_pos : write_pos + len(chunk)],
        ) = chunk.T
        write_pos += len(chunk)
    return text, is_window


def _remove_repeated_spans(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Remove candidate windows that are not first occurrences. Boundaries shared by both kinds of run cancel out."""
    data, offsets = flatten_bytes(batch["text"])
    all_edges = (
        batch["edges"].flatten().to_numpy()
        + offsets[batch["edges"].value_parent_indices().to_numpy()]
    )
    edges, counts = np.unique(all_edges, return_counts=True)
    starts, ends = (edges[counts % 2 == 1].reshape(-1, 2) + [0, width - 1]).T
    text_idx = np.searchsorted(offsets, starts, side="right") - 1
    is_span_start = run_start_mask(text_idx) | (starts > np.roll(ends, 1))
    text_idx = text_idx[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]

    n_removed = np.bincount(text_idx, ends - starts, len(batch)).astype(np.int64)
    spans = build_struct_lists(
        np.bincount(text_idx, minlength=len(batch)),
        start=starts - offsets[text_idx],
        end=ends - offsets[text_idx],
    )
    kept_bytes = binary_array(
        data[~_ranges_to_mask(starts, ends, len(data))],
        offsets - lengths_to_offsets(n_removed),
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": spans,
            "kept": kept_bytes,
        }
    )


def _ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions covered by sorted, non-overlapping ranges."""
    lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)
