"""Exact deduplication using content-defined chunking.

Each text is stripped of all whitespace and split at boundaries chosen by a rolling hash. Chunks are identified by
their digest, verified against the bytes of every chunk in the corpus; a variant number resolves hash collisions.
Two texts are duplicates if their manifests (ordered lists of chunk identifiers) match. Chunk bytes are shuffled
once, after map-side deduplication; all other shuffles carry eight bytes per chunk.

Edge cases: null, empty and blank texts are considered equal. Every input row produces an output row, including
duplicate rows and rows with a null doc_id. Null ids rank last in ties, and exactly one of a set of identical rows is
kept. Text length is unlimited. Empty input produces empty output. Other columns are ignored.
"""

import hashlib
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.arrays import byte_window_hashes, split_long_runs
from shelfcast.llm.batches import (
    Batches,
    binary_array,
    flatten_bytes,
    split_batches_by_size,
)
from shelfcast.llm.corpus import (
    deduplicate_by_key,
    materialize,
    materialize_with_count,
    text_or_empty,
    exclude_documents,
)
from shelfcast.llm.totals import add_group_summary
from shelfcast.sources.staging import broadcast_if_small

CHUNK_HASH_WINDOW = 16


@dataclass(frozen=True)
class ChunkingSettings:
    """Chunk size averages about `mean_bytes` and is capped at eight times that. Neither setting affects results."""

    mean_bytes: int = 1024
    digest_bits: int = 64

    def digest(self, chunk: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(chunk), 64 - self.digest_bits)

    def cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the chunk offsets for concatenated texts. A text's chunk boundaries depend only on that text."""
        candidates = np.flatnonzero(
            byte_window_hashes(data, CHUNK_HASH_WINDOW) < (2**64 - 1) // self.mean_bytes
        )
        text_ends = text_offsets[
            np.searchsorted(text_offsets, candidates, side="right")
        ]
        boundaries = (
            candidates[candidates + CHUNK_HASH_WINDOW < text_ends] + CHUNK_HASH_WINDOW
        )
        boundaries = boundaries[np.diff(boundaries, prepend=0) >= CHUNK_HASH_WINDOW]
        return split_long_runs(
            np.union1d(boundaries, text_offsets), 8 * self.mean_bytes
        )


def find_duplicate_groups(
    docs: DataFrame, chunking: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 (of the text without whitespace) for each row.

    Each duplicate group keeps the text with the most code points, breaking ties by smallest doc_id.
    """
    sort_key = F.struct(
        (-F.col("n_chars")).alias("brevity"),
        F.isnull("doc_id").alias("no_id"),
        "doc_id",
        "row_no",
    )
    groups = add_group_summary(
        build_chunk_manifests(docs, chunking),
        ["digests", "variants"],
        "row_no",
        {"best": sort_key},
    )
    is_kept = F.col("row_no") == F.col("best.row_no")
    keep_id = F.col("best.doc_id")
    return groups.select(
        "doc_id",
        keep_id.alias("keep_id"),
        "group_size",
        is_kept.alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, chunking: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Deduplicate documents by doc_id and then by text, keeping all columns. Rows with a null doc_id are dropped."""
    docs = deduplicate_by_key(docs)
    return exclude_documents(
        docs, find_duplicate_groups(docs, chunking).filter("NOT kept")
    )


def build_chunk_manifests(
    docs: DataFrame, chunking: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Return each row's row_no, doc_id, n_chars, text_sha256, chunk `digests`, and `variants` for colliding digests."""
    chunked = _chunk_texts(docs, chunking)
    digests = F.transform("chunks", lambda chunk: chunking.digest(chunk))
    manifests = chunked.withColumns(
        {"row_no": F.monotonically_increasing_id(), "digests": digests}
    )
    manifests = materialize(manifests.drop("chunks"), "recipes")

    chunks = chunked.select(
        "doc_id", "text_sha256", F.posexplode("chunks").alias("place", "chunk")
    )
    digest = chunking.digest(F.col("chunk")).alias("digest")
    collisions = (
        chunks.select("chunk")
        .distinct()
        .groupBy(digest)
        .count()
        .filter("count > 1")
        .select("digest")
    )
    collisions, n_collisions = materialize_with_count(collisions, "ambiguous-digests")
    if not n_collisions:
        return manifests.withColumn("variants", F.array().cast("array<int>"))

    colliding_chunks = chunks.select("*", digest).join(
        broadcast_if_small(collisions, n_collisions), "digest", "left_semi"
    )
    variants = _assign_chunk_variants(materialize(colliding_chunks, "ambiguous-chunks"))
    return (
        manifests.withColumn("text_key", F.struct("doc_id", "text_sha256"))
        .join(materialize(variants, "variants"), "text_key", "left")
        .withColumn("variants", F.coalesce("variants", F.array().cast("array<int>")))
        .drop("text_key")
    )


def _assign_chunk_variants(chunks: DataFrame) -> DataFrame:
    """Number the distinct chunks that share a digest, and collect each text's variant numbers in chunk order."""
    variant = F.row_number().over(Window.partitionBy("digest").orderBy("chunk"))
    variants = materialize(
        chunks.select("digest", "chunk").distinct().withColumn("variant", variant),
        "chunk-variants",
    )
    return (
        chunks.join(variants, ["digest", "chunk"])
        .groupBy(F.struct("doc_id", "text_sha256").alias("text_key"))
        .agg(
            F.array_sort(F.collect_set(F.struct("place", "variant")))["variant"].alias(
                "variants"
            )
        )
    )


def _chunk_texts(docs: DataFrame, chunking: ChunkingSettings) -> DataFrame:
    def chunk_partition(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, max_bytes=256 << 10):
            data, offsets = flatten_bytes(batch["text"])
            is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
            data, offsets = data[~is_space], offsets - np.searchsorted(
                np.flatnonzero(is_space), offsets
            )
            chunk_offsets = chunking.cuts(data, offsets)
            chunks = pa.ListArray.from_arrays(
                np.searchsorted(chunk_offsets, offsets),
                binary_array(data, chunk_offsets),
            )
            sha256 = pa.array(
                [
                    hashlib.sha256(data[start:end]).hexdigest()
                    for start, end in pairwise(offsets)
                ]
            )
            yield batch.drop_columns("text").append_column(
                "text_sha256", sha256
            ).append_column("chunks", chunks)

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty()).withColumn(
        "n_chars", F.length("text")
    )
    return texts.mapInArrow(
        chunk_partition,
        "doc_id long, n_chars int, text_sha256 string, chunks array<binary>",
    )
