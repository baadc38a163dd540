"""Self-join documents on the Jaccard similarity of their word shingles, using a MinHash LSH forest.

Documents with identical shingle sets are collapsed to one representative. The forest's nodes supply the candidates,
and `seating` assigns them to comparison blocks of bounded size (the `table` column), so a pair is compared once no
matter how many trees find it. Each block is first filtered by signature. Only documents that pass are joined to their
text and verified exactly, with one matrix product per block. Pairs are never materialized as rows: a block emits a
link count and one edge per linked document.

Edge cases: words are split on whitespace and are case-sensitive. A text with fewer words than a shingle is a single
shingle; a null or blank text has no links. Texts may have any length. The threshold is inclusive. Rows with a null
doc_id are ignored, and rows with the same doc_id count once. Empty input gives an empty result. Other columns do not
affect matching.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import Batches, binary_array, split_batches_by_size
from shelfcast.llm.components import connected_components
from shelfcast.llm.corpus import (
    deduplicate_by_key,
    materialize,
    materialize_for_join,
    text_or_empty,
    exclude_documents,
)
from shelfcast.llm.jaccard_tables import screen_seats, verify_candidates
from shelfcast.llm.lsh_forest import LSHForest
from shelfcast.llm.seating import (
    build_all_assignments,
    assign_primary_buckets,
    reassign_large_components,
    build_spanning_assignments,
)
from shelfcast.llm.shingles import minhash_signatures, shingle_sets


@dataclass(frozen=True)
class JoinSettings:
    """Join settings. To bound task memory, a cell is capped at roughly `cell_documents` or `cell_shingles`."""

    shingle_words: int = 5
    threshold: float = 0.8
    forest: LSHForest = LSHForest()
    cell_documents: int = 1024
    cell_shingles: int = 1 << 19


def find_similarity_classes(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster near-duplicates and return doc_id, class_id and n_links for each document.

    `n_links` counts the other documents at or above the threshold, including exact duplicates. `class_id` is the
    minimum doc_id in the connected component. Counting links requires comparing all distinct texts in a candidate
    group pairwise, block by block.
    """
    lsh_join = _ForestJoin(deduplicate_by_key(docs), settings)
    matches = lsh_join.judge(build_all_assignments(lsh_join.members, lsh_join.homes))
    link_counts = matches.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    classes = lsh_join.classes(matches).join(link_counts, "doc_id", "left")
    linked = lsh_join.with_copies(
        classes.withColumn("n_links", F.zeroifnull("n_links") + F.col("n_copies") - 1)
    )
    return lsh_join.texts.join(linked, "doc_id", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the document with the minimum doc_id in each `find_similarity_classes` class, with all its columns.

    Link counts are not needed here. A large group is first connected using a few comparison blocks per cell, and
    connected documents are not compared again, so the cost for a group of near-duplicates is linear, not quadratic.
    """
    docs = deduplicate_by_key(docs)
    lsh_join = _ForestJoin(docs, settings)
    oversized = lsh_join.homes.filter("home.n_parts > 1")
    if oversized.isEmpty():
        matches = lsh_join.judge(
            build_all_assignments(lsh_join.members, lsh_join.homes)
        )
    else:
        spanning = lsh_join.judge(
            build_spanning_assignments(lsh_join.members, oversized)
        )
        buckets = reassign_large_components(
            lsh_join.homes, connected_components(spanning.select("doc_id", "root"))
        )
        matches = lsh_join.judge(
            build_all_assignments(lsh_join.members, buckets)
        ).union(spanning)
    return exclude_documents(
        docs,
        lsh_join.with_copies(lsh_join.classes(matches)).filter("class_id != doc_id"),
    )


class _ForestJoin:
    """Intermediate DataFrames shared by the stages of the join.

    Holds the document sketches, one representative per distinct shingle set (`originals`), and the representatives'
    forest nodes (`members`) and primary buckets (`homes`).
    """

    def __init__(self, docs: DataFrame, settings: JoinSettings):
        self.settings = settings
        self.texts = docs.select(F.col("doc_id").cast("long"), text_or_empty())
        self.sketches = materialize(_compute_sketches(self.texts, settings), "sketches")
        grouped = self.sketches.groupBy("fingerprint", "size", "signature")
        self.originals = materialize(
            grouped.agg(
                F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies")
            ),
            "originals",
        )
        self.members = materialize(
            settings.forest.node_members(self.originals, settings.threshold),
            "node-members",
        )
        load = F.greatest(
            F.col("size") / settings.cell_shingles, F.lit(1 / settings.cell_documents)
        )
        self.homes = assign_primary_buckets(
            self.members, self.originals.select("doc_id", load.alias("load"))
        )

    def judge(self, assignments: DataFrame) -> DataFrame:
        """Filter and verify candidates, returning doc_id, n_links and root for each assignment with links."""
        threshold = self.settings.threshold
        forest = self.settings.forest
        candidates = screen_seats(
            assignments.join(self.originals, "doc_id"),
            threshold,
            forest.required_agreement(threshold),
        )
        with_texts = self.texts.join(
            materialize_for_join(candidates, "seats"), "doc_id"
        )
        return materialize(
            verify_candidates(with_texts, threshold, self.settings.shingle_words),
            "verdicts",
        )

    def classes(self, matches: DataFrame) -> DataFrame:
        """Return doc_id, fingerprint, n_copies and class_id for representatives that have duplicates or links."""
        roots = connected_components(
            matches.select("doc_id", "root")
        ).withColumnRenamed("node", "doc_id")
        linked = matches.select("doc_id", F.lit(True).alias("is_linked")).distinct()
        return (
            self.originals.join(linked, "doc_id", "left")
            .filter("is_linked OR n_copies > 1")
            .join(roots, "doc_id", "left")
            .select(
                "doc_id",
                "fingerprint",
                "n_copies",
                F.coalesce("root", "doc_id").alias("class_id"),
            )
        )

    def with_copies(self, representatives: DataFrame) -> DataFrame:
        """Expand each representative's row to one row per doc_id with the same shingle set."""
        by_fingerprint = materialize_for_join(representatives.drop("doc_id"), "classes")
        return self.sketches.select("doc_id", "fingerprint").join(
            by_fingerprint, "fingerprint"
        )


def _compute_sketches(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return doc_id and the shingle set's fingerprint, size and MinHash signature for each non-blank text."""

    def sketch_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches):
            sets = shingle_sets(batch["text"], settings.shingle_words)
            sizes = np.array([len(shingles) for shingles in sets])
            if sets := [shingles for shingles in sets if len(shingles)]:
                signatures = minhash_signatures(sets, settings.forest.n_digits)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].filter(sizes > 0),
                        "fingerprint": [
                            xxhash.xxh3_128_digest(shingles) for shingles in sets
                        ],
                        "size": sizes[sizes > 0],
                        "signature": binary_array(
                            signatures, np.arange(len(sets) + 1) * signatures.shape[1]
                        ),
                    }
                )

    return texts.mapInArrow(
        sketch_batches, "doc_id long, fingerprint binary, size long, signature binary"
    )
