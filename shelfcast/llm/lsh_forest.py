"""An LSH forest of prefix tries over MinHash signatures (Bawa, Condie and Ganesan, 2005), stored as one sorted table.

Each tree indexes every document by a different band of the signature. Sorting the keys flattens the trie, so a node is
a run of keys with a common prefix. A document's prefix is shortened until documents at the similarity threshold share
a node with it in at least one tree with the target probability. It is shortened further while the node stays small,
which improves recall at little cost. Keys are range-partitioned, so a skewed node is spread across many tasks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import ConfigurationError
from shelfcast.llm.arrays import min_successes, lengths_to_run_ids
from shelfcast.llm.batches import Batches, flatten_bytes
from shelfcast.llm.shingles import DIGIT_TYPE

# Fraction of the false-negative budget reserved for filtering out candidates with low signature agreement.
SCREEN_SHARE = 0.01


@dataclass(frozen=True)
class LSHForest:
    """Finds a pair exactly at the threshold with probability at least `recall`. Recall is higher for closer pairs."""

    recall: float = 0.9999
    n_trees: int = 24
    depth: int = 6
    shortest_prefix: int = 3
    roomy_node: int = 4

    @property
    def n_digits(self) -> int:
        return self.n_trees * self.depth

    def required_prefix(self, threshold: float) -> int:
        """Return the longest prefix length that meets the target recall."""
        for length in range(self.depth, 0, -1):
            if (1 - threshold**length) ** self.n_trees <= (1 - self.recall) * (
                1 - SCREEN_SHARE
            ):
                return length
        raise ConfigurationError(
            f"{self.n_trees} trees cannot reach a recall of {self.recall} at {threshold}"
        )

    def required_agreement(self, threshold: float) -> int:
        """Return the number of matching signature digits that a similar pair reaches with high probability."""
        return min_successes(
            self.n_digits, threshold, 1 - (1 - self.recall) * SCREEN_SHARE
        )

    def node_members(self, signatures: DataFrame, threshold: float) -> DataFrame:
        """Return (node, doc_id) rows for documents with a `signature`. Most singleton nodes are omitted."""
        required_length = self.required_prefix(threshold)
        digit_bytes = DIGIT_TYPE.itemsize

        def add_prefix_lengths(batches: Batches) -> Batches:
            for batch in filter(len, batches):
                keys = (
                    flatten_bytes(batch["key"])[0]
                    .view(DIGIT_TYPE)
                    .reshape(len(batch), -1)
                )
                lengths, is_shared = self.prefix_lengths(keys, required_length)
                yield batch.append_column(
                    "length", pa.array(lengths, pa.int32())
                ).filter(is_shared)

        key_bytes = self.depth * digit_bytes
        keys = [
            F.concat(
                F.lit(tree.to_bytes(digit_bytes)),
                F.substring("signature", tree * key_bytes + 1, key_bytes),
            )
            for tree in range(self.n_trees)
        ]
        prefix = F.substring("key", F.lit(1), (F.col("length") + 1) * digit_bytes)
        return (
            signatures.select(F.explode(F.array(*keys)).alias("key"), "doc_id")
            .repartitionByRange("key", "doc_id")
            .sortWithinPartitions("key", "doc_id")
            .mapInArrow(add_prefix_lengths, "key binary, doc_id long, length int")
            .select(F.xxhash64(prefix).alias("node"), "doc_id")
        )

    def prefix_lengths(
        self, keys: np.ndarray, required_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the prefix length of each (tree, digits) key in a sorted batch, and whether its node may be shared.

        The first and last nodes may extend beyond the batch, so they are treated as oversized.
        """
        lcp = np.logical_and.accumulate(keys[1:] == keys[:-1], axis=1).sum(axis=1) - 1
        lengths = np.zeros(len(keys), int)
        is_shared = np.zeros(len(keys), bool)
        for length in range(
            self.depth, min(self.shortest_prefix, required_length) - 1, -1
        ):
            node_sizes = np.diff(
                np.flatnonzero(lcp < length), prepend=-1, append=len(lcp)
            )
            node_ids = lengths_to_run_ids(node_sizes)
            node_sizes[[0, -1]] = self.roomy_node + 2
            use_prefix = (length >= required_length) | (
                node_sizes[node_ids] <= self.roomy_node
            )
            lengths[use_prefix], is_shared[use_prefix] = (
                length,
                node_sizes[node_ids[use_prefix]] > 1,
            )
        return lengths, is_shared
