"""Approximate nearest neighbour search with collision-counting, query-aware LSH (Huang et al., 2015).

The index stores one sorted array per random projection of the unit vectors. A vector collides with a query in a
projection if it falls within a window centred on the query. Vectors with enough collisions become candidates and are
verified by exact cosine similarity. While the k-th nearest lies outside the search radius, the radius and windows
grow without rebuilding the index (virtual rehashing). Vectors are indexed in blocks of bounded size, every query
block is searched against every vector block, and the per-block top-k results are merged.

Edge cases: null, empty and zero vectors are dropped, as are vectors with a null or non-finite component and rows with
a null id. Rows are deduplicated by id. Only vectors of the same dimension are compared. Ties are broken by ascending
vec_id. Empty input produces an empty result. Other columns are ignored.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import ConfigurationError
from shelfcast.llm.arrays import min_successes
from shelfcast.llm.corpus import deduplicate_by_key
from shelfcast.operators.ordering import top_n_per_group

INITIAL_RADIUS = 0.25
QUERIES_PER_BATCH = 32


@dataclass(frozen=True)
class SearchSettings:
    """LSH search parameters.

    The window half-width is `window` times the radius, which grows by a factor of at most `growth` per iteration.
    A vector at the k-th nearest distance is found with probability `recall`, and closer ones with higher probability.
    """

    n_projections: int = 128
    window: float = 1.5
    growth: float = 2.0
    recall: float = 0.97
    vectors_per_block: int = 8192
    queries_per_block: int = 8192
    seed: int = 0

    def __post_init__(self):
        if self.growth <= 1 or self.window <= 0 or not 0 < self.recall < 1:
            raise ConfigurationError(
                "A search needs growth above 1, a positive window and a recall between 0 and 1"
            )

    def collision_threshold(self) -> int:
        return min_successes(
            self.n_projections, math.erf(self.window / math.sqrt(2)), self.recall
        )


class CollisionIndex:
    """LSH index of sorted random projections for one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, settings: SearchSettings):
        self._ids = ids
        self._vectors = vectors
        self._settings = settings
        self._threshold = settings.collision_threshold()
        self._norms = _norms(vectors)
        self._lines = np.random.default_rng(settings.seed).normal(
            size=(settings.n_projections, vectors.shape[1])
        )
        projections = self._lines @ vectors.T / self._norms
        order = projections.argsort(axis=1)
        self._sorted = np.take_along_axis(projections, order, axis=1)
        self._places = order.argsort(axis=1).astype(np.min_scalar_type(len(ids)))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> dict[str, np.ndarray]:
        """Return query_id, vec_id and score for up to `k` neighbours of each query in a small batch."""
        query_norms = _norms(queries)
        centres = self._lines @ queries.T / query_norms
        scores = np.full((len(queries), len(self._ids)), -np.inf)
        unverified = query_ids[:, None] != self._ids
        active = np.arange(len(queries))
        radius = np.full(len(queries), INITIAL_RADIUS)
        while len(active):
            is_candidate = (
                self._collisions(centres[:, active], radius) >= self._threshold
            )
            kth_distance = np.full(len(active), np.inf)
            for i, query_idx in enumerate(active):
                candidates = np.flatnonzero(is_candidate[i] & unverified[query_idx])
                dot_products = (self._vectors[candidates] * queries[query_idx]).sum(
                    axis=1
                )
                scores[query_idx, candidates], unverified[query_idx, candidates] = (
                    dot_products / (self._norms[candidates] * query_norms[query_idx]),
                    False,
                )
                verified_scores = scores[query_idx, np.isfinite(scores[query_idx])]
                if len(verified_scores) >= k:
                    kth_distance[i] = math.sqrt(
                        max(2 - 2 * np.partition(verified_scores, -k)[-k], 0)
                    )
            still_active = (kth_distance > radius) & unverified[active].any(axis=1)
            active = active[still_active]
            radius = np.minimum(radius * self._settings.growth, kth_distance)[
                still_active
            ]

        top_k = [self._best(row, k) for row in scores]
        query_idx = np.repeat(
            np.arange(len(queries)), [len(indices) for indices in top_k]
        )
        vector_idx = np.concatenate(top_k)
        return {
            "query_id": query_ids[query_idx],
            "vec_id": self._ids[vector_idx],
            "score": scores[query_idx, vector_idx],
        }

    def _collisions(self, centres: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Count the projections in which each vector falls in each query's window. Shape: (n_queries, n_vectors)."""
        counts = np.zeros(
            (len(radius), len(self._ids)), np.min_scalar_type(len(self._lines))
        )
        half_width = self._settings.window * radius
        for values, ranks, centre in zip(self._sorted, self._places, centres):
            start = np.searchsorted(values, centre - half_width).astype(ranks.dtype)[
                :, None
            ]
            end = np.searchsorted(values, centre + half_width, side="right").astype(
                ranks.dtype
            )[:, None]
            # Unsigned subtraction wraps around for ranks before the window, so one comparison checks both bounds.
            counts += (ranks - start < end - start).view(np.uint8)
        return counts

    def _best(self, scores: np.ndarray, k: int) -> np.ndarray:
        verified = np.flatnonzero(np.isfinite(scores))
        return verified[np.lexsort((self._ids[verified], -scores[verified]))[:k]]


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return query_id, rank, vec_id and cosine `score` for the `k` nearest neighbours of each query.

    Both inputs need vec_id and embedding columns. A vector with the same id as the query is excluded.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    n_blocks = max(1, math.ceil(vectors.count() / settings.vectors_per_block))
    n_query_blocks = max(1, math.ceil(queries.count() / settings.queries_per_block))

    def assign_block_pairs(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        bucketed = df.withColumns(
            {
                bucket_col: F.pmod(F.hash("vec_id"), F.lit(n_buckets)),
                "width": F.size("embedding"),
            }
        )
        return bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )

    def search_block_pair(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        is_query = table["is_query"].to_numpy()
        matrix = (
            table["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
            .astype(np.float64)
        )
        if is_query.all() or not is_query.any():
            return pa.table(
                {"query_id": ids[:0], "vec_id": ids[:0], "score": np.empty(0)}
            )
        index = CollisionIndex(ids[~is_query], matrix[~is_query], settings)
        batches = np.array_split(
            np.flatnonzero(is_query), math.ceil(is_query.sum() / QUERIES_PER_BATCH)
        )
        return pa.concat_tables(
            pa.table(index.search(ids[batch], matrix[batch], k)) for batch in batches
        )

    vector_blocks = assign_block_pairs(
        vectors, "block", n_blocks, "query_block", n_query_blocks
    ).withColumn("is_query", F.lit(False))
    query_blocks = assign_block_pairs(
        queries, "query_block", n_query_blocks, "block", n_blocks
    ).withColumn("is_query", F.lit(True))
    block_pairs = vector_blocks.unionByName(query_blocks).groupBy(
        "width", "block", "query_block"
    )
    candidates = block_pairs.applyInArrow(
        search_block_pair, "query_id long, vec_id long, score double"
    )
    ranked = top_n_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    valid = df.filter(is_finite & F.exists("embedding", lambda value: value != 0))
    return deduplicate_by_key(
        valid.select(F.col("vec_id").cast("long"), "embedding"), "vec_id", "embedding"
    )


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))
