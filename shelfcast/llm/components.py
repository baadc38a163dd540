"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.corpus import materialize, materialize_for_join
from shelfcast.sources.staging import counting


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root `node` in a two-column edge list to its `root`, the smallest id in its component.

    The edge count never grows, no step collects all of a node's edges in one task, and each step is materialized.
    Even a long chain converges in a logarithmic number of steps.
    """
    edges = pairs.select(
        F.greatest(*pairs.columns).alias("node"), F.least(*pairs.columns).alias("root")
    )
    edges = edges.filter("node > root")
    steps = [_large_star, _small_star]
    n_unchanged_steps = 0
    while n_unchanged_steps < len(steps):
        min_neighbours = materialize_for_join(
            edges.groupBy("node").agg(F.min("root").alias("least")), "least-neighbours"
        )
        new_edges = (
            steps[0](edges, min_neighbours)
            .groupBy("node", "root")
            .agg(F.max("is_moved").alias("is_moved"))
        )
        new_edges, observation = counting(new_edges, F.col("is_moved").cast("int"))
        edges = materialize(new_edges, "edges").drop("is_moved")
        n_unchanged_steps = 0 if observation.get["total"] else n_unchanged_steps + 1
        steps.reverse()
    return edges


def _large_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    joined = edges.join(least.withColumnRenamed("node", "root"), "root", "left")
    return joined.select(
        "node",
        F.coalesce("least", "root").alias("root"),
        F.isnotnull("least").alias("is_moved"),
    )


def _small_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and reconnect its other smaller neighbours to that minimum."""
    is_moved = (F.col("root") != F.col("least")).alias("is_moved")
    node = F.when(is_moved, F.col("root")).otherwise(F.col("node"))
    return edges.join(least, "node").select(
        node.alias("node"), F.col("least").alias("root"), is_moved
    )
