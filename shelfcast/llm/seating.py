"""Convert LSH forest nodes into bounded-size comparison groups, comparing each document pair at most once.

A document's *primary bucket* (`home`) is keyed by the minimum doc_id of its largest node, so similar documents tend
to share one. Large buckets are split into *blocks* (`part`). A *comparison group* (`table`) pairs two blocks, or a
block with itself. A document is assigned to the groups that pair its block with the blocks of every bucket it shares
a node with.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.corpus import materialize, materialize_for_join


def assign_primary_buckets(members: DataFrame, loads: DataFrame) -> DataFrame:
    """Return doc_id, load, `home` and `part` for the (node, doc_id) members. `load` is a fraction of block capacity."""
    nodes = members.groupBy("node").agg(
        F.count("*").alias("n_members"), F.min("doc_id").alias("head")
    )
    bucket_keys = (
        members.join(
            materialize_for_join(nodes.filter("n_members > 1"), "nodes"), "node"
        )
        .groupBy("doc_id")
        .agg(F.min_by("head", F.struct(-F.col("n_members"), "head")).alias("head"))
    )
    return _split_large_buckets(
        bucket_keys.join(loads, "doc_id").withColumn("is_connected", F.lit(False))
    )


def reassign_large_components(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Move each known component (node, root) larger than one block to its own bucket, marked as connected."""
    with_roots = buckets.join(components.withColumnRenamed("node", "doc_id"), "doc_id")
    large_components = materialize_for_join(
        with_roots.groupBy("root")
        .agg(F.sum("load").alias("total"))
        .filter("total > 1"),
        "large",
    )
    reassigned = with_roots.join(large_components, "root").select("doc_id", "root")
    bucket_columns = {
        "head": F.coalesce("root", "home.head"),
        "is_connected": F.isnotnull("root"),
    }
    return _split_large_buckets(
        buckets.join(reassigned, "doc_id", "left").withColumns(bucket_columns)
    )


def build_all_assignments(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Build assignments covering all document pairs that share a node, except pairs in the same connected bucket."""
    is_already_connected = F.expr("partner = home AND home.is_connected")
    return _build_assignments(
        members,
        buckets,
        F.when(~is_already_connected, F.expr("sequence(0L, partner.n_parts - 1)")),
    )


def build_spanning_assignments(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Build sparse assignments: pair blocks along a binary tree within a bucket, and first blocks across buckets."""
    tree_neighbors = (
        "array_distinct(array((part - 1) div 2, part, 2 * part + 1, 2 * part + 2))"
    )
    same_bucket_blocks = F.expr(
        f"filter({tree_neighbors}, other -> other < home.n_parts)"
    )
    return _build_assignments(
        members,
        buckets,
        F.when(F.expr("partner = home"), same_bucket_blocks).when(
            F.col("part") == 0, F.array("part")
        ),
    )


def _split_large_buckets(bucket_keys: DataFrame) -> DataFrame:
    bucket_keys = materialize(
        bucket_keys.select("doc_id", "load", "head", "is_connected"), "heads"
    )
    large_buckets = (
        bucket_keys.groupBy("head", "is_connected")
        .agg(F.ceil(F.sum("load")).alias("n_parts"))
        .filter("n_parts > 1")
    )
    bucket = F.struct("head", "is_connected", "n_parts")
    block = F.pmod(F.xxhash64("doc_id"), "n_parts")
    return (
        bucket_keys.join(
            materialize_for_join(large_buckets, "large-homes"),
            ["head", "is_connected"],
            "left",
        )
        .fillna({"n_parts": 1})
        .select("doc_id", "load", bucket.alias("home"), block.alias("part"))
    )


def _build_assignments(
    members: DataFrame, buckets: DataFrame, partner_blocks: Column
) -> DataFrame:
    """Return doc_id, comparison group key (`table`) and `side`, which is null when a block is paired with itself."""
    buckets_by_node = (
        members.join(buckets, "doc_id")
        .groupBy("node")
        .agg(F.collect_set("home").alias("partners"))
    )
    block_hash = F.xxhash64("home", "part")
    partner_hash = F.xxhash64("partner", "partner_part")
    group_key = F.concat_ws(
        " ", F.least(block_hash, partner_hash), F.greatest(block_hash, partner_hash)
    )
    return (
        members.join(materialize(buckets_by_node, "node-homes"), "node")
        .groupBy("doc_id")
        .agg(F.array_distinct(F.flatten(F.collect_list("partners"))).alias("partners"))
        .join(buckets, "doc_id")
        .withColumn("partner", F.explode("partners"))
        .withColumn("partner_part", F.explode(partner_blocks))
        .select(
            "doc_id",
            group_key.alias("table"),
            F.when(block_hash != partner_hash, block_hash > partner_hash).alias("side"),
        )
    )
