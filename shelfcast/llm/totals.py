"""Skew-resistant aggregations for groups of any size, without shuffling a whole group to a single task."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.batches import Batches
from shelfcast.llm.corpus import materialize, materialize_for_join

VECTOR_BLOCKS = 64


def add_exclusive_prefix_sums(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **sum_exprs: Column
) -> DataFrame:
    """Add a column for each named expression, holding its sum over the preceding rows of the group.

    Rows are range-partitioned into even partitions. Prefix sums are computed within each partition and offset by the
    totals of the preceding ones. `keys` must not be null, and `rows` should be cheap to read twice.
    """
    partition_keys = ["_slice", *keys]
    # Range boundaries come from a random sample, so materialize the partitioning before reading it twice.
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        ),
        "slices",
    )
    offset_window = Window.partitionBy(*keys).orderBy("_slice")
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*(F.sum(expr).alias(name) for name, expr in sum_exprs.items()))
        .withColumns(
            {name: F.sum(name).over(offset_window) - F.col(name) for name in sum_exprs}
        )
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.join(materialize_for_join(offsets, "shifts"), partition_keys)
        .withColumns(
            {
                name: F.col(name) + F.sum(expr).over(running_window) - expr
                for name, expr in sum_exprs.items()
            }
        )
        .drop("_slice")
    )


def add_group_summary(
    rows: DataFrame, keys: Sequence[str], salt_by: str, min_exprs: Mapping[str, Column]
) -> DataFrame:
    """Add `group_size` and a column with the group minimum of each named expression in `min_exprs`.

    Groups are salted by `salt_by` across all shuffle partitions, then one partial aggregate per salt is merged.
    `keys` must not be null, and `rows` should be cheap to read twice.
    """
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(n_salts)))
    group_window = Window.partitionBy(*keys)
    summaries = (
        salted.groupBy(*keys, "_salt")
        .agg(
            F.count("*").alias("group_size"),
            *(F.min(expr).alias(name) for name, expr in min_exprs.items())
        )
        .withColumns(
            {"group_size": F.sum("group_size").over(group_window)}
            | {name: F.min(name).over(group_window) for name in min_exprs}
        )
    )
    return salted.join(summaries, [*keys, "_salt"]).drop("_salt")


def sum_vectors(
    rows: DataFrame, size: int, accumulate: Callable[[Batches, np.ndarray], None]
) -> np.ndarray:
    """Sum fixed-size vectors across tasks. `accumulate` fills each task's vector in place from its batches.

    Partial vectors are reduced block by block on the executors, so the driver collects only one vector.
    """
    block_size = -(-size // VECTOR_BLOCKS)
    schema = "block long, values binary"

    def to_record_batch(block: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"block": [block], "values": [values.tobytes()]})

    def compute_partial_sums(batches: Batches) -> Batches:
        blocks = np.zeros((VECTOR_BLOCKS, block_size))
        accumulate(batches, blocks.reshape(-1)[:size])
        yield from (
            to_record_batch(block, values)
            for block, values in enumerate(blocks)
            if values.any()
        )

    def merge_partial_sums(batches: Batches) -> Batches:
        sums = {}
        for batch in batches:
            for block, values in zip(batch["block"].to_pylist(), batch["values"]):
                sums[block] = sums.get(block, 0) + np.frombuffer(values.as_py())
        yield from (to_record_batch(block, values) for block, values in sums.items())

    total = np.zeros((VECTOR_BLOCKS, block_size))
    for row in (
        rows.mapInArrow(compute_partial_sums, schema)
        .repartition("block")
        .mapInArrow(merge_partial_sums, schema)
        .collect()
    ):
        total[row["block"]] = np.frombuffer(row["values"])
    return total.reshape(-1)[:size]
