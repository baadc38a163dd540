"""Running totals, row numbers and ranking within groups that may be too large for a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.partitioning import estimate_task_count
from shelfcast.sources.staging import (
    checkpoint,
    checkpoint_and_count,
    prepare_lookup_table,
)

ROWS_PER_SLICE = 1_000_000
COPIES_PER_CHUNK = 10_000


def add_running_total(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], weight: Column
) -> DataFrame:
    """Add `weight_before`, the cumulative weight of the group's preceding rows, and the group's `weight_total`.

    `keys` must be non-null and, together with `order`, uniquely identify a row. Inputs too large to sort
    in one task are range-partitioned into evenly sized slices. Each slice is summed independently and
    offset by the totals of the preceding slices. The data is checkpointed, so the result is cheap to reuse.
    """
    slice_keys = [*keys, "slice_no"]
    slice_prefix_sum, slice_total = _window_sums(weight, slice_keys, order)
    checkpointed, n_rows = checkpoint_and_count(rows.withColumn("slice_no", F.lit(0)))
    if n_rows <= ROWS_PER_SLICE:
        return checkpointed.withColumns(
            {"weight_before": slice_prefix_sum, "weight_total": slice_total}
        ).drop("slice_no")

    # Range boundaries come from a random sample, so checkpoint the slices to keep both reads consistent.
    range_partitioned = checkpointed.repartitionByRange(
        math.ceil(n_rows / ROWS_PER_SLICE), *keys, *order
    )
    sliced = checkpoint(
        range_partitioned.withColumn("slice_no", F.spark_partition_id())
    )
    slice_offset, group_total = _window_sums(F.col("slice_weight"), keys, ["slice_no"])
    offsets = (
        sliced.groupBy(*slice_keys)
        .agg(F.sum(weight).alias("slice_weight"))
        .withColumns({"slice_offset": slice_offset, "weight_total": group_total})
    )
    return sliced.join(prepare_lookup_table(offsets), slice_keys).select(
        *rows.columns,
        (F.col("slice_offset") + slice_prefix_sum).alias("weight_before"),
        "weight_total",
    )


def add_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `place`, the 1-based row number within each group, keeping only the key and order columns.

    Duplicate rows are counted before the shuffle and exploded again in chunks, so neither a skewed
    group nor a heavily duplicated row ends up in a single task.
    """
    columns = [*keys, *order]
    counts, n_rows = checkpoint_and_count(
        rows.groupBy(*columns).count(), weight=F.col("count")
    )
    first_row_number = F.col("weight_before") + 1
    last_row_number = F.col("weight_before") + F.col("count")
    chunk_end = F.least(F.col("chunk_start") + (COPIES_PER_CHUNK - 1), last_row_number)
    return (
        add_running_total(counts, keys, order, F.col("count"))
        .withColumn(
            "chunk_start",
            F.explode(
                F.sequence(first_row_number, last_row_number, F.lit(COPIES_PER_CHUNK))
            ),
        )
        .repartition(
            estimate_task_count(rows.sparkSession, n_rows), *keys, "chunk_start"
        )
        .select(
            *columns, F.explode(F.sequence("chunk_start", chunk_end)).alias("place")
        )
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per group, ranked in `place`. Spark applies the group limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)


def _window_sums(
    weight: Column, keys: Sequence[str], order: Sequence[str]
) -> tuple[Column, Column]:
    """Return the running total of `weight` within the group, excluding the current row, and the group total."""
    window = Window.partitionBy(*keys).orderBy(*order)
    cumsum = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return cumsum - weight, F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
