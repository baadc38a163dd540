"""Partition sizing based on expected workload, which input size does not always reflect."""

import math

from pyspark.sql import DataFrame, SparkSession

MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 2_000_000
# Above this limit, spilling to disk is cheaper than scheduling more tasks.
MAX_TASKS = 500_000


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate the task count needed to sort each partition in memory, using all cores if there are enough rows."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // MIN_ROWS_PER_TASK
    )
    return max(1, parallelism, min(math.ceil(n_rows / MAX_ROWS_PER_TASK), MAX_TASKS))


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a few compute-heavy rows, such as one series per shop, round-robin across all cores."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
