"""Spark session setup and performance tuning. None of these settings affects job results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings that only take effect at application startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a call site for every column expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One feature table generates about 200 classes, twice the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

SQL_DEFAULTS = {
    # A best-selling item skews shuffled catalog joins, so always split skewed partitions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sales compress to a few bytes per row, so even small inputs benefit from parallelism.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # For the same reason, the default 128 MB file and 64 MB shuffle partitions expand to gigabytes of task memory.
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # The code generated for fifty feature columns exceeds the JIT method size limit and would be interpreted.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One sketch per shop and month fits in memory. Above this threshold, Spark falls back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Derived tables are many times larger than the sales data, and Snappy compresses their repeated values poorly.
    "spark.sql.parquet.compression.codec": "zstd",
    # Listing a few years of monthly partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "64",
}

INPUT_BYTES_PER_PARTITION = 4 << 20

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_FITTED_PARTITIONS = "spark.shelfcast.fittedPartitionNum"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("shelfcast").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return apply_sql_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_sql_defaults(spark: SparkSession) -> SparkSession:
    """Apply any `SQL_DEFAULTS` not already set by the cluster or the caller."""
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the initial shuffle partition count to the Parquet input size, unless the caller has set it explicitly.

    Spark can coalesce small partitions, but cannot split large ones in an aggregation or a window.
    """
    if spark.conf.get(_INITIAL_PARTITIONS, None) not in (
        None,
        spark.conf.get(_FITTED_PARTITIONS, None),
    ):
        return
    n_partitions = input_bytes // INPUT_BYTES_PER_PARTITION
    for key in (_INITIAL_PARTITIONS, _FITTED_PARTITIONS):
        if n_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
            spark.conf.set(key, n_partitions)
        else:
            spark.conf.unset(key)
