"""Helpers for materializing intermediate results and choosing join strategies based on their size.

Results are stored in the shared folder, so they survive executor loss.
"""

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from shelfcast.errors import DataError
from shelfcast.sources.files import Folder
from shelfcast.sources.workspace import shared_folder

BROADCAST_ROWS_SETTING = "spark.shelfcast.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000
BROADCAST_BYTES_SETTING = "spark.shelfcast.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 << 20
MAX_COLLECTED_ROWS = 200_000


def counting(df: DataFrame, weight: Column | int = 1) -> tuple[DataFrame, Observation]:
    """Return the observed DataFrame and an observation whose `total` (sum of `weight`) is set by the next action."""
    observation = Observation()
    return (
        df.observe(
            observation, F.coalesce(F.sum(F.lit(weight)), F.lit(0)).alias("total")
        ),
        observation,
    )


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a large intermediate result as Parquet so downstream reads benefit from column pruning."""
    spark = df.sparkSession
    path = f"{Folder(spark, shared_folder(spark)).make_temporary(prefix)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint an aggregate that is reused by several branches of a query plan."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_count(
    df: DataFrame, weight: Column | int = 1
) -> tuple[DataFrame, int]:
    """Checkpoint an aggregate and compute its weighted row count in the same pass."""
    observed_df, observation = counting(df, weight)
    return checkpoint(observed_df), observation.get["total"]


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast a narrow DataFrame if `n_rows` is within the configured limit; otherwise leave it to a shuffle join."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    return F.broadcast(df) if n_rows <= limit else df


def shuffle_hash_if_large(df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a DataFrame with unique join keys if it is too large to broadcast.

    This avoids sorting the probe side, however skewed its keys are. If the session disables broadcast joins, no hint
    is added and Spark uses its default strategy, which builds no hash tables.
    """
    n_bytes = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return (
        df.hint("shuffle_hash")
        if 0 <= df.sparkSession._jconf.autoBroadcastJoinThreshold() < n_bytes
        else df
    )


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Checkpoint a derived lookup table and broadcast it if it is small enough.

    Spark cannot estimate the size of an aggregate in advance and would otherwise start shuffling the large side.
    """
    return broadcast_if_small(*checkpoint_and_count(df))


def prepare_numeric_lookup_table(df: DataFrame) -> DataFrame:
    """Like `prepare_lookup_table`, but sizes numeric and date rows in bytes: 8 per column, 8 for the null bitmap."""
    df, n_bytes = checkpoint_and_count(df, 8 * (len(df.columns) + 1))
    limit = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return F.broadcast(df) if n_bytes <= limit else df


def collect_small(
    df: DataFrame, description: str, max_rows: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a small DataFrame to the driver. Raise `DataError` if it has more than `max_rows` rows."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise DataError(f"Expected at most {max_rows} {description}")
    return rows


def collect_distinct_values(df: DataFrame, column: str, max_values: int) -> list:
    """Return the sorted distinct values of a non-null, low-cardinality column, such as month or city."""
    rows = collect_small(
        df.select(column).distinct(), f"different values of {column}", max_values
    )
    return sorted(value for (value,) in rows)
