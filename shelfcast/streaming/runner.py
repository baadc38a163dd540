"""Helpers for reading file streams and running streaming queries until termination."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.sources.schemas import TABLE_COLUMNS, to_ddl

_POLL_SECONDS = 1


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: process available files and stop, or run indefinitely at an `interval` such as "10 minutes"."""

    max_files_per_batch: int | None = None
    interval: str | None = None


def read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Read a source table as a file stream with its declared schema."""
    reader = spark.readStream.schema(to_ddl(TABLE_COLUMNS[table_name]))
    if trigger_config.max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.max_files_per_batch)
    # Use a glob pattern so the path can be either a single file or a folder of incoming files.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


def run_streams(
    writers: Mapping[str, DataStreamWriter], folder: str, trigger_config: TriggerConfig
) -> None:
    """Start the named streaming queries, resuming from their checkpoints in `folder`, and wait for all to terminate.

    If a query fails, the others are stopped and its error is raised. The failed batch is replayed on restart.
    """
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    queries = []
    try:
        for name, writer in writers.items():
            queries.append(
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{folder}/checkpoints/{name}"
                )
            )
        active_queries = queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
