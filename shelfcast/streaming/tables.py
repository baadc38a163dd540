"""Idempotent foreachBatch sinks. Each is called with a micro-batch and its id, and the same batch may be replayed.

Each batch looks up the existing rows for its keys and upserts only the affected rows.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.errors import DataError
from shelfcast.functions.dates import month_number
from shelfcast.functions.frames import create_local_dataframe
from shelfcast.functions.numbers import revenue
from shelfcast.operators.corrections import get_latest_records
from shelfcast.operators.history import pair_window
from shelfcast.sources.keyed import KeyedTable
from shelfcast.sources.schemas import DAY_KEY, MONTH_KEY, PAIR_KEY
from shelfcast.sources.staging import checkpoint


class StreamTable(ABC):
    """A sink that applies each micro-batch exactly once by committing the stream and batch ids with its rows."""

    table: KeyedTable

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query id is stable across restarts as long as the stream uses the same checkpoint.
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        progress = {"stream_id": stream_id, "batch_id": batch_id}
        if not self.table.exists():
            self.table.write(self.first_rows(batch_df), progress)
            return
        last_commit = self.table.manifest().properties
        if last_commit.get("stream_id") != stream_id:
            path = self.table.folder.path
            raise DataError(
                f"{path} was filled under another checkpoint; restore it or use a new folder"
            )
        if batch_id > last_commit["batch_id"]:
            self.table.upsert(self.changed_rows(batch_df), progress)

    def read(self, stream_df: DataFrame) -> DataFrame:
        """Read the target table, or return an empty DataFrame if no batch has been committed yet."""
        if self.table.exists():
            return self.table.read()
        return self.summarise(
            create_local_dataframe(stream_df.sparkSession, [], stream_df.schema)
        )

    def first_rows(self, batch_df: DataFrame) -> DataFrame:
        return self.summarise(batch_df)

    @abstractmethod
    def summarise(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate a single batch into the target schema, ignoring existing rows."""

    @abstractmethod
    def changed_rows(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to upsert into the target table for this batch."""


class MonthlyTotals(StreamTable):
    """Units, revenue, mean price and transactions per month, shop and item, from batches of valid sales."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.table = KeyedTable(
            spark, f"{base_dir}/monthly_sales", MONTH_KEY, F.col("date_block_num")
        )

    def summarise(self, batch_df):
        return batch_df.groupBy(*MONTH_KEY).agg(
            F.sum("item_cnt_day").alias("item_sales"),
            F.sum(revenue()).alias("item_revenue"),
            F.avg("item_price").alias("item_price"),
            F.count("*").alias("transactions"),
        )

    def changed_rows(self, batch_df):
        incoming_df = checkpoint(self.summarise(batch_df))
        combined_df = incoming_df.unionByName(
            self.table.lookup(incoming_df.select(*MONTH_KEY))
        )
        return combined_df.groupBy(*MONTH_KEY).agg(
            F.sum("item_sales").alias("item_sales"),
            F.sum("item_revenue").alias("item_revenue"),
            (
                F.sum(F.col("item_price") * F.col("transactions"))
                / F.sum("transactions")
            ).alias("item_price"),
            F.sum("transactions").alias("transactions"),
        )


class FirstSales(StreamTable):
    """The first sale date of each item, per shop and across all shops, from batches of valid sales.

    A late-arriving row can change `item_first_date` for every shop, so all rows for a batch's items are recomputed.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.table = KeyedTable(
            spark, f"{base_dir}/first_sales", PAIR_KEY, month_number("first_date")
        )

    def summarise(self, batch_df):
        grouped_by_day = batch_df.groupBy(
            *PAIR_KEY, F.col("sale_date").alias("first_date")
        )
        return self._keep_earliest(
            grouped_by_day.agg(F.sum("item_cnt_day").alias("first_day_units"))
        )

    def changed_rows(self, batch_df):
        incoming_df = checkpoint(self.summarise(batch_df))
        existing_df = checkpoint(self.table.lookup(incoming_df.select("item_id")))
        return self._keep_earliest(incoming_df.unionByName(existing_df)).subtract(
            existing_df
        )

    @staticmethod
    def _keep_earliest(daily_df: DataFrame) -> DataFrame:
        return (
            daily_df.repartition("item_id")
            .withColumn("day_no", F.rank().over(pair_window("first_date")))
            .filter(F.col("day_no") == 1)
            .groupBy(*PAIR_KEY, "first_date")
            .agg(F.sum("first_day_units").alias("first_day_units"))
            .withColumn(
                "item_first_date",
                F.min("first_date").over(Window.partitionBy("item_id")),
            )
            .withColumn(
                "is_launch_shop", F.col("first_date") == F.col("item_first_date")
            )
        )


class LatestFeedRecords(StreamTable):
    """The latest feed record per day, shop and item, from batches of valid feed records.

    Records are deduplicated and upserted into `feed_records`, so replays are idempotent. The keys affected by a batch
    are then recomputed from that table.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.records = KeyedTable(
            spark,
            f"{base_dir}/feed_records",
            ("record_id", *DAY_KEY),
            month_number("sale_date"),
        )
        self.table = KeyedTable(
            spark, f"{base_dir}/latest_figures", DAY_KEY, month_number("sale_date")
        )

    def summarise(self, batch_df):
        return get_latest_records(batch_df).select(
            *(*DAY_KEY, "record_id", "date_block_num", "item_price", "item_cnt_day"),
            F.datediff(F.to_date("received_at"), "sale_date").alias("days_late"),
            F.col("n_records").alias("n_versions"),
        )

    def first_rows(self, batch_df):
        self.records.write(batch_df.distinct())
        return self.summarise(self.records.read())

    def changed_rows(self, batch_df):
        self.records.upsert(batch_df.distinct())
        return self.summarise(self.records.lookup(batch_df.select(*DAY_KEY)))
