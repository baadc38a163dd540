"""Streaming job entry points.

By default, each job processes the files that have arrived since its last run with the same `output_dir`, stops,
and returns its output table. Pass a `TriggerConfig` with an interval to keep it running instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.functions.frames import create_local_dataframe
from shelfcast.functions.numbers import revenue
from shelfcast.operators.cleaning import UNIT_LIMITS, within_limits
from shelfcast.operators.geography import extract_shop_cities
from shelfcast.operators.smoothing import get_latest_ema
from shelfcast.operators.validation import (
    filter_named_items,
    rejected_sales,
    filter_valid_sales,
)
from shelfcast.plans import job
from shelfcast.reports.trade import aggregate_daily_shop_sales
from shelfcast.sources.schemas import SALES_COLUMNS, SHOP_KEY
from shelfcast.sources.tables import read_catalog
from shelfcast.sources.versioned import VersionedTable
from shelfcast.sources.workspace import resolve_output_folder
from shelfcast.streaming.runner import TriggerConfig, read_table_stream, run_streams
from shelfcast.streaming.tables import FirstSales, LatestFeedRecords, MonthlyTotals


@job
def stream_sales_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append valid sales, enriched with category and city, to `loaded_sales` and rejected rows to `refused_sales`.

    Both are plain Parquet folders, written exactly once by Spark's file sink.
    """
    folder = resolve_output_folder(spark, "stream_sales_load", output_dir)
    raw_sales = read_table_stream(spark, data_dir, "daily_sales", pace)
    catalog = read_catalog(spark, data_dir)
    valid_sales = (
        filter_valid_sales(raw_sales)
        .join(filter_named_items(catalog), "item_id")
        .join(extract_shop_cities(catalog.shops), "shop_id")
        .select(
            *SALES_COLUMNS,
            "item_category_id",
            "city_name",
            revenue().alias("item_revenue_day"),
        )
    )
    outputs = {
        "loaded_sales": valid_sales,
        "refused_sales": rejected_sales(raw_sales, catalog),
    }
    run_streams(
        {
            name: _parquet_append_writer(df, f"{folder}/{name}")
            for name, df in outputs.items()
        },
        folder,
        pace,
    )
    return spark.read.schema(valid_sales.schema).parquet(f"{folder}/loaded_sales")


@job
def stream_monthly_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain totals per month, shop and item in `monthly_sales`, excluding returns and unit count outliers."""
    folder = resolve_output_folder(spark, "stream_monthly_sales", output_dir)
    sales = filter_valid_sales(
        read_table_stream(spark, data_dir, "daily_sales", pace)
    ).filter(within_limits(UNIT_LIMITS))
    sink = MonthlyTotals(spark, folder)
    run_streams({"monthly_sales": sales.writeStream.foreachBatch(sink)}, folder, pace)
    return sink.read(sales)


@job
def stream_first_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each item's first sale date, per shop and across all shops, in `first_sales`."""
    folder = resolve_output_folder(spark, "stream_first_sales", output_dir)
    sales = filter_valid_sales(read_table_stream(spark, data_dir, "daily_sales", pace))
    sink = FirstSales(spark, folder)
    run_streams({"first_sales": sales.writeStream.foreachBatch(sink)}, folder, pace)
    return sink.read(sales)


@job
def stream_shop_moving_average(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the exponential moving average (EMA) of each shop's sales in `shop_levels`.

    A late-arriving day shifts the weights of all earlier days, so the EMA is recomputed from all daily totals
    after each batch. With one row per shop and day, the totals are small enough for Spark's state store.
    """
    folder = resolve_output_folder(spark, "stream_shop_moving_average", output_dir)
    table = VersionedTable(spark, f"{folder}/shop_levels")

    def write_ema(batch_df: DataFrame, batch_id: int) -> None:
        table.write(get_latest_ema(batch_df, SHOP_KEY), {"batch_id": batch_id})

    totals = aggregate_daily_shop_sales(
        filter_valid_sales(read_table_stream(spark, data_dir, "daily_sales", pace))
    )
    run_streams(
        {
            "shop_levels": totals.writeStream.outputMode("complete").foreachBatch(
                write_ema
            )
        },
        folder,
        pace,
    )
    return (
        table.read()
        if table.exists()
        else get_latest_ema(create_local_dataframe(spark, [], totals.schema), SHOP_KEY)
    )


@job
def stream_feed_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert the latest feed record for each date, shop and item into `latest_figures`.

    Invalid records go to `rejected_feed_records`, a plain Parquet folder that Spark's file sink writes exactly once.
    """
    folder = resolve_output_folder(spark, "stream_feed_upsert", output_dir)
    feed = read_table_stream(spark, data_dir, "sales_feed", pace)
    valid_records = filter_valid_sales(feed)
    sink = LatestFeedRecords(spark, folder)
    writers = {
        "latest_figures": valid_records.writeStream.foreachBatch(sink),
        "rejected_feed_records": _parquet_append_writer(
            rejected_sales(feed), f"{folder}/rejected_feed_records"
        ),
    }
    run_streams(writers, folder, pace)
    return sink.read(valid_records)


def _parquet_append_writer(rows: DataFrame, path: str) -> DataStreamWriter:
    return rows.writeStream.format("parquet").option("path", path)
