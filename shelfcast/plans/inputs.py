"""Input loading and quarantine helpers shared by most jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcast.concurrency import run_concurrently
from shelfcast.operators.grid import MonthlyGrid, build_grid
from shelfcast.operators.validation import rejected_sales, filter_valid_sales
from shelfcast.sources.tables import read_catalog, read_table
from shelfcast.sources.versioned import store


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily sales and return the valid rows with typed columns."""
    return filter_valid_sales(read_table(spark, data_dir, "daily_sales"))


def read_grid(
    spark: SparkSession, data_dir: str, from_month: int | None = None
) -> MonthlyGrid:
    """Read the daily sales and build the monthly shop-item grid."""
    return build_grid(
        read_sales(spark, data_dir), read_catalog(spark, data_dir), from_month
    )


def quarantine_sales(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Write invalid and unmatched sales rows to `rejected_sales` with their original values and a rejection reason."""
    sales_df = read_table(spark, data_dir, "daily_sales")
    catalog = read_catalog(spark, data_dir)
    store(rejected_sales(sales_df, catalog), f"{folder}/rejected_sales")


def with_quarantine(
    spark: SparkSession, data_dir: str, folder: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Run `build` concurrently with `quarantine_sales` and return the result of `build`."""
    result_df, _ = run_concurrently(
        spark, build, lambda: quarantine_sales(spark, data_dir, folder)
    )
    return result_df
