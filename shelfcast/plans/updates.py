"""Incremental update jobs for the stored tables. Each job is idempotent and writes only changed data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.concurrency import run_concurrently
from shelfcast.functions.dates import month_number
from shelfcast.operators import corrections
from shelfcast.operators.history import (
    MONTH,
    SALES_LAGS,
    WARM_UP_MONTHS,
    add_lags,
    flag_first_shop_sales,
    flag_new_items,
)
from shelfcast.operators.validation import rejected_sales, filter_valid_sales
from shelfcast.plans import job
from shelfcast.plans.inputs import read_grid, read_sales
from shelfcast.sources.keyed import KeyedTable
from shelfcast.sources.schemas import DAY_KEY, MONTH_KEY, PAIR_KEY
from shelfcast.sources.staging import checkpoint, stage
from shelfcast.sources.tables import read_table
from shelfcast.sources.versioned import VersionedTable, store
from shelfcast.sources.workspace import resolve_output_folder


@job
def daily_sales_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late-arriving records and corrections into the `days` table, and return that table.

    The most recently received record is used for each day, shop and item, and `origin` indicates whether the row was
    kept, updated or inserted. Invalid records are written to `rejected_records`.
    """
    folder = resolve_output_folder(spark, "daily_sales_upsert", output_dir)
    daily_table = open_daily_table(spark, data_dir, folder)
    merge_feed(daily_table, read_table(spark, data_dir, "sales_feed"), folder)
    return daily_table.read().drop("received_at")


@job
def monthly_sales_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed into `days`, refresh `monthly_totals`, and return the totals whose units changed."""
    folder = resolve_output_folder(spark, "monthly_sales_refresh", output_dir)
    feed = read_table(spark, data_dir, "sales_feed")
    daily_table = open_daily_table(spark, data_dir, folder)
    totals_table = KeyedTable(
        spark, f"{folder}/monthly_totals", MONTH_KEY, F.col(MONTH)
    )

    steps = [partial(merge_feed, daily_table, feed, folder)]
    if not totals_table.exists():
        steps.append(
            partial(totals_table.write, corrections.monthly_totals(daily_table.read()))
        )
    run_concurrently(spark, *steps)
    return refresh_totals(totals_table, daily_table, folder).filter(
        ~F.equal_null("old_units", "new_units")
    )


@job
def grid_month_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the grid's latest month to `grid_history`, and return that month as stored.

    Earlier months are backfilled first if the history is empty or behind. A month that was stored while incomplete is
    rewritten, and rerunning an append overwrites its partition. Older partitions are not rewritten, so they still
    reflect the price outlier bounds that applied when they were written.
    """
    history = GridHistory(
        spark, resolve_output_folder(spark, "grid_month_append", output_dir)
    )
    last_stored_month = max(history.months.partitions(), default=None)
    grid = read_grid(spark, data_dir, from_month=last_stored_month)
    if not grid.months:
        return add_history_features(grid.rows)

    *earlier_months, latest_month = grid.months
    if last_stored_month is None:
        history.start(grid.rows.filter(F.col(MONTH) < latest_month))
    else:
        for month in earlier_months:
            if month != last_stored_month or not history.holds(grid.rows, month):
                history.append(grid.rows, month)
    history.append(grid.rows, latest_month)
    return history.months.read([latest_month])


class GridHistory:
    """The stored grid with its history features, plus a table of the first month of each shop-item pair."""

    def __init__(self, spark: SparkSession, folder: str):
        self.months = VersionedTable(spark, f"{folder}/grid_history", F.col(MONTH))
        self.first_months = VersionedTable(
            spark, f"{folder}/first_months", F.col(MONTH)
        )

    def start(self, grid: DataFrame) -> None:
        features = add_history_features(grid)
        self.first_months.write(self._first_rows(features))
        self.months.write(features)

    def holds(self, grid: DataFrame, month: int) -> bool:
        """Return whether the stored keys and sales for `month` exactly match those in the grid."""
        combined = self.months.read([month]).unionByName(
            grid.filter(F.col(MONTH) == month), allowMissingColumns=True
        )
        return (
            combined.groupBy(*MONTH_KEY, "item_sales")
            .count()
            .filter("count = 1")
            .isEmpty()
        )

    def append(self, grid: DataFrame, month: int) -> None:
        """Write or overwrite the partition for `month`, reading only the months in the lag lookback window."""
        lookback = range(month - WARM_UP_MONTHS, month)
        is_new_month = F.col(MONTH) == month
        feature_input = (
            self.months.read(lookback)
            .unionByName(
                self.first_months.read().filter(F.col(MONTH) < lookback.start),
                allowMissingColumns=True,
            )
            .unionByName(grid.filter(is_new_month), allowMissingColumns=True)
        )
        features = stage(
            add_history_features(feature_input).filter(is_new_month), "new-month"
        )
        self.first_months.replace_partitions(self._first_rows(features), [month])
        self.months.replace_partitions(features, [month])

    @staticmethod
    def _first_rows(features: DataFrame) -> DataFrame:
        return features.filter(F.col("is_first_shop_transaction") == 1).select(
            *MONTH_KEY
        )


def open_daily_table(spark: SparkSession, data_dir: str, folder: str) -> KeyedTable:
    """Open the `days` table, initializing it from the daily sales if it does not exist.

    The table is partitioned on the sale date, because a correction can change a row's booking month but not its date.
    """
    daily_table = KeyedTable(
        spark, f"{folder}/days", DAY_KEY, month_number("sale_date")
    )
    if not daily_table.exists():
        # Range partitioning lets the same-day aggregation and the write partitioned by month share one shuffle.
        sales = read_sales(spark, data_dir).repartitionByRange(*DAY_KEY)
        daily_table.write(corrections.build_initial_daily_sales(sales), arranged=True)
    return daily_table


def merge_feed(days: KeyedTable, feed: DataFrame, folder: str) -> None:
    """Upsert valid feed records into `days`, and write invalid ones to `rejected_records`.

    The affected monthly totals are marked stale before the upsert, so that a later refresh cannot miss them.
    """

    def upsert_valid_records() -> None:
        latest = checkpoint(corrections.get_latest_records(filter_valid_sales(feed)))
        upserts = checkpoint(
            corrections.compute_daily_upserts(
                days.lookup(latest.select(*DAY_KEY)), latest
            )
        )
        _open_stale_keys_table(days.spark, folder).upsert(
            corrections.get_affected_month_keys(upserts)
        )
        days.upsert(upserts.drop("old_month"))

    run_concurrently(
        days.spark,
        upsert_valid_records,
        partial(store, rejected_sales(feed), f"{folder}/rejected_records"),
    )


def refresh_totals(
    totals_table: KeyedTable, days: KeyedTable, folder: str
) -> DataFrame:
    """Recompute the monthly totals marked stale since the last refresh, and return the changes."""
    stale_keys_table = _open_stale_keys_table(days.spark, folder)
    stale_keys = stale_keys_table.read()
    # The booking month is not part of the daily key, so look up the daily rows by shop and item.
    new_totals = corrections.monthly_totals(
        days.lookup(stale_keys.select(*PAIR_KEY))
    ).join(stale_keys, list(MONTH_KEY), "left_semi")
    changes = stage(
        corrections.diff_monthly_totals(totals_table.lookup(stale_keys), new_totals),
        "changed-totals",
    )
    upserts = changes.select(
        *MONTH_KEY,
        F.col("new_units").alias("units"),
        F.col("new_revenue").alias("revenue"),
    )
    totals_table.upsert(upserts, deletes=F.isnull("units"))
    if not stale_keys.isEmpty():
        stale_keys_table.write(stale_keys.limit(0))
    return changes


def add_history_features(grid: DataFrame) -> DataFrame:
    """Return the grid's sales with the three lag features and both first-appearance flags."""
    flagged = flag_first_shop_sales(
        flag_new_items(grid.select(*MONTH_KEY, "item_sales"), MONTH), MONTH
    )
    return add_lags(flagged, MONTH, SALES_LAGS).select(
        *MONTH_KEY,
        "item_sales",
        *(lag.name for lag in SALES_LAGS),
        "is_new_item",
        "is_first_shop_transaction",
    )


def _open_stale_keys_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/stale_cells", MONTH_KEY)
