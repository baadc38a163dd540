"""Late-arriving data and corrections. Each feed record replaces a full day of sales for one shop and item."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import revenue
from shelfcast.operators.cleaning import aggregate_daily_sales
from shelfcast.sources.schemas import DAY_KEY, MONTH_KEY

_PRECEDENCE = ("received_at", "record_id")
_RECORD = (*_PRECEDENCE, "date_block_num", "item_price", "item_cnt_day")


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest received record per day, shop and item, with `n_records`. The highest id breaks ties."""
    # Most keys have one record, so map-side deduplication would sort a task's entire input and drop few rows.
    grouped = records.repartition(*DAY_KEY).groupBy(*DAY_KEY)
    latest_records = grouped.agg(
        F.max(F.struct(*_RECORD)).alias("latest"), F.count("*").alias("n_records")
    )
    return latest_records.select(*DAY_KEY, "latest.*", "n_records")


def build_initial_daily_sales(sales: DataFrame) -> DataFrame:
    """Build the initial daily table from valid sales, before any corrections are applied."""
    return aggregate_daily_sales(sales).withColumns(
        {
            "origin": F.lit("kept"),
            "record_id": F.lit(None).cast("bigint"),
            "received_at": F.lit(None).cast("timestamp_ntz"),
        }
    )


def compute_daily_upserts(
    daily_sales: DataFrame, latest_records: DataFrame
) -> DataFrame:
    """Return the daily rows to upsert, with their `origin` relative to the initial load and their `old_month`.

    `latest_records` comes from `get_latest_records`. Each daily row tracks its source record and is only
    overwritten by a newer one, so the merge is idempotent and safe for out-of-order records.
    """
    existing = daily_sales.select(
        *DAY_KEY, F.struct("origin", "date_block_num", *_PRECEDENCE).alias("stored")
    )
    is_newer = F.struct(*_PRECEDENCE) > F.struct(
        *(f"stored.{name}" for name in _PRECEDENCE)
    )
    origin = F.when(
        F.col("stored.origin").isin("kept", "updated"), "updated"
    ).otherwise("inserted")
    return (
        latest_records.join(existing, list(DAY_KEY), "left")
        .filter(F.isnull("stored.record_id") | is_newer)
        .withColumn("origin", origin)
        .select(*daily_sales.columns, F.col("stored.date_block_num").alias("old_month"))
    )


def get_affected_month_keys(upserts: DataFrame) -> DataFrame:
    """Return the distinct month keys, old and new, affected by the output of `compute_daily_upserts`."""
    month = F.explode(F.array_compact(F.array("old_month", "date_block_num")))
    return upserts.withColumn("date_block_num", month).select(*MONTH_KEY).distinct()


def monthly_totals(daily_sales: DataFrame) -> DataFrame:
    return daily_sales.groupBy(*MONTH_KEY).agg(
        F.sum("item_cnt_day").alias("units"), F.sum(revenue()).alias("revenue")
    )


def diff_monthly_totals(old_totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Return the `monthly_totals` that were added, removed or changed, with nulls on the missing side."""
    joined = old_totals.withColumnsRenamed(
        {"units": "old_units", "revenue": "old_revenue"}
    ).join(
        new_totals.withColumnsRenamed({"units": "new_units", "revenue": "new_revenue"}),
        list(MONTH_KEY),
        "full",
    )
    # Floating-point sums depend on row order, so compare revenue with a tolerance.
    revenue_changed = F.abs(
        F.col("new_revenue") - F.col("old_revenue")
    ) > 1e-8 + 1e-14 * F.abs("old_revenue")
    return joined.filter(
        ~F.equal_null("old_units", "new_units") | revenue_changed
    ).select(*MONTH_KEY, "old_units", "new_units", "old_revenue", "new_revenue")
