"""Jobs that run the exploratory reports individually, or the core reports in a single run."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.concurrency import run_concurrently
from shelfcast.functions.frames import create_local_dataframe
from shelfcast.operators.validation import filter_valid_sales
from shelfcast.plans import job
from shelfcast.plans.inputs import read_sales
from shelfcast.reports import (
    audits,
    correlations,
    distributions,
    estimates,
    items,
    rhythms,
    trade,
    twins,
)
from shelfcast.sources.schemas import PAIR_KEY
from shelfcast.sources.staging import stage
from shelfcast.sources.tables import read_catalog, read_table
from shelfcast.sources.versioned import store
from shelfcast.sources.workspace import resolve_output_folder


@job
def price_units_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for raw prices and units.

    Shows the spread of values before cleaning. Each column uses all of its finite values, even if other columns
    in the row are invalid.
    """
    return distributions.describe(read_table(spark, data_dir, "daily_sales"))


@job
def outlier_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for price and units before cleaning and after each outlier rule.

    Helps choose between fixed thresholds and IQR bounds by showing what each would remove.
    """
    return distributions.box_statistics(read_sales(spark, data_dir))


@job
def shop_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a price histogram per shop, with automatic bin widths.

    Outliers are retained, so most bins are empty. Empty bins are omitted.
    """
    return distributions.price_histograms(read_sales(spark, data_dir))


@job
def price_units_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points for a scatter plot of price against quantity.

    Shows whether cheaper items sell in larger quantities. Only prices below 100,000 and quantities below 1000
    are included.
    """
    return distributions.price_quantity_points(read_sales(spark, data_dir))


@job
def monthly_means_and_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly mean units, mean price and median price across shop-item pairs.

    Pairs with sales in the month are weighted equally. The 95% confidence intervals help separate real changes
    from noise, and the median price is robust to outliers.
    """
    return distributions.typical_month(read_sales(spark, data_dir))


@job
def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate IQR bounds for price and the exact number of rows within them.

    Gives a cheap preview of price cleaning on very large inputs. Returns and extreme quantities are excluded.
    """
    return estimates.approx_outlier_bounds(read_sales(spark, data_dir))


@job
def approx_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct items sold by shop and year, with rollup totals.

    Tracks assortment size without shuffling item ids. An item is counted once at each aggregation level.
    """
    return estimates.approx_distinct_item_counts(read_sales(spark, data_dir))


@job
def approx_shop_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quartiles per shop and month.

    Tracks price levels on very large inputs. Rows are weighted equally, regardless of units sold.
    """
    return estimates.approx_price_quartiles(read_sales(spark, data_dir))


@job
def shop_units_revenue_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between daily units and revenue per shop.

    A high correlation means revenue adds little as a feature. The result is null if either is constant.
    """
    return correlations.units_revenue_by_shop(read_sales(spark, data_dir))


@job
def pair_price_units_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between daily mean price and daily mean units per shop-item pair.

    A negative correlation suggests that discounts increase sales. The result is null if either is constant.
    """
    return correlations.price_units_correlation_by_pair(read_sales(spark, data_dir))


@job
def raw_price_units_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between price and units across all sales rows."""
    return correlations.price_units_correlation_overall(read_sales(spark, data_dir))


@job
def twin_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales with a duplicate (day, shop, item) key.

    Duplicates must be merged before building daily features. Their prices distinguish repeats from price changes.
    """
    return twins.twins(read_sales(spark, data_dir))


@job
def twin_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a duplicate (day, shop, item) key, to distinguish repeats from price changes and returns."""
    return twins.get_duplicate_rows(read_sales(spark, data_dir))


@job
def twin_price_history(
    spark: SparkSession, data_dir: str, n_days: int = 100
) -> DataFrame:
    """Summarize prices in the days following each duplicate (day, shop, item) key.

    Shows whether a duplicate marks a lasting price change. The `n_days` window starts on the date of the duplicate.
    """
    return twins.summarize_prices_after_duplicates(read_sales(spark, data_dir), n_days)


@job
def explore_monthly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate uncleaned sales by month, city, shop and item.

    This is the base table for ad hoc analysis, with city code, category, revenue and calendar labels. Duplicate
    shops are merged. Returns and outliers are retained.
    """
    catalog_items = read_table(spark, data_dir, "item_catalog")
    shops = read_table(spark, data_dir, "shops")
    return trade.monthly_table(read_sales(spark, data_dir), catalog_items, shops)


@job
def shop_item_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly units and transaction counts per shop-item pair, including ids missing from the catalog."""
    return trade.aggregate_monthly_sales(read_sales(spark, data_dir)).select(
        *PAIR_KEY, "month_block", "item_cnt", "transactions"
    )


@job
def full_month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales metrics for every combination of month, shop and item, zero-filled where nothing sold.

    Every pair gets a dense time series, including months before its first sale and after its shop closed. The
    result is several times the size of `monthly_grid`.
    """
    return trade.densify_monthly_sales(read_sales(spark, data_dir))


@job
def company_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company-wide units and revenue per month.

    Includes the year and month index for time series and year-over-year charts.
    """
    return trade.company_months(read_sales(spark, data_dir))


@job
def category_year_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and distinct item counts per category and year, including years without sales.

    Shows which categories grow or decline. `n_cells` counts the (month, shop, item) combinations with sales.
    """
    return trade.category_years(
        read_sales(spark, data_dir), read_table(spark, data_dir, "item_catalog")
    )


@job
def city_year_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and distinct item counts per city and year, including years without sales."""
    return trade.city_years(
        read_sales(spark, data_dir), read_table(spark, data_dir, "shops")
    )


@job
def shop_year_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, revenue and distinct item counts per shop and year, including years without sales."""
    return trade.shop_years(read_sales(spark, data_dir))


@job
def city_shop_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the shops with sales in each city.

    Serves as a lookup for the city codes in other reports, and counts each city's (month, shop, item) combinations.
    """
    return trade.city_directory(
        read_sales(spark, data_dir), read_table(spark, data_dir, "shops")
    )


@job
def new_items_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new items per month across all shops.

    New items have no history to forecast from. Items that predate the data count as new at their first recorded sale.
    """
    return items.launches_by_month(read_sales(spark, data_dir))


@job
def shop_first_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items each shop sells for the first time, per month.

    Shows assortment turnover. First sales are identified before duplicate shop ids are merged.
    """
    return items.shop_launches_by_month(read_sales(spark, data_dir))


@job
def frequent_items(
    spark: SparkSession, data_dir: str, frequent_from: int = 30000
) -> DataFrame:
    """Return each item's transaction count and share of all transactions, and flag high-frequency items.

    Identifies atypical items, such as carrier bags, that dominate the row counts.
    """
    return items.item_frequencies(read_sales(spark, data_dir), frequent_from)


@job
def top_items_per_shop(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the top `count` items per shop by transaction count, not units sold.

    These have the longest time series, so they are the most useful to analyze. Ties are broken by lowest item id.
    """
    return items.busiest_items(read_sales(spark, data_dir), count)


@job
def sales_window_lookup(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2015, 2, 12),
    n_days: int = 100,
    pairs: Sequence[tuple[int, int]] = (),
) -> DataFrame:
    """Return the transactions in a date window for each shop's most frequently sold item, in date order.

    To look up other items, pass (shop id, item id) tuples in `pairs`.
    """
    sales = read_sales(spark, data_dir)
    pairs_df = (
        create_local_dataframe(spark, pairs, "shop_id bigint, item_id bigint")
        if pairs
        else items.busiest_items(sales, 1)
    )
    return items.transactions_in_window(sales, pairs_df, first_day, n_days)


@job
def item_shop_daily_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's daily price per shop, with the minimum and maximum across shops.

    Shows whether prices are set centrally or by individual shops.
    """
    return items.prices_across_shops(read_sales(spark, data_dir))


@job
def item_daily_price_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's daily mean price and total units across all shops.

    Shows how sales decline with item age and respond to discounts. The mean price is unweighted.
    """
    return items.item_days(read_sales(spark, data_dir))


@job
def forecast_pair_coverage(
    spark: SparkSession, data_dir: str, last_month: int = 33
) -> DataFrame:
    """Summarize the sales history available for each forecast pair.

    Each pair is classified as 'seen_pair', 'new_in_shop' (sold only in other shops) or 'new_item'. Lag features
    are useful only for the first two.
    """
    return items.pair_coverage(
        read_sales(spark, data_dir),
        read_table(spark, data_dir, "forecast_pairs"),
        last_month,
    )


@job
def explore_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write twenty reports to tables named after their jobs, and return each written table's row and column counts.

    Sales are validated once and shared by the reports, which run concurrently.
    """
    folder = resolve_output_folder(spark, "explore_report", output_dir)
    raw = read_table(spark, data_dir, "daily_sales")
    pairs = read_table(spark, data_dir, "forecast_pairs")
    catalog = read_catalog(spark, data_dir)
    sales = stage(filter_valid_sales(raw), "usable-sales")
    report_builders = {
        "dataset_profile": partial(audits.dataset_extent, raw, pairs, catalog.items),
        "price_units_describe": partial(distributions.describe, raw),
        "null_audit": partial(audits.missing_values, raw, pairs, catalog),
        "twin_transactions": partial(twins.twins, sales),
        "outlier_box_stats": partial(distributions.box_statistics, sales),
        "explore_monthly_table": partial(
            trade.monthly_table, sales, catalog.items, catalog.shops
        ),
        "company_monthly_totals": partial(trade.company_months, sales),
        "monthly_means_and_median": partial(distributions.typical_month, sales),
        "new_items_by_month": partial(items.launches_by_month, sales),
        "category_year_sales": partial(trade.category_years, sales, catalog.items),
        "city_year_sales": partial(trade.city_years, sales, catalog.shops),
        "city_shop_directory": partial(trade.city_directory, sales, catalog.shops),
        "shop_year_sales": partial(trade.shop_years, sales),
        "shop_price_histogram": partial(distributions.price_histograms, sales),
        "shop_first_sales_by_month": partial(items.shop_launches_by_month, sales),
        "shop_units_revenue_corr": partial(correlations.units_revenue_by_shop, sales),
        "shop_top_lags": partial(rhythms.shop_lags, sales),
        "shop_moving_averages": partial(rhythms.shop_levels, sales),
        "top_items_per_shop": partial(items.busiest_items, sales),
        "item_daily_price_sales": partial(items.item_days, sales),
    }

    def write_report(name: str, build: Callable[[], DataFrame]) -> tuple[str, int, int]:
        report_df = store(build(), f"{folder}/{name}").read()
        return name, report_df.count(), len(report_df.columns)

    sizes = run_concurrently(
        spark,
        *(
            partial(write_report, name, build)
            for name, build in report_builders.items()
        ),
    )
    return create_local_dataframe(
        spark, sizes, "report string, n_rows bigint, n_columns int"
    )
