"""Jobs that prepare sales at the grain of month, shop and item."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.features.base import FeatureInputs, resolve_output_columns
from shelfcast.features.monthly import (
    LABEL,
    STANDARD_LAGS,
    MonthCategoryAverages,
    MonthLags,
    MonthlyTableConfig,
    build_monthly_table,
)
from shelfcast.features.store import FeatureStore, ServedTable, TableRequest
from shelfcast.functions.dates import month_start
from shelfcast.functions.numbers import revenue
from shelfcast.operators.calendar import build_month_calendar
from shelfcast.operators.cleaning import CLEAN_COLUMNS, remove_sales_outliers
from shelfcast.operators.encoding import add_indicator_slots
from shelfcast.operators.geography import (
    CITY_COLUMNS,
    join_cities,
    report_unknown_cities,
    extract_shop_cities,
    get_shop_locations,
)
from shelfcast.operators.grid import GRID_MEASURES
from shelfcast.operators.history import (
    MONTH,
    add_lags,
    flag_first_shop_sales,
    flag_new_items,
)
from shelfcast.operators.peers import LEVEL_KEYS, add_peer_averages
from shelfcast.operators.validation import keep_listed
from shelfcast.plans import job
from shelfcast.plans.inputs import read_grid, read_sales, with_quarantine
from shelfcast.sources.csv_folder import export_csv_once
from shelfcast.sources.schemas import MONTH_KEY
from shelfcast.sources.staging import checkpoint
from shelfcast.sources.tables import read_catalog, read_table
from shelfcast.sources.workspace import resolve_output_folder

FEATURE_TABLE = "monthly_features"


@job
def monthly_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the sales rows used for monthly totals, excluding returns, extreme unit counts and price outliers.

    The IQR price bounds use exact quantiles of the catalog-matched rows with in-range unit counts. Invalid and
    unmatched rows are written to `rejected_sales`.
    """
    folder = resolve_output_folder(spark, "monthly_clean", output_dir)
    catalog = read_catalog(spark, data_dir)
    clean_df = with_quarantine(
        spark,
        data_dir,
        folder,
        lambda: remove_sales_outliers(read_sales(spark, data_dir), catalog),
    )
    return keep_listed(clean_df, catalog).select(
        *CLEAN_COLUMNS, revenue().alias("item_revenue_day")
    )


@job
def monthly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, zero-filled monthly totals for every combination of shop and item active in the same month.

    The source only records actual sales. Without zero-filled rows, a model would have no examples of unsold items.
    """
    month_start_col = month_start("date_block_num").alias("month_start")
    return read_grid(spark, data_dir).rows.select(
        *MONTH_KEY, month_start_col, "item_category_id", *GRID_MEASURES
    )


@job
def month_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month of year and the fractions of business days and holidays for each month in the sales data.

    Fractions are relative to all calendar days in the month. Business days are Monday to Friday, including holidays.
    """
    return build_month_calendar(
        read_table(spark, data_dir, "daily_sales"),
        read_table(spark, data_dir, "holiday_dates"),
    )


@job
def shop_city_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the city, coordinates, region and sales row count of each named shop with sales.

    Writes `cities_without_coordinates.json`.
    """
    locations_df = get_shop_locations(
        read_table(spark, data_dir, "shops"), read_table(spark, data_dir, "city_coords")
    )
    report_unknown_cities(
        locations_df, resolve_output_folder(spark, "shop_city_features", output_dir)
    )
    sales_df = read_table(spark, data_dir, "daily_sales")
    counts_df = checkpoint(
        sales_df.groupBy("shop_id").agg(F.count("*").alias("n_rows"))
    )
    return join_cities(counts_df, locations_df, counts_df).select(
        "shop_id", *CITY_COLUMNS, "city_known", "n_rows"
    )


@job
def grid_novelty_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each item's first month in the grid, both company-wide and per shop.

    Zero-valued lags alone cannot distinguish missing history from months without sales. Zero-filled rows are included,
    so a flagged row may have no sales.
    """
    grid_df = read_grid(spark, data_dir).rows.select(*MONTH_KEY, "item_sales")
    return flag_first_shop_sales(flag_new_items(grid_df, MONTH), MONTH)


@job
def grid_category_averages(
    spark: SparkSession, data_dir: str, levels: Sequence[str] = tuple(LEVEL_KEYS)
) -> DataFrame:
    """Return monthly category averages of sales and price for each grid row at company, city and shop level.

    These act as a proxy for items with sparse history. Zero-filled rows are included, and mean sales are truncated to
    integers.
    """
    averages = MonthCategoryAverages(levels)
    return _grid_with_averages(spark, data_dir, averages).select(
        *MONTH_KEY, "item_category_id", *averages.adds
    )


@job
def grid_lag_features(
    spark: SparkSession, data_dir: str, lags: Mapping[str, Mapping] = STANDARD_LAGS
) -> DataFrame:
    """Return lagged sales, revenue and category averages for each grid row.

    `lags` maps each column to {"lags": [months, ...], "fill_value": number}.
    """
    averages = MonthCategoryAverages()
    lag_feature = MonthLags(**lags)
    resolve_output_columns([*GRID_MEASURES, *averages.adds], [lag_feature])
    return add_lags(
        _grid_with_averages(spark, data_dir, averages), MONTH, lag_feature.lags
    ).select(*MONTH_KEY, *lag_feature.adds)


@job
def grid_sparse_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grid row's item, category and shop indices in a combined sparse one-hot vector.

    ID cardinality is too high for one column per value, so each row stores only its three nonzero indices.
    """
    index_columns = {
        "item_id": "item_slot",
        "item_category_id": "category_slot",
        "shop_id": "shop_slot",
    }
    grid_df = read_grid(spark, data_dir).rows.select(*MONTH_KEY, "item_category_id")
    return add_indicator_slots(grid_df, index_columns).drop("item_category_id")


@job
def monthly_feature_table(
    spark: SparkSession,
    data_dir: str,
    config: MonthlyTableConfig = MonthlyTableConfig(),
    output_dir: str | None = None,
    rebuild: bool = False,
    csv_copy: bool = True,
) -> DataFrame:
    """Build or reuse the training table in `monthly_features`, optionally exporting it to CSV once per build.

    The export is gzipped because uncompressed CSV would be many times larger than the table.
    """
    folder = resolve_output_folder(spark, "monthly_feature_table", output_dir)
    table = serve_monthly_table(spark, data_dir, config, folder, rebuild)
    path = f"{folder}/{FEATURE_TABLE}"
    if csv_copy:
        # Sort to improve gzip compression: rows with the same month, category and shop have identical averages.
        sort_columns = [
            name
            for name in (MONTH, "item_category_id", "shop_id")
            if name in table.rows.columns
        ]
        sorted_df = table.rows.sortWithinPartitions(*sort_columns)
        export_csv_once(
            sorted_df,
            f"{path}_csv",
            f"{path}/exports/{table.edition}.json",
            compression="gzip",
        )
    return table.rows


@job
def prepare_monthly_features(
    spark: SparkSession,
    data_dir: str,
    config: MonthlyTableConfig = MonthlyTableConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Materialize the feature table if needed and return its status (built or reused), row count and total sales."""
    table = serve_monthly_table(
        spark,
        data_dir,
        config,
        resolve_output_folder(spark, "prepare_monthly_features", output_dir),
    )
    return table.rows.agg(
        F.lit("reused" if table.reused else "built").alias("outcome"),
        F.count("*").alias("n_rows"),
        F.zeroifnull(F.sum(LABEL)).alias("total_item_sales"),
    )


def serve_monthly_table(
    spark: SparkSession,
    data_dir: str,
    config: MonthlyTableConfig,
    folder: str,
    rebuild: bool = False,
) -> ServedTable:
    """Return the configured table from the feature store in `folder`, reading sources only if a build is needed."""

    def build() -> DataFrame:
        grid = read_grid(spark, data_dir)
        return build_monthly_table(
            grid.rows, config, FeatureInputs(MONTH, grid.trading, data_dir, folder)
        )

    scope = {"source": str(data_dir), "first_month": config.first_month}
    return FeatureStore(spark, f"{folder}/{FEATURE_TABLE}").serve(
        TableRequest(
            config.features, scope, config.plain_columns, config.encoded_columns
        ),
        lambda: with_quarantine(spark, data_dir, folder, build),
        rebuild,
    )


def _grid_with_averages(
    spark: SparkSession, data_dir: str, averages: MonthCategoryAverages
) -> DataFrame:
    grid = read_grid(spark, data_dir)
    grid_df = join_cities(
        grid.rows,
        extract_shop_cities(read_table(spark, data_dir, "shops")),
        grid.trading,
    )
    return add_peer_averages(grid_df, MONTH, averages.averages)
