"""Jobs that prepare sales at the grain of day, shop and item."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.features.base import FeatureInputs, apply_features
from shelfcast.features.daily import LABEL, DailyTableConfig
from shelfcast.features.store import FeatureStore, TableRequest
from shelfcast.models.dataset import SPLITS, SplitMonths, Splits
from shelfcast.operators.calendar import add_day_features
from shelfcast.operators.cleaning import DAILY_LIMITS, Limits, clean_daily_sales
from shelfcast.operators.correlograms import REGRESSION_PACF, build_daily_series
from shelfcast.operators.history import DAY, Lag, flag_first_shop_sales, flag_new_items
from shelfcast.plans import job
from shelfcast.plans.inputs import read_sales, with_quarantine
from shelfcast.reports.rhythms import find_candidate_lags
from shelfcast.sources.schemas import DAY_KEY, SHOP_KEY
from shelfcast.sources.staging import stage
from shelfcast.sources.tables import read_catalog, read_table
from shelfcast.sources.versioned import store_all
from shelfcast.sources.workspace import resolve_output_folder

# The first date with enough history for the longest default lag (six days).
FIRST_COMPLETE_DAY = date(2013, 1, 7)


@job
def daily_clean_threshold(
    spark: SparkSession,
    data_dir: str,
    limits: Limits = DAILY_LIMITS,
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate sales by day, shop and item, and remove unit and price outliers using fixed thresholds.

    Aggregation runs first, so returns offset sales. `limits` maps a column to its exclusive lower and upper bounds.
    Rows that fail value or catalog validation are quarantined in `rejected_sales`.
    """
    folder = resolve_output_folder(spark, "daily_clean_threshold", output_dir)
    return with_quarantine(
        spark,
        data_dir,
        folder,
        lambda: _read_clean_days(spark, data_dir, "threshold", limits),
    )


@job
def daily_clean_iqr(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate sales by day, shop and item, then remove unit and price outliers using IQR bounds.

    Use this instead of fixed thresholds when the plausible value range is unknown.
    Rows that fail value or catalog validation are quarantined in `rejected_sales`.
    """
    folder = resolve_output_folder(spark, "daily_clean_iqr", output_dir)
    return with_quarantine(
        spark, data_dir, folder, lambda: _read_clean_days(spark, data_dir, "iqr")
    )


@job
def daily_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units by day, shop and item, and add calendar features.

    The fourteen features let a model capture sales peaks on weekends, on holidays and at year end.
    """
    daily_sales = (
        read_sales(spark, data_dir)
        .groupBy(*DAY_KEY)
        .agg(F.sum("item_cnt_day").alias("units"))
    )
    return add_day_features(daily_sales, read_table(spark, data_dir, "holiday_dates"))


@job
def daily_novelty_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each item's first sale date, company-wide and per shop, with one row per day, shop and item.

    Zero-valued lags alone cannot distinguish missing history from days without sales.
    """
    daily_counts = (
        read_sales(spark, data_dir).groupBy(*DAY_KEY).agg(F.count("*").alias("n_rows"))
    )
    return flag_first_shop_sales(flag_new_items(daily_counts, DAY), DAY)


@job
def daily_feature_table(
    spark: SparkSession,
    data_dir: str,
    config: DailyTableConfig = DailyTableConfig(),
    output_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Return cleaned daily sales with the configured features, materialized in `daily_features` for reuse."""
    folder = resolve_output_folder(spark, "daily_feature_table", output_dir)

    def build_features() -> DataFrame:
        daily_sales = stage(
            _read_clean_days(spark, data_dir, config.outlier_rule, config.limits),
            "clean-days",
        )
        return apply_features(
            daily_sales,
            config.features,
            FeatureInputs(DAY, daily_sales, data_dir, folder),
        )

    scope = {
        "source": str(data_dir),
        "outlier_rule": config.outlier_rule,
        "limits": dict(config.limits),
    }
    feature_table = FeatureStore(spark, f"{folder}/daily_features").serve(
        TableRequest(config.features, scope, config.columns),
        lambda: with_quarantine(spark, data_dir, folder, build_features),
        rebuild,
    )
    return feature_table.rows


@job
def daily_dataset_splits(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_COMPLETE_DAY,
    drop_columns: Sequence[str] = (),
    months: SplitMonths = SplitMonths(),
    config: DailyTableConfig = DailyTableConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Write daily features from `first_day` onward to `train`, `validation` and `test`, and summarize each split.

    Each table contains the keys, label and features, excluding `drop_columns`.
    """
    folder = resolve_output_folder(spark, "daily_dataset_splits", output_dir)
    feature_table = daily_feature_table(spark, data_dir, config, folder).filter(
        F.col("sale_date") >= first_day
    )
    splits = Splits.of(
        feature_table, DAY_KEY, LABEL, months, not_features=("sale_date", *drop_columns)
    )
    store_all(
        spark, {split: splits.rows(split).drop("split") for split in SPLITS}, folder
    )

    lag_1_column = Lag(LABEL, 1).name
    aggregations = [
        F.count("*").alias("n_rows"),
        F.count_distinct("shop_id").alias("n_shops"),
        F.count_distinct("item_id").alias("n_items"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        F.sum(LABEL).alias("label_sum"),
        (
            F.sum(lag_1_column)
            if lag_1_column in splits.features
            else F.lit(None).cast("bigint")
        ).alias("lag_1_sum"),
    ]
    return splits.rows().groupBy("split").agg(*aggregations)


@job
def daily_lag_study(spark: SparkSession, data_dir: str, count: int = 12) -> DataFrame:
    """Return each shop's strongest lags in the cleaned daily sales, for lag feature selection."""
    series = build_daily_series(
        _read_clean_days(spark, data_dir, "threshold"), SHOP_KEY
    )
    return find_candidate_lags(
        series.filter(F.col("n_days") >= REGRESSION_PACF.min_days), count
    )


def _read_clean_days(
    spark: SparkSession, data_dir: str, outlier_rule: str, limits: Limits = DAILY_LIMITS
) -> DataFrame:
    return clean_daily_sales(
        read_sales(spark, data_dir), read_catalog(spark, data_dir), outlier_rule, limits
    )
