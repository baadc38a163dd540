"""Forecasting jobs that use only the monthly sales grid, without the full feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.features.monthly import LABEL
from shelfcast.functions.frames import create_local_dataframe
from shelfcast.models import next_month
from shelfcast.models.backtest import rolling_errors
from shelfcast.models.dataset import TEST, SplitMonths
from shelfcast.models.evaluation import error_metrics, segment_errors, write_scores
from shelfcast.operators.history import (
    MONTH,
    SALES_LAGS,
    WARM_UP_MONTHS,
    add_lags,
    flag_new_items,
)
from shelfcast.plans import job
from shelfcast.plans.inputs import read_grid
from shelfcast.sources.csv_folder import export_csv
from shelfcast.sources.tables import read_table
from shelfcast.sources.versioned import store
from shelfcast.sources.workspace import resolve_output_folder


@job
def persistence_metrics(
    spark: SparkSession,
    data_dir: str,
    months: SplitMonths = SplitMonths(),
    output_dir: str | None = None,
) -> DataFrame:
    """Evaluate the persistence forecast (last month's sales) on each split and write `persistence/results.json`.

    This is the baseline for fitted models. The first three months are excluded, as in training.
    """
    folder = resolve_output_folder(spark, "persistence_metrics", output_dir)
    predictions = _add_persistence_forecast(read_grid(spark, data_dir).rows).filter(
        F.col(MONTH) >= WARM_UP_MONTHS
    )
    metrics = error_metrics(months.assign(predictions), ["split"], LABEL)
    scores = {score.split: score for score in metrics.collect()}
    non_test_rmse = {
        split: score.rmse for split, score in scores.items() if split != TEST
    }
    write_scores(spark, f"{folder}/persistence", scores.get(TEST), non_test_rmse)
    return create_local_dataframe(spark, scores.values(), metrics.schema)


@job
def forecast_error_by_segment(
    spark: SparkSession, data_dir: str, month: int = SplitMonths().test
) -> DataFrame:
    """Compute the persistence baseline's error in `month` by shop, category and new (1) or existing (0) item.

    Identifies the segments with the most room for improvement.
    """
    predictions = _add_persistence_forecast(
        flag_new_items(read_grid(spark, data_dir).rows, MONTH)
    )
    segments = {
        "shop": "shop_id",
        "category": "item_category_id",
        "new_item": "is_new_item",
    }
    return segment_errors(predictions.filter(F.col(MONTH) == month), segments, LABEL)


@job
def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly errors for the persistence baseline and a three-lag linear regression fitted on prior months.

    A single holdout month can over- or understate accuracy; this shows how the comparison varies through the year.
    """
    lagged = add_lags(read_grid(spark, data_dir).rows, MONTH, SALES_LAGS).filter(
        F.col(MONTH) >= WARM_UP_MONTHS
    )
    return rolling_errors(lagged, [lag.name for lag in SALES_LAGS], LABEL)


@job
def next_month_forecast(
    spark: SparkSession,
    data_dir: str,
    month: int = SplitMonths().test + 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast units for each requested shop-item pair in `month`, with a backtest on the previous month.

    Writes the `forecast` table and exports each pair's id and forecast to `forecast_csv`.
    """
    folder = resolve_output_folder(spark, "next_month_forecast", output_dir)
    pairs = read_table(spark, data_dir, "forecast_pairs")
    items = read_table(spark, data_dir, "item_catalog")
    forecasts = next_month.forecast(
        read_grid(spark, data_dir).rows, pairs, items, month
    )
    forecasts = store(forecasts, f"{folder}/forecast").read()
    next_month.validate_forecasts(forecasts, pairs)
    export_csv(forecasts.select("pair_id", "item_cnt_month"), f"{folder}/forecast_csv")
    return forecasts


def _add_persistence_forecast(grid: DataFrame) -> DataFrame:
    one_month_lag = SALES_LAGS[0]
    return add_lags(grid, MONTH, [one_month_lag]).withColumnRenamed(
        one_month_lag.name, "prediction"
    )
