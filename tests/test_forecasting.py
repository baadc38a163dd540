"""Test the backtest against per-month refits, and the next-month forecast on holdout accuracy."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.errors import DataError
from shelfcast.functions.frames import create_local_dataframe
from shelfcast.models import next_month
from shelfcast.plans import forecasting
from shelfcast.plans.inputs import read_grid
from shelfcast.plans.inputs_sql import WITH_GRID
from shelfcast.sources.tables import read_table
from tests import brute_force
from tests.compare import (
    assert_matches_pandas,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.sample_data import TINY_TABLES, write_tables

LAGS = ["item_sales_lag_1", "item_sales_lag_2", "item_sales_lag_3"]


def test_backtest_matches_per_month_refit(spark, awkward_dir):
    history = run_sql(
        f"{WITH_GRID} FROM history WHERE date_block_num >= 3", awkward_dir
    ).to_pandas()
    expected = []
    for month, holdout in list(history.groupby("date_block_num"))[1:]:
        train = history[history.date_block_num < month]
        intercept, slopes = brute_force.min_norm_least_squares(
            train[LAGS].to_numpy(float), train.item_sales.to_numpy()
        )
        predictions = (holdout[LAGS[0]], holdout[LAGS] @ slopes + intercept)
        rmse = [
            ((predicted - holdout.item_sales) ** 2).mean() ** 0.5
            for predicted in predictions
        ]
        expected.append((month, len(train), len(holdout), *rmse))

    errors_df = forecasting.rolling_backtest(spark, awkward_dir)

    assert_matches_pandas(errors_df, pd.DataFrame(expected, columns=errors_df.columns))


def test_forecast_beats_mean_baseline_on_holdout_and_is_exported(
    spark, sample_dir, tmp_path
):
    grid = run_sql(f"{WITH_GRID} FROM grid", sample_dir).to_pandas()
    pairs = run_sql("FROM forecast_pairs", sample_dir).to_pandas()
    units_sold = (
        pairs.merge(grid.query("date_block_num == 33"), how="left")
        .set_index("pair_id")
        .item_sales.fillna(0)
    )
    baseline = grid.query("3 <= date_block_num <= 32").item_sales.mean()

    forecast_df = forecasting.next_month_forecast(
        spark, sample_dir, output_dir=tmp_path
    )

    result = forecast_df.toPandas().set_index("pair_id")
    assert result.last_month_units.to_dict() == units_sold.to_dict()
    assert ((result.backtest_cnt_month - units_sold) ** 2).mean() < (
        (baseline - units_sold) ** 2
    ).mean()
    assert (
        result.backtest_cnt_month.corr(units_sold) > 0
        and result.item_cnt_month.corr(units_sold) > 0
    )
    exported = pd.concat(map(pd.read_csv, tmp_path.glob("forecast_csv/*/*.csv")))
    assert_matches_pandas(forecast_df.select("pair_id", "item_cnt_month"), exported)


def test_backtest_has_no_leakage_and_unseen_pairs_get_forecasts(spark, awkward_dir):
    grid_df = read_grid(spark, awkward_dir).rows
    pairs_df = read_table(spark, awkward_dir, "forecast_pairs")
    items_df = read_table(spark, awkward_dir, "item_catalog")

    full_history_forecast_df = next_month.forecast(grid_df, pairs_df, items_df, 34)
    holdout_forecast_df = next_month.forecast(
        grid_df.where(F.col("date_block_num") < 33), pairs_df, items_df, 33
    )

    next_month.validate_forecasts(full_history_forecast_df, pairs_df)
    assert_same_rows(
        full_history_forecast_df.select(
            "pair_id", F.col("backtest_cnt_month").alias("item_cnt_month")
        ),
        holdout_forecast_df.select("pair_id", "item_cnt_month"),
    )


def test_inactive_pair_forecasts_use_shop_and_category_and_beat_global_mean(spark):
    # Each month launches one item per category, with sales proportional to category ID times shop ID.
    launches = [
        (m, shop, 2 * m + c, c, 10 * shop * c)
        for m in range(12)
        for shop in (1, 3)
        for c in (1, 2)
    ]
    schema = "date_block_num int, shop_id bigint, item_id bigint, item_category_id bigint, item_sales bigint"
    grid_df = create_local_dataframe(spark, launches, schema)
    pairs_df = grid_df.where("date_block_num >= 10").select(
        F.expr("item_id * 9 + shop_id AS pair_id"), "shop_id", "item_id"
    )

    forecast_df = next_month.forecast(
        grid_df, pairs_df, grid_df.select("item_id", "item_category_id").distinct(), 12
    )

    inactive = forecast_df.where("item_id > 22").toPandas()
    errors = [
        ((predicted - inactive.last_month_units) ** 2).mean()
        for predicted in (inactive.backtest_cnt_month, 15)
    ]
    assert (
        inactive.backtest_cnt_month.mean() == pytest.approx(15)
        and errors[0] < errors[1]
    )
    assert inactive.backtest_cnt_month.corr(inactive.last_month_units) > 0.99


def test_forecast_falls_back_to_last_month_without_training_data(spark, tmp_path):
    forecast_df = forecasting.next_month_forecast(
        spark, write_tables(tmp_path, TINY_TABLES), month=1
    )
    assert collect_sorted_rows(forecast_df, "pair_id", "item_cnt_month") == [
        (0, 3),
        (1, 0),
        (2, 1),
    ]


@pytest.mark.parametrize(
    "forecasts", [[], [(1, -1.0)], [(1, np.nan)], [(1, 2.0), (1, 2.0)]]
)
def test_validation_rejects_missing_invalid_or_duplicate_forecasts(spark, forecasts):
    df = create_local_dataframe(
        spark, forecasts, "pair_id bigint, item_cnt_month double"
    )
    with pytest.raises(DataError, match="Pair 1"):
        next_month.validate_forecasts(
            df, create_local_dataframe(spark, [[1]], "pair_id bigint")
        )


def test_shops_with_identical_history_share_one_weighted_training_row(
    spark, monkeypatch
):
    # Item 2 is unavailable in month 3, and shop 0 is closed in month 5.
    grid_keys = [
        (m, s, i)
        for m in range(8)
        for s in range(30)
        for i in (1, 2)
        if (m, i) != (3, 2) and (m, s) != (5, 0)
    ]
    schema = "date_block_num int, shop_id bigint, item_id bigint, item_sales bigint"
    grid_df = create_local_dataframe(
        spark, [(m, s, i, (m + s) * i if s < 3 else 0) for m, s, i in grid_keys], schema
    )
    features = next_month._feature_columns()
    original_cross_products = next_month.cross_products
    row_counts = []
    labels_df = grid_df.selectExpr(
        "date_block_num - 1 AS date_block_num",
        "shop_id",
        "item_id",
        "item_sales AS next_units",
    )
    ungrouped_df = (
        next_month._add_history_features(grid_df)
        .join(labels_df, grid_df.columns[:3], "left")
        .fillna(0)
        .where("date_block_num >= 2")
    )
    month = F.expr("date_block_num + 1")
    weight = F.expr("1 / (1 + item_sales + item_mean)")
    expected = original_cross_products(
        ungrouped_df, features, "next_units", month, weight
    )

    def spy_cross_products(df, *args, **kwargs):
        row_counts.append(df.count())
        return original_cross_products(df, *args, **kwargs)

    monkeypatch.setattr(next_month, "cross_products", spy_cross_products)
    actual = next_month._compute_monthly_cross_products(grid_df, features)

    assert list(actual) == list(expected)
    np.testing.assert_allclose(
        [products.matrix for products in actual.values()],
        [products.matrix for products in expected.values()],
        1e-12,
    )
    assert row_counts[0] < ungrouped_df.count() / 5
