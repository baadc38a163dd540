"""Test the DataFrame operators against hand-computed results and plain Python references."""

from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.errors import ConfigurationError, DataError
from shelfcast.functions.frames import create_local_dataframe
from shelfcast.operators import ordering
from shelfcast.operators.densify import zero_fill
from shelfcast.operators.encoding import add_indicator_slots
from shelfcast.operators.history import (
    MONTH,
    Lag,
    add_lags,
    flag_first_shop_sales,
    flag_new_items,
)
from shelfcast.operators.partitioning import MAX_ROWS_PER_TASK, estimate_task_count
from shelfcast.operators.peers import PeerAverage, add_peer_averages
from shelfcast.operators.quantiles import (
    compute_distribution,
    five_number_summary,
    compute_outlier_bounds,
)
from shelfcast.plans.daily import daily_clean_threshold
from shelfcast.plans.inputs import read_grid
from shelfcast.sources.staging import collect_small
from tests.compare import collect_sorted_rows
from tests.sample_data import TINY_TABLES, write_tables


def test_grid_and_history_features_match_hand_computed_example(spark, tmp_path):
    grid_df = read_grid(spark, write_tables(tmp_path, TINY_TABLES)).rows
    averages = [
        PeerAverage("units", "item_sales", "company", whole=True),
        PeerAverage("price", "item_price", "company"),
    ]
    df = add_peer_averages(
        flag_first_shop_sales(flag_new_items(grid_df, MONTH), MONTH), MONTH, averages
    )
    df = add_lags(df, MONTH, [Lag("item_sales", 1), Lag("item_sales", 2)]).drop(
        "item_category_id"
    )

    # Columns: key; price, units, revenue; new-to-chain and new-to-shop flags; category mean units and price; units at lags 1 and 2.
    assert collect_sorted_rows(df) == [
        (0, 5, 100, 12, 3, 34, 1, 1, 1, 11.0, 0, 0),
        (0, 5, 101, 20, 1, 20, 1, 1, 1, 11.0, 0, 0),
        (0, 6, 100, 12, 3, 36, 1, 1, 1, 11.0, 0, 0),
        (0, 6, 101, 0, 0, 0, 1, 1, 1, 11.0, 0, 0),
        (1, 5, 100, 11, 1, 11, 0, 0, 0, 5.5, 3, 0),
        (1, 5, 102, 0, 0, 0, 1, 1, 1, 15.0, 0, 0),
        (1, 6, 100, 0, 0, 0, 0, 0, 0, 5.5, 3, 0),
        (1, 6, 102, 30, 2, 60, 1, 1, 1, 15.0, 0, 0),
        (2, 5, 100, 0, 0, 0, 0, 0, 1, 8.5, 1, 3),
        (2, 5, 101, 22, 4, 88, 0, 0, 1, 8.5, 0, 1),
        (2, 6, 100, 12, 1, 12, 0, 0, 1, 8.5, 0, 3),
        (2, 6, 101, 0, 0, 0, 0, 0, 1, 8.5, 0, 0),
    ]


def test_custom_limits_are_exclusive_and_apply_after_aggregation(spark, tmp_path):
    daily_df = daily_clean_threshold(
        spark, write_tables(tmp_path, TINY_TABLES), limits={"item_cnt_day": (2, 4)}
    )
    assert collect_sorted_rows(daily_df, "sale_date", "item_price") == [
        (date(2013, 1, 2), 12),
        (date(2013, 1, 9), 12),
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.tuples(st.integers(-2, 6), st.integers(0, 1), st.integers(0, 1)),
        st.integers(-9, 9),
    )
)
def test_lag_returns_value_at_exact_month_offset_or_fill_value(spark, units):
    schema = "date_block_num int, shop_id bigint, item_id bigint, units bigint"
    df = create_local_dataframe(
        spark, [(*key, value) for key, value in units.items()], schema
    )

    lagged_df = add_lags(df, MONTH, [Lag("units", 1), Lag("units", 3, fill_value=-99)])

    assert collect_sorted_rows(lagged_df) == sorted(
        (
            month,
            *pair,
            value,
            units.get((month - 1, *pair), 0),
            units.get((month - 3, *pair), -99),
        )
        for (month, *pair), value in units.items()
    )


@pytest.mark.parametrize("arguments", [(0,), (-1,), (1.5,), (1, "zero")])
def test_lag_rejects_invalid_arguments(arguments):
    with pytest.raises(ConfigurationError):
        Lag("units", *arguments)


@pytest.mark.parametrize("rows_per_slice", [ordering.ROWS_PER_SLICE, 40])
def test_quartiles_are_exact_regardless_of_slice_size(
    spark, monkeypatch, rows_per_slice
):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", rows_per_slice)
    rng = np.random.default_rng(0)
    groups = {
        "many": rng.normal(size=301),
        "ties": rng.integers(0, 4, 90),
        "two": [1, 2],
        "one": [-3],
    }
    records = [
        (name, float(value)) for name, values in groups.items() for value in values
    ]

    summary_df = five_number_summary(
        compute_distribution(
            create_local_dataframe(spark, records, "name string, value double"),
            ["name"],
        ),
        ["name"],
    )

    assert {name: stats for name, *stats in summary_df.collect()} == {
        name: pytest.approx(
            [len(values), *np.quantile(values, [0, 0.25, 0.5, 0.75, 1])], abs=1e-12
        )
        for name, values in groups.items()
    }


def test_outlier_bounds_use_row_weights_and_ignore_nulls(spark):
    prices = [
        (10.0, 1),
        (11.0, 1),
        (12.0, 2),
        (14.0, 1),
        (20.0, 1),
        (22.0, 1),
        (30.0, 1),
        (None, 50),
    ]
    df = create_local_dataframe(spark, prices, "price double, n int")
    assert compute_outlier_bounds(df, ["price"], F.col("n")) == {
        "price": (-1.375, 33.625)
    }


def test_duplicates_get_consecutive_row_numbers_across_slices_and_chunks(
    spark, monkeypatch
):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 2)
    monkeypatch.setattr(ordering, "COPIES_PER_CHUNK", 3)
    groups = {"a": [1, 2, 2, 2, 2, 2, 2, 2, 3, 4, 4, 4], "b": [5]}
    records = [(key, value) for key, values in groups.items() for value in values]

    numbered_df = ordering.add_row_numbers(
        create_local_dataframe(spark, records, "key string, value int"),
        ["key"],
        ["value"],
    )

    assert collect_sorted_rows(numbered_df) == [
        (key, value, row_number)
        for key in groups
        for row_number, value in enumerate(groups[key], start=1)
    ]


def test_one_hot_indices_are_contiguous_across_slices_and_columns(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 7)
    df = create_local_dataframe(
        spark, [(10 * i, i % 2) for i in range(30)], "item bigint, shop bigint"
    )
    encoded_df = add_indicator_slots(df, {"item": "item_slot", "shop": "shop_slot"})
    assert collect_sorted_rows(encoded_df) == [
        (10 * i, i % 2, i, 30 + i % 2, 32) for i in range(30)
    ]


def test_zero_fill_adds_all_missing_key_combinations(spark):
    df = create_local_dataframe(
        spark,
        [(1, 2013, "a", 5), (2, 2015, "b", 7)],
        "item int, year int, shop string, units bigint",
    )
    units_by_key = {(1, 2013, "a"): 5, (2, 2015, "b"): 7}
    keys = [
        (item, year, shop) for item in (1, 2) for year in (2013, 2015) for shop in "ab"
    ]
    assert collect_sorted_rows(zero_fill(df, ["item"], ["year", "shop"])) == [
        (*key, units_by_key.get(key, 0)) for key in keys
    ]


def test_task_count_scales_to_limit_rows_per_task(spark):
    assert estimate_task_count(spark, 0) == 1
    assert estimate_task_count(spark, 10**12) * MAX_ROWS_PER_TASK >= 10**12


def test_collect_small_raises_instead_of_truncating(spark):
    assert len(collect_small(spark.range(3), "ids", max_rows=3)) == 3
    with pytest.raises(DataError, match="at most 3 ids"):
        collect_small(spark.range(4), "ids", max_rows=3)
