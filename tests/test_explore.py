"""Test that approximations stay within their error bounds and the combined report matches the individual jobs."""

import re
from datetime import date

import numpy as np
import pandas as pd
import pytest

from shelfcast.plans import explore, explore_sql, ingest_sql, series, series_sql
from shelfcast.plans.inputs_sql import WITH_SALES, YEAR
from shelfcast.sources.versioned import read_stored
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.sample_data import (
    TINY_TABLES,
    make_edge_case_tables,
    make_sale,
    write_tables,
)


@pytest.fixture(scope="module")
def varied_dir(tmp_path_factory) -> str:
    """Write the edge-case tables with enough extra items and prices to force the sketches to approximate."""
    rng = np.random.default_rng(0)
    extra_sales = zip(
        rng.integers(0, 3, 60_000),
        rng.integers(0, 40_000, 60_000),
        rng.lognormal(5, 1, 60_000),
    )
    tables = make_edge_case_tables()
    tables["daily_sales"] += [
        make_sale(date(2013 + i % 2, 5, 1), *row, 1.0)
        for i, row in enumerate(extra_sales)
    ]
    return write_tables(tmp_path_factory.mktemp("varied"), tables)


@pytest.fixture(scope="module")
def sales(varied_dir) -> pd.DataFrame:
    return run_sql(
        f"{WITH_SALES} SELECT *, {YEAR} AS sale_year FROM merged", varied_dir
    ).to_pandas()


def _is_within_rank_tolerance(
    prices: pd.Series, estimate: float, quantile: float, tolerance: float
) -> bool:
    below = (prices < estimate).sum()
    at_or_below = (prices <= estimate).sum()
    return (
        below <= (quantile + tolerance) * len(prices) + 1
        and at_or_below >= (quantile - tolerance) * len(prices) - 1
    )


def test_approx_iqr_fences_are_within_tolerance(spark, varied_dir, sales):
    prices = sales.query("0 < units < 1000").item_price
    (actual,) = explore.approx_iqr_fences(spark, varied_dir).collect()
    margin = 1.5 * (actual.q3 - actual.q1)

    assert _is_within_rank_tolerance(
        prices, actual.q1, 0.25, 0.001
    ) and _is_within_rank_tolerance(prices, actual.q3, 0.75, 0.001)
    assert (actual.fence_low, actual.fence_high) == (
        actual.q1 - margin,
        actual.q3 + margin,
    )
    assert (actual.n_rows, actual.kept_rows) == (
        len(prices),
        prices.between(actual.fence_low, actual.fence_high).sum(),
    )


def test_approx_iqr_fences_are_null_without_sales(spark, tmp_path):
    assert collect_sorted_rows(
        explore.approx_iqr_fences(spark, write_tables(tmp_path, {}))
    ) == [(0, None, None, None, None, 0)]


def test_approx_quartiles_are_within_tolerance(spark, varied_dir, sales):
    groups = sales.groupby(["shop_id", "date_block_num"]).item_price
    actual = explore.approx_shop_price_quartiles(spark, varied_dir).collect()

    assert len(actual) == groups.ngroups
    for shop_id, month, n_rows, *quartiles in actual:
        prices = groups.get_group((shop_id, month))
        assert n_rows == len(prices)
        assert [prices.min(), *quartiles, prices.max()] == sorted(
            [prices.min(), *quartiles, prices.max()]
        )
        assert all(
            _is_within_rank_tolerance(prices, value, quantile, 0.01)
            for value, quantile in zip(quartiles, (0.25, 0.5, 0.75))
        )


def test_approx_distinct_item_counts_are_within_tolerance(spark, varied_dir):
    statement = f"""{WITH_SALES}
        SELECT shop_id, sale_year, count(*) AS n_rows, count(DISTINCT item_id) AS n_items
        FROM (SELECT *, {YEAR} AS sale_year FROM merged) GROUP BY CUBE (shop_id, sale_year)
    """
    expected = {
        (row["shop_id"], row["sale_year"]): row
        for row in run_sql(statement, varied_dir).to_pylist()
    }
    actual = explore.approx_distinct_items(spark, varied_dir).collect()

    assert len(actual) == len(expected)
    for grain, shop_id, year, n_rows, n_items in actual:
        assert (shop_id is not None, year is not None) == (
            "shop" in grain,
            "year" in grain,
        )
        assert n_rows == expected[shop_id, year]["n_rows"]
        assert n_items == pytest.approx(
            expected[shop_id, year]["n_items"], rel=0.05, abs=2
        )


def test_lookup_window_includes_start_date_and_excludes_end_date(spark, tmp_path):
    data_dir = write_tables(tmp_path, TINY_TABLES)
    start_date = date(2013, 1, 2)
    top_pairs_df = explore.sales_window_lookup(spark, data_dir, start_date, n_days=7)
    assert collect_sorted_rows(top_pairs_df) == [
        (5, 1, 100, start_date, 10, 2),
        (5, 2, 100, start_date, 14, 1),
    ]
    selected_pairs_df = explore.sales_window_lookup(
        spark, data_dir, start_date, n_days=8, pairs=[(6, 100)]
    )
    assert collect_sorted_rows(selected_pairs_df) == [
        (6, 1, 100, date(2013, 1, 9), 12, 3)
    ]


def test_combined_report_overwrites_previous_run_and_matches_individual_jobs(
    spark, awkward_dir, tmp_path
):
    previous_report = explore.explore_report(
        spark, write_tables(tmp_path / "no_sales", {}), output_dir=tmp_path
    )
    assert ("twin_transactions", 0, 8) in collect_sorted_rows(previous_report)

    table_shapes = collect_sorted_rows(
        explore.explore_report(spark, awkward_dir, output_dir=tmp_path)
    )

    statements = vars(explore_sql) | vars(ingest_sql) | vars(series_sql)
    assert len(table_shapes) == 20
    for name, n_rows, n_columns in table_shapes:
        if name == "shop_top_lags":
            expected = series.shop_top_lags(spark, awkward_dir).toArrow()
        else:
            expected = run_sql(statements[name.upper()], awkward_dir)
        assert (n_rows, n_columns) == expected.shape
        assert_same_rows(read_stored(spark, tmp_path / name), expected, tolerance=1e-7)


@pytest.mark.parametrize("name", ["new_items_by_month", "shop_first_sales_by_month"])
def test_first_sale_queries_apply_window_group_limit_before_shuffle(
    spark, awkward_dir, name
):
    first_sales_df = getattr(explore, name)(spark, awkward_dir)
    assert re.search(
        r"WindowGroupLimit .* 1, Partial",
        first_sales_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert_same_rows(
        first_sales_df, run_sql(getattr(explore_sql, name.upper()), awkward_dir)
    )


def test_duplicate_transaction_query_uses_single_shuffle(spark, awkward_dir):
    duplicates_df = explore.twin_transactions(spark, awkward_dir)
    assert (
        duplicates_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    assert_same_rows(duplicates_df, run_sql(explore_sql.TWIN_TRANSACTIONS, awkward_dir))
