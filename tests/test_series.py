"""Test the time-series jobs against brute-force reference implementations."""

from collections.abc import Callable
from functools import cache

import numpy as np
import pandas as pd
import pytest

from shelfcast.errors import ConfigurationError
from shelfcast.functions.frames import create_local_dataframe
from shelfcast.kernels.correlograms import pacf_least_squares
from shelfcast.kernels.seasons import leave_one_out_errors
from shelfcast.kernels.stl import decompose
from shelfcast.operators.decomposition import Seasonality, decompose_series
from shelfcast.plans import daily, series
from shelfcast.plans.daily_sql import DAILY_CLEAN_THRESHOLD
from shelfcast.plans.inputs_sql import WITH_SALES
from shelfcast.reports.rhythms import decompose_pair_series, evaluate_seasonal_periods
from shelfcast.sources.versioned import read_stored
from tests import brute_force
from tests.compare import assert_matches_pandas, run_sql
from tests.sample_data import TINY_TABLES, write_tables

SHOP, PAIR = ["shop_id"], ["shop_id", "item_id"]

# Per correlogram job: series keys, estimator, maximum lag for n days, and minimum number of days.
CORRELOGRAM_CASES = {
    "shop_acf": (SHOP, brute_force.acf, lambda n: n - 1, 2),
    "shop_pacf_yule_walker": (
        SHOP,
        brute_force.pacf_yule_walker,
        lambda n: 30 * (n // 60),
        60,
    ),
    "shop_pacf_least_squares": (
        SHOP,
        brute_force.pacf_least_squares,
        lambda n: n // 2 - 1,
        4,
    ),
    "pair_acf": (PAIR, brute_force.acf, lambda n: min(30 * (n // 30), n - 1), 30),
    "pair_pacf": (PAIR, brute_force.pacf_yule_walker, lambda n: 30 * (n // 60), 60),
}


def _expected_correlograms(
    sales: pd.DataFrame,
    keys: list[str],
    estimator: Callable,
    max_lag: Callable,
    min_days: int,
) -> pd.DataFrame:
    daily_units = sales.groupby([*keys, "sale_date"]).units.sum()
    return pd.concat(
        [
            estimator(units.to_numpy(float), max_lag(len(units))).assign(
                **dict(zip(keys, key))
            )
            for key, units in daily_units.groupby(keys)
            if len(units) >= min_days and units.nunique() > 1
        ],
        ignore_index=True,
    )


def _concat_acf_pacf(acf: pd.DataFrame, pacf: pd.DataFrame) -> pd.DataFrame:
    return pd.concat(
        [acf.assign(method="acf"), pacf.assign(method="pacf")], ignore_index=True
    )


@pytest.fixture(scope="module")
def sales(awkward_dir) -> pd.DataFrame:
    return run_sql(f"{WITH_SALES} FROM merged", awkward_dir).to_pandas()


@pytest.fixture(scope="module")
def curves(sales) -> Callable[[str], pd.DataFrame]:
    return cache(lambda name: _expected_correlograms(sales, *CORRELOGRAM_CASES[name]))


@pytest.fixture(scope="module")
def shop_parts(sales) -> pd.DataFrame:
    months = range(sales.date_block_num.min(), sales.date_block_num.max())
    decompositions = []
    for shop_id, shop_sales in sales.groupby("shop_id"):
        observed = (
            shop_sales.groupby("date_block_num")
            .units.sum()
            .reindex(months, fill_value=0)
            .to_numpy()
        )
        trend, seasonal = brute_force.stl(observed, robust=False)
        columns = {
            "month_block": months,
            "observed": observed,
            "trend": trend,
            "seasonal": seasonal,
        }
        decompositions.append(
            pd.DataFrame(columns).assign(
                shop_id=shop_id, resid=observed - trend - seasonal
            )
        )
    return pd.concat(decompositions, ignore_index=True)


@pytest.mark.parametrize("name", CORRELOGRAM_CASES)
def test_correlograms_match_brute_force(spark, awkward_dir, curves, name):
    expected = curves(name).rename(columns={"correlation": name.split("_")[1]})
    assert_matches_pandas(
        getattr(series, name)(spark, awkward_dir), expected, tolerance=1e-7
    )


@pytest.mark.parametrize(
    "values",
    [
        [1, 2] * 10,
        list(range(21)),
        [1] * 19 + [5],
        [5] + [1] * 19,
        [3, 1, 4] * 7 + [9],
        [10**6, 10**6 + 1, 10**6] * 4,
    ],
)
def test_rank_deficient_regressions_use_minimum_norm_solution(values):
    units = np.array(values, float)
    max_lag = len(values) // 2 - 1
    expected = brute_force.pacf_least_squares(units, max_lag).correlation
    np.testing.assert_allclose(pacf_least_squares(units, max_lag), expected, atol=1e-6)


def test_shop_top_lags(spark, awkward_dir, curves):
    candidate_lags = _concat_acf_pacf(
        curves("shop_acf").query("lag_days <= 540"), curves("shop_pacf_yule_walker")
    )
    expected = brute_force.top_lags(
        candidate_lags.query("lag_days >= 2"), [*SHOP, "method"], 10
    )
    assert_matches_pandas(series.shop_top_lags(spark, awkward_dir), expected)


def test_pair_top_lags(spark, awkward_dir, curves):
    candidate_lags = _concat_acf_pacf(curves("pair_acf"), curves("pair_pacf")).query(
        "lag_days > 0"
    )
    assert_matches_pandas(
        series.pair_top_lags(spark, awkward_dir),
        brute_force.top_lags(candidate_lags, [*PAIR, "method"], 10),
    )


def test_significant_lags(spark, awkward_dir, curves):
    lags = _concat_acf_pacf(curves("shop_acf"), curves("shop_pacf_yule_walker"))
    assert_matches_pandas(
        series.shop_significant_lags(spark, awkward_dir),
        lags.query("0 < band < abs(correlation)"),
    )


def test_lag_study_on_cleaned_daily_sales(spark, awkward_dir):
    daily_sales = (
        run_sql(DAILY_CLEAN_THRESHOLD, awkward_dir)
        .to_pandas()
        .rename(columns={"item_cnt_day": "units"})
    )
    acf = _expected_correlograms(daily_sales, SHOP, brute_force.acf, lambda n: n - 1, 4)
    lags = _concat_acf_pacf(
        acf,
        _expected_correlograms(
            daily_sales, *CORRELOGRAM_CASES["shop_pacf_least_squares"]
        ),
    )
    assert_matches_pandas(
        daily.daily_lag_study(spark, awkward_dir),
        brute_force.top_lags(lags, [*SHOP, "method"], 12),
        1e-7,
    )


def test_lag_consensus(spark, awkward_dir, sales, curves, tmp_path):
    top_lags = brute_force.top_lags(
        _concat_acf_pacf(curves("shop_acf"), curves("shop_pacf_least_squares")),
        [*SHOP, "method"],
        12,
    )
    correlations_by_lag = top_lags.correlation.clip(-1, 1).groupby(
        [top_lags.method, top_lags.lag_days]
    )
    lag_index = pd.MultiIndex.from_product(
        [["acf", "pacf"], range(600)], names=["method", "lag_days"]
    )
    expected = (
        correlations_by_lag.agg(n_shops="size", mean_correlation="mean")
        .reindex(lag_index)
        .fillna({"n_shops": 0})
    )

    consensus_df = series.lag_consensus(spark, awkward_dir, output_dir=tmp_path)

    expected["shop_share"] = expected.n_shops / sales.shop_id.nunique()
    assert_matches_pandas(consensus_df, expected.reset_index(), 1e-7)
    assert_matches_pandas(read_stored(spark, tmp_path / "shop_lags"), top_lags, 1e-7)


def test_shop_stl_matches_brute_force(spark, awkward_dir, shop_parts):
    assert_matches_pandas(
        series.shop_stl(spark, awkward_dir), shop_parts, tolerance=1e-4
    )


def test_true_period_usually_ranks_first_and_noise_has_no_seasonality(spark):
    rng = np.random.default_rng(1)
    true_periods = dict(enumerate([1, 2, 4, 12] * 25, start=100))
    months = np.arange(34)
    rows = [
        (shop_id, int(month), int(units))
        for shop_id, period in true_periods.items()
        for month, units in zip(
            months,
            rng.normal(500 + 3 * months + 30 * np.cos(2 * np.pi * months / period), 10),
        )
    ]
    sales_df = create_local_dataframe(
        spark, rows, "shop_id bigint, date_block_num int, item_cnt_day bigint"
    )

    scores = (
        evaluate_seasonal_periods(sales_df, [2, 4, 12])
        .toPandas()
        .assign(planted=lambda df: df.shop_id.map(true_periods))
    )

    top_ranked = scores.query("place == 1 and planted > 1")
    assert (top_ranked.period == top_ranked.planted).groupby(
        top_ranked.planted
    ).mean().min() >= 0.7
    assert scores.query("period == planted").seasonal_strength.min() > 0.4
    assert (
        scores.query("planted == 1").groupby("period").seasonal_strength.mean().max()
        < 0.05
    )


def test_leave_one_out_errors_match_explicit_refits():
    observed = np.random.default_rng(2).poisson(20, 12).astype(float)
    design = np.column_stack([np.arange(12), np.eye(4)[np.arange(12) % 4]])
    fits = (
        np.linalg.lstsq(np.delete(design, month, 0), np.delete(observed, month))[0]
        for month in range(12)
    )
    expected = np.mean(
        [(observed[month] - design[month] @ fit) ** 2 for month, fit in enumerate(fits)]
    )
    assert leave_one_out_errors(observed[None], 4)[0] == pytest.approx([expected])


def test_series_shorter_than_two_periods_are_not_decomposed(spark, tmp_path):
    assert series.shop_stl(spark, write_tables(tmp_path, TINY_TABLES)).isEmpty()
    with pytest.raises(ConfigurationError):
        Seasonality(seasonal_window=6)


def test_robust_stl_assigns_spike_to_residual():
    months = np.arange(40)
    true_trend = 50 + 0.5 * months
    true_seasonal = np.tile([6.0, -2.0, -5.0, 1.0], 10)
    observed = (
        true_trend
        + true_seasonal
        + np.random.default_rng(3).uniform(-1, 1, 40)
        + 40 * (months == 17)
    )

    trend, seasonal, weights = (
        output[0] for output in decompose(observed[None], 4, 7, robust=True)
    )

    np.testing.assert_allclose(
        [trend, seasonal], brute_force.stl(observed, robust=True), atol=1e-6
    )
    np.testing.assert_allclose([trend, seasonal], [true_trend, true_seasonal], atol=1.5)
    assert weights[17] == 0


@pytest.mark.parametrize("n_months", [8, 11, 16])
def test_large_spike_in_short_series_is_not_treated_as_seasonality(n_months):
    baseline = np.random.default_rng(4).integers(2, 7, n_months)
    single_spike_series = baseline + 500 * np.eye(n_months)
    trend, seasonal, _ = decompose(single_spike_series, 4, 7, robust=True)
    assert np.diag(single_spike_series - trend - seasonal) == pytest.approx(500, abs=10)


@pytest.mark.parametrize("n_active", [8, 12, 16, 34])
def test_two_spikes_stay_in_residual_regardless_of_active_month_count(n_active):
    rng = np.random.default_rng(n_active)
    spikes = 500 * rng.permuted(np.tile(np.arange(n_active) < 2, (200, 1)), axis=1)
    spikes, baseline = np.pad(
        [spikes, rng.poisson(3, spikes.shape)], ((0, 0), (0, 0), (34 - n_active, 0))
    )
    trend, seasonal, _ = decompose(baseline + spikes * 1.0, 4, 7, robust=True)
    assert (baseline + spikes - trend - seasonal)[spikes > 0].mean() == pytest.approx(
        500, rel=0.02
    )


def test_sparse_short_lived_and_spiky_pairs_match_brute_force(spark):
    units = np.zeros((6, 20), int)
    units[0] = np.random.default_rng(5).poisson(9, 20) + 300 * np.isin(
        np.arange(20), [6, 13]
    )
    units[1, [2, 9, 15]] = [1, 2, 1]
    units[2, 13:] = [1, 2, 3, 4, 5, 6, 500]
    units[3, 5:12] = [14, 12, 9, 7, 4, 2, 1]
    units[4:, 7] = 80
    rows = [
        (5, item, month, int(units_sold))
        for (item, month), units_sold in np.ndenumerate(units)
        if units_sold
    ]
    sales_df = create_local_dataframe(
        spark,
        rows,
        "shop_id bigint, item_id bigint, date_block_num int, item_cnt_day bigint",
    )

    actual = (
        decompose_pair_series(sales_df, Seasonality(robust=True))
        .toPandas()
        .pivot(index="item_id", columns="month_block")
    )

    expected = np.array([brute_force.stl(observed, robust=True) for observed in units])
    np.testing.assert_allclose(
        [actual.trend, actual.seasonal], expected.swapaxes(0, 1), atol=1e-4
    )
    assert actual.resid.to_numpy()[units > 50] == pytest.approx(
        [300, 300, 493, 80, 80], rel=0.05
    )
    assert actual.trend.loc[3].max() > 5


def test_every_pair_is_decomposed_over_all_months(spark, awkward_dir, sales, tmp_path):
    months = range(sales.date_block_num.min(), sales.date_block_num.max() + 1)
    totals = sales.groupby([*PAIR, "date_block_num"]).units.sum().clip(0)
    expected = (
        totals.unstack()
        .reindex(columns=months)
        .fillna(0)
        .rename_axis(columns="month_block")
        .stack()
    )

    components_df = series.pair_stl_robust(spark, awkward_dir).where(
        "abs(observed - trend - seasonal - resid) < 1e-6"
    )

    assert_matches_pandas(
        components_df.select(*PAIR, "month_block", "observed"),
        expected.rename("observed").reset_index(),
    )
    assert (
        series.pair_stl_robust(spark, write_tables(tmp_path, TINY_TABLES)).count()
        == 4 * 3
    )


def test_identical_series_are_adjacent_in_output(spark):
    sales_df = spark.range(0, 60, 1, 1).selectExpr(
        "id", "0 AS first_month", "array_repeat(id % 3, 8) AS observed"
    )
    rows = decompose_series(sales_df, ["id"], Seasonality(robust=True)).collect()

    assert sorted((row.id, row.observed) for row in rows) == [
        (i, i % 3) for i in range(60) for _ in range(8)
    ]
    assert np.count_nonzero(np.diff([row.observed for row in rows])) == 2
