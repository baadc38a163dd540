"""Test the query plan properties that the jobs rely on at scale."""

import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from shelfcast import session
from shelfcast.features.base import FeatureInputs, apply_features
from shelfcast.features.daily import DailyTableConfig
from shelfcast.features.monthly import MonthlyTableConfig, build_monthly_table
from shelfcast.operators.cleaning import clean_daily_sales
from shelfcast.operators.corrections import get_latest_records
from shelfcast.operators.history import DAY, MONTH, PAIR_GROUP, Lag, add_lags
from shelfcast.operators.peers import (
    PeerAverage,
    add_peer_averages,
    add_peer_averages_by_pair,
)
from shelfcast.operators.validation import (
    describe_items,
    keep_listed,
    rejected_sales,
    filter_valid_sales,
)
from shelfcast.plans import JOBS, daily, explore, ingest, monthly, monthly_sql, updates
from shelfcast.plans.inputs import read_grid, read_sales
from shelfcast.reports.audits import profile_columns
from shelfcast.reports.trade import aggregate_monthly_sales
from shelfcast.session import SQL_DEFAULTS, apply_sql_defaults
from shelfcast.sources.staging import BROADCAST_BYTES_SETTING, BROADCAST_ROWS_SETTING
from shelfcast.sources.tables import CATALOG_TABLES, read_catalog, read_table
from shelfcast.streaming.jobs import stream_sales_load
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.sample_data import HOT_ITEM, make_edge_case_tables, write_table

NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_ROWS_SETTING: "0",
    BROADCAST_BYTES_SETTING: "0",
}
LOW_SKEW_THRESHOLDS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "10",
}


def _get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dense_grid_is_sorted_once_and_never_shuffled(spark, awkward_dir, tmp_path):
    grid = read_grid(spark, awkward_dir)
    inputs = FeatureInputs(MONTH, grid.trading, awkward_dir, tmp_path)
    plan_after_explode, _ = _get_physical_plan(
        build_monthly_table(grid.rows, MonthlyTableConfig(), inputs)
    ).split("explode(shop_ids")
    assert plan_after_explode.count("Sort [") == 1
    assert "Exchange hashpartitioning" not in plan_after_explode


def test_daily_averages_and_lags_share_one_shuffle(
    spark, awkward_dir, tmp_path, spark_settings
):
    spark_settings(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", BROADCAST_BYTES_SETTING: "0"}
    )
    daily_df = clean_daily_sales(
        read_sales(spark, awkward_dir), read_catalog(spark, awkward_dir)
    )
    config = DailyTableConfig()
    features_df = apply_features(
        daily_df.localCheckpoint(),
        config.features,
        FeatureInputs(DAY, daily_df, awkward_dir, tmp_path),
    )
    plan_after_scan = _get_physical_plan(features_df).split("Scan ExistingRDD")[0]
    assert plan_after_scan.count("Exchange hashpartitioning") == 1
    assert features_df.columns == config.columns


def test_slicing_large_category_preserves_averages_and_lags(spark, monkeypatch):
    monkeypatch.setattr("shelfcast.operators.peers.ROWS_PER_SLICE", 50)
    columns = (
        "id % 5 AS day",
        "id DIV 5 AS item_id",
        "1L AS shop_id",
        "IF(id < 200, 1L, NULL) AS item_category_id",
    )
    df = spark.range(210).selectExpr(*columns, "IF(id % 5 = 3, NULL, id) AS units")
    averages = [PeerAverage("usual", "units", "shop")]
    lags = [Lag("usual", 1), Lag("units", 2)]

    sliced_df = add_lags(add_peer_averages_by_pair(df, "day", averages), "day", lags)

    assert len(set(collect_sorted_rows(sliced_df, PAIR_GROUP))) == 4
    assert_same_rows(
        sliced_df.drop(PAIR_GROUP),
        add_lags(add_peer_averages(df, "day", averages), "day", lags),
    )


def test_small_catalog_join_does_not_shuffle_sales(spark, sample_dir):
    raw_df = read_table(spark, sample_dir, "daily_sales")
    catalog = read_catalog(spark, sample_dir)
    for join_fn in (keep_listed, describe_items, rejected_sales):
        assert "Exchange hashpartitioning" not in _get_physical_plan(
            join_fn(raw_df, catalog)
        )


def test_quarantine_does_not_shuffle_sales_when_catalog_is_too_large_to_broadcast(
    spark, sample_dir, spark_settings
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    catalog = read_catalog(spark, sample_dir)
    hinted_catalog = replace(catalog, shops=catalog.shops.hint("broadcast"))
    assert "Exchange hashpart" not in _get_physical_plan(
        rejected_sales(read_table(spark, sample_dir, "daily_sales"), hinted_catalog)
    )


def test_hot_item_triggers_skew_join_with_large_catalog(
    spark, awkward_dir, spark_settings
):
    spark_settings(NO_BROADCAST_SETTINGS | LOW_SKEW_THRESHOLDS)
    matched_df = keep_listed(
        read_sales(spark, awkward_dir).repartition(4), read_catalog(spark, awkward_dir)
    )
    matched_df.collect()
    assert re.search(
        r"SortMergeJoin\(skew=true\) \[item_id", _get_physical_plan(matched_df)
    )


def test_streaming_load_splits_hot_item_across_tasks(spark, tmp_path, spark_settings):
    spark_settings(
        NO_BROADCAST_SETTINGS
        | LOW_SKEW_THRESHOLDS
        | {"spark.sql.files.minPartitionNum": "4"}
    )
    tables = make_edge_case_tables()
    input_dir = tmp_path / "inbox"
    for name in CATALOG_TABLES:
        write_table(input_dir / f"{name}.parquet", name, tables[name])
    for i in range(4):
        write_table(
            input_dir / "daily_sales.parquet" / f"{i}.parquet",
            "daily_sales",
            tables["daily_sales"][i::4],
        )
    loaded_df = stream_sales_load(spark, str(input_dir), tmp_path / "result")
    assert (
        loaded_df.filter(loaded_df.item_id == HOT_ITEM)
        .select("_metadata.file_name")
        .distinct()
        .count()
        > 1
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(320, True), (319, False)])
def test_peer_averages_are_broadcast_up_to_byte_threshold(
    spark, spark_settings, limit, is_broadcast
):
    spark_settings(NO_BROADCAST_SETTINGS | {BROADCAST_BYTES_SETTING: str(limit)})
    df = spark.range(20).selectExpr(
        "id % 10 AS day", "1L AS item_category_id", "id AS units"
    )
    result_df = add_peer_averages(df, "day", [PeerAverage("usual", "units", "company")])
    assert ("Broadcast" in _get_physical_plan(result_df)) == is_broadcast
    assert [row.usual - row.day for row in result_df.collect()] == [5] * 20


@pytest.mark.parametrize("name", ["grid_lag_features", "grid_sparse_one_hot"])
def test_grid_jobs_do_not_require_broadcast(spark, awkward_dir, spark_settings, name):
    spark_settings(NO_BROADCAST_SETTINGS)
    result_df = getattr(monthly, name)(spark, awkward_dir)
    assert "Broadcast" not in _get_physical_plan(result_df)
    assert_same_rows(
        result_df, run_sql(getattr(monthly_sql, name.upper()), awkward_dir)
    )


def test_price_filter_is_pushed_down_and_dates_are_parsed_once(
    spark, awkward_dir, spark_settings
):
    spark_settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = _get_physical_plan(monthly.monthly_clean(spark, awkward_dir))
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(item_price", plan)
    assert plan.count("concat_ws(") == 1


def test_profiling_scans_each_column_once_without_expand(spark, awkward_dir):
    sales_df = read_table(spark, awkward_dir, "daily_sales")
    plan = _get_physical_plan(profile_columns(sales_df))
    assert re.findall(r"ReadSchema: struct<(\w+):\w+>", plan) == sales_df.columns
    assert "Expand" not in plan


def test_top_items_per_shop_applies_window_group_limit_before_shuffle(
    spark, awkward_dir
):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial",
        _get_physical_plan(explore.top_items_per_shop(spark, awkward_dir)),
    )


def test_user_config_overrides_sql_defaults(spark, spark_settings):
    spark_settings({"spark.sql.files.openCostInBytes": "4m"})
    actual = {name: apply_sql_defaults(spark).conf.get(name) for name in SQL_DEFAULTS}
    assert actual == SQL_DEFAULTS | {"spark.sql.files.openCostInBytes": "4m"}


def test_shuffle_partitions_scale_with_input_size_unless_overridden(
    spark, awkward_dir, spark_settings, monkeypatch
):
    def get_partition_count() -> int:
        plan = _get_physical_plan(daily.daily_clean_threshold(spark, awkward_dir))
        return int(re.search(r"hashpartitioning\(sale_date[^)]*, (\d+)\)", plan)[1])

    with monkeypatch.context() as patched:
        patched.setattr(session, "INPUT_BYTES_PER_PARTITION", 100)
        assert (
            get_partition_count()
            == Path(awkward_dir, "daily_sales.parquet").stat().st_size // 100
            > 3
        )
    assert get_partition_count() == 3
    spark_settings({"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "5"})
    assert get_partition_count() == 5


def test_large_file_is_split_into_bounded_input_partitions(
    spark, tmp_path, spark_settings
):
    spark_settings({"spark.sql.files.minPartitionNum": "1"})
    path = str(tmp_path / "large")
    spark.range(0, 2_500_000, 1, 1).selectExpr("xxhash64(id)").write.option(
        "parquet.block.size", 2**20
    ).parquet(path)
    rows_per_task_df = (
        spark.read.parquet(path)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(row["count"] for row in rows_per_task_df.collect()) < 1_250_000


@pytest.mark.parametrize(
    "name",
    [
        "daily_clean_threshold",
        "pair_price_units_corr",
        ingest.sales_load.__name__,
        "explore_monthly_table",
        updates.daily_sales_upsert.__name__,
    ],
)
def test_job_returns_same_rows_with_more_shuffle_partitions(
    spark, awkward_dir, monkeypatch, name
):
    with monkeypatch.context() as patched:
        n_bytes = Path(awkward_dir, "daily_sales.parquet").stat().st_size
        patched.setattr(session, "INPUT_BYTES_PER_PARTITION", n_bytes // 7)
        result_df = JOBS[name](spark, awkward_dir).localCheckpoint()
        assert (
            spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
            == "7"
        )
    assert_same_rows(result_df, JOBS[name](spark, awkward_dir))


def _get_scan_stage_plan(df: DataFrame) -> str:
    """Return the part of the physical plan between the sales scan and the first shuffle."""
    return (
        _get_physical_plan(df)
        .split("FileScan")[0]
        .rsplit("Exchange hashpartitioning", 1)[1]
    )


def test_daily_sales_are_aggregated_only_after_shuffle(spark, awkward_dir):
    assert "Aggregate" not in _get_scan_stage_plan(
        daily.daily_clean_threshold(spark, awkward_dir)
    )


def test_feed_records_are_sorted_only_after_shuffle(spark, awkward_dir):
    latest_df = get_latest_records(
        filter_valid_sales(read_table(spark, awkward_dir, "sales_feed"))
    )
    assert not re.search("Sort|Aggregate", _get_scan_stage_plan(latest_df))


def test_single_shuffle_precedes_both_pair_aggregations(spark, awkward_dir):
    correlations_df = explore.pair_price_units_corr(spark, awkward_dir)
    assert _get_physical_plan(correlations_df).count(
        "Exchange"
    ) == 1 and "Aggregate" not in _get_scan_stage_plan(correlations_df)


def test_monthly_sales_are_aggregated_only_after_shuffle(spark, awkward_dir):
    monthly_df = aggregate_monthly_sales(read_sales(spark, awkward_dir))
    assert _get_physical_plan(monthly_df).count(
        "Exchange"
    ) == 1 and "Aggregate" not in _get_scan_stage_plan(monthly_df)


def test_short_lags_avoid_range_frame_with_identical_results(spark):
    columns = (
        "INT(id % 9) AS day",
        "id DIV 9 AS item_id",
        "1L AS shop_id",
        "NULLIF(id % 11, 3) AS units",
    )
    df = spark.range(270).filter("hash(id) % 3 != 0").selectExpr(*columns)
    short_lags = [Lag("units", 1), Lag("units", 3, fill_value=-1)]
    long_lag = Lag("units", 400)

    lagged_df = add_lags(df, "day", short_lags)

    assert (
        "RangeFrame" not in _get_physical_plan(lagged_df)
        and _get_physical_plan(lagged_df).count("Window [") == 1
    )
    assert_same_rows(
        lagged_df, add_lags(df, "day", [*short_lags, long_lag]).drop(long_lag.name)
    )


def test_large_catalog_uses_shuffled_hash_join_without_sorting_sales(
    spark, awkward_dir, spark_settings
):
    broadcast_result_df = ingest.sales_load(spark, awkward_dir).localCheckpoint()
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    loaded_df = ingest.sales_load(spark, awkward_dir)
    assert "ShuffledHashJoin [item_id" in _get_physical_plan(
        loaded_df
    ) and "Sort [item_id" not in _get_physical_plan(loaded_df)
    assert_same_rows(loaded_df, broadcast_result_df)


def test_prepartitioned_pairs_are_sorted_by_item_first_without_extra_shuffle(spark):
    df = spark.range(20).selectExpr(
        "id AS day", "id % 4 AS item_id", "id % 3 AS shop_id", f"id % 2 AS {PAIR_GROUP}"
    )
    plan = _get_physical_plan(
        add_lags(df.repartition(PAIR_GROUP), "day", [Lag("day", 12)])
    )
    assert "Sort [item_id" in plan and plan.count("Exchange") == 1
