"""Test feature table configuration and the reuse of stored tables."""

import gzip
import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfcast.errors import ConfigurationError
from shelfcast.features import store as feature_store
from shelfcast.features.base import City, NewItem
from shelfcast.features.daily import DailyTableConfig
from shelfcast.features.monthly import (
    MonthCategoryAverages,
    MonthLags,
    MonthlyTableConfig,
)
from shelfcast.features.store import FeatureStore, TableRequest
from shelfcast.functions.frames import create_local_dataframe
from shelfcast.models.dataset import SplitMonths
from shelfcast.plans import daily, monthly
from shelfcast.sources.versioned import VersionedTable, read_stored
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.sample_data import TINY_TABLES, write_tables

REQUEST = TableRequest(
    [City(), MonthLags(x={"lags": (1, 2)})], {"first_month": 2}, ["a", "b"], ["month"]
)


@pytest.fixture
def rows(spark):
    return create_local_dataframe(
        spark, [(1, 2, 1, 0), (3, 4, 0, 1)], "a int, b int, month_1 int, month_2 int"
    ).coalesce(1)


@pytest.fixture
def filled_store(spark, tmp_path, rows):
    store = FeatureStore(spark, tmp_path)
    assert not store.serve(REQUEST, lambda: rows).reused
    return store


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        ({"features": [{"name": "weather"}]}, "Unknown feature"),
        (
            {
                "features": [
                    {"name": "category_sales", "parameters": {"levels": ["planet"]}}
                ]
            },
            "Unknown level",
        ),
        (
            {"features": [{"name": "category_sales"}, {"name": "city"}]},
            "needs .'city_id'",
        ),
        (
            {
                "features": [
                    {"name": "lags", "parameters": {"item_revenue": {"lags": [1]}}}
                ]
            },
            "needs .'item_revenue'",
        ),
        ({"features": [{"name": "city"}, {"name": "city"}]}, "already exists"),
        (
            {"features": [{"name": "city", "parameters": {"radius": 1}}]},
            "Bad parameters",
        ),
        ({"drop_columns": ["item_sales"]}, "cannot do without"),
    ],
)
def test_rejects_invalid_config_without_reading_data(settings, complaint):
    with pytest.raises(ConfigurationError, match=complaint):
        MonthlyTableConfig.from_dict(settings)


def test_subset_request_reuses_stored_table_and_returns_only_requested_columns(
    filled_store,
):
    subset = replace(
        REQUEST,
        features=[MonthLags(x={"lags": [1, 2], "fill_value": 0})],
        columns=["b"],
        encoded=[],
    )
    result = filled_store.serve(
        subset, lambda: pytest.fail("The table was built again")
    )
    assert result.reused
    assert collect_sorted_rows(result.rows) == [(2,), (4,)]


@pytest.mark.parametrize(
    "change",
    [
        {"features": [NewItem()]},
        {"features": [MonthLags(x={"lags": [1]})]},
        {"scope": {"first_month": 3}},
        {"columns": ["c"]},
        {"encoded": ["b"]},
    ],
)
def test_request_not_covered_by_manifest_requires_rebuild(filled_store, change):
    assert not replace(REQUEST, **change).is_covered_by(filled_store.table.manifest())


@pytest.mark.parametrize(
    "damage",
    ["cut manifest", "no manifest", "wrong count", "no data", "cut data", "old code"],
)
def test_rebuilds_corrupt_or_stale_table(
    filled_store, rows, tmp_path, monkeypatch, damage
):
    # Simulate the selected failure mode.
    table = filled_store.table
    manifest_path, (data_file,) = tmp_path / table.manifest_file(), tmp_path.glob(
        "data/*/*.parquet"
    )
    wrong_count_manifest = json.loads(manifest_path.read_text()) | {"rows_written": 3}
    {
        "cut manifest": lambda: manifest_path.write_text("{"),
        "no manifest": manifest_path.unlink,
        "wrong count": lambda: table.folder.write_json(
            table.manifest_file(), wrong_count_manifest
        ),
        "no data": data_file.unlink,
        "cut data": lambda: data_file.write_bytes(b"PAR1"),
        "old code": lambda: monkeypatch.setattr(
            feature_store, "FEATURE_CODE_VERSION", -1
        ),
    }[damage]()

    result = filled_store.serve(REQUEST, lambda: rows)

    assert not result.reused
    assert collect_sorted_rows(result.rows) == collect_sorted_rows(rows)


def test_table_with_nulls_is_not_published(filled_store, rows):
    with pytest.raises(PySparkException, match="Null in a feature table"):
        filled_store.serve(
            REQUEST, lambda: rows.withColumn("b", F.nullif("b", F.lit(4))), rebuild=True
        )
    assert collect_sorted_rows(filled_store.table.read()) == collect_sorted_rows(rows)


def test_monthly_table_is_written_with_reports_and_reused_without_source_data(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "data", TINY_TABLES)
    output_dir = tmp_path / "out"
    config = MonthlyTableConfig(
        features=[
            City(),
            MonthCategoryAverages(["city"]),
            MonthLags(item_sales={"lags": [2], "fill_value": -1}),
        ],
        categorical=["shop_id", "item_category_id"],
    )

    features_df = monthly.monthly_feature_table(spark, data_dir, config, output_dir)

    assert features_df.columns[-4:] == [
        "shop_id_5",
        "shop_id_6",
        "item_category_id_40",
        "item_category_id_55",
    ]
    assert collect_sorted_rows(
        features_df,
        "date_block_num",
        "shop_id_6",
        "item_id",
        "category_city_average_item_price",
    ) == [
        (2, 0, 100, 11),
        (2, 0, 101, 11),
        (2, 1, 100, 6),
        (2, 1, 101, 6),
    ]
    monthly.monthly_feature_table(spark, data_dir, config, output_dir)
    (csv_export,) = (output_dir / "monthly_features_csv").iterdir()
    assert_same_rows(
        spark.read.csv(str(csv_export), features_df.schema, header=True), features_df
    )
    manifest = VersionedTable(spark, output_dir / "monthly_features").manifest()
    assert (manifest.rows_written, manifest.properties["features"]) == (
        4,
        config.to_dict()["features"],
    )
    assert json.loads((output_dir / "cities_without_coordinates.json").read_text()) == {
        "ясногорье": [6]
    }
    assert read_stored(spark, output_dir / "rejected_sales").isEmpty()

    Path(data_dir, "daily_sales.parquet").unlink()
    assert collect_sorted_rows(
        monthly.prepare_monthly_features(spark, data_dir, config, output_dir)
    ) == [("reused", 4, 5)]


def test_daily_splits_respect_parameters_and_lags_cross_split_boundaries(
    spark, tmp_path
):
    lags = {
        "name": "daily_lags",
        "parameters": {"columns": ["item_cnt_day"], "lags": [32], "fill_value": -1},
    }
    flags = [
        {"name": name} for name in ("time", "is_new_item", "is_first_shop_transaction")
    ]
    config = DailyTableConfig.from_dict({"features": [*flags, lags]})
    data_dir = write_tables(tmp_path / "data", TINY_TABLES)

    daily.daily_dataset_splits(
        spark,
        data_dir,
        date(2013, 1, 5),
        ["item_price"],
        SplitMonths(1, 2),
        config,
        tmp_path,
    )

    train, validation, test = (
        read_stored(spark, tmp_path / split)
        for split in ("train", "validation", "test")
    )
    assert "item_price" not in train.columns
    assert collect_sorted_rows(
        train, "day_of_month", "is_new_item", "is_first_shop_transaction"
    ) == [(5, 1, 1), (9, 0, 1)]
    assert collect_sorted_rows(
        validation, "item_id", "item_cnt_day", "item_cnt_day_lag_32"
    ) == [(100, 1, 3), (102, 2, -1)]
    assert test.count() == 2


def test_csv_export_is_compressed_and_contains_all_rows(spark, awkward_dir, tmp_path):
    features_df = monthly.monthly_feature_table(spark, awkward_dir, output_dir=tmp_path)
    compressed = [
        file.read_bytes() for file in tmp_path.glob("monthly_features_csv/*/part-*")
    ]
    decompressed = list(map(gzip.decompress, compressed))

    assert (
        sum(len(part.splitlines()) - 1 for part in decompressed)
        == features_df.count()
        > 0
    )
    assert 4 * sum(map(len, compressed)) < sum(map(len, decompressed))
