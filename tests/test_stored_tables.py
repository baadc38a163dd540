"""Tests for crash consistency of stored tables and idempotency of the update jobs."""

from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfcast.errors import ConfigurationError, DataError
from shelfcast.functions.frames import create_local_dataframe
from shelfcast.operators.corrections import monthly_totals
from shelfcast.plans import updates, updates_sql
from shelfcast.plans.inputs import read_grid
from shelfcast.sources import keyed
from shelfcast.sources.files import Folder
from shelfcast.sources.staging import counting
from shelfcast.sources.tables import read_table
from shelfcast.sources.versioned import VersionedTable, read_stored
from shelfcast.sources.workspace import shared_folder
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.crashes import SimulatedCrash, crash_before_publishing
from tests.sample_data import TINY_TABLES, write_tables


@pytest.fixture
def by_month(spark, tmp_path):
    table = VersionedTable(spark, tmp_path / "table", F.col("month"))
    table.write(_make_monthly_df(spark, (-1, "a"), (1, "b"), (2, "c")))
    return table


def _make_monthly_df(spark, *records):
    return create_local_dataframe(spark, records, "month int, value string")


def test_replace_partitions_preserves_other_partitions_and_existing_snapshots(
    spark, by_month
):
    snapshot_df = by_month.read()
    old_folders = by_month.manifest().folders

    by_month.replace_partitions(
        _make_monthly_df(spark, (1, "new"), (3, "added")), [1, 2, 3]
    )

    assert collect_sorted_rows(by_month.read()) == [(-1, "a"), (1, "new"), (3, "added")]
    assert collect_sorted_rows(by_month.read([2])) == []
    assert collect_sorted_rows(snapshot_df) == [(-1, "a"), (1, "b"), (2, "c")]
    assert by_month.manifest().folders["-1"] == old_folders["-1"]
    assert by_month.superseded_folders() == [
        f"{by_month.folder.path}/{old_folders[key]}" for key in "12"
    ]


def test_upsert_writes_only_changed_rows_until_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_CHANGE_FOLDERS", 2)
    table, expected = keyed.KeyedTable(spark, tmp_path, ["value"], F.col("month")), {
        f"v{n}": n % 4 for n in range(40)
    }
    table.upsert(
        _make_monthly_df(spark, *((month, value) for value, month in expected.items()))
    )
    updates_and_sizes = [
        ({"v0": 9, "v1": None, "new": 2}, [3]),
        ({"v0": 3, "v2": None}, [3, 2]),
        ({"v1": 1}, [4]),
        (dict.fromkeys([f"v{n}" for n in range(10, 17)], 5), []),
    ]
    for update, folder_sizes in updates_and_sizes:
        table.upsert(
            _make_monthly_df(
                spark, *((month, value) for value, month in update.items())
            ),
            deletes=F.isnull("month"),
        )
        expected = {
            value: month
            for value, month in (expected | update).items()
            if month is not None
        }

        assert list(table.manifest().changes.values()) == folder_sizes
        assert collect_sorted_rows(
            read_stored(spark, tmp_path), "value", "month"
        ) == sorted(expected.items())
    assert collect_sorted_rows(
        table.lookup(_make_monthly_df(spark, (0, "v0"), (0, "v2")).select("value"))
    ) == [(3, "v0")]
    assert (
        VersionedTable(spark, tmp_path).version() == 5
        and len(table.superseded_folders()) == 4
    )


def test_change_folders_of_any_size_are_compacted_into_one(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_CHANGE_FOLDERS", 2)
    table = keyed.KeyedTable(spark, tmp_path, ["id"])
    table.write(spark.range(100))
    for start, end in ((0, 12), (100, 103), (103, 104)):
        table.upsert(spark.range(start, end), deletes=F.col("id") < 100)

    assert list(table.manifest().changes.values()) == [16]
    assert collect_sorted_rows(table.read()) == [(n,) for n in range(12, 104)]


@pytest.mark.parametrize("wanted", [[], [3, 3, 5, 20, 99]])
def test_lookup_joins_keys_without_collecting_to_driver(
    spark, tmp_path, monkeypatch, wanted
):
    table = keyed.KeyedTable(spark, tmp_path, ["id"])
    keys_df = create_local_dataframe(spark, zip(wanted), "id long")
    table.write(spark.range(20))
    table.upsert(spark.range(5, 21, 15), deletes=F.col("id") == 5)

    with monkeypatch.context() as patch:
        patch.setattr(
            type(keys_df), "collect", lambda df: pytest.fail("The keys were collected")
        )
        matched_df = table.lookup(keys_df)

    assert collect_sorted_rows(matched_df) == [(n,) for n in (3, 20) if n in wanted]


def test_replace_partitions_rejects_rows_outside_target_partitions(spark, by_month):
    with pytest.raises(DataError, match="not being replaced"):
        by_month.replace_partitions(_make_monthly_df(spark, (2, "stray")), [1])
    assert collect_sorted_rows(by_month.read()) == [(-1, "a"), (1, "b"), (2, "c")]


def test_published_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.publish_json("state.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_json("state.json", "second")
    assert folder.read_json("state.json") == "first"


def test_shared_folder_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        shared_folder(cluster_spark)


def test_merge_recovers_from_crash_and_handles_duplicate_or_out_of_order_records(
    spark, awkward_dir, tmp_path
):
    with crash_before_publishing("days", version=2), pytest.raises(SimulatedCrash):
        updates.daily_sales_upsert(spark, awkward_dir, output_dir=tmp_path)
    daily_table = updates.open_daily_table(spark, awkward_dir, tmp_path)
    assert collect_sorted_rows(daily_table.read().select("origin").distinct()) == [
        ("kept",)
    ]

    merged_df = updates.daily_sales_upsert(spark, awkward_dir, output_dir=tmp_path)
    oldest_records_df = read_table(spark, awkward_dir, "sales_feed").filter(
        F.dayofmonth("received_at") == 1
    )
    updates.merge_feed(daily_table, oldest_records_df, tmp_path)

    expected = run_sql(updates_sql.DAILY_SALES_UPSERT, awkward_dir)
    assert_same_rows(merged_df, expected)
    assert_same_rows(daily_table.read().drop("received_at"), expected)
    assert not read_stored(spark, tmp_path / "rejected_records").isEmpty()


def test_refresh_recovers_from_crash_and_is_idempotent(spark, awkward_dir, tmp_path):
    with crash_before_publishing("monthly_totals", version=2), pytest.raises(
        SimulatedCrash
    ):
        updates.monthly_sales_refresh(spark, awkward_dir, output_dir=tmp_path)

    changes_df = updates.monthly_sales_refresh(spark, awkward_dir, output_dir=tmp_path)
    totals_table = VersionedTable(spark, tmp_path / "monthly_totals")
    refreshed_manifest_file = totals_table.manifest_file()

    assert_same_rows(
        changes_df, run_sql(updates_sql.MONTHLY_SALES_REFRESH, awkward_dir)
    )
    assert not changes_df.filter(F.isnull("new_units")).isEmpty()
    assert_same_rows(
        totals_table.read(), monthly_totals(read_stored(spark, tmp_path / "days"))
    )
    assert updates.monthly_sales_refresh(
        spark, awkward_dir, output_dir=tmp_path
    ).isEmpty()
    assert totals_table.manifest_file() == refreshed_manifest_file


def test_refresh_applies_corrections_from_earlier_feed(spark, tmp_path):
    correction = (1, datetime(2013, 4, 1), "01.03.2013", 3, 5, 101, 22.0, 5.0)
    without_feed_dir = write_tables(tmp_path / "quiet", TINY_TABLES)
    updates.monthly_sales_refresh(spark, without_feed_dir, tmp_path)
    with_feed_dir = write_tables(
        tmp_path / "busy", TINY_TABLES | {"sales_feed": [correction]}
    )
    updates.daily_sales_upsert(spark, with_feed_dir, tmp_path)

    changes_df = updates.monthly_sales_refresh(spark, without_feed_dir, tmp_path)

    assert collect_sorted_rows(changes_df) == [
        (2, 5, 101, 4, None, 88, None),
        (3, 5, 101, None, 5, None, 110),
    ]


def test_corrections_across_partitions_write_only_changed_rows(spark, tmp_path):
    days = [
        (f"05.{month + 1:02d}.2013", month, 5, item)
        for month in range(12)
        for item in range(20)
    ]
    feed = [
        (i, datetime(2014, 1, 1), *day, 9.0, 2.0) for i, day in enumerate(days[::20])
    ]
    tables = TINY_TABLES | {
        "daily_sales": [(*day, 9.0, 1.0) for day in days],
        "sales_feed": feed,
    }

    assert (
        updates.monthly_sales_refresh(
            spark, write_tables(tmp_path / "data", tables), tmp_path
        ).count()
        == 12
    )

    for name in ("days", "monthly_totals"):
        assert VersionedTable(spark, tmp_path / name).manifest().rows_written == 12
    assert read_stored(spark, tmp_path / "stale_cells").isEmpty()


@pytest.mark.parametrize(
    "n_rows_at_first", [4, 5], ids=["a month is missed", "a month was open"]
)
def test_append_matches_full_rebuild_without_rewriting_complete_months(
    spark, tmp_path, n_rows_at_first
):
    fixed_price_sales = [(*row[:4], 20.0, row[5]) for row in TINY_TABLES["daily_sales"]]
    initial_tables = TINY_TABLES | {"daily_sales": fixed_price_sales[:n_rows_at_first]}
    updates.grid_month_append(
        spark, write_tables(tmp_path / "first", initial_tables), tmp_path
    )
    history_table = VersionedTable(spark, tmp_path / "grid_history")
    january_folder = history_table.manifest().folders["0"]

    september_tables = TINY_TABLES | {
        "daily_sales": [*fixed_price_sales, ("02.09.2013", 8, 6, 102, 20.0, 1.0)]
    }
    september_dir = write_tables(tmp_path / "september", september_tables)
    appended_df = updates.grid_month_append(spark, september_dir, tmp_path)

    assert_same_rows(appended_df, run_sql(updates_sql.GRID_MONTH_APPEND, september_dir))
    assert_same_rows(
        history_table.read(),
        updates.add_history_features(read_grid(spark, september_dir).rows),
    )
    assert (
        history_table.partitions() == [0, 1, 2, 8]
        and history_table.manifest().folders["0"] == january_folder
    )


def test_initial_daily_load_merges_and_partitions_by_month_in_one_shuffle(
    spark, awkward_dir, tmp_path, monkeypatch
):
    plans = []

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return counting(df)

    monkeypatch.setattr("shelfcast.sources.versioned.counting", capture_plan)
    daily_table = updates.open_daily_table(spark, awkward_dir, str(tmp_path))

    assert [plan.count("Exchange") for plan in plans] == [1]
    n_tasks = int(
        spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "3")
    )
    assert (
        len(daily_table.read().inputFiles()) < len(daily_table.partitions()) + n_tasks
    )


def test_full_write_uses_large_parquet_pages_to_improve_compression(spark, tmp_path):
    df = spark.range(0, 200_000, 1, 1).selectExpr("hash(id % 16000) % 100 AS units")
    df.write.parquet(str(tmp_path / "plain"))
    table = VersionedTable(spark, tmp_path / "table")

    table.write(df)

    baseline_bytes, table_bytes = (
        sum(path.stat().st_size for path in folder.rglob("*.parquet"))
        for folder in sorted(tmp_path.iterdir())
    )
    assert table_bytes < baseline_bytes / 2 and table.read().toArrow()["units"].equals(
        df.toArrow()["units"]
    )
