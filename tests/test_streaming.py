"""Tests that streaming results are independent of batch boundaries, arrival order, crashes and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.operators.validation import rejected_sales
from shelfcast.sources.tables import CATALOG_TABLES, read_catalog, read_table
from shelfcast.sources.versioned import VersionedTable
from shelfcast.streaming import jobs, jobs_sql
from shelfcast.streaming.runner import TriggerConfig
from tests.compare import assert_same_rows, run_sql
from tests.crashes import crash_after_publishing
from tests.sample_data import make_edge_case_tables, write_table

ONE_FILE_PER_BATCH = TriggerConfig(max_files_per_batch=1)


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that writes one of three splits of the edge-case sales and feed and returns the input path.

    The rows are in random order, so later files contain many late-arriving rows. The last file is tiny.
    """
    tables = make_edge_case_tables()
    input_dir = tmp_path / "inbox"
    for name in CATALOG_TABLES:
        write_table(input_dir / f"{name}.parquet", name, tables[name])

    def write_input_files(file_index: int) -> str:
        for name in ("daily_sales", "sales_feed"):
            rows = tables[name]
            staging_path = input_dir / f"{name}.parquet" / ".incomplete"
            write_table(
                staging_path, name, [rows[5::2], rows[6::2], rows[:5]][file_index]
            )
            staging_path.rename(staging_path.with_name(f"{file_index}.parquet"))
        return str(input_dir)

    return write_input_files


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_monthly_sales", "monthly_sales"),
        ("stream_first_sales", "first_sales"),
        ("stream_shop_moving_average", "shop_levels"),
        ("stream_feed_upsert", "feed_records"),
    ],
)
def test_batch_replayed_after_crash_is_applied_exactly_once(
    spark, awkward_dir, tmp_path, deliver, name, table
):
    run_job = getattr(jobs, name)
    run_job(spark, deliver(0), tmp_path, ONE_FILE_PER_BATCH)
    with crash_after_publishing(table, version=2), pytest.raises(
        StreamingQueryException, match="SimulatedCrash"
    ):
        run_job(spark, deliver(1), tmp_path, ONE_FILE_PER_BATCH)

    result_df = run_job(spark, deliver(2), tmp_path, ONE_FILE_PER_BATCH)

    assert_same_rows(result_df, run_sql(getattr(jobs_sql, name.upper()), awkward_dir))
    if name == "stream_feed_upsert":
        rejected_df = rejected_sales(read_table(spark, awkward_dir, "sales_feed"))
        assert_same_rows(
            spark.read.parquet(str(tmp_path / "rejected_feed_records")), rejected_df
        )


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("stream_monthly_sales", ["monthly_sales"]),
        ("stream_first_sales", ["first_sales"]),
        ("stream_shop_moving_average", []),
        ("stream_feed_upsert", ["feed_records", "latest_figures"]),
    ],
)
def test_empty_input_returns_empty_table_and_small_batch_writes_only_changed_rows(
    spark, tmp_path, name, tables
):
    def write_daily_files(day: int, n_items: int) -> None:
        sales = [
            (f"{day}.{item % 12 + 1:02d}.2013", item % 12, 5, item, 9.0, 1.0)
            for item in range(n_items)
        ]
        feed = [
            (day * 1000 + i, datetime(2014, 1, 1), *row) for i, row in enumerate(sales)
        ]
        write_table(
            tmp_path / f"daily_sales.parquet/{day}.parquet", "daily_sales", sales
        )
        write_table(tmp_path / f"sales_feed.parquet/{day}.parquet", "sales_feed", feed)

    run_job = partial(getattr(jobs, name), spark, str(tmp_path), tmp_path)
    empty_df = run_job()
    write_daily_files(20, n_items=240)
    assert empty_df.isEmpty() and empty_df.dtypes == run_job().dtypes
    write_daily_files(10, n_items=12)
    run_job()
    assert [
        VersionedTable(spark, tmp_path / table).manifest().rows_written
        for table in tables
    ] == [12] * len(tables)


def test_stream_with_trigger_interval_ingests_files_until_stopped(
    spark, awkward_dir, tmp_path, deliver
):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_shop_moving_average,
            spark,
            deliver(0),
            tmp_path,
            TriggerConfig(interval="1 second"),
        )
        try:
            for batch_id in range(3):
                deadline = time.monotonic() + 120
                while not (
                    tmp_path / f"checkpoints/shop_levels/commits/{batch_id}"
                ).exists():
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.1)
                if batch_id < 2:
                    deliver(batch_id + 1)
        finally:
            for query in spark.streams.active:
                query.stop()

    assert_same_rows(
        future.result(), run_sql(jobs_sql.STREAM_SHOP_MOVING_AVERAGE, awkward_dir)
    )


def test_stream_with_lost_checkpoint_fails_instead_of_skipping_or_duplicating_rows(
    spark, tmp_path, deliver
):
    jobs.stream_monthly_sales(spark, deliver(2), tmp_path)
    (tmp_path / "checkpoints").rename(tmp_path / "lost")
    with pytest.raises(StreamingQueryException, match="under another checkpoint"):
        jobs.stream_monthly_sales(spark, deliver(0), tmp_path)


def test_replayed_batch_appends_rows_exactly_once(
    spark, awkward_dir, tmp_path, deliver
):
    jobs.stream_sales_load(spark, deliver(0), tmp_path, ONE_FILE_PER_BATCH)
    # Simulate a crash after the batch was written but before it was recorded in the checkpoint's commit log.
    commit_files = list(tmp_path.glob("checkpoints/*/commits/*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    deliver(1)

    loaded_df = jobs.stream_sales_load(spark, deliver(2), tmp_path, ONE_FILE_PER_BATCH)

    assert_same_rows(loaded_df, run_sql(jobs_sql.STREAM_SALES_LOAD, awkward_dir))
    rejected_df = rejected_sales(
        read_table(spark, awkward_dir, "daily_sales"), read_catalog(spark, awkward_dir)
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "refused_sales")), rejected_df)
