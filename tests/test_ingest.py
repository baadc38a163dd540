"""Test ingestion output, validation and quarantine. All names and corrupted files are synthetic."""

import math
from datetime import date
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast.errors import DataError
from shelfcast.plans import ingest
from shelfcast.sources.tables import read_table
from shelfcast.sources.versioned import read_stored
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.crashes import SimulatedCrash, crash_before_publishing
from tests.sample_data import TINY_TABLES, write_tables

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    '"',
    '""',
    "a,b",
    "\\",
    '\\"',
    "\n",
    "\r",
    "a\r\nb",
    " x ",
    "#x",
    "null",
    "\\N",
    "\0",
]
EDGE_CASE_STRINGS += ["\ufeffx", "\U0001f3ea", "я" * 20_000]


def test_export_files_are_loaded_exactly_once_across_reruns_and_crash(spark, tmp_path):
    export_dir = tmp_path / "exports"
    csv_line = "02.01.2013,0,5,100,9.5,2.9"
    export_dir.mkdir()
    load = partial(ingest.export_folder_load, spark, str(export_dir), tmp_path)
    assert load().isEmpty()

    (export_dir / "a [1]+%20 я.csv").write_bytes(
        f"\ufeffsale_date,\r\n{csv_line}\r\n{csv_line}\n{csv_line}\r{csv_line}\n\n".encode()
    )
    (export_dir / ".arriving.csv").write_text(csv_line)
    load()
    (export_dir / "b.csv").write_text(csv_line)
    with crash_before_publishing("export_ledger", version=3), pytest.raises(
        SimulatedCrash
    ):
        load()
    (export_dir / "empty.csv").touch()

    sale_date = date(2013, 1, 2)
    expected = [
        ("a [1]+%20 я.csv", 5, 2, 2, 1, 2, 4, sale_date, sale_date),
        ("b.csv", 1, 0, 1, 0, 0, 2, sale_date, sale_date),
    ]
    assert (
        collect_sorted_rows(load())
        == collect_sorted_rows(load())
        == [*expected, ("empty.csv", 0, 0, 0, 0, 0, 0, None, None)]
    )
    assert read_stored(spark, tmp_path / "exported_sales").count() == 3
    assert collect_sorted_rows(
        read_stored(spark, tmp_path / "rejected_export_lines"), "line_text"
    ) == [(f"{csv_line}\r{csv_line}",)]


def test_valid_and_quarantined_rows_reconcile_with_input(spark, awkward_dir, tmp_path):
    valid_df = ingest.sales_load(spark, awkward_dir, output_dir=tmp_path)
    raw_df = read_table(spark, awkward_dir, "daily_sales")
    rejected_df = read_stored(spark, tmp_path / "rejected_sales")

    assert rejected_df.drop("reason").exceptAll(raw_df).isEmpty()
    assert_same_rows(
        raw_df.exceptAll(rejected_df.drop("reason")).withColumn(
            "item_cnt_day", raw_df.item_cnt_day.cast("bigint")
        ),
        valid_df.selectExpr(
            "date_format(sale_date, 'dd.MM.yyyy') AS sale_date", *raw_df.columns[1:]
        ),
    )
    assert rejected_df.select("reason").distinct().count() == 9


def test_sales_load_rejects_duplicate_catalog_ids(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, TINY_TABLES | {"shops": TINY_TABLES["shops"] + [(5, "Again")]}
    )
    with pytest.raises(DataError, match="shop_id 5 is listed 2 times"):
        ingest.sales_load(spark, data_dir)


def test_sales_load_rejects_missing_columns_and_type_mismatches(spark, tmp_path):
    data_dir = write_tables(tmp_path, TINY_TABLES)
    pq.write_table(pa.table({"shop_id": ["5"]}), tmp_path / "shops.parquet")
    with pytest.raises(DataError, match="shop_id is string.*shop_name is missing"):
        ingest.sales_load(spark, data_dir)


def test_parsed_lines_are_stored_by_status(spark, awkward_dir, tmp_path):
    parsed_df = ingest.sales_csv_ingest(spark, awkward_dir, output_dir=tmp_path)
    raw_df = read_table(spark, awkward_dir, "sales_csv_lines")

    assert_same_rows(
        read_stored(spark, tmp_path / "accepted_sales"),
        parsed_df.filter("status = 'ok'").drop("status"),
    )
    rejected_df = raw_df.join(
        parsed_df.filter("status = 'rejected'"), "line_id", "left_semi"
    )
    assert_same_rows(read_stored(spark, tmp_path / "rejected_lines"), rejected_df)


def test_strict_null_audit_raises_only_on_incomplete_sales(
    spark, awkward_dir, tmp_path
):
    audit_df = ingest.null_audit(
        spark, write_tables(tmp_path, TINY_TABLES), strict=True
    )
    assert {
        dataset
        for (dataset,) in collect_sorted_rows(audit_df.filter("NOT passed"), "dataset")
    } == {"test"}
    with pytest.raises(DataError, match="item_price"):
        ingest.null_audit(spark, awkward_dir, strict=True)


def test_shop_id_merge_applies_custom_mapping_to_both_tables(spark, tmp_path):
    summary_df = ingest.shop_id_merge(
        spark, write_tables(tmp_path, TINY_TABLES), {6: 5}, output_dir=tmp_path / "out"
    )
    assert collect_sorted_rows(summary_df) == [
        ("test", 5, [5, 6], 3, 2, 3),
        ("train", 5, [5, 6], 9, 4, 3),
    ]
    assert (
        collect_sorted_rows(read_stored(spark, tmp_path / "out/daily_sales"), "shop_id")
        == [(5,)] * 9
    )
    assert (
        collect_sorted_rows(
            read_stored(spark, tmp_path / "out/forecast_pairs"), "shop_id"
        )
        == [(5,)] * 3
    )
