"""Jobs for source data ingestion and data quality checks."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.concurrency import run_concurrently
from shelfcast.functions.frames import stack
from shelfcast.functions.shops import DUPLICATE_SHOP_IDS
from shelfcast.operators.validation import (
    NAME_COLUMNS,
    enrich_forecast_pairs,
    keep_listed,
    remap_shop_ids,
    require_unique_ids,
)
from shelfcast.plans import job
from shelfcast.plans.inputs import quarantine_sales, read_sales
from shelfcast.reports import audits
from shelfcast.sources.csv_folder import CSV_TABLES, CsvLayout, read_csv_folder
from shelfcast.sources.csv_lines import parse_export_lines
from shelfcast.sources.export_files import ExportLoader
from shelfcast.sources.schemas import SALES_COLUMNS
from shelfcast.sources.staging import checkpoint, stage
from shelfcast.sources.tables import (
    CATALOG_TABLES,
    check_stored_schema,
    read_catalog,
    read_table,
    table_path,
)
from shelfcast.sources.versioned import store_all
from shelfcast.sources.workspace import resolve_output_folder


@job
def csv_folder_profile(
    spark: SparkSession, data_dir: str, layout: CsvLayout = CsvLayout()
) -> DataFrame:
    """Read the five source CSV files with explicit schemas and profile each column."""
    tables = read_csv_folder(spark, data_dir, layout)
    return audits.profile_tables({name: stage(df, name) for name, df in tables.items()})


@job
def csv_folder_import(
    spark: SparkSession,
    data_dir: str,
    layout: CsvLayout = CsvLayout(),
    table_names: Sequence[str] = CSV_TABLES,
    output_dir: str | None = None,
) -> DataFrame:
    """Convert a folder of CSV source files into the Parquet tables that all other jobs read.

    Returns the row count of each table. Fails if a table already exists in `output_dir`, without overwriting it.
    """
    folder = resolve_output_folder(spark, "csv_folder_import", output_dir)
    tables = read_csv_folder(spark, data_dir, layout, table_names)
    run_concurrently(
        spark,
        *(
            partial(df.write.parquet, table_path(folder, name))
            for name, df in tables.items()
        )
    )
    row_counts = {
        name: read_table(spark, folder, name).agg(F.count("*").alias("n_rows"))
        for name in tables
    }
    return stack(row_counts, "table_name")


@job
def export_folder_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load monthly sales exports and return the load ledger, which accounts for every input line.

    Accepted rows are appended to `exported_sales` and malformed lines to `rejected_export_lines`. Lines may end in LF
    or CRLF. The load is idempotent: each file name is loaded exactly once, even across reruns and interruptions.
    """
    loader = ExportLoader(
        spark, resolve_output_folder(spark, "export_folder_load", output_dir)
    )
    loader.load_new_files(data_dir)
    return loader.ledger.read().drop("load_no")


@job
def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null, distinct value and character counts for each column of the five core tables."""
    return audits.profile_tables(
        {name: read_table(spark, data_dir, name) for name in CSV_TABLES}
    )


@job
def sales_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return valid, typed sales with item, category and shop names. Write all other rows to `rejected_sales`.

    Fails if a table does not match its declared schema or the catalog contains duplicate IDs.
    """
    table_names = ("daily_sales", *CATALOG_TABLES)
    run_concurrently(
        spark,
        *(partial(check_stored_schema, spark, data_dir, name) for name in table_names)
    )
    catalog = read_catalog(spark, data_dir)
    require_unique_ids(catalog)
    quarantine_sales(
        spark, data_dir, resolve_output_folder(spark, "sales_load", output_dir)
    )
    return keep_listed(read_sales(spark, data_dir), catalog, NAME_COLUMNS)


@job
def forecast_pairs_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast pairs enriched with names, category and a null target column.

    All pairs are retained; items and shops missing from the catalog get null names.
    """
    return enrich_forecast_pairs(
        read_table(spark, data_dir, "forecast_pairs"), read_catalog(spark, data_dir)
    )


@job
def sales_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the status and parsed values of each export line. Write `accepted_sales` and `rejected_lines`."""
    folder = resolve_output_folder(spark, "sales_csv_ingest", output_dir)
    is_ok = F.col("status") == "ok"
    is_rejected = F.col("status") == "rejected"
    parsed_df = parse_export_lines(read_table(spark, data_dir, "sales_csv_lines"))
    lines_df = stage(
        parsed_df.withColumn("line_text", F.when(is_rejected, F.col("line_text"))),
        "parsed-lines",
    )
    outputs = {
        "accepted_sales": lines_df.filter(is_ok).select(
            "line_id", "file_name", *SALES_COLUMNS
        ),
        "rejected_lines": lines_df.filter(is_rejected).select(
            "line_id", "file_name", "line_text"
        ),
    }
    store_all(spark, outputs, folder)
    return lines_df.drop("line_text")


@job
def null_audit(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Count missing values per column of the enriched sales and forecast pairs. If `strict`, fail on any in sales."""
    sales_df = read_table(spark, data_dir, "daily_sales")
    pairs_df = read_table(spark, data_dir, "forecast_pairs")
    audit_df = audits.missing_values(sales_df, pairs_df, read_catalog(spark, data_dir))
    if strict:
        audit_df = checkpoint(audit_df)
        audits.require_no_missing_values(
            audit_df.filter(F.col("dataset") == "train"), "the sales"
        )
    return audit_df


@job
def source_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales rows that violate each integrity rule for dates, IDs, cities and unit counts.

    The preparation jobs quarantine or tolerate these rows, so upstream data changes surface in this audit
    first.
    """
    sales_df = read_table(spark, data_dir, "daily_sales")
    coords_df = read_table(spark, data_dir, "city_coords")
    return audits.count_rule_violations(
        sales_df, read_catalog(spark, data_dir), coords_df
    )


@job
def rejected_sales_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize quarantined sales rows by shop and rejection reason."""
    return audits.rejections_by_shop(
        read_table(spark, data_dir, "daily_sales"), read_catalog(spark, data_dir)
    )


@job
def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size and date range of the sales history and the size of the forecast set."""
    table_names = ("daily_sales", "forecast_pairs", "item_catalog")
    return audits.dataset_extent(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


@job
def shop_id_merge(
    spark: SparkSession,
    data_dir: str,
    mapping: Mapping[int, int] = DUPLICATE_SHOP_IDS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write `daily_sales` and `forecast_pairs` with canonical shop IDs and return a summary of the remapping."""
    sales_df = read_table(spark, data_dir, "daily_sales")
    pairs_df = read_table(spark, data_dir, "forecast_pairs")
    outputs = {
        "daily_sales": remap_shop_ids(sales_df, mapping),
        "forecast_pairs": remap_shop_ids(pairs_df, mapping),
    }
    store_all(spark, outputs, resolve_output_folder(spark, "shop_id_merge", output_dir))
    return audits.summarize_shop_remapping(
        {"train": sales_df, "test": pairs_df}, mapping
    )
