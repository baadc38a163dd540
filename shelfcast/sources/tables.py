"""Readers for the source tables, each stored in the data folder as a file or folder named `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.schemas import TABLE_COLUMNS, to_ddl, require_columns

CATALOG_TABLES = ("item_catalog", "item_categories", "shops")


@dataclass(frozen=True)
class Catalog:
    """The item, category and shop dimension tables."""

    items: DataFrame
    categories: DataFrame
    shops: DataFrame


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(to_ddl(TABLE_COLUMNS[name])).parquet(
        table_path(data_dir, name)
    )


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    return Catalog(*(read_table(spark, data_dir, name) for name in CATALOG_TABLES))


def check_stored_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Validate the stored schema against the declared one, since `read_table` fills missing columns with nulls."""
    require_columns(spark.read.parquet(table_path(data_dir, name)), name)
