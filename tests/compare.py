"""Helpers for order-independent DataFrame comparison and for running the jobs' SQL statements in DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.sources.schemas import TABLE_COLUMNS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_COLUMNS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or df.columns).collect()))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats use atol=`tolerance` and rtol=1e-9."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    assert [column.null_count for column in actual.columns] == [
        column.null_count for column in expected.columns
    ]
    left = _to_sorted_pandas(actual)
    right = _to_sorted_pandas(expected)
    for field in actual.schema:
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                left[field.name], right[field.name], 1e-9, tolerance, err_msg=field.name
            )
        else:
            pd.testing.assert_series_equal(
                left[field.name], right[field.name], check_exact=True
            )


def assert_matches_pandas(
    actual: DataFrame, expected: pd.DataFrame, tolerance: float = 1e-9
) -> None:
    """Run `assert_same_rows` against a non-empty pandas DataFrame, which may have extra columns and wider types."""
    assert len(expected)
    actual_table = actual.toArrow()
    assert_same_rows(
        actual_table,
        pa.Table.from_pandas(expected, actual_table.schema, preserve_index=False),
        tolerance,
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    pdf = table.to_pandas(integer_object_nulls=True, ignore_metadata=True)
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    for field in table.schema:
        if pa.types.is_list(field.type):
            pdf[field.name] = pdf[field.name].map(tuple)
    sort_cols = [name for name in pdf.columns if name not in float_cols] + float_cols
    return pdf.loc[
        pdf.round(dict.fromkeys(float_cols, 4)).sort_values(sort_cols).index
    ].reset_index(drop=True)
