"""Helpers for unioning DataFrames and creating them from local records."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def stack(dfs: Mapping[str | int, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with the same columns, prepending `label_col` to identify each row's source."""
    labelled_dfs = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame (e.g. scores or a ranking) via Arrow, so reading it requires no Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = [dict(zip(spark_schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )
