"""Categorical encoding: label codes, one-hot columns and sparse one-hot indices (slots)."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.ordering import add_running_total
from shelfcast.sources.staging import (
    broadcast_if_small,
    checkpoint,
    collect_distinct_values,
)

MAX_LABELS = 10_000
MAX_INDICATOR_COLUMNS = 1000


def add_label_codes(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Label-encode a low-cardinality string column as its zero-based rank in code-point order. Scans `df` twice."""
    labels = F.lit(collect_distinct_values(df, column, MAX_LABELS)).cast(
        "array<string>"
    )
    return df.withColumn(
        output_column, (F.array_position(labels, F.col(column)) - 1).cast("int")
    )


def one_hot_columns(column: str, levels: Iterable[int]) -> list[Column]:
    """Return a 0/1 indicator column `<column>_<level>` for each level of an integer column."""
    value = F.col(column)
    return [
        (value == level).cast("int").alias(f"{column}_{level}".replace("-", "minus_"))
        for level in levels
    ]


def is_indicator_of(column: str, name: str) -> bool:
    return re.fullmatch(rf"{re.escape(column)}_(minus_)?[0-9]+", name) is not None


def add_indicator_slots(df: DataFrame, slot_columns: Mapping[str, str]) -> DataFrame:
    """One-hot encode high-cardinality id columns as sparse indices. Scans `df` twice.

    `slot_columns` maps each id column to its output column. Indices are assigned from 0 to the
    ascending ids of the first column, then the second, and so on. Each row gets the indices of
    its active indicators and the total vector size `n_slots`.
    """
    ids = df.select(
        F.posexplode(F.array(*slot_columns)).alias("column_no", "id")
    ).distinct()
    indexed_ids = checkpoint(add_running_total(ids, [], ["column_no", "id"], F.lit(1)))
    id_counts = dict(indexed_ids.groupBy("column_no").count().collect())

    encoded = df
    for index, (column, slot_column) in enumerate(slot_columns.items()):
        lookup = (
            indexed_ids.filter(F.col("column_no") == index)
            .select("id", "weight_before")
            .toDF(column, slot_column)
        )
        encoded = encoded.join(
            broadcast_if_small(lookup, id_counts.get(index, 0)), column
        )
    return encoded.select(
        *df.columns,
        *slot_columns.values(),
        F.lit(sum(id_counts.values())).cast("bigint").alias("n_slots"),
    )
