"""Zero-filling of missing rows along a low-cardinality axis, such as shop, month or year.

Only existing rows are shuffled. They are packed into one map per group, with at most one entry
per axis value, and the missing rows are generated when the maps are unpacked.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.staging import collect_distinct_values

MAX_AXIS_VALUES = 50_000


def pack_axis(
    df: DataFrame, keys: Sequence[str], axis: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per key, with a `packed` map from each axis value to a struct of `columns`.

    `df` must be unique on keys and axis. Map-side aggregation does not reduce the data size here,
    so repartition large inputs by their keys first.
    """
    entries = F.collect_list(F.struct(axis, F.struct(*columns)))
    return df.groupBy(*keys).agg(F.map_from_entries(entries).alias("packed"))


def unpack_axis(
    packed: DataFrame, keys: Sequence[str], axis: str, axis_values: Column
) -> DataFrame:
    """Explode `pack_axis` output to one row per value in the `axis_values` array, with nulls for missing entries."""
    return (
        packed.withColumn(axis, F.explode(axis_values))
        .withColumn("found", F.try_element_at("packed", axis))
        .select(*keys, axis, "found.*")
    )


def zero_fill(df: DataFrame, keys: Sequence[str], axes: Sequence[str]) -> DataFrame:
    """Densify `df` so every key has a row for each combination of the distinct values of `axes`.

    All other columns are treated as measures and set to 0 in the added rows. Each axis costs an extra scan of `df`.
    """
    measures = [name for name in df.columns if name not in (*keys, *axes)]
    dtypes = dict(df.dtypes)
    levels = [([*keys, *axes[:depth]], axis) for depth, axis in enumerate(axes)]

    result = df.repartition(*keys)
    value_columns = measures
    for outer_keys, axis in reversed(levels):
        result = pack_axis(result, outer_keys, axis, value_columns)
        value_columns = ["packed"]
    for outer_keys, axis in levels:
        axis_values = F.lit(collect_distinct_values(df, axis, MAX_AXIS_VALUES)).cast(
            f"array<{dtypes[axis]}>"
        )
        result = unpack_axis(result, outer_keys, axis, axis_values)
    return result.fillna(0, measures).select(*df.columns)
