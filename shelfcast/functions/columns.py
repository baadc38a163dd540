"""Helpers for composing column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in `select` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Evaluates to true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items())
    )


def lookup_number(id_col: str, mapping: Mapping[int, float], default: float) -> Column:
    """Look up each row's ID in a small literal map, falling back to `default`."""
    ids = F.lit(list(mapping)).cast("array<bigint>")
    values = F.lit(list(mapping.values())).cast("array<double>")
    return F.coalesce(
        F.try_element_at(F.map_from_arrays(ids, values), F.col(id_col).cast("bigint")),
        F.lit(default),
    )


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator that explodes each input row into one row per record of named expressions."""
    return F.inline(F.array(*(F.struct(*alias_columns(record)) for record in records)))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator, for use in `select` or `withColumn`.

    Predicate pushdown moves a filter on a derived column below its projection, so the expression is
    evaluated for the filter and again for the output. Filters are not pushed through a generator.
    """
    return F.explode(F.array(expr))
