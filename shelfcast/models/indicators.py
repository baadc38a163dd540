"""Least squares with one-hot encoded ID columns, one of which may have unbounded cardinality.

The indicators of that high-cardinality (*wide*) column are never materialized. Given the other coefficients, each
wide coefficient is optimal at its group's mean residual. The others are therefore fitted from within-group variation,
and the wide ones from a table of group sums that stays distributed. Ties are resolved by the minimum-norm solution.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.errors import ConfigurationError
from shelfcast.functions.columns import lookup_number
from shelfcast.functions.frames import create_local_dataframe
from shelfcast.kernels.arrow import as_matrix
from shelfcast.models.dataset import TRAIN, Dataset
from shelfcast.models.least_squares import (
    MAX_MATRIX_CELLS,
    LinearFit,
    solve_with_null_space,
    cross_products,
)
from shelfcast.models.scaling import Scaler
from shelfcast.operators.encoding import MAX_INDICATOR_COLUMNS
from shelfcast.operators.ordering import add_running_total
from shelfcast.sources.staging import (
    checkpoint,
    collect_small,
    collect_distinct_values,
    prepare_lookup_table,
)


@dataclass(frozen=True)
class IndicatorModel:
    """A linear fit on the scaled features, plus a coefficient for each level of the `narrow` and `wide` columns."""

    scaler: Scaler
    line: LinearFit
    narrow: Mapping[str, Mapping[int, float]]
    wide: str
    wide_coefficients: DataFrame
    train_rmse: float

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column. Levels not seen in training get a coefficient of 0."""
        terms = (
            lookup_number(column, coefficients, default=0.0)
            for column, coefficients in self.narrow.items()
        )
        prediction = sum(
            terms, self.line.at(self.scaler.scaled) + F.zeroifnull("coefficient")
        )
        joined_df = df.join(self.wide_coefficients, self.wide, "left")
        return joined_df.select(*df.columns, prediction.alias("prediction"))

    def ranking(self) -> DataFrame:
        """Rank all coefficients by descending absolute value, including the intercept as 'bias'."""
        local_rows = [
            *zip(self.scaler.features, self.line.slopes),
            ("bias", self.line.intercept),
        ]
        local_rows += [
            (f"{column}_{value}", coef)
            for column, values in self.narrow.items()
            for value, coef in values.items()
        ]
        wide_df = self.wide_coefficients.select(
            F.concat_ws("_", F.lit(self.wide), self.wide), "coefficient"
        )
        combined_df = create_local_dataframe(
            wide_df.sparkSession, local_rows, "feature string, coefficient double"
        ).union(wide_df)
        ranked_df = add_running_total(
            combined_df.withColumn("order", -F.abs("coefficient")),
            [],
            ["order", "feature"],
            F.lit(1),
        )
        return ranked_df.select(
            "feature", "coefficient", (F.col("weight_before") + 1).alias("place")
        )


def fit_indicators(dataset: Dataset, categorical: Sequence[str]) -> IndicatorModel:
    """Fit on the train split in a single pass, one-hot encoding the `categorical` features."""
    if not categorical or not set(categorical) <= set(dataset.scaler.features):
        raise ConfigurationError(
            f"The categorical columns {categorical} must be some of the table's features"
        )
    train_df = dataset.get(TRAIN)
    cardinalities = train_df.agg(
        *(F.approx_count_distinct(column).alias(column) for column in categorical)
    ).first()
    wide_col = max(categorical, key=cardinalities.__getitem__)
    levels = {
        name: collect_distinct_values(train_df, name, MAX_INDICATOR_COLUMNS)
        for name in categorical
        if name != wide_col
    }
    scaler = Scaler(
        {
            name: span
            for name, span in dataset.scaler.ranges.items()
            if name not in categorical
        }
    )

    products, group_sums_df = _aggregate_cross_products(
        train_df, scaler, levels, wide_col, dataset.splits.label
    )
    n_rows = F.col("sums")[0]
    *means, mean_label = (F.col("sums")[i] / n_rows for i in range(1, len(products)))
    weightings_df = group_sums_df.withColumn("label", mean_label).withColumn(
        "by_rows", F.explode(F.lit([0, 1]))
    )
    unweighted, between = cross_products(
        weightings_df, means, "label", "by_rows", n_rows ** F.col("by_rows")
    ).values()
    solution = _fit_min_norm(products, between.matrix, unweighted.matrix)

    error = F.aggregate(
        F.zip_with("sums", F.lit([*solution, -1.0]), lambda a, b: a * b),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    wide_coefficients = prepare_lookup_table(
        group_sums_df.select(
            F.col("value").alias(wide_col), (-error / n_rows).alias("coefficient")
        )
    )
    coefficients = iter(solution)
    linear_fit = LinearFit(
        next(coefficients), [next(coefficients) for _ in scaler.features]
    )
    narrow_coefficients = {
        column: {value: next(coefficients) for value in values}
        for column, values in levels.items()
    }
    # The wide coefficients absorb each group's mean residual, leaving only the within-group error.
    residual_coefs = np.array([*solution, -1])
    train_rmse = math.sqrt(
        max(residual_coefs @ (products - between.matrix) @ residual_coefs, 0)
        / products[0, 0]
    )
    return IndicatorModel(
        scaler, linear_fit, narrow_coefficients, wide_col, wide_coefficients, train_rmse
    )


def _aggregate_cross_products(
    train_df: DataFrame,
    scaler: Scaler,
    levels: Mapping[str, list[int]],
    wide_col: str,
    label: str,
) -> tuple[np.ndarray, DataFrame]:
    """Return the cross products of (1, features, narrow indicators, label) and the column `sums` per wide `value`."""
    n_numeric = 1 + len(scaler.features)
    n_cols = n_numeric + sum(map(len, levels.values())) + 1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((n_cols, n_cols))
        for batch in (batch.sort_by(wide_col) for batch in batches):
            indicators = (
                batch[column].to_numpy()[:, None] == values
                for column, values in levels.items()
            )
            terms = np.column_stack(
                [as_matrix(batch["numbers"], n_numeric), *indicators, batch[label]]
            )
            products += terms.T @ terms
            values, starts = np.unique(batch[wide_col], return_index=True)
            yield pa.record_batch(
                {"value": values, "cells": list(np.add.reduceat(terms, starts))}
            )
        yield pa.record_batch(
            {"value": pa.nulls(1, pa.int64()), "cells": [products.ravel()]}
        )

    cells_df = checkpoint(
        train_df.select(
            F.array(F.lit(1.0), *scaler.scaled).alias("numbers"),
            F.col(wide_col).cast("bigint"),
            *levels,
            label,
        )
        .mapInArrow(aggregate_partition, "value bigint, cells array<double>")
        .select("value", F.posexplode("cells").alias("position", "cell"))
        .groupBy("value", "position")
        .agg(F.sum("cell").alias("cell"))
    )
    products = collect_small(
        cells_df.filter("value IS NULL").drop("value"),
        "cross products",
        MAX_MATRIX_CELLS,
    )
    sums = F.array_sort(F.collect_list(F.struct("position", "cell")))["cell"]
    group_sums_df = checkpoint(
        cells_df.filter("value IS NOT NULL").groupBy("value").agg(sums.alias("sums"))
    )
    return (
        np.reshape([cell for _, cell in sorted(products)], (n_cols, n_cols)),
        group_sums_df,
    )


def _fit_min_norm(
    products: np.ndarray, between: np.ndarray, unweighted: np.ndarray
) -> list[float]:
    """Solve for the intercept and all non-wide coefficients from the cross products of the rows and group means."""
    within = (products - between)[1:-1]
    scale = np.sqrt(np.diag(products)[1:-1])
    slopes, null_space = solve_with_null_space(
        within[:, 1:-1], within[:, -1], np.where(scale > 0, scale, 1)
    )

    # The squared norm of all coefficients is a quadratic form in (intercept, slopes, -1); the intercept is also free.
    norm = unweighted + np.diag([0, *np.ones_like(slopes), 0])
    initial = np.array([0, *slopes, -1])
    basis = np.pad(null_space, ((1, 1), (1, 0)))
    basis[0, 0] = 1
    solution = initial - basis @ np.linalg.solve(
        basis.T @ norm @ basis, basis.T @ norm @ initial
    )
    return solution[:-1].tolist()
