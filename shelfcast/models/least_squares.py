"""Single-pass least-squares regression.

Spark sums the products of all column pairs (the Gram matrix); all fits and errors are derived from those sums.
Full sets of indicator columns make the features collinear. MLlib then returns an arbitrary
solution whose coefficients cannot be ranked; this module returns the minimum-norm solution.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.models.terms import Term, pack_terms
from shelfcast.sources.staging import collect_small

MAX_MATRIX_CELLS = 2_500_000

# Relative tolerances below which a variance or a correlation-matrix eigenvalue is treated as rounding error.
_VARIANCE_TOLERANCE = 1e-12
_EIGENVALUE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearFit:
    intercept: float
    slopes: Sequence[float]

    def at(self, features: Sequence[Column]) -> Column:
        terms = (
            feature * slope
            for feature, slope in zip(features, self.slopes, strict=True)
        )
        return sum(terms, F.lit(self.intercept))


@dataclass(frozen=True)
class CrossProducts:
    """The Gram matrix of the columns (1, features..., label). It is additive over disjoint sets of rows."""

    matrix: np.ndarray

    def __add__(self, other: "CrossProducts") -> "CrossProducts":
        return CrossProducts(self.matrix + other.matrix)

    @property
    def n_rows(self) -> int:
        return round(self.matrix[0, 0])

    def of_features(self, feature_indices: Sequence[int]) -> "CrossProducts":
        """Return the cross products restricted to the features at the given indices."""
        indices = [0, *(i + 1 for i in feature_indices), -1]
        return CrossProducts(self.matrix[np.ix_(indices, indices)])

    def best_line(self, fit_intercept: bool = True) -> LinearFit:
        """Return the least-squares fit whose slopes have the minimum Euclidean norm."""
        means = (
            self.matrix[0, 1:] / self.matrix[0, 0]
            if fit_intercept
            else np.zeros(len(self.matrix) - 1)
        )
        scatter = self.matrix[1:, 1:] - np.outer(self.matrix[0, 1:], means)
        varying = np.flatnonzero(
            np.diag(scatter)[:-1] > _VARIANCE_TOLERANCE * np.diag(self.matrix)[1:-1]
        )
        slopes = np.zeros(len(means) - 1)
        scale = np.sqrt(np.diag(scatter)[varying])
        slopes[varying], _ = solve_with_null_space(
            scatter[np.ix_(varying, varying)], scatter[varying, -1], scale
        )
        return LinearFit(float(means[-1] - means[:-1] @ slopes), slopes.tolist())

    def rmse(self, linear_fit: LinearFit) -> float:
        residual_coefs = np.array([linear_fit.intercept, *linear_fit.slopes, -1])
        return math.sqrt(
            max(residual_coefs @ self.matrix @ residual_coefs, 0) / self.matrix[0, 0]
        )


def cross_products(
    rows: DataFrame,
    features: Sequence[Term],
    label: str,
    group: Column | str,
    weight: Column | int = 1,
) -> dict[int, CrossProducts]:
    """Compute the weighted `CrossProducts` for each value of the integer column `group`, in ascending order.

    Each task multiplies its batches as matrices, and Spark sums the partial results element-wise.
    """
    n_cols = len(features) + 2
    packed_cols, unpack = pack_terms([F.lit(1.0), *features, label])

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            groups = batch["group_no"].to_numpy()
            weights = batch["weight"].to_numpy()
            terms = unpack(batch)
            for group_id in np.unique(groups).tolist():
                in_group = groups == group_id
                group_terms = terms if in_group.all() else terms[in_group]
                # Reuse the array when unweighted: NumPy computes only half of the symmetric product X.T @ X.
                weighted_terms = (
                    group_terms
                    if (weights == 1).all()
                    else group_terms * weights[in_group, None]
                )
                sums[group_id] = sums.get(group_id, 0) + group_terms.T @ weighted_terms
        for group_id, matrix in sums.items():
            yield pa.record_batch({"group_no": [group_id], "cells": [matrix.ravel()]})

    group_col = F.col(group) if isinstance(group, str) else group
    cells_df = (
        rows.select(
            group_col.alias("group_no"), F.lit(weight).alias("weight"), *packed_cols
        )
        .mapInArrow(aggregate_partition, "group_no bigint, cells array<double>")
        .select("group_no", F.posexplode("cells").alias("position", "cell"))
        .groupBy("group_no", "position")
        .sum("cell")
    )
    matrices = {}
    for group_id, position, total in collect_small(
        cells_df, "cross products", MAX_MATRIX_CELLS
    ):
        if group_id not in matrices:
            matrices[group_id] = np.zeros((n_cols, n_cols))
        matrices[group_id].flat[position] = total
    return {
        group_id: CrossProducts(matrices[group_id]) for group_id in sorted(matrices)
    }


def solve_with_null_space(
    scatter: np.ndarray, target: np.ndarray, scale: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-norm solution of the normal equations and an orthonormal basis of their null space.

    Rank is determined relative to each feature's `scale`, so small-scale features are not mistaken for noise.
    """
    eigenvalues, directions = np.linalg.eigh(scatter / np.outer(scale, scale))
    directions = directions / scale[:, None]
    is_nonzero = eigenvalues > _EIGENVALUE_TOLERANCE * eigenvalues.max(initial=0)
    solution = directions[:, is_nonzero] @ (
        directions[:, is_nonzero].T @ target / eigenvalues[is_nonzero]
    )
    null_space, _ = np.linalg.qr(directions[:, ~is_nonzero])
    return solution - null_space @ (null_space.T @ solution), null_space
