"""Test boosted trees against a naive single-machine reference implementation."""

import threading
import tracemalloc
from dataclasses import replace
from itertools import product

import numpy as np
import pandas as pd
import pytest
from shelfcast.models.dataset import Dataset, SplitMonths, Splits
from shelfcast.models.terms import pack_terms

FEATURES = ["a", "b", "c", "constant"]


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(rng.integers(0, 9, (3000, 3)), columns=FEATURES[:3]).assign(
        constant=1
    )
    pdf["sold"] = pdf.a * (pdf.b > 3) * 3 + pdf.c + rng.integers(0, 4, len(pdf))
    return pdf.assign(
        id=pdf.index, date_block_num=rng.choice([0, 0, 0, 1, 2], len(pdf))
    )


def _make_dataset(spark, table: pd.DataFrame, n_partitions: int = 2) -> Dataset:
    df = spark.createDataFrame(table).repartition(n_partitions).checkpoint()
    return Dataset.prepare(Splits(df, ["id"], "sold", FEATURES, SplitMonths(1, 2)))


def _exhaustive_tree(
    values: np.ndarray, residuals: np.ndarray, train_mask: np.ndarray, depth: int
) -> np.ndarray:
    """Fit a tree to the training rows by exhaustive split search (L2 penalty of 1) and return each row's leaf value."""

    def loss_reduction(mask: np.ndarray) -> float:
        return residuals[mask & train_mask].sum() ** 2 / ((mask & train_mask).sum() + 1)

    predictions = np.full(
        len(values), residuals[train_mask].sum() / (train_mask.sum() + 1)
    )
    splits = [
        values[:, feature] <= threshold
        for feature, threshold in product(range(3), range(8))
    ]
    left_mask = max(
        splits, key=lambda mask: loss_reduction(mask) + loss_reduction(~mask)
    )
    if (
        depth
        and loss_reduction(left_mask) + loss_reduction(~left_mask)
        > loss_reduction(train_mask) + 1e-9
    ):
        for child in (left_mask, ~left_mask):
            predictions[child] = _exhaustive_tree(
                values[child], residuals[child], train_mask[child], depth - 1
            )
    return predictions


def _leaf_mask(values: np.ndarray, leaf_path: list) -> np.ndarray:
    split_masks = (
        (values[:, feature] <= threshold) == is_left
        for feature, threshold, is_left in leaf_path
    )
    return np.logical_and.reduce([np.ones(len(values), bool), *split_masks])


def test_integer_features_are_bit_packed_losslessly_even_outside_training_range(spark):
    features = {
        "flag": "INT(id % 2)",
        "later_larger": "IF(id < 30, id % 2, id * 1000 - 40000)",
        "gappy": "NULLIF(id % 4, 1)",
        "large_id": f"{2**62} + id * 30000000",
        "negative": "-id * 30000000",
        "too_wide": f"id * {2**40}",
        "price": "id / 7",
    }
    columns = [f"{expr} AS {name}" for name, expr in features.items()]
    df = spark.range(0, 60, 1, 1).selectExpr(
        "id", "id AS sold", "id DIV 30 AS date_block_num", *columns
    )
    dataset = Dataset.prepare(
        Splits(df, ["id"], "sold", list(features), SplitMonths(1, 2)), required=[]
    )

    packed, unpack = pack_terms(dataset.terms)

    (batch,) = df.select(*packed).toArrow().to_batches()
    assert [len(batch[name][0]) for name in ("words", "reals")] == [2, 2]
    np.testing.assert_array_equal(
        unpack(batch), np.array(df.select(*dataset.scaler.scaled).collect(), float)
    )
