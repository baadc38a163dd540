"""Evaluation of predictions against actual sales."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.columns import alias_columns
from shelfcast.functions.numbers import has_variation
from shelfcast.sources.files import Folder

log = logging.getLogger(__name__)

SCORES_FILE = "results.json"


def predict_with_models(
    df: DataFrame, model_exprs: Mapping[str, Column], id_cols: Sequence[str]
) -> DataFrame:
    """Apply all models in a single pass, returning `id_cols`, `model` and `prediction` for every row and model."""
    return df.select(*id_cols, *alias_columns(model_exprs)).unpivot(
        list(id_cols), list(model_exprs), "model", "prediction"
    )


def error_metrics(
    predictions_df: DataFrame, keys: Sequence[str], label: str
) -> DataFrame:
    """Compute `n_rows`, `mse`, `rmse` and `r2` per group. `r2` is null where the label is constant."""
    mse = _mean_squared_error(label)
    return predictions_df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.when(has_variation(label), 1 - F.try_divide(mse, F.var_pop(label))).alias(
            "r2"
        ),
    )


def calibration_lines(
    predictions_df: DataFrame, keys: Sequence[str], label: str
) -> DataFrame:
    """Regress the prediction on the actual value for each group. A perfect model has slope 1."""
    return predictions_df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.when(has_variation(label), F.regr_slope("prediction", label)).alias("slope"),
        F.when(has_variation(label), F.regr_intercept("prediction", label)).alias(
            "intercept"
        ),
    )


def segment_errors(
    predictions_df: DataFrame, segments: Mapping[str, str], label: str
) -> DataFrame:
    """Compute totals and RMSE of whole-unit predictions per segment. `segments` maps segment types to ID columns."""
    return (
        predictions_df.withColumns(
            {segment: F.col(column) for segment, column in segments.items()}
        )
        .unpivot([label, "prediction"], list(segments), "segment_type", "segment_id")
        .groupBy("segment_type", "segment_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(label).alias("actual_units"),
            F.sum("prediction").alias("predicted_units"),
            F.sqrt(_mean_squared_error(label)).alias("rmse"),
        )
    )


def write_scores(
    spark: SparkSession,
    output_dir: str,
    test_metrics: Row | None,
    rmse_by_split: Mapping[str, float],
) -> None:
    """Log and write a model's `error_metrics` on the test month, and its RMSE on the other splits."""
    scores = (
        {metric: test_metrics[metric] for metric in ("r2", "rmse", "mse", "n_rows")}
        if test_metrics
        else {}
    )
    scores |= {f"{split}_rmse": rmse for split, rmse in sorted(rmse_by_split.items())}
    log.info("Scores in %s: %s", output_dir, scores)
    Folder(spark, output_dir).write_json(SCORES_FILE, scores)


def _mean_squared_error(label: str) -> Column:
    return F.avg((F.col("prediction") - F.col(label)) ** 2)
