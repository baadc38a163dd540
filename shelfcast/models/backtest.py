"""Expanding-window monthly backtest of a linear model on lag features against a persistence baseline."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.frames import create_local_dataframe
from shelfcast.models.least_squares import LinearFit, cross_products


def rolling_errors(df: DataFrame, lag_cols: Sequence[str], label: str) -> DataFrame:
    """Return the RMSE of a fit on all prior months and of the first-lag baseline, for each month after the first.

    Monthly cross products are computed in a single pass, so refitting does not rescan the data.
    """
    # Most rows repeat the same few small counts, so collapse duplicates into weighted rows before multiplying.
    counts_df = df.groupBy("date_block_num", *lag_cols, label).count()
    products_by_month = cross_products(
        counts_df, lag_cols, label, group="date_block_num", weight=F.col("count")
    )
    baseline = LinearFit(0, [1] + [0] * (len(lag_cols) - 1))
    errors = [
        (
            month,
            train.n_rows,
            test.n_rows,
            test.rmse(baseline),
            test.rmse(train.best_line()),
        )
        for train, (month, test) in zip(
            accumulate(products_by_month.values()), list(products_by_month.items())[1:]
        )
    ]
    schema = "date_block_num int, n_train bigint, n_test bigint, persistence_rmse double, linear_rmse double"
    return create_local_dataframe(df.sparkSession, errors, schema)
