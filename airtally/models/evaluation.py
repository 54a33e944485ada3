"""Error metrics for DataFrames with `actual` and `predicted` columns."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from airtally.sources.tables import Table

log = logging.getLogger(__name__)


def compute_error_metrics(predictions: DataFrame, *keys: str) -> DataFrame:
    """Compute the row count, MSE and MAE, overall or grouped by `keys`."""
    error = col("predicted") - col("actual")
    return predictions.groupBy(*keys).agg(
        count("*").alias("row_count"),
        avg(error * error).alias("mse"),
        avg(F.abs(error)).alias("mae"),
    )


def report_errors(predictions: DataFrame, output_dir: str, *keys: str) -> DataFrame:
    """Write the `predictions` and `errors` (grouped by `keys`) tables, and return the stored predictions."""
    spark = predictions.sparkSession
    stored = Table(spark, f"{output_dir}/predictions").replace(predictions).read()
    metrics = (
        Table(spark, f"{output_dir}/errors")
        .replace(compute_error_metrics(stored, *keys))
        .read()
    )
    if log.isEnabledFor(logging.INFO):
        overall_mse = metrics.selectExpr(
            "try_divide(sum(mse * row_count), sum(row_count))"
        ).first()[0]
        log.info(
            "Mean squared error on the held-out rows: %s; details are in %s/errors",
            overall_mse,
            output_dir,
        )
    return stored


def empty_predictions(
    df: DataFrame, columns: Sequence[str], prediction_col: str = "predicted"
) -> DataFrame:
    """Log a warning and return an empty predictions DataFrame for a job with no training data."""
    log.warning("There are no rows to train on.")
    return df.filter(lit(False)).select(
        *columns, lit(None).cast("double").alias(prediction_col)
    )
