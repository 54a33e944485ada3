"""Baseline models trained on the same features as the neural network, for comparison.

These functions scan the training set several times, so pass a materialised table.
"""

import logging
from collections.abc import Iterator
from contextlib import AbstractContextManager, nullcontext

import numpy as np
import pyarrow as pa
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from airtally.features.changes import FEATURES, LABEL
from airtally.models.evaluation import (
    compute_error_metrics,
    empty_predictions,
    report_errors,
)
from airtally.models.scaling import apply_scaling, fit_scaling
from airtally.models.scoring import feature_matrix
from airtally.models.splits import SEED, split_at_random, train_and_test
from airtally.session import rows_per_task, small_tasks
from airtally.sources.inputs import small_table
from airtally.sources.tables import Table, VersionedFolder

log = logging.getLogger(__name__)

RIDGE_PENALTY = 0.01
_COEFFICIENT_SCHEMA = "term string, coefficient double, test_mse double"


def fit_ridge(training_set: DataFrame, penalty: float = RIDGE_PENALTY) -> DataFrame:
    """Fit a ridge regression on the scaled features and return its coefficients and test MSE.

    A single aggregation computes the Gram matrix, which is enough for the closed-form solution.
    """
    spark = training_set.sparkSession
    split_df = split_at_random(training_set)
    train, test = train_and_test(
        apply_scaling(split_df, fit_scaling(train_and_test(split_df)[0]))
    )
    gram = _product_sums(train)
    if gram is None:
        return small_table(spark, [], _COEFFICIENT_SCHEMA)
    # The scaled features have zero mean, so the intercept equals the label mean.
    intercept = float(gram[0, -1] / gram[0, 0])
    moments = gram[1:, 1:] / gram[0, 0]
    weights = np.linalg.solve(
        moments[:-1, :-1] + penalty * np.eye(len(FEATURES)), moments[:-1, -1]
    )
    coefficients = dict(zip(FEATURES, weights.tolist()))

    predicted = sum(
        (col(name) * weight for name, weight in coefficients.items()), lit(intercept)
    )
    metrics = compute_error_metrics(
        test.select(col(LABEL).alias("actual"), predicted.alias("predicted"))
    ).first()
    rows = [
        (term, value, metrics["mse"])
        for term, value in {"intercept": intercept, **coefficients}.items()
    ]
    return small_table(spark, rows, _COEFFICIENT_SCHEMA)


def train_forest(
    training_set: DataFrame, output_dir: str, n_trees: int = 12, max_depth: int = 8
) -> DataFrame:
    """Train and save a random forest that predicts the occupant count, and return its test set predictions."""
    split_df = split_at_random(training_set).withColumnRenamed(LABEL, "actual")
    passthrough_columns = ["measurement_id", "room_id", "actual"]
    scored = _forest_predictions(
        split_df, f"{output_dir}/tree_model", n_trees, max_depth
    )
    if scored is None:
        return empty_predictions(split_df, passthrough_columns)
    return report_errors(
        scored.select(*passthrough_columns, "predicted"),
        f"{output_dir}/reports/tree_model",
    )


def train_presence(
    training_set: DataFrame, output_dir: str, n_trees: int = 12, max_depth: int = 7
) -> DataFrame:
    """Train and save a random forest for presence detection, and return its test set probabilities.

    The model is a regressor trained on 0/1 labels, so each leaf predicts its fraction of occupied rows.
    """
    spark = training_set.sparkSession
    report_dir = f"{output_dir}/reports/presence_model"
    actual = col("occupied").cast("double")
    split_df = (
        split_at_random(training_set)
        .withColumn("occupied", col(LABEL) > 0)
        .withColumn("actual", actual)
    )
    passthrough_columns = ["measurement_id", "room_id", "occupied"]
    scored = _forest_predictions(
        split_df, f"{output_dir}/presence_model", n_trees, max_depth
    )
    if scored is None:
        return empty_predictions(split_df, passthrough_columns, "probability")
    predictions = scored.select(
        *passthrough_columns, col("predicted").alias("probability")
    )
    saved_predictions = (
        Table(spark, f"{report_dir}/predictions").replace(predictions).read()
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="actual"
    )
    auc = evaluator.evaluate(saved_predictions.withColumn("actual", actual))
    log.info("Area under the ROC curve on the test rows: %.4f", auc)
    Table(spark, f"{report_dir}/errors").replace(
        small_table(spark, [(auc,)], "area_under_roc double")
    )
    return saved_predictions


def _product_sums(df: DataFrame) -> np.ndarray | None:
    """Compute the Gram matrix of the columns [1, features, label], or return None for empty input."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = np.column_stack(
                [np.ones(len(batch)), feature_matrix(batch), batch[LABEL].to_numpy()]
            )
            products = (terms.T @ terms).ravel()
            yield pa.record_batch({"cell": np.arange(len(products)), "total": products})

    partial_sums = df.select(*FEATURES, LABEL).mapInArrow(
        compute_partial_gram, "cell bigint, total double"
    )
    totals = [
        total
        for _, total in sorted(partial_sums.groupBy("cell").sum("total").collect())
    ]
    return np.reshape(totals, (len(FEATURES) + 2, -1)) if totals else None


def _limit_block_size(df: DataFrame) -> AbstractContextManager:
    """Return a `small_tasks` context if there are many rows per core, as MLlib stores each partition as one block.

    MLlib also samples per partition, so smaller tables keep their existing partitioning.
    """
    spark = df.sparkSession
    rows_per_core = df.count() / spark.sparkContext.defaultParallelism
    return (
        small_tasks(spark)
        if rows_per_core > 2 * rows_per_task(spark)
        else nullcontext()
    )


def _forest_predictions(
    split_df: DataFrame, model_path: str, n_trees: int, max_depth: int
) -> DataFrame | None:
    """Fit, save and reload a random forest, then score the test set. Return None if the training split is empty."""
    train, test = train_and_test(
        split_df.withColumn("features", array_to_vector(array(*FEATURES)))
    )
    if train.isEmpty():
        return None
    regressor = RandomForestRegressor(
        labelCol="actual",
        predictionCol="predicted",
        numTrees=n_trees,
        maxDepth=max_depth,
        maxBins=64,
        minInstancesPerNode=5,
        featureSubsetStrategy="0.6",
        seed=SEED,
    )
    with _limit_block_size(split_df):
        forest = regressor.fit(train)
    versions = VersionedFolder(split_df.sparkSession, model_path)
    return (
        type(forest)
        .load(versions.folder(versions.publish(forest.save)))
        .transform(test)
    )
