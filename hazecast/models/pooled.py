"""Fit one distributed model per feed, for training sets too large for a single task."""

import math
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.catalog import Keys
from hazecast.models.block_boosting import fit_boosting
from hazecast.models.regressors import (
    BoostingRegressor,
    ForestRegressor,
    LinearRegressor,
    Regressor,
    TreeRegressor,
)
from hazecast.session import get_task_count
from hazecast.storage.scratch import materialize_as_parquet

_MAX_CONCURRENT_FITS = 6
_SEED = 0

# Boosting scans the data about a hundred times, so one shuffle into balanced partitions is worth the cost.
_MIN_ROWS_PER_TASK = 100_000
_MIN_PACKED_ROWS_PER_TASK = 1_000_000
_MAX_ROWS_PER_TASK = 2_000_000


def mllib_estimator(model: Regressor) -> Estimator:
    """Return the equivalent MLlib estimator, which reads the `features` and `label` columns."""
    match model:
        case LinearRegressor():
            return LinearRegression()
        case TreeRegressor(depth):
            return DecisionTreeRegressor(maxDepth=depth, seed=_SEED)
        case ForestRegressor(num_trees, depth, seed):
            return RandomForestRegressor(numTrees=num_trees, maxDepth=depth, seed=seed)
        case BoostingRegressor(num_trees, depth, step_size):
            return GBTRegressor(
                maxIter=num_trees, maxDepth=depth, stepSize=step_size, seed=_SEED
            )
    raise TypeError(f"MLlib has no counterpart of {model}")


def forecast_pooled(df: DataFrame, features: Keys, model: Regressor) -> DataFrame:
    """For each `parameter`, fit `label` on the rows marked `is_training` and score the remaining rows.

    Returns the scored rows with `training_rows` and `predicted`. The input is materialized once, partitioned
    by `is_training` and `parameter`, so each fit reads only its own partitions. Each fit is distributed, but
    they run concurrently because a single fit leaves the cluster idle between tree levels.
    """
    spark = df.sparkSession
    # Spark reads an empty-string partition value back as null.
    staged_df = materialize_as_parquet(
        df, "pooled", partition_by=["is_training", "parameter"]
    ).fillna({"parameter": ""})
    passthrough_cols = [name for name in df.columns if name != "is_training"]

    def fit_and_score(parameter: str, num_training_rows: int) -> DataFrame:
        feed_df = staged_df.filter(F.col("parameter") == parameter)
        fitted_model = fit_pooled_model(
            feed_df.filter("is_training"), num_training_rows, features, model
        )
        scored_df = fitted_model.transform(feed_df.filter("NOT is_training"))
        return scored_df.selectExpr(
            *passthrough_cols,
            f"{num_training_rows}L AS training_rows",
            "prediction AS predicted",
        )

    training_counts = (
        staged_df.filter("is_training").groupBy("parameter").count().collect()
    )
    with ThreadPoolExecutor(_MAX_CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit_and_score), *row)
            for row in training_counts
        ]
    empty_df = staged_df.limit(0).selectExpr(
        *passthrough_cols, "0L AS training_rows", "0D AS predicted"
    )
    return reduce(
        DataFrame.unionByName, (future.result() for future in futures), empty_df
    )


def fit_pooled_model(
    training_df: DataFrame, num_rows: int, features: Keys, model: Regressor
) -> Transformer:
    """Fit a model on all training rows, partitioned and sorted by value so that sampling is reproducible."""
    min_tasks = math.ceil(num_rows / _MAX_ROWS_PER_TASK)
    max_tasks = math.ceil(num_rows / _MIN_ROWS_PER_TASK)
    num_tasks = max(min_tasks, min(get_task_count(training_df.sparkSession), max_tasks))
    partitioned_df = training_df.repartition(
        num_tasks, *training_df.columns
    ).sortWithinPartitions(*features, "label")
    if isinstance(model, BoostingRegressor):
        num_cores = training_df.sparkSession.sparkContext.defaultParallelism
        num_packed_tasks = max(
            min_tasks, min(num_cores, math.ceil(num_rows / _MIN_PACKED_ROWS_PER_TASK))
        )
        return fit_boosting(partitioned_df, num_rows, features, model, num_packed_tasks)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return Pipeline(stages=[assembler, mllib_estimator(model)]).fit(
        partitioned_df.select(*features, "label")
    )
