"""Helpers for running NumPy and Arrow code on batches of rows in Spark's Python workers."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from strata.workers import distribute_library

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# A worker needs tens of bytes of memory per byte of text in its batch.
BATCH_BYTES = 4 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    distribute_library(spark)


def batch_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func``, usually a model's method, to batches of values.

    The model must have a fixed size. It is broadcast, so each worker loads it once and reuses its
    caches across tasks.
    """
    prepare_workers(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    @arrow_udf(return_type)
    def apply_batch(values: pa.Array) -> pa.Array:
        return broadcast_func.value(values)

    return apply_batch
