"""Broadcast a model to the executors, subject to a size limit, and apply it to a text column."""

import os
import pickle
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from hazecast.llm.arrays import BLOCK_BYTES, iter_blocks
from hazecast.operators.joins import BROADCAST_LIMIT_SETTING, broadcast_limit


class _PickleByValue:
    """Wrapper that serializes an object with its class definition and unpickles as the original object."""

    def __init__(self, value: object):
        self.contents = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.contents,)


def broadcast_model[Model](spark: SparkSession, model: Model) -> "Broadcast[Model]":
    """Broadcast a model, raising if it is too large. Each Python worker deserializes it once for all its tasks."""
    pickled = _PickleByValue(model)
    if len(pickled.contents) > broadcast_limit(spark):
        raise ValueError(
            f"{type(model).__name__} takes {len(pickled.contents)} bytes, over {BROADCAST_LIMIT_SETTING}"
        )
    return spark.sparkContext.broadcast(pickled)


def make_model_udf[Model](
    spark: SparkSession,
    model: Model,
    apply_fn: Callable[[Model, pa.Array], pa.Array],
    return_type: DataType | str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls `apply_fn(model, block)` on size-bounded blocks of non-null strings or bytes."""
    model_broadcast = broadcast_model(spark, model)

    def apply_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in iter_blocks(batch, block_bytes):
                yield apply_fn(model_broadcast.value, block)

    return F.arrow_udf(apply_model, return_type)


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file from an absolute path or a path relative to `$TOKENIZER_DIR`.

    The file only needs to exist on the machine that submits the job.
    """
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()
