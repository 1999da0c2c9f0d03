"""Helpers for running NumPy code over texts inside Spark tasks, in chunks of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 1 << 20


class _PickledByValue:
    """Serialises with cloudpickle. Broadcasts use plain pickle, which requires this package on the executors."""

    def __init__(self, value):
        self._value = value

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model) -> Broadcast:
    """Broadcast a model whose size is bounded by its parameters."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive chunks of at most ``max_bytes``, or one oversized text. Nulls become empty strings."""
    texts = texts.fill_null("")
    offsets = np.r_[0, np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)]
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield texts[start:end]
        start = end


def make_text_udf(
    func: Callable, return_type: str, max_bytes: int = CHUNK_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from ``func``, which maps a chunk of texts to one ``return_type`` value per text."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(func(chunk), arrow_type)
                for chunk in iter_text_chunks(texts, max_bytes)
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it into a later filter and evaluate it twice.
    return arrow_udf(apply_in_chunks, spark_type).asNondeterministic()


def sum_over_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the fixed-shape arrays that ``func`` returns for each batch of ``df``, within and then across partitions."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(func, batches), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "amount": total[nonzero_indices]}
        )

    totals = (
        df.mapInArrow(sum_partition, "cell long, amount double")
        .groupBy("cell")
        .sum("amount")
        .toArrow()
    )
    result = np.zeros(shape)
    result.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return result
