"""Apply vectorised Python functions to a DataFrame's Arrow batches with bounded memory usage."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, object]
Result = TypeVar("Result")

# Intermediate arrays use roughly 20 times as much memory as the input text.
CHUNK_BYTES = 2 * 1024 * 1024

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the driver's library directory to the Python workers' `PYTHONPATH`.

    This works on a single machine or a shared filesystem. Otherwise, install the library or use `--py-files`.
    """
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `transform` with `mapInArrow`, casting the name-to-column mappings it yields to `schema`."""
    _prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in _iter_with_memory_release(
            transform(batch for batch in batches if batch.num_rows)
        ):
            yield pa.record_batch(
                [_as_array(columns[field.name], field.type) for field in arrow_schema],
                schema=arrow_schema,
            )

    return df.mapInArrow(transform_partition, schema)


def map_texts(
    df: DataFrame, transform: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `transform` to chunks of whole rows, each with about `CHUNK_BYTES` in the `text` column."""
    return map_batches(
        df,
        lambda batches: map(transform, split_batches_by_size(batches, "text")),
        schema,
    )


def filter_texts(
    df: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Filter `df` with a vectorised `predicate` on `text`. Needs no shuffle, and only `text` leaves the JVM."""
    _prepare_workers(df.sparkSession)

    def compute_mask(texts: pa.Array) -> pa.Array:
        chunks = split_batches_by_size([pa.record_batch({"text": texts})], "text")
        return pa.array(np.concatenate([predicate(chunk["text"]) for chunk in chunks]))

    def evaluate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _iter_with_memory_release(map(compute_mask, batches))

    return df.where(F.arrow_udf(evaluate_batches, "boolean")("text"))


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], *columns: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about `limit` text bytes or list elements in `columns`."""
    for batch in batches:
        row_sizes = sum(_get_value_sizes(batch[name]) for name in columns)
        split_indices = (
            np.flatnonzero(np.diff((np.cumsum(row_sizes) - row_sizes) // limit)) + 1
        )
        for start, end in pairwise([0, *split_indices, batch.num_rows]):
            yield batch.slice(start, end - start)


def _prepare_workers(spark: SparkSession) -> None:
    """Make the library importable on workers and lower the 64 MB default Arrow batch size, unless explicitly set.

    Batches are stored off-heap, with several copies per task.
    """
    add_library_to_worker_path(spark)
    spark.conf.set(
        _BATCH_BYTES_SETTING, spark.conf.get(_BATCH_BYTES_SETTING, str(CHUNK_BYTES))
    )


def _iter_with_memory_release(results: Iterable[Result]) -> Iterator[Result]:
    """Yield lazily computed `results`, releasing unused memory to the OS after each one."""
    # Share the system allocator with NumPy so memory freed by either is released instead of accumulating in the worker.
    memory_pool = pa.system_memory_pool()
    pa.set_memory_pool(memory_pool)
    for result in results:
        yield result
        memory_pool.release_unused()


def _get_value_sizes(values: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def _as_array(values: object, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, type=data_type)
    )
