"""Helpers for running NumPy code over a text column in size-bounded batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

SLICE_BYTES = 2**20
# Added to each row's size so that slices of very short texts also have a bounded row count.
_ROW_OVERHEAD_BYTES = 512


def as_bytes(text_col: str) -> Column:
    """Encode a text column as UTF-8, treating null as an empty string."""
    return coalesce(col(text_col).cast("string"), lit("")).cast("binary")


def slice_by_size(lengths: np.ndarray, limit: int = SLICE_BYTES) -> list[slice]:
    """Group consecutive rows into slices of about ``limit`` bytes. Oversized rows are never split."""
    sizes = lengths.astype(np.int64) + _ROW_OVERHEAD_BYTES
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def slice_texts_by_size(texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def apply_text_udf(
    func: Callable[[list[bytes]], pa.Array],
    return_type: str,
    text_col: str = "text",
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a text column in batches with an Arrow UDF, passing each row's full text."""

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_texts_by_size(texts, limit):
                yield func(texts[row_slice].to_pylist())

    # The UDF is deterministic, but marking it otherwise stops the optimizer re-evaluating it in filters on its result.
    return process_batches.asNondeterministic()(as_bytes(text_col))


def to_struct_array(**fields: Any) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def to_list_array(values: Any, lengths: Sequence[int] | np.ndarray) -> pa.ListArray:
    """Split flat values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.cumulative_sum(lengths, dtype=np.int32, include_initial=True), values
    )


class _PickleByValue:
    """Wrapper that unpickles to its value. Broadcasts use plain pickle, which serializes classes by reference."""

    def __init__(self, value: Any) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size once to each Python worker. Tasks access it through ``value``."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
