"""Helpers for processing text in Python using Arrow batches with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import feedloom
from feedloom.functions.text import null_to_empty

# Vectorized operations use tens of bytes of memory per byte of input text.
CHUNK_BYTES = 2 * 1024 * 1024


def apply_text_udf(
    text: Column | str,
    function_factory: Callable[[], Callable[[bytes], Any]],
    return_type: str,
) -> Column:
    """Apply a function, created once per task, to each text's UTF-8 bytes. Null is treated as empty."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = function_factory()
        for batch in batches:
            yield pa.array([function(value.as_py()) for value in batch], arrow_type)

    cloudpickle.register_pickle_by_value(feedloom)
    return arrow_udf(apply, spark_type)(encode_utf8(text))


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    piece_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``piece_bytes`` of data in ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        _, starts = np.unique(
            (np.cumsum(sizes) - sizes) // piece_bytes, return_index=True
        )
        for start, end in zip(starts, [*starts[1:], len(sizes)]):
            yield batch.slice(start, end - start)


def build_list_array(
    values: np.ndarray, parent_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists by ``parent_indices``, which must be sorted."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
