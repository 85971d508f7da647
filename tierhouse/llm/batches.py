"""Apply Python functions to text in size-bounded Arrow slices."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_SIZE = 1 << 20

SliceFunction = Callable[[pa.Array], pa.Array]


def map_slices(
    func_factory: Callable[[], SliceFunction],
    column: Column,
    return_type: str,
    slice_size: int = SLICE_SIZE,
) -> Column:
    """Map a function over slices of a binary or array column; `func_factory` builds it per task.

    Spark sizes its batches mainly by row count. A slice holds about `slice_size` bytes or array
    elements, plus one value, so that memory usage does not depend on text length.
    """

    @F.arrow_udf(return_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for batch in batches:
            func = func or func_factory()
            yield from map(func, _iter_slices(batch, slice_size))

    return map_batches(column)


def map_texts(
    func: Callable[[bytes], object], text: Column, return_type: str
) -> Column:
    """Apply a function to the UTF-8 bytes of each text, which must not be null."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_slice(texts: pa.Array) -> pa.Array:
        return pa.array([func(data) for data in texts.to_pylist()], arrow_type)

    return map_slices(lambda: apply_to_slice, text.cast("binary"), return_type)


def _iter_slices(batch: pa.Array, slice_size: int) -> Iterator[pa.Array]:
    length_func = (
        pc.list_value_length if pa.types.is_nested(batch.type) else pc.binary_length
    )
    lengths = length_func(batch).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // slice_size, prepend=-1)
    )
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)
