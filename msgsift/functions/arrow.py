"""Helpers for Python UDFs that process Arrow batches."""

from collections.abc import Callable, Iterator
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def arrow_function(return_type: str) -> Callable:
    """Like `arrow_udf`, but create the UDF on each call so the decorator is safe at module level.

    A UDF object stays bound to the first session that used it.
    """

    def decorator(func: Callable) -> Callable[..., Column]:
        return wraps(func)(lambda *columns: F.arrow_udf(func, return_type)(*columns))

    return decorator


def split_batch(
    batch: pa.RecordBatch, row_sizes: np.ndarray, size_limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch so that each slice's `row_sizes`, excluding its last row, sum to less than `size_limit`."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(row_sizes) - row_sizes) // size_limit, prepend=-1)
    )
    return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))
