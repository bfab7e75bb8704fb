"""Convert feature vectors between Arrow batches and NumPy arrays within a task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from holdfast.session import ship_package


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to an ``(n_rows, n_features)`` matrix; null elements become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), len(flat) // max(len(vectors), 1))


def matrix_udf(
    batch_fn: Callable[[np.ndarray], np.ndarray], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``batch_fn`` with an ``(n_features, n_rows)`` matrix for each batch.

    ``batch_fn`` returns one value per input row or, for an array result, a matrix with one column per input row. Rows
    with a missing feature get null. The UDF is marked non-deterministic only to stop Spark from re-evaluating it for
    every filter on its result.
    """

    def evaluate(vectors: pa.Array) -> pa.Array:
        values = np.ascontiguousarray(as_matrix(vectors).T)
        has_missing = np.isnan(values).any(axis=0)
        result = batch_fn(values)
        if result.ndim == 1:
            return pa.array(result, mask=has_missing)
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * len(result)
        return pa.ListArray.from_arrays(
            offsets, result.T.ravel(), mask=pa.array(has_missing)
        )

    ship_package(SparkSession.active())
    return F.arrow_udf(evaluate, result_type).asNondeterministic()
