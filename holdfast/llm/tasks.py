"""Helpers for processing Arrow batches in Spark tasks, with memory bounded by byte size rather than row count."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.arrays import lengths_to_offsets, change_mask
from holdfast.llm.corpus import sanitise_text
from holdfast.session import prepare_tasks

# Text processing uses tens of bytes of memory per input byte, and a worker retains its peak memory between tasks.
SLICE_BYTES = 1 << 20


def byte_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of whole texts, each no larger than ``slice_bytes`` plus its last text."""
    start_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    split_indices = np.flatnonzero(change_mask(start_offsets // slice_bytes))[
        1:
    ].tolist()
    return (
        slice(start, end) for start, end in pairwise([0, *split_indices, len(texts)])
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each non-empty batch by the ``byte_slices`` of its ``text`` column."""
    return (
        batch[row_slice]
        for batch in filter(len, batches)
        for row_slice in byte_slices(batch["text"], slice_bytes)
    )


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    column: str = "text",
) -> Column:
    """Apply ``func`` as an Arrow UDF to batches of whole texts, preprocessed by ``sanitise_text``.

    ``func`` is broadcast so that any model it holds is loaded once per worker rather than once per task.
    """
    prepare_tasks(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_func.value(texts[row_slice].cast(pa.string()))
                for row_slice in byte_slices(texts)
            ]
        )

    # Mark the UDF nondeterministic, or Spark would inline the call into every expression and filter that uses its result.
    return F.arrow_udf(apply_in_slices, result_type).asNondeterministic()(
        sanitise_text(column)
    )
