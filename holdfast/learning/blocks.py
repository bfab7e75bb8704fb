"""Training data stored as a cached table of blocks, and the per-pass aggregation shared by all learners.

Rows with identical features, label and fold are first deduplicated into a cell (a distinct row with a count), so the
cost of a pass depends only on the number of distinct rows. Each pass is one Spark query: tasks aggregate statistics
over their blocks for many models at once, and only the aggregates, or the updates derived from them, reach the driver.

When there are too few blocks to use every core, the models in a pass are split into groups, and each task computes
statistics for one group on its own blocks. The blocks stay partitioned, and grouping does not affect the fitted models.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Collection, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial, reduce
from itertools import accumulate
from typing import Any, NamedTuple, Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql.types import BinaryType, LongType, StructType

from holdfast.functions.sql import to_aliased_columns
from holdfast.session import materialize, prepare_tasks

T = TypeVar("T")

# Blocks are sized to fit the CPU cache, but small tables are still split into a few blocks.
_BLOCK_CELLS = 16_384
_SMALL_BLOCK_CELLS = 8_192
_FEW_BLOCKS = 8
# Packing tasks sort all their cells. Statistics tasks hold one block at a time, so they can process more blocks.
_PACKED_BLOCKS_PER_TASK = 32
_MEASURED_BLOCKS_PER_TASK = 128
# Partial aggregates are collected to the driver up to this total size, and reduced with a shuffle above it.
COLLECT_BYTES = 64 << 20
# Approximate maximum number of partial aggregates that a reducer merges per model.
FAN_IN = 128
# Models are batched into a pass until their aggregates reach this size; the rest are deferred to a later pass.
PASS_BYTES = 256 << 20

# Blocks, aggregates and model updates are each serialized as one binary payload, keyed by block or model id.
_PAYLOAD_SCHEMA = StructType().add("number", LongType()).add("content", BinaryType())


class Block(NamedTuple):
    """A batch of cells with ``values`` (features by cells), label, fold and row ``count``, plus learner ``state``.

    Deduplicated blocks depend only on the data, so sampling seeded by block id is stable across retries and resizing.
    """

    number: int
    values: np.ndarray
    label: np.ndarray
    fold: np.ndarray
    count: np.ndarray
    state: Any = None
    memo: dict[tuple, Any] | None = None

    def __reduce__(self) -> tuple:
        """Bit-pack binary features and downcast counts when pickling, since every pass transfers every block."""
        is_flag = ((self.values == 0) | (self.values == 1)).all(axis=1)
        count = self.count.astype(np.min_scalar_type(self.count.max(initial=0)))
        compact_block = self._replace(
            values=self.values[~is_flag], count=count, memo=None
        )
        return _widen, (
            tuple(compact_block),
            is_flag,
            np.packbits(self.values[is_flag] == 1, axis=1),
        )

    def shared(self, func: Callable[..., T], *args: Hashable) -> T:
        """Return ``func(block, *args)``, memoized across models while a task holds this block."""
        memo = {} if self.memo is None else self.memo
        key = (func, *args)
        if key not in memo:
            memo[key] = func(self, *args)
        return memo[key]

    def in_training(self, held_out_folds: Collection[int]) -> np.ndarray:
        """Return a boolean mask of the cells outside the held-out folds."""
        return reduce(
            np.logical_and,
            (self.fold != fold for fold in held_out_folds),
            np.ones(len(self.fold), bool),
        )

    def without(self, held_out_folds: Collection[int]) -> Block:
        """Return the block with the held-out folds filtered out."""
        if not held_out_folds:
            return self
        train_indices = np.flatnonzero(self.in_training(held_out_folds))
        return Block(
            self.number,
            self.values.take(train_indices, axis=1),
            self.label[train_indices],
            self.fold[train_indices],
            self.count[train_indices],
        )


def _widen(fields: tuple, is_flag: np.ndarray, flags: np.ndarray) -> Block:
    block = Block(*fields)
    values = np.empty((len(is_flag), len(block.label)), block.values.dtype.type)
    values[is_flag], values[~is_flag] = (
        np.unpackbits(flags, axis=1, count=len(block.label)),
        block.values,
    )
    return block._replace(values=values, count=block.count.astype(np.int64), memo={})


class TrainingStep(Protocol):
    """A model's training state for its next pass. ``merge`` combines the statistics of two blocks.

    Steps whose statistics can be larger than a block also define ``measure_into(total, block)`` to merge in place.
    """

    done: bool
    measurement_bytes: int
    merge: np.ufunc

    def measure(self, block: Block) -> np.ndarray:
        """Compute the statistics for one block."""

    def decide(self, total: np.ndarray) -> Any:
        """Compute a compact model update from the aggregated statistics, without mutating the model."""

    def apply(self, update: Any) -> None:
        """Apply an update to the model."""


AnyStep = TypeVar("AnyStep", bound=TrainingStep)


@dataclass(frozen=True)
class Blocks:
    """Blocks cached in memory and materialized to shared storage, with row counts per ``(fold, label)``."""

    table: DataFrame
    count: int
    tasks: int
    row_counts: dict[tuple[int, int], int]

    @classmethod
    def pack(
        cls,
        df: DataFrame,
        values: Sequence[str],
        label: str,
        fold: str,
        bins: Sequence[int] = (),
    ) -> Blocks:
        """Deduplicate rows and pack them into blocks. ``values``, ``label`` and ``fold`` are expressions over ``df``.

        If the values are bin indices, ``bins`` gives each feature's bin count, allowing a much shorter grouping key.
        """
        columns = {f"value_{index}": value for index, value in enumerate(values)}
        key_exprs, decode_exprs = (
            _pack_bin_keys(columns, bins)
            if bins
            else (columns, dict(zip(columns, columns)))
        )
        cells_df = materialize(
            df.groupBy(
                *to_aliased_columns(
                    key_exprs, label=f"tinyint({label})", fold=f"smallint({fold})"
                )
            ).count()
        )
        counts = (
            cells_df.groupBy("fold", "label")
            .agg(*to_aliased_columns(rows="sum(count)", cells="count(*)"))
            .collect()
        )
        row_counts = _row_counts(counts)

        num_cells = sum(row.cells for row in counts)
        num_blocks = max(
            math.ceil(num_cells / _BLOCK_CELLS),
            min(1 + num_cells // _SMALL_BLOCK_CELLS, _FEW_BLOCKS),
            2,
        )
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        num_tasks = _task_count(num_blocks, num_cores, _MEASURED_BLOCKS_PER_TASK)
        num_pack_tasks = _task_count(num_blocks, num_tasks, _PACKED_BLOCKS_PER_TASK)

        def build_block(table: pa.Table) -> pa.Table:
            table = table.sort_by("hash")
            block_id = table["block"][0].as_py()
            matrix = np.stack([table[name].to_numpy() for name in columns])
            block = Block(
                block_id,
                matrix,
                *(table[name].to_numpy() for name in ("label", "fold", "count")),
            )
            return pa.table(_parcel(block_id, block))

        prepare_tasks(df.sparkSession)
        packed_df = (
            cells_df.select(*to_aliased_columns(decode_exprs), "label", "fold", "count")
            .selectExpr("*", "xxhash64(*) AS hash")
            .selectExpr(
                "*",
                f"pmod(hash, {num_blocks}) AS block",
                f"int(pmod(hash, {num_blocks}) % {num_pack_tasks}) AS task",
            )
            .repartitionById(num_pack_tasks, "task")
            .groupBy("task", "block")
            .applyInArrow(build_block, _PAYLOAD_SCHEMA)
        )
        return cls(
            materialize(packed_df).coalesce(num_tasks).persist(),
            num_blocks,
            num_tasks,
            row_counts,
        )

    @classmethod
    def in_place(
        cls, df: DataFrame, values: Sequence[str], label: str, fold: str
    ) -> Blocks:
        """Like ``pack``, but build blocks within the partitions of ``df``, without deduplicating or shuffling rows."""
        columns = {f"value_{index}": value for index, value in enumerate(values)}

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block_id, batch in enumerate(
                filter(len, batches), start=TaskContext.get().partitionId() << 32
            ):
                *features, labels, folds = (
                    column.to_numpy(zero_copy_only=False) for column in batch.columns
                )
                yield _parcel(
                    block_id,
                    Block(
                        block_id,
                        np.stack(features),
                        labels,
                        folds,
                        np.ones(len(batch), np.int64),
                    ),
                )

        def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _deserialize_payloads(batches):
                grouped = pa.table(
                    {"fold": block.fold, "label": block.label.astype(float)}
                ).group_by(["fold", "label"])
                yield from grouped.aggregate([([], "count_all")]).to_batches()

        prepare_tasks(df.sparkSession)
        projected_df = df.select(
            *to_aliased_columns(
                columns, label=f"tinyint({label})", fold=f"smallint({fold})"
            )
        )
        packed_df = materialize(projected_df.mapInArrow(build_blocks, _PAYLOAD_SCHEMA))
        counts_df = packed_df.mapInArrow(
            count_rows, "fold SMALLINT, label DOUBLE, count_all BIGINT"
        )
        counts_df = counts_df.groupBy(
            "fold", *to_aliased_columns(label="try_cast(label AS INT)")
        ).agg(*to_aliased_columns(rows="sum(count_all)"))
        row_counts = _row_counts(counts_df.collect())
        num_blocks = packed_df.count()
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        num_tasks = min(
            packed_df.rdd.getNumPartitions(),
            _task_count(num_blocks, num_cores, _MEASURED_BLOCKS_PER_TASK),
        )
        return cls(
            packed_df.coalesce(num_tasks).persist(), num_blocks, num_tasks, row_counts
        )

    def class_sizes(self, held_out_folds: Collection[int] = ()) -> np.ndarray:
        """Return the row counts of classes 0 and 1, excluding the held-out folds."""
        sizes = np.zeros(2)
        for (fold, label), num_rows in self.row_counts.items():
            sizes[label] += 0 if fold in held_out_folds else num_rows
        if not sizes.all():
            raise ValueError(
                f"only one class is left without the folds {sorted(held_out_folds)}"
            )
        return sizes

    def with_state(self, compute_state: Callable[[Block], Any]) -> Blocks:
        """Attach a ``state`` to each block. The result is only cached, so lost partitions are recomputed."""

        def attach_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                _parcel(block.number, block._replace(state=compute_state(block)))
                for block in _deserialize_payloads(batches)
            )

        return replace(
            self, table=self.table.mapInArrow(attach_state, _PAYLOAD_SCHEMA).persist()
        )

    def group_count(self, steps: Sequence[TrainingStep]) -> int:
        """Return the number of model groups in a pass. Each group runs its own tasks over all blocks."""
        return max(
            1,
            min(
                len(steps),
                self.table.sparkSession.sparkContext.defaultParallelism // self.tasks,
            ),
        )

    def advance(self, steps: Sequence[TrainingStep]) -> None:
        """Run one training pass for all the given models."""
        indexed_steps = list(enumerate(steps))
        num_groups = self.group_count(steps)
        groups = [
            dict(indexed_steps[offset::num_groups]) for offset in range(num_groups)
        ]
        partial_dfs = [
            self.table.mapInArrow(
                partial(_compute_partition_stats, group), _PAYLOAD_SCHEMA
            )
            for group in groups
        ]
        if self.tasks * sum(step.measurement_bytes for step in steps) <= COLLECT_BYTES:
            partials_by_model = [[] for _ in steps]
            for model_id, payload in reduce(DataFrame.union, partial_dfs).collect():
                partials_by_model[model_id].append(pickle.loads(payload))
            updates = enumerate(
                step.decide(reduce(step.merge, partials))
                for step, partials in zip(steps, partials_by_model)
            )
        else:
            updates_df = reduce(DataFrame.union, map(self._decide, partial_dfs, groups))
            updates = [
                (model_id, pickle.loads(payload))
                for model_id, payload in updates_df.collect()
            ]
        for model_id, update in updates:
            steps[model_id].apply(update)

    def finish(self, steps: Sequence[AnyStep]) -> Sequence[AnyStep]:
        """Train all models to completion and return them in input order."""
        while pending_steps := [step for step in steps if not step.done]:
            cumulative_bytes = accumulate(
                step.measurement_bytes for step in pending_steps
            )
            self.advance(
                pending_steps[
                    : max(1, sum(size <= PASS_BYTES for size in cumulative_bytes))
                ]
            )
        return steps

    def release(self) -> None:
        """Unpersist the blocks to free executor memory."""
        self.table.unpersist()

    def _decide(self, sums: DataFrame, steps: dict[int, TrainingStep]) -> DataFrame:
        """Merge each model's partial aggregates and compute its update on the executors."""
        if self.tasks > FAN_IN:
            sums = self._merge(
                sums,
                steps,
                f"spark_partition_id() DIV {FAN_IN}",
                then=lambda _, total: total,
            )
        return self._merge(
            sums, steps, "0", then=lambda step, total: step.decide(total)
        )

    def _merge(
        self,
        sums: DataFrame,
        steps: dict[int, TrainingStep],
        bucket_expr: str,
        then: Callable[[TrainingStep, Any], Any],
    ) -> DataFrame:
        """Merge partial aggregates by model and bucket, and apply ``then`` to each total."""

        def merge_partials(partials: pa.Table) -> pa.Table:
            model_id = partials["number"][0].as_py()
            total = reduce(
                steps[model_id].merge, _deserialize_payloads(partials.to_batches())
            )
            return pa.table(_parcel(model_id, then(steps[model_id], total)))

        partitioned_df = sums.selectExpr("*", f"{bucket_expr} AS lane").repartition(
            self.tasks, "number", "lane"
        )
        return partitioned_df.groupBy("number", "lane").applyInArrow(
            merge_partials, _PAYLOAD_SCHEMA
        )


def _pack_bin_keys(
    columns: dict[str, str], bins: Sequence[int]
) -> tuple[dict[str, str], dict[str, str]]:
    """Return expressions that bit-pack the bin indices into integer keys, and expressions that decode each column."""
    words, decode_exprs, bit_offset = [[]], {}, 0
    for (name, value), num_bins in zip(columns.items(), bins):
        bit_width = max(1, (num_bins - 1).bit_length())
        if bit_offset + bit_width > 63:
            words, bit_offset = [*words, []], 0
        words[-1].append(f"shiftleft(bigint({value}), {bit_offset})")
        decode_exprs[name] = (
            f"tinyint(shiftright(key_{len(words) - 1}, {bit_offset}) & {(1 << bit_width) - 1})"
        )
        bit_offset += bit_width
    return {
        f"key_{index}": f"({' | '.join(terms)})" for index, terms in enumerate(words)
    }, decode_exprs


def _row_counts(counts: Sequence[Row]) -> dict[tuple[int, int], int]:
    if {row.label for row in counts} != {0, 1}:
        raise ValueError("training needs rows of both classes, labelled 0 and 1")
    return {(row.fold, row.label): row.rows for row in counts}


def _task_count(num_blocks: int, parallelism: int, blocks_per_task: int) -> int:
    """Return the smallest multiple of ``parallelism`` that respects ``blocks_per_task``, capped at ``num_blocks``."""
    return min(
        num_blocks,
        parallelism * math.ceil(num_blocks / (parallelism * blocks_per_task)),
    )


def _compute_partition_stats(
    steps: dict[int, TrainingStep], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    _settle_worker()
    totals = {}
    for block in _deserialize_payloads(batches):
        for model_id, step in steps.items():
            if model_id not in totals:
                totals[model_id] = step.measure(block)
            elif hasattr(step, "measure_into"):
                step.measure_into(totals[model_id], block)
            else:
                totals[model_id] = step.merge(totals[model_id], step.measure(block))
    for model_id in list(totals):
        yield _parcel(model_id, totals.pop(model_id))


def _parcel(number: int, content: Any) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "number": [number],
            "content": [pickle.dumps(content, pickle.HIGHEST_PROTOCOL)],
        }
    )


def _deserialize_payloads(batches: Iterable[pa.RecordBatch]) -> Iterator[Any]:
    return (
        pickle.loads(payload.as_buffer())
        for batch in batches
        for payload in batch["content"]
    )


@cache
def _settle_worker() -> None:
    """Exclude loaded modules from post-task garbage collection, which would take longer than a short pass."""
    gc.freeze()
