"""Mutual information between features and a 0/1 label, in nats."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.functions.sql import (
    balanced_sum,
    to_column_map,
    quote_identifier,
    to_aliased_columns,
)
from holdfast.functions.statistics import digamma
from holdfast.functions.values import finite_or_null
from holdfast.operators.ordering import RangePartitions
from holdfast.operators.reshape import class_counts, add_missing_features
from holdfast.session import materialize, prepare_tasks

# Number of distinct values per sorted run in the neighbour search.
_RUN_LENGTH = 4096
_EXPLODE_BY_CLASS_EXPR = "posexplode(array(negatives, positives)) AS (class_no, own)"

# Each run emits aggregated counts (``times`` is the frequency of each combination) and its boundary values.
_COUNT_COLUMNS = (
    "class_no",
    "own",
    "times",
    "tied",
    "needed",
    "at_ends",
    "inside",
    "others",
    "negatives",
    "positives",
)
_RUN_RESULT_SCHEMA = pa.schema(
    {
        "feature_name": pa.string(),
        "value": pa.float64(),
        **dict.fromkeys(_COUNT_COLUMNS, pa.int64()),
        **dict.fromkeys(("open_0", "open_1"), pa.bool_()),
    }
)


def discrete_mutual_info(level_counts: DataFrame) -> DataFrame:
    """Compute exact mutual information per feature from ``level_class_counts`` output, treating null as a level."""

    def xlogx_expr(count: str) -> str:
        return f"IF({count} = 0, 0D, {count} * ln({count}))"

    row_count = "sum(negatives + positives)"
    conditional_term = f"sum({xlogx_expr('negatives')} + {xlogx_expr('positives')} - {xlogx_expr('(negatives + positives)')})"
    marginal_term = f"({xlogx_expr('sum(negatives)')} + {xlogx_expr('sum(positives)')} - {xlogx_expr(row_count)})"
    return level_counts.groupBy("feature_name").agg(
        *to_aliased_columns(
            row_count=row_count,
            mutual_info=f"greatest(0D, try_divide({conditional_term} - {marginal_term}, {row_count}))",
        )
    )


def continuous_mutual_info(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    k: int,
    run_length: int = _RUN_LENGTH,
) -> DataFrame:
    """Estimate mutual information per numeric column with the nearest-neighbour method of Ross (2014).

    The result is null unless both classes have more than ``k`` rows.

    For each row, the estimator needs the number m of rows strictly closer than its k-th same-class neighbour.
    Ties are usually broken by adding random jitter. This implementation instead derives the expected digamma(m)
    under jitter from counts, so the result is deterministic and the cost after the first scan scales with the
    number of distinct values rather than the number of rows.

    Most neighbours are found locally, within a short sorted run. Only the boundary values of each run are
    shuffled again to resolve the rest.
    """
    numeric_exprs = {
        name: finite_or_null(f"double({quote_identifier(name)})") for name in columns
    }
    counts = class_counts(df, numeric_exprs, label, "value").where("value IS NOT NULL")
    # Sorting on the numeric column alone is much cheaper and still orders the values within each feature.
    sorted_counts = counts.repartitionByRange(
        "feature_name", "value"
    ).sortWithinPartitions("value")
    prepare_tasks(df.sparkSession)
    run_results = materialize(
        sorted_counts.mapInArrow(
            partial(_process_sorted_runs, k, run_length),
            from_arrow_schema(_RUN_RESULT_SCHEMA),
        )
    )
    boundary_values = run_results.where("times IS NULL")
    boundary_values = boundary_values.select(
        "feature_name", "value", "negatives", "positives", "tied", "open_0", "open_1"
    )
    boundary_values = RangePartitions.cut(boundary_values, ["feature_name"], ["value"])
    cross_run_counts = _count_rows_in_intervals(
        materialize(_reaches(boundary_values, k, run_length)), boundary_values.rows
    ).withColumn("times", F.lit(1))
    sparse_terms = _mean_digamma(
        run_results.where("needed IS NOT NULL").unionByName(
            cross_run_counts, allowMissingColumns=True
        )
    )

    # When more than k rows of one class share a value, jitter reduces to a random ordering of all the tied rows.
    dense_psi_expr = (
        f"{digamma(str(k))} - {digamma('own')} + {digamma('tied')} AS psi_closer"
    )
    dense_terms = run_results.where(f"own > {k}").selectExpr(
        "feature_name", "class_no", "own * times AS rows", dense_psi_expr
    )
    feature_totals = (
        dense_terms.unionByName(sparse_terms)
        .groupBy("feature_name")
        .agg(
            *to_aliased_columns(
                row_count="sum(rows)",
                positives="sum(rows * class_no)",
                psi_closer="sum(rows * psi_closer)",
            )
        )
        .withColumn("negatives", F.expr("row_count - positives"))
    )
    class_psi_expr = (
        f"negatives * {digamma('negatives')} + positives * {digamma('positives')}"
    )
    estimate_expr = f"{digamma('row_count')} + {digamma(str(k))} - ({class_psi_expr} + psi_closer) / row_count"
    # Round away floating-point differences from summation order so that identical features get identical scores.
    mutual_info_expr = f"IF(least(negatives, positives) > {k}, round(greatest(0D, {estimate_expr}), 12), NULL) AS mutual_info"
    return add_missing_features(
        feature_totals.selectExpr("feature_name", "row_count", mutual_info_expr),
        columns,
    ).fillna(0, "row_count")


def _process_sorted_runs(
    k: int, run_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split sorted class counts into single-feature runs and apply ``_count_run_neighbours`` to each."""
    for batch in filter(len, batches):
        tables = [_RUN_RESULT_SCHEMA.empty_table()]
        for feature in batch["feature_name"].unique().to_pylist():
            feature_batch = batch.filter(
                pc.equal(batch["feature_name"], feature)
            ).select(["value", "negatives", "positives"])
            for start in range(0, len(feature_batch), run_length):
                values, *counts_by_class = (
                    column.to_numpy()
                    for column in feature_batch[start : start + run_length].columns
                )
                for table in _count_run_neighbours(values, counts_by_class, k):
                    tables.append(
                        table.append_column(
                            "feature_name", pa.repeat(feature, len(table))
                        )
                    )
        yield from pa.concat_tables(
            tables, promote_options="default"
        ).combine_chunks().to_batches()


def _count_run_neighbours(
    values: np.ndarray, counts_by_class: Sequence[np.ndarray], k: int
) -> Iterator[pa.Table]:
    """Yield aggregated counts for the values that can be resolved within a run, then the run's boundary values.

    A value is resolved for a class if it has more than ``k`` rows of that class, or ``k`` same-class neighbours on
    each side within the run. The rest are flagged in ``open_0`` and ``open_1``. The boundary extends ``2 * k`` rows
    of each class from both ends of the run, so it includes the unresolved values and every value that their
    intervals, or those from other runs, can cover.
    """

    def aggregate_counts(class_no: int, **counts: np.ndarray) -> pa.Table:
        table = pa.table({"class_no": np.full(len(counts["own"]), class_no), **counts})
        frequencies = table.group_by(table.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        return frequencies.rename_columns({"count_all": "times"})

    tied = sum(counts_by_class)
    is_boundary = np.zeros(len(values), bool)
    boundary_columns = {
        "value": values,
        "negatives": counts_by_class[0],
        "positives": counts_by_class[1],
        "tied": tied,
    }
    for class_no, own in enumerate(counts_by_class):
        capped_counts = np.minimum(own, k)
        value_indices = np.arange(len(own)).repeat(capped_counts)
        offsets = capped_counts.cumsum() - capped_counts
        is_sparse = (own > 0) & (own <= k)
        is_interior = (offsets >= k) & (offsets + k < len(value_indices))
        neighbour_indices = value_indices[
            offsets[is_sparse & is_interior] + np.arange(-k, k + 1)[:, None]
        ]
        yield aggregate_counts(class_no, own=own[own > k], tied=tied[own > k])
        yield aggregate_counts(
            class_no, **_compute_interval_counts(values, own, tied, neighbour_indices)
        )
        boundary_columns[f"open_{class_no}"] = is_sparse & ~is_interior
        start, end = (
            (value_indices[2 * k - 1] + 1, value_indices[-2 * k])
            if len(value_indices) >= 2 * k
            else (0, 0)
        )
        is_boundary[:start] = is_boundary[end:] = True
    yield pa.table(boundary_columns).filter(is_boundary)


def _compute_interval_counts(
    values: np.ndarray, own: np.ndarray, tied: np.ndarray, neighbour_indices: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the same counts as ``_reaches`` and ``_count_rows_in_intervals`` for a single run, using NumPy.

    ``own`` and ``tied`` are the same-class and total row counts per value. Each column of ``neighbour_indices``
    holds a value's index in the middle, with the indices of its k same-class neighbours on each side.
    """
    k = len(neighbour_indices) // 2
    column_indices = np.arange(neighbour_indices.shape[1])
    below = neighbour_indices[k - 1 :: -1]
    centre = values[neighbour_indices[k]]
    above = neighbour_indices[k + 1 :]
    dist_below = centre - values[below]
    dist_above = values[above] - centre
    radius = np.sort(np.vstack([dist_below, dist_above]), axis=0)[k - 1]
    has_low = (dist_below == radius).any(axis=0)
    low = below[(dist_below == radius).argmax(axis=0), column_indices]
    has_high = (dist_above == radius).any(axis=0)
    high = above[(dist_above == radius).argmax(axis=0), column_indices]
    endpoints = np.where(has_low, values[low], centre - radius), np.where(
        has_high, values[high], centre + radius
    )
    cumulative_counts = np.append(0, tied.cumsum())
    count_below, count_at_or_below = (
        cumulative_counts[values.searchsorted(endpoints, side)]
        for side in ("left", "right")
    )
    same_class_at_endpoints = has_low * own[low] + has_high * own[high]
    return {
        "own": own[neighbour_indices[k]],
        "needed": k
        - (dist_below < radius).sum(axis=0)
        - (dist_above < radius).sum(axis=0),
        "at_ends": same_class_at_endpoints,
        "inside": count_below[1] - count_at_or_below[0],
        "others": (count_at_or_below - count_below).sum(axis=0)
        - same_class_at_endpoints,
    }


def _reaches(values: RangePartitions, k: int, run_length: int) -> DataFrame:
    """Build the interval centred on each unresolved value that extends to its k-th same-class neighbour.

    That neighbour is the ``known`` endpoint and ``position`` is the opposite endpoint. ``at_ends`` counts the
    same-class rows at both endpoints, of which ``needed`` are among the ``k`` nearest.
    """
    ranked_values = values.accumulate(
        {
            "seen": "tied",
            "place_0": "int(negatives > 0)",
            "place_1": "int(positives > 0)",
        }
    ).rows
    # The k-th same-class neighbour is at most k values away, so a run overlap of k and k rows per value suffice.
    run_ids_expr = f"sequence(greatest(place - {k}, 0) DIV {run_length}, (place + {k}) DIV {run_length})"
    exploded_df = (
        ranked_values.selectExpr("*", _EXPLODE_BY_CLASS_EXPR)
        .where("own > 0")
        .selectExpr("*", "IF(class_no = 0, place_0, place_1) AS place")
        .selectExpr("*", f"explode({run_ids_expr}) AS run")
        .selectExpr("*", f"explode(sequence(1, least(own, {k}))) AS copy")
    )
    run_window = Window.partitionBy("feature_name", "class_no", "run").orderBy(
        "place", "copy"
    )
    lag_columns, lead_columns = (
        [f"{direction}_{offset}" for offset in range(1, k + 1)]
        for direction in ("lag", "lead")
    )
    neighbour_columns = {
        f"{direction}_{offset}": F.expr(
            f"{direction}(struct(value, own, seen, tied), {offset})"
        ).over(run_window)
        for direction in ("lag", "lead")
        for offset in range(1, k + 1)
    }

    def distance_expr(neighbour: str) -> str:
        return f"coalesce(abs({neighbour}.value - value), double('inf'))"

    def endpoint_expr(neighbours: Sequence[str]) -> str:
        return f"CASE {' '.join(f'WHEN {distance_expr(neighbour)} = radius THEN {neighbour}' for neighbour in neighbours)} END"

    # The k nearest neighbours are the i nearest below and the k - i nearest above, for the i that minimises the radius.
    distance_pairs = zip(
        ["0D", *map(distance_expr, lag_columns)],
        [*map(distance_expr, reversed(lead_columns)), "0D"],
    )
    radius_expr = f"least({', '.join(f'greatest({dist_below}, {dist_above})' for dist_below, dist_above in distance_pairs)})"
    closer_count_expr = balanced_sum(
        [f"int({distance_expr(neighbour)} < radius)" for neighbour in neighbour_columns]
    )
    return (
        exploded_df.withColumns(neighbour_columns)
        .where(
            f"IF(class_no = 0, open_0, open_1) AND copy = 1 AND run = place DIV {run_length}"
        )
        .withColumn("radius", F.expr(radius_expr))
        .withColumns(
            to_column_map(
                low=endpoint_expr(lag_columns), high=endpoint_expr(lead_columns)
            )
        )
        .selectExpr(
            "feature_name",
            "class_no",
            "own",
            f"{k} - {closer_count_expr} AS needed",
            "coalesce(low.own, 0) + coalesce(high.own, 0) AS at_ends",
            "coalesce(high, low) AS known",
            "IF(high IS NULL, value + radius, coalesce(low.value, value - radius)) AS position",
        )
    )


def _count_rows_in_intervals(intervals: DataFrame, values: DataFrame) -> DataFrame:
    """Count the rows strictly within each interval (``inside``) and the other-class rows at its endpoints (``others``).

    The ``position`` endpoints are unioned with the values and sorted, so their counts come from a running total.
    """
    combined_df = intervals.withColumn("tied", F.expr("0L")).unionByName(
        values.selectExpr("feature_name", "value AS position", "tied"),
        allowMissingColumns=True,
    )
    partitions = RangePartitions.cut(combined_df, ["feature_name"], ["position"])
    count_at_position = F.sum("tied").over(
        partitions.window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return (
        partitions.accumulate({"seen": "tied"})
        .sliced.withColumn("on_position", count_at_position)
        .where("own IS NOT NULL")
        .withColumns(
            to_column_map(
                inside="IF(position < known.value, known.seen - known.tied - seen, seen - on_position - known.seen)",
                others="known.tied + on_position - at_ends",
            )
        )
    )


def _mean_digamma(intervals: DataFrame) -> DataFrame:
    """Compute the expected digamma(m) when ties at an interval's endpoints are broken at random.

    The number of other-class rows before the k-th same-class neighbour follows a negative hypergeometric
    distribution. Its mean and variance feed a gamma approximation, which is exact when no such rows exist.
    """
    return (
        intervals.withColumn("share", F.expr("needed / (at_ends + 1D)"))
        .withColumns(
            to_column_map(
                mean="greatest(inside, own) + needed - 1 + others * share",
                variance="others * (at_ends + others + 1D) * share * (1 - share) / (at_ends + 2)",
            )
        )
        .withColumn(
            "shape", F.expr("IF(variance > 0, pow(mean - 0.5D, 2) / variance, NULL)")
        )
        .selectExpr(
            "feature_name",
            "class_no",
            "own * times AS rows",
            f"{digamma('mean')} + coalesce({digamma('shape')} - ln(shape), 0D) AS psi_closer",
        )
    )
