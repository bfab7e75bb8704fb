"""Reconcile row IDs across the stage tables of a workflow run to detect missing, extra, duplicate or leaked rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from holdfast.functions.sql import array_of, literal, to_aliased_columns


class _StageTransition(NamedTuple):
    """SQL expressions over per-ID row counts, used to reconcile a stage with its source.

    ``source`` and ``own`` are the ID's counts in the upstream and current stages. ``moved`` is the train/test
    leakage condition, and ``more_rows`` counts additional rows to include in the stage's row count.
    """

    source: str
    own: str
    moved: str = "false"
    more_rows: str = "0"


_STAGE_TRANSITIONS = {
    "cleaned": _StageTransition("usable", "cleaned"),
    "engineered": _StageTransition("cleaned", "engineered"),
    "selected": _StageTransition("engineered", "selected"),
    "split": _StageTransition("selected", "train + test", "train > 0 AND test > 0"),
    "rebalanced": _StageTransition(
        "train",
        "rebalanced",
        "test > 0 AND rebalanced + synthetic + neighbour > 0",
        "synthetic",
    ),
    "predictions": _StageTransition(
        "test", "predictions", "train > 0 AND predictions > 0"
    ),
}
_PLAIN_STAGES = ("cleaned", "engineered", "selected", "train", "test", "predictions")
DISCREPANCY_COLUMNS = ("lost_ids", "extra_ids", "doubled_ids", "moved_ids")


def reconcile_stages(entries: DataFrame) -> DataFrame:
    """Return a reconciliation report with six rows per ``run_id``, one for each stage.

    Each row holds the stage's row count, its source ID count, the ``DISCREPANCY_COLUMNS`` and a ``passed`` flag.

    ``entries`` has one record per written row, with its ``stage_name`` and ``row_id``. Raw rows also set
    ``is_usable``. Synthetic rows have a positive ``copy_no`` and their second parent in ``neighbour_id``. Entries
    are pre-aggregated per ID before the only large shuffle, so large runs and heavily duplicated IDs cause no skew.
    """
    parent_ids_expr = "IF(stage_name = 'rebalanced' AND neighbour_id IS NOT NULL, array(row_id, neighbour_id), array(row_id))"
    count_conditions = {
        **{stage: f"stage_name = {literal(stage)}" for stage in _PLAIN_STAGES},
        "usable": "stage_name = 'raw' AND is_usable",
        "rebalanced": "stage_name = 'rebalanced' AND parent_no = 0 AND coalesce(copy_no, 0) <= 0",
        "synthetic": "stage_name = 'rebalanced' AND parent_no = 0 AND copy_no > 0",
        "neighbour": "parent_no = 1",
    }
    exploded_df = entries.selectExpr(
        "*", f"posexplode({parent_ids_expr}) AS (parent_no, id)"
    )
    counts_per_id = exploded_df.groupBy("run_id", "id").agg(
        *to_aliased_columns(
            {
                entry_type: f"count_if({condition})"
                for entry_type, condition in count_conditions.items()
            }
        )
    )
    stages_expr = array_of(
        _stage_metrics_expr(stage_name, transition)
        for stage_name, transition in _STAGE_TRANSITIONS.items()
    )
    stage_metrics = (
        counts_per_id.groupBy("run_id")
        .agg(*to_aliased_columns(stages=stages_expr))
        .selectExpr("run_id", "inline(stages)")
    )
    return stage_metrics.selectExpr(
        "*", f"{' + '.join(DISCREPANCY_COLUMNS)} = 0 AS passed"
    )


def _stage_metrics_expr(stage_name: str, transition: _StageTransition) -> str:
    source_count, target_count, leakage_condition, additional_rows = transition
    conditions = {
        "source_ids": f"{source_count} > 0",
        "lost_ids": f"{source_count} > 0 AND {target_count} = 0",
        "extra_ids": f"{source_count} = 0 AND {target_count} > 0",
        "doubled_ids": f"{target_count} > 1",
        "moved_ids": leakage_condition,
    }
    count_exprs = ", ".join(
        f"count_if(id IS NOT NULL AND {condition}) AS {metric}"
        for metric, condition in conditions.items()
    )
    return f"struct({literal(stage_name)} AS stage_name, sum({target_count} + {additional_rows}) AS row_count, {count_exprs})"
