"""Tests for stopping and resuming the staged workflow and reconciling its outputs."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from holdfast.operators.reconciliation import reconcile_stages

NUM_TREES = 3


def test_reconciliation_counts_discrepancies_per_stage(frame):
    ids_by_stage = {
        "raw": [1, 2, 3, 4, 9, None],
        "cleaned": [1, 2, 3, 9],
        "engineered": [1, 1, 1, 2, 3, 9, None],
        "selected": [1, 2, 3, 9],
        "train": [1, 2, 9],
        "test": [2, 3],
        "rebalanced": [1, 2, 9],
        "predictions": [1, 3],
        "Cleaned": [4],
    }
    rows = [
        (7, stage, row_id, row_id != 9, None, None)
        for stage, ids in ids_by_stage.items()
        for row_id in ids
    ]
    rows += [(7, "rebalanced", 5, None, 1, 3), (8, None, 1, None, 0, None)]
    schema = "run_id BIGINT, stage_name STRING, row_id BIGINT, is_usable BOOLEAN, copy_no INT, neighbour_id BIGINT"
    actual = reconcile_stages(frame(rows, schema)).collect()
    assert [row[2:] for row in actual if row.run_id == 8] == [
        (0, 0, 0, 0, 0, 0, True)
    ] * 6
    assert {row.stage_name: row[2:] for row in actual if row.run_id == 7} == {
        "cleaned": (4, 4, 1, 1, 0, 0, False),
        "engineered": (7, 4, 0, 0, 1, 0, False),
        "selected": (4, 4, 0, 0, 0, 0, True),
        "split": (5, 4, 0, 0, 1, 1, False),
        "rebalanced": (4, 3, 0, 0, 0, 2, False),
        "predictions": (2, 2, 1, 1, 0, 1, False),
    }
