"""Tests that streaming matches batch output regardless of arrival order, batch boundaries, restarts and replays."""

import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest

from holdfast.cli import discover_jobs
from holdfast.sources.workspace import Workspace
from holdfast.streaming.sinks import UpsertTable
from tests.comparison import assert_same_rows

SOURCES = {
    "stream_score_requests": "form_requests",
    "stream_daily_risk": "form_requests",
    "stream_risk_register": "form_requests",
    "stream_upload_intake": "upload_lines",
}


def test_upsert_keeps_latest_row_per_key_across_compactions(spark, frame, tmp_path):
    batches = [
        frame(rows.items(), "key STRING, value INT")
        for rows in ({"a": 1, "b": 1}, {"a": 2}, {"b": 3, "c": 3})
    ]
    table = UpsertTable(
        Workspace(spark, str(tmp_path)),
        "table",
        batches[0].schema,
        ["key"],
        compact_every=2,
    )
    for batch_id in (0, 1, 1, 2, 2):
        table.merge(batches[batch_id], batch_id)
    assert sorted(map(tuple, table.read().collect())) == [("a", 2), ("b", 3), ("c", 3)]


def test_aggregating_merge_is_idempotent_across_compactions(spark, frame, tmp_path):
    batches = [
        frame(rows.items(), "key STRING, n BIGINT")
        for rows in ({"a": 1, "b": 1}, {"a": 2}, {"b": 3, "c": 3})
    ]
    table = UpsertTable(
        Workspace(spark, str(tmp_path)),
        "table",
        batches[0].schema,
        ["key"],
        2,
        {"n": "sum(n)"},
    )
    for batch_id in (0, 1, 1, 2, 2):
        table.merge(batches[batch_id], batch_id)
    assert sorted(map(tuple, table.read().collect())) == [("a", 3), ("b", 4), ("c", 3)]


def test_intake_rerun_reads_only_stored_totals(spark, run, awkward_dir):
    first_run = run("stream_upload_intake")
    rerun_df = discover_jobs()["stream_upload_intake"](
        spark, awkward_dir, first_run.workspace.root
    )
    assert rerun_df.inputFiles() and all(
        "/line_totals/" in path for path in rerun_df.inputFiles()
    )
    assert_same_rows(rerun_df.toArrow(), first_run.table)


def test_streaming_preserves_session_config(spark, run):
    run("stream_daily_risk")
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
