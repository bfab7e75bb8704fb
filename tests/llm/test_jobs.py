"""Smoke tests for running corpus jobs on empty tables, on unlabelled edge-case rows and through the CLI."""

import pytest

from holdfast import cli
from holdfast.llm import jobs
from holdfast.sources.tables import table_path
from holdfast.sources.workspace import Workspace
from tests.llm.made_up import EDGE_CASE_TEXTS

JOBS = cli.discover_jobs([jobs])


@pytest.fixture(scope="module")
def folders(spark, tiny_dir, odd, empty, tmp_path_factory):
    """Return two input directories: one with empty tables and one with only the edge-case documents."""
    data_dirs = [str(tmp_path_factory.mktemp(name)) for name in ("empty", "unlabelled")]
    for data_dir, docs in zip(data_dirs, (empty, odd)):
        docs.write.parquet(table_path(data_dir, "documents"))
        for name in ("labels", "embeddings"):
            spark.read.parquet(table_path(tiny_dir, name)).limit(0).write.parquet(
                table_path(data_dir, name)
            )
    return data_dirs


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_and_unlabelled_tables(spark, folders, name):
    expected = {"nearest_embeddings": 0, "near_duplicate_components": 8}.get(
        name, len(EDGE_CASE_TEXTS)
    )
    assert [len(JOBS[name](spark, data_dir).collect()) for data_dir in folders] == [
        0,
        expected,
    ]


def test_cli_runs_corpus_job(spark, tiny_dir, tmp_path):
    cli.main(
        [
            "nearest_embeddings",
            tiny_dir,
            "--k",
            "2",
            "--relaxation",
            "1.5",
            "--output-dir",
            str(tmp_path),
        ],
        [jobs],
    )
    assert (
        len(JOBS) == 10
        and Workspace(spark, str(tmp_path)).read("results/nearest_embeddings").count()
        == 10
    )
