"""Shared fixtures for the Spark session, input tables and cached job results."""

from __future__ import annotations

import inspect
import os
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from holdfast.cli import discover_jobs
from holdfast.session import build_session, create_small_df
from holdfast.sources.workspace import Workspace
from tests.awkward_tables import write_edge_case_tables

JOB_PROPERTY = "holdfast.test.job"


class JobRun(NamedTuple):
    """A job's result, output workspace, and final and intermediate physical plans."""

    table: pa.Table
    workspace: Workspace
    plan: str
    earlier_plans: list[str]

    @property
    def rows(self) -> pd.DataFrame:
        return self.table.to_pandas()

    def output(self, name: str) -> pd.DataFrame:
        return pd.read_parquet(self.workspace.path(name))


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Keep small tables in multiple partitions to exercise cross-partition merging, as happens at scale.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a Spark DataFrame from rows and a schema, or from a pandas DataFrame."""

    def create_df(rows, schema=None):
        if schema:
            return create_small_df(spark, rows, schema)
        return spark.createDataFrame(pa.Table.from_pandas(rows, preserve_index=False))

    return create_df


def _test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def tiny_dir():
    return _test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward tables")
    write_edge_case_tables(tiny_dir, data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def plans_by_job(spark):
    """Record the physical plan of every checkpointed, written or collected DataFrame, keyed by job."""
    plans = defaultdict(list)
    df_class = type(spark.range(0))

    def with_plan_capture(action):
        def wrapper(self, *args, **kwargs):
            if job_key := spark.sparkContext.getLocalProperty(JOB_PROPERTY):
                df = self if isinstance(self, df_class) else self._df
                plans[job_key].append(df._jdf.queryExecution().sparkPlan().toString())
            return action(self, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for cls, method_names in {
            df_class: ("checkpoint", "collect", "toArrow"),
            DataFrameWriter: ("parquet", "csv"),
        }.items():
            for name in method_names:
                patch.setattr(cls, name, with_plan_capture(getattr(cls, name)))
        yield plans


@pytest.fixture(scope="session")
def start(spark, awkward_dir, tmp_path_factory, plans_by_job):
    """Starts a job by name, on the awkward tables unless told otherwise. A few jobs can run side by side."""

    def run_job(job, data_dir, workspace, options):
        if "output_dir" in inspect.signature(job).parameters:
            options["output_dir"] = workspace.root
        spark.sparkContext.setLocalProperty(JOB_PROPERTY, workspace.root)
        result = job(spark, data_dir, **options)
        intermediate_plans = list(plans_by_job[workspace.root])
        table = result.toArrow()
        return JobRun(
            table,
            workspace,
            result._jdf.queryExecution().executedPlan().toString(),
            intermediate_plans,
        )

    @cache
    def submit_job(name, data_dir=awkward_dir, **options):
        workspace = Workspace(spark, str(tmp_path_factory.mktemp(name)))
        return pool.submit(run_job, discover_jobs()[name], data_dir, workspace, options)

    pool = ThreadPoolExecutor(max_workers=4)
    yield submit_job
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def run(start):
    """Like ``start``, but waits for the result."""
    return lambda *args, **kwargs: start(*args, **kwargs).result()


@pytest.fixture(scope="module")
def selected_jobs(request):
    """Return a function listing the ``name`` parameters of a test's selected cases, so their jobs can be submitted early."""
    return lambda test: [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test
    ]


@pytest.fixture(scope="session")
def splits(run):
    """Return the split and scaled edge-case subscribers, indexed by row id."""
    return run("split_and_scale").rows.set_index("row_id").sort_index()


@pytest.fixture(scope="session")
def train(splits):
    """Return the label and features of the training split."""
    return splits[splits.split_name == "train"].drop(columns="split_name")
