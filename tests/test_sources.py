"""Tests for CSV I/O, workspaces, the model store, the shared directory and the CLI."""

import csv
import math
import shutil
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from holdfast import cli, session
from holdfast.plans import preparation
from holdfast.plans.datasets import subscribers
from holdfast.sources.csv_files import read_csv, write_csv
from holdfast.sources.model_store import load_stored_bundles
from holdfast.sources.tables import read_column_roles, table_path
from holdfast.sources.workspace import Workspace

SPARK_FAILURES = (Py4JJavaError, PySparkException)


def test_csv_round_trip_is_lossless(spark, frame, tmp_path):
    # Synthetic strings that cover CSV parsing edge cases.
    texts = [
        " ",
        " a ",
        "a,b",
        '"',
        '""',
        'a"b',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\r",
        "#c",
        "\0",
        "\t",
    ]
    texts += ["\ufeffé😀", "na", " NA", "x" * 100_000]
    rows = [
        (text, i, 0.1 * 10.0 ** (10 * i - 90), text) for i, text in enumerate(texts)
    ]
    df = frame(rows, "first STRING, id INT, number DOUBLE, last STRING")
    write_csv(df, str(tmp_path / "csv"))
    assert (
        list(
            map(
                tuple,
                read_csv(spark, str(tmp_path / "csv"), df.schema)
                .orderBy("id")
                .collect(),
            )
        )
        == rows
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_single_multiline_csv_is_read_in_parallel(spark, tmp_path, line_end):
    # Synthetic values that resemble separate CSV records, some longer than an input split.
    notes = ["plain", '"\n1,x\n\n"",2\r\n', "é\n" * 900, "id,note\nid,note", "\n"]
    rows = [(i, notes[i % 5], notes[i // 5 % 5]) for i in range(100)]
    with open(tmp_path / "export.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("id", "note", "two\nlines"), *rows]
        )
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    assert small_split_session.read.text(str(tmp_path)).rdd.getNumPartitions() > 100
    schema = StructType.fromDDL("id INT, note STRING, other STRING")
    loaded_df = read_csv(
        small_split_session, str(tmp_path), schema, {"other": "two\nlines"}
    )
    actual = sorted(loaded_df.selectExpr("*", "spark_partition_id()").collect())
    assert [row[:3] for row in actual] == rows and len({row[3] for row in actual}) > 4


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_missing_value_markers_become_null_in_any_column(spark, tmp_path, line_end):
    lines = ["Id,The Text,x", "1,NA,N/A", '2,"",NaN', "3,None,Infinity", "null, ,1.5"]
    (tmp_path / "a.csv").write_bytes(line_end.join(lines).encode())
    schema = StructType.fromDDL("id INT, text STRING, x DOUBLE")
    actual = read_csv(
        spark, str(tmp_path), schema, {"id": "Id", "text": "The Text"}
    ).collect()
    assert list(map(tuple, actual)) == [
        (1, None, None),
        (2, None, None),
        (3, None, None),
        (None, " ", 1.5),
    ]


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text("months,Total Charges\n1,2.5\n0, \n")
    assert read_csv(spark, str(tmp_path)).dtypes == [
        ("months", "int"),
        ("Total Charges", "string"),
    ]


@pytest.mark.parametrize(
    "content",
    ["b,a\n1,2\n", "a\n1\n", "a,b\n1,2,3\n", "a,b\n1,two\n", 'a,b\n1,"2\n3,4\n'],
)
def test_read_csv_raises_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "good.csv").write_text("a,b\n1,2\n")
    (tmp_path / "bad.csv").write_text(content)
    with pytest.raises(SPARK_FAILURES):
        read_csv(spark, str(tmp_path), StructType.fromDDL("a INT, b INT")).collect()


def test_load_subscriber_export_preserves_all_rows(spark, awkward_dir, tmp_path):
    raw_df = subscribers(spark, awkward_dir)
    headers = [role.csv_header for role in read_column_roles(spark, awkward_dir)]
    write_csv(raw_df.toDF("row_id", *headers).repartition(3), str(tmp_path / "csv"))
    loaded_df = preparation.load_subscriber_export(
        spark, awkward_dir, str(tmp_path / "csv"), str(tmp_path / "out")
    )

    def normalize_missing(value):
        is_missing = (
            not math.isfinite(value)
            if isinstance(value, float)
            else value in ("", "N/A", "NaN")
        )
        return None if is_missing else value

    assert set(map(tuple, loaded_df.collect())) == {
        tuple(map(normalize_missing, row)) for row in raw_df.collect()
    }


def test_cleaning_raises_on_missing_column(spark, tiny_dir, tmp_path):
    table = pq.read_table(table_path(tiny_dir, "subscribers"))
    pq.write_table(
        table.drop_columns(["contract"]), table_path(tmp_path, "subscribers")
    )
    with pytest.raises(ValueError, match="lacks the fields contract"):
        preparation.clean_subscribers(spark, str(tmp_path))


def test_publish_overwrites_output_only_on_success(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        workspace.read("numbers")
    workspace.publish("numbers", spark.range(5))
    workspace.publish("numbers", spark.range(3))
    with pytest.raises(SPARK_FAILURES):
        workspace.publish(
            "numbers",
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('stop')) AS id"),
        )
    assert workspace.read("numbers").count() == 3


def read_exported_uploads(job):
    return [
        pd.read_csv(file)
        for file in sorted(Path(job.workspace.path("scored_uploads")).glob("*.csv"))
    ]


def test_cleaning_row_counts_reconcile(run, awkward_dir):
    job = run("clean_subscribers")
    raw_df = pd.read_parquet(table_path(awkward_dir, "subscribers"))
    counts = job.output("cleaning_tally").iloc[0]
    assert (counts.input_rows, counts.kept_rows) == (len(raw_df), len(job.rows))
    assert (
        counts.blank_rows
        == raw_df.drop(columns=["row_id", "churn_reason"]).isna().all(axis=1).sum()
        > 0
    )
    assert (
        counts.rejected_rows
        == len(job.output("rejected_rows"))
        == len(raw_df) - len(job.rows) - counts.blank_rows
    )


def test_insights_are_exported_in_rank_order(run):
    files = sorted(
        Path(run("feature_insights").workspace.path("feature_insights")).glob("*.csv")
    )
    ranks = [
        int(row["rank_no"])
        for file in files
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert ranks == list(range(1, 39))


def test_tree_loading_is_independent_of_node_numbering_and_row_order(
    spark, tiny_dir, tmp_path
):
    for name in ("model_features", "model_bundles"):
        shutil.copyfile(table_path(tiny_dir, name), table_path(tmp_path, name))
    nodes = pd.read_parquet(table_path(tiny_dir, "model_nodes")).sample(
        frac=1, random_state=0
    )
    for column in ("node_no", "left_no", "right_no"):
        nodes[column] = nodes[column].where(
            nodes[column] <= 0, 5000 - 3 * nodes[column]
        )
    nodes.to_parquet(table_path(tmp_path, "model_nodes"), index=False)
    original, renumbered = (
        load_stored_bundles(spark, folder)["random_forest"]
        for folder in (tiny_dir, str(tmp_path))
    )
    assert renumbered.to_document() == original.to_document()
    with pytest.raises(ValueError, match="no stored model is called other"):
        load_stored_bundles(spark, tiny_dir, ["other"])


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_ship_package_distributes_importable_archive_once(spark, monkeypatch, tmp_path):
    py_files = []
    monkeypatch.setattr(session, "_is_local", lambda _: False)
    monkeypatch.setattr(session, "_supplied_contexts", set())
    monkeypatch.setattr(session, "shared_folder", lambda _: str(tmp_path))
    monkeypatch.setattr(spark.sparkContext, "addPyFile", py_files.append)
    session.ship_package(spark)
    session.ship_package(spark)
    (archive,) = py_files
    code = f"import sys; sys.path.insert(0, {archive!r}); import holdfast.models.trees as m; print(m.__file__)"
    assert subprocess.check_output(
        [sys.executable, "-c", code], cwd=tmp_path, text=True
    ).startswith(archive)


def test_collect_bounded_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="at most 10 numbers"):
        session.collect_bounded(spark.range(10**12), 10, "numbers")


def test_cli_runs_job_and_writes_result(spark, tiny_dir, tmp_path, capsys):
    cli.main(
        [
            "scatter_sample",
            tiny_dir,
            "--rows-per-class",
            "4",
            "--output-dir",
            str(tmp_path),
        ]
    )
    assert "total_charges" in capsys.readouterr().out
    assert Workspace(spark, str(tmp_path)).read("results/scatter_sample").count() == 8
