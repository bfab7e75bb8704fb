"""Versioned storage for job outputs."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.sql import quote_identifiers
from holdfast.session import run_concurrently, shared_folder
from holdfast.sources.csv_files import READ_OPTIONS, write_csv
from holdfast.sources.files import HadoopFiles

log = logging.getLogger(__name__)

FINISHED_MARKER = "_SUCCESS"
DOCUMENT_FILE = "document.json"


class Workspace:
    """Named outputs, each stored as versioned snapshots: ``<root>/<name>/000001``, ``000002`` and so on.

    Reads use the latest committed snapshot. A rerun therefore replaces the previous result atomically, an
    interrupted run leaves it intact, and nothing has to be deleted.

    ``root`` defaults to a new directory under the cluster's shared directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(
            root or f"{shared_folder(spark)}/holdfast-{uuid.uuid4().hex}"
        ).rstrip("/")
        self._files = HadoopFiles(spark)

    def names(self, directory: str) -> list[str]:
        """Return the sorted output names directly under ``directory``, including uncommitted outputs."""
        return [
            f"{directory}/{child}"
            for child in self._files.children(f"{self.root}/{directory}")
        ]

    def latest(self, name: str) -> str | None:
        """Return the path of an output's latest committed snapshot, or ``None`` if there is none."""
        paths = (
            self._snapshot_path(name, version)
            for version in reversed(self._snapshots(name))
        )
        return next(
            (path for path in paths if self._files.exists(f"{path}/{FINISHED_MARKER}")),
            None,
        )

    def path(self, name: str) -> str:
        """Return the path of an output's latest committed snapshot, raising if there is none."""
        path = self.latest(name)
        if path is None:
            raise FileNotFoundError(f"{self.root} has no finished output called {name}")
        return path

    def read(self, name: str) -> DataFrame:
        """Read a Parquet output."""
        return self.spark.read.parquet(self.path(name))

    def read_document(self, name: str) -> Any:
        """Read a JSON output."""
        return self._files.read_json(f"{self.path(name)}/{DOCUMENT_FILE}")

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table as Parquet and return a DataFrame backed by the written files."""
        path = self._new_snapshot(name)
        (df.coalesce(1) if df.isLocal() else df).write.partitionBy(
            *partition_by
        ).parquet(path)
        self._finish(path)
        return (
            self.spark.read.schema(df.schema)
            .parquet(path)
            .selectExpr(*quote_identifiers(df.columns))
        )

    def publish_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table as CSV with a header and return a DataFrame backed by the written files."""
        return self._read_csv(self.export_csv(name, df), df)

    def publish_csv_tables(
        self, name: str, tables: Sequence[DataFrame]
    ) -> list[DataFrame]:
        """Write tables with different schemas to separate subdirectories of one CSV output, and read them back."""
        path = self._new_snapshot(name)
        table_dirs = [f"{path}/table-{index:04d}" for index in range(len(tables))]
        for df, table_dir in zip(tables, table_dirs):
            write_csv(df, table_dir)
        self._finish(path)
        return list(map(self._read_csv, table_dirs, tables))

    def export_csv(self, name: str, df: DataFrame) -> str:
        """Write a table as CSV with a header and return its path."""
        path = self._new_snapshot(name)
        write_csv(df, path)
        self._finish(path)
        return path

    def publish_document(self, name: str, document: Any) -> str:
        """Write fitted state or settings as JSON and return the file's path."""
        path = self._new_snapshot(name)
        self._files.write_json(f"{path}/{DOCUMENT_FILE}", document)
        self._finish(path)
        return f"{path}/{DOCUMENT_FILE}"

    def publish_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently."""

        def build_and_publish(name: str) -> DataFrame:
            return self.publish(name, builders[name]())

        return dict(
            zip(
                builders,
                run_concurrently(
                    self.spark, *(partial(build_and_publish, name) for name in builders)
                ),
            )
        )

    def _read_csv(self, path: str, source_df: DataFrame) -> DataFrame:
        return (
            self.spark.read.options(**READ_OPTIONS).schema(source_df.schema).csv(path)
        )

    def _snapshots(self, name: str) -> list[int]:
        return sorted(
            int(child)
            for child in self._files.children(f"{self.root}/{name}")
            if child.isdecimal()
        )

    def _snapshot_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/{version:06d}"

    def _new_snapshot(self, name: str) -> str:
        return self._snapshot_path(name, max(self._snapshots(name), default=0) + 1)

    def _finish(self, path: str) -> None:
        # Spark writes the _SUCCESS marker itself unless the cluster has disabled it.
        if not self._files.exists(f"{path}/{FINISHED_MARKER}"):
            self._files.write_bytes(f"{path}/{FINISHED_MARKER}", b"")
        log.info("wrote %s", path)
