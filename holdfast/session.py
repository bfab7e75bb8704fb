"""SparkSession setup and execution helpers shared by all jobs."""

from __future__ import annotations

import io
import os
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any, Generic, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from holdfast.sources.files import HadoopFiles

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile methods above this size, which codegen for some wide projections would exceed.
    METHOD_LIMIT_SETTING: "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_supplied_contexts = weakref.WeakSet()
_ship_package_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("holdfast").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if _is_local(spark) and spark.conf.get(PARTITIONS_SETTING, None) is None:
        spark.conf.set(PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    return spark


def configure_wide_row_codegen(spark: SparkSession) -> None:
    """Set the codegen method size limit, if unset, so that generated code for wide rows can be JIT-compiled."""
    if spark.conf.get(METHOD_LIMIT_SETTING, None) is None:
        spark.conf.set(METHOD_LIMIT_SETTING, SESSION_DEFAULTS[METHOD_LIMIT_SETTING])


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="holdfast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in tasks without installing it on the executors."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parent
    with _ship_package_lock:
        # If the package is not a directory, it was loaded from an archive already submitted with the application.
        if sc in _supplied_contexts or not package_dir.is_dir():
            return
        if _is_local(spark):
            python_paths = filter(
                None, (str(package_dir.parent), sc.environment.get("PYTHONPATH"))
            )
            sc.environment["PYTHONPATH"] = os.pathsep.join(python_paths)
        else:
            archive_path = f"{shared_folder(spark)}/holdfast-{uuid.uuid4().hex}.zip"
            HadoopFiles(spark).write_bytes(archive_path, _zip_package(package_dir))
            sc.addPyFile(archive_path)
        _supplied_contexts.add(sc)


def prepare_tasks(spark: SparkSession) -> None:
    """Make the package importable in tasks, and cap the Arrow batch size unless it is already configured."""
    ship_package(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    return buffer.getvalue()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(PARTITIONS_SETTING))


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that the result survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def collect_bounded(df: DataFrame, limit: int, what: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {what}")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from model parameters or settings, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


class RunOnce(Generic[T]):
    """Thread-safe wrapper that runs an action on the first call and caches its result."""

    def __init__(self, action: Callable[[], T]) -> None:
        self._action = action
        self._lock = threading.Lock()
        self.result: T | None = None

    def __call__(self) -> T:
        with self._lock:
            if self.result is None:
                self.result = self._action()
            return self.result
