"""An ``availableNow`` query runner and idempotent sinks that tolerate micro-batch replays."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from holdfast.functions.sql import quote_identifiers, to_aliased_columns
from holdfast.operators.ordering import top_per_group
from holdfast.sources.workspace import Workspace

FILES_PER_BATCH = 1000

# Requests can arrive arbitrarily late, so state never expires. Use RocksDB to keep it on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_settings_lock = threading.Lock()


def run_available_now(
    writer: DataStreamWriter, workspace: Workspace, name: str
) -> None:
    """Process all data that has arrived since the last checkpoint in this workspace, then stop."""
    writer = writer.option(
        "checkpointLocation", f"{workspace.root}/progress/{name}"
    ).trigger(availableNow=True)
    with _state_store_defaults(workspace.spark):
        query = writer.start()
    query.awaitTermination()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store options while a starting query copies the session config."""
    with _settings_lock:
        unset_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


class AppendTable:
    """An append-only table with one output per micro-batch. A replayed batch supersedes its previous attempt."""

    def __init__(self, workspace: Workspace, name: str, schema: StructType) -> None:
        self._workspace = workspace
        self._name = name
        self._schema = schema

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the rows of one micro-batch."""
        self._workspace.publish(self._output(batch_id), batch_df)

    def last_batch(self) -> int:
        """Return the ID of the latest committed micro-batch, or -1 if there is none."""
        committed = filter(
            self._workspace.latest, reversed(self._workspace.names(self._name))
        )
        return next((int(name.rpartition("-")[2]) for name in committed), -1)

    def read(self, first_batch: int = 0) -> DataFrame:
        """Read consecutive committed micro-batches, starting at ``first_batch``."""
        outputs = map(self._output, count(max(first_batch, 0)))
        paths = takewhile(bool, map(self._workspace.latest, outputs))
        return self._workspace.spark.read.schema(self._schema).parquet(*paths)

    def _output(self, batch_id: int) -> str:
        return f"{self._name}/batch-{batch_id:012d}"


class UpsertTable:
    """A merge-on-read table with one row per key, where each micro-batch inserts new keys and updates existing ones.

    A batch writes only the rows it changes. Every ``compact_every`` batches, the changes are compacted into a full
    snapshot, which keeps reads cheap without rewriting the whole table for each batch.

    If given, ``totals`` maps each non-key column to an aggregate expression, and new rows are aggregated with the
    existing ones instead of replacing them.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        schema: StructType,
        key: Sequence[str],
        compact_every: int = 32,
        totals: Mapping[str, str] | None = None,
    ) -> None:
        versioned_schema = StructType(list(schema)).add("_batch", "long")
        self._changes = AppendTable(workspace, f"{name}/changes", versioned_schema)
        self._copies = AppendTable(workspace, f"{name}/copies", versioned_schema)
        self._columns = schema.names
        self._key = key
        self._compact_every = compact_every
        self._totals = totals

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch, compacting the table when due."""
        self._changes.append(
            batch_df.selectExpr("*", f"bigint({batch_id}) AS _batch"), batch_id
        )
        if (batch_id + 1) % self._compact_every == 0:
            self._copies.append(self._current(), batch_id)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._current().selectExpr(*quote_identifiers(self._columns))

    def _current(self) -> DataFrame:
        last_compacted_batch = self._copies.last_batch()
        versions = self._copies.read(last_compacted_batch).unionByName(
            self._changes.read(last_compacted_batch + 1)
        )
        if self._totals:
            return versions.groupBy(*quote_identifiers(self._key)).agg(
                *to_aliased_columns(self._totals, _batch="max(_batch)")
            )
        return top_per_group(versions, self._key, [F.desc("_batch")], 1, "_age").drop(
            "_age"
        )
