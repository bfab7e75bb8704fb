"""Streaming validation and scoring of upload lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.functions.sql import to_column_map, to_aliased_columns
from holdfast.plans.serving import reader_and_model
from holdfast.sources.tables import read_stream
from holdfast.sources.workspace import Workspace
from holdfast.streaming.sinks import (
    FILES_PER_BATCH,
    AppendTable,
    UpsertTable,
    run_available_now,
)

_LINE_OUTCOME_SCHEMA = "line_id BIGINT, upload_id BIGINT, outcome STRING"
_TOTALS_SCHEMA = (
    "upload_id BIGINT, outcome STRING, line_count BIGINT, first_line_id BIGINT"
)
_OUTCOME_KEYS = ("upload_id", "outcome")


def stream_upload_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append scored upload lines to one table and quarantine rejected or unscorable lines in another.

    Returns line counts by upload and outcome. When restarted with the same ``output_dir``, the job resumes from its
    checkpoint and reads only the new lines and the stored totals.
    """
    workspace = Workspace(spark, output_dir)
    reader, bundle = reader_and_model(spark, data_dir, model_dir)
    outcome_schema = StructType.fromDDL(_LINE_OUTCOME_SCHEMA)
    scored_table = AppendTable(workspace, "scored_lines", outcome_schema)
    quarantine_table = AppendTable(workspace, "set_aside_lines", outcome_schema)
    merge_aggs = {
        "line_count": "sum(line_count)",
        "first_line_id": "min(first_line_id)",
    }
    totals_table = UpsertTable(
        workspace,
        "line_totals",
        StructType.fromDDL(_TOTALS_SCHEMA),
        _OUTCOME_KEYS,
        totals=merge_aggs,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        cores = spark.sparkContext.defaultParallelism
        if batch_df.rdd.getNumPartitions() < cores:
            batch_df = batch_df.repartition(cores, "line_id")
        outcome = to_column_map(
            outcome="coalesce(reject_reason, lower(prediction), 'unscorable')"
        )
        result_df = (
            reader.score(batch_df, bundle)
            .withColumns(outcome)
            .drop("reject_reason")
            .persist()
        )
        try:
            scored_table.append(
                result_df.filter("prediction IS NOT NULL").drop("line_text"), batch_id
            )
            quarantine_table.append(
                result_df.filter("prediction IS NULL").select(
                    *outcome_schema.names, "line_text"
                ),
                batch_id,
            )
            batch_aggs = to_aliased_columns(
                line_count="count(*)", first_line_id="min(line_id)"
            )
            totals_table.merge(
                result_df.groupBy(*_OUTCOME_KEYS).agg(*batch_aggs), batch_id
            )
        finally:
            result_df.unpersist()

    stream_df = read_stream(spark, data_dir, "upload_lines", files_per_batch)
    run_available_now(
        stream_df.writeStream.foreachBatch(process_batch), workspace, "upload_intake"
    )
    return totals_table.read()
