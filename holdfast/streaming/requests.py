"""Streaming jobs that score prediction requests.

Each job processes all available files and returns the current contents of its output table. When restarted with the
same ``output_dir``, it resumes from its checkpoint. There is no watermark, so each request is counted exactly once
regardless of late or duplicate deliveries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import telecom
from holdfast.functions.sql import to_aliased_columns
from holdfast.functions.values import utc_date
from holdfast.operators import scoring
from holdfast.plans.datasets import load_serving_model
from holdfast.sources.tables import read_stream
from holdfast.sources.workspace import Workspace
from holdfast.streaming.sinks import FILES_PER_BATCH, UpsertTable, run_available_now


def _deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries by ``request_id``.

    Streaming ``dropDuplicates`` shuffles every duplicate of a key to the same task. Deduplicating within each Arrow
    batch first limits the skew from a request that is delivered millions of times.
    """

    @F.arrow_udf("boolean")
    def is_first_in_batch(ids: pa.Array) -> pa.Array:
        is_first = np.zeros(len(ids), bool)
        is_first[np.unique(ids.to_numpy(), return_index=True)[1]] = True
        return pa.array(is_first)

    return deliveries.filter(
        is_first_in_batch.asNondeterministic()("request_id")
    ).dropDuplicates(["request_id"])


def _score_request_stream(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    files_per_batch: int,
    condition: str = "true",
) -> DataFrame:
    deliveries = read_stream(spark, data_dir, "form_requests", files_per_batch).filter(
        condition
    )
    requests = scoring.apply_dependencies(
        _deduplicate_deliveries(deliveries), telecom.SERVICE_DEPENDENCIES
    )
    scored = scoring.score(requests, load_serving_model(spark, data_dir, model_dir))
    return scored.select("request_id", "requested_at", "customer_id", *scoring.RESULTS)


def _upsert_aggregates(
    totals: DataFrame, workspace: Workspace, name: str, key: str
) -> DataFrame:
    """Upsert the results of a streaming aggregation into a table and return its contents."""
    table = UpsertTable(workspace, name, totals.schema, [key])
    run_available_now(
        totals.writeStream.outputMode("update").foreachBatch(table.merge),
        workspace,
        name,
    )
    return table.read()


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score each prediction request once and append it to the table of scored requests."""
    workspace = Workspace(spark, output_dir)
    scored = _score_request_stream(spark, data_dir, model_dir, files_per_batch)
    path = f"{workspace.root}/scored_requests"
    run_available_now(
        scored.writeStream.format("parquet").option("path", path),
        workspace,
        "scored_requests",
    )
    return spark.read.schema(scored.schema).parquet(path)


def stream_daily_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain summary metrics and a risk breakdown per UTC day, including late-arriving requests."""
    metrics = {
        name: sql
        for name, sql in scoring.headline_figures().items()
        if name != "predicted_stayers"
    }
    daily_metrics = (
        _score_request_stream(spark, data_dir, model_dir, files_per_batch)
        .groupBy(*to_aliased_columns(request_date=utc_date("requested_at")))
        .agg(*to_aliased_columns({"request_count": "count(*)", **metrics}))
    )
    return _upsert_aggregates(
        daily_metrics, Workspace(spark, output_dir), "daily_risk", "request_date"
    )


def stream_risk_register(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each customer's latest churn risk. An older request that arrives late never overwrites a newer one."""
    is_valid = f"customer_id IS NOT NULL AND {telecom.IS_SCORABLE}"
    latest_expr = f"max(struct(requested_at, request_id, {', '.join(scoring.RESULTS)}))"
    output_columns = ("request_id", "requested_at", *scoring.RESULTS)
    customers = (
        _score_request_stream(spark, data_dir, model_dir, files_per_batch, is_valid)
        .groupBy("customer_id")
        .agg(*to_aliased_columns(latest=latest_expr, request_count="count(*)"))
        .select(
            "customer_id",
            *(f"latest.{name}" for name in output_columns),
            "request_count",
        )
    )
    return _upsert_aggregates(
        customers, Workspace(spark, output_dir), "risk_register", "customer_id"
    )
