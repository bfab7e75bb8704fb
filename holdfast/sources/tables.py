"""Declared schemas and batch and streaming readers for the input tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Row, SparkSession

from holdfast.functions.sql import quote_identifier
from holdfast.session import collect_bounded, configure_wide_row_codegen
from holdfast.sources.files import HadoopFiles

SCHEMAS = {
    "subscribers": """
        row_id BIGINT, customer_id STRING, customer_count BIGINT, country STRING, state_name STRING, city STRING,
        zip_code BIGINT, lat_long STRING, latitude DOUBLE, longitude DOUBLE, gender STRING, senior_citizen STRING,
        partner STRING, dependents STRING, tenure_months BIGINT, phone_service STRING, multiple_lines STRING,
        internet_service STRING, online_security STRING, online_backup STRING, device_protection STRING,
        tech_support STRING, streaming_tv STRING, streaming_movies STRING, contract STRING,
        paperless_billing STRING, payment_method STRING, monthly_charges DOUBLE, total_charges STRING,
        churn_label STRING, churn_value BIGINT, churn_score DOUBLE, cltv DOUBLE, churn_reason STRING""",
    "upload_files": "upload_id BIGINT, file_name STRING, uploaded_at TIMESTAMP, header_text STRING",
    "upload_lines": "line_id BIGINT, upload_id BIGINT, line_text STRING",
    "form_requests": """
        request_id BIGINT, requested_at TIMESTAMP, customer_id STRING, tenure_months BIGINT,
        monthly_charges DOUBLE, contract STRING, internet_service STRING, payment_method STRING,
        dependents STRING, partner STRING, senior_citizen STRING, paperless_billing STRING, phone_service STRING,
        multiple_lines STRING, online_security STRING, online_backup STRING, device_protection STRING,
        tech_support STRING, streaming_tv STRING, streaming_movies STRING""",
    "score_log": """
        case_id BIGINT, model_name STRING, split_name STRING, fold_no INT, actual_churn INT, logged_score DOUBLE""",
    "stage_rows": """
        entry_id BIGINT, run_id BIGINT, stage_name STRING, row_id BIGINT, copy_no INT, neighbour_id BIGINT,
        tenure_months BIGINT, monthly_charges DOUBLE, churn_value BIGINT""",
    "column_roles": "field_name STRING, field_no INT, csv_header STRING, field_role STRING",
    "model_features": """
        feature_name STRING, feature_no INT, source_field STRING, level_text STRING, is_scaled BOOLEAN,
        scaler_mean DOUBLE, scaler_scale DOUBLE, linear_coef DOUBLE""",
    "model_bundles": "model_name STRING, model_kind STRING, intercept DOUBLE, threshold DOUBLE",
    "model_nodes": """
        model_name STRING, tree_no INT, node_no INT, is_leaf BOOLEAN, feature_name STRING, split_value DOUBLE,
        left_no INT, right_no INT, leaf_value DOUBLE, cover DOUBLE""",
}

# Row limit for the metadata tables that describe fields, features or models.
MAX_CATALOGUE_ROWS = 10_000

# Below this input size per core, Spark's default file splits leave cores idle.
_SMALL_INPUT_BYTES_PER_CORE = 4 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path to ``<name>.parquet``, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, and configure the session's codegen for wide rows."""
    configure_wide_row_codegen(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    # The file source accepts only directories and globs. This glob matches the table as either a file or a directory.
    path_glob = re.sub(r"t\Z", "[t]", table_path(data_dir, name))
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path_glob)
    )


def fingerprint_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a fingerprint that changes when a table file is added, removed or rewritten. Reads only file metadata."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(table_path(data_dir, name))
    )
    digest = "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    return files.selectExpr(f"concat_ws('-', count(*), sum(length), {digest})").first()[
        0
    ]


def require_declared_fields(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise if a table's files are missing a declared field, which would otherwise be read as all null."""
    actual_columns = set(spark.read.parquet(table_path(data_dir, name)).columns)
    missing = [
        field
        for field in read_table(spark, data_dir, name).columns
        if field not in actual_columns
    ]
    if missing:
        raise ValueError(f"{name} lacks the fields {', '.join(missing)}")


def read_column_roles(spark: SparkSession, data_dir: str) -> list[Row]:
    """Return the name, CSV header and role of each subscriber field, in field order."""
    roles = collect_bounded(
        read_table(spark, data_dir, "column_roles"), MAX_CATALOGUE_ROWS, "fields"
    )
    return sorted(roles, key=lambda role: role.field_no)


def repartition_small_input(df: DataFrame, key: str) -> DataFrame:
    """Repartition an input of a few small files across all cores before expensive per-row work.

    Larger inputs already have enough splits and are not shuffled.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    # Keep the list in the JVM unless it is short; ``df.inputFiles()`` could fetch millions of paths one by one.
    paths = df._jdf.inputFiles()
    if (
        0 < len(paths) < cores
        and sum(map(HadoopFiles(spark).size, paths))
        < cores * _SMALL_INPUT_BYTES_PER_CORE
    ):
        return df.repartition(cores, quote_identifier(key))
    return df
