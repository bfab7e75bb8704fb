"""Lossless reading and writing of CSV files with a header row.

Spark's CSV reader cannot split files in multiLine mode, so each file goes to a single task. This module reads them as
splittable text instead. A line starts inside a quoted value if and only if an odd number of quotes precede it in its
file, so each task only needs the quote counts of the preceding splits.
"""

from __future__ import annotations

import csv
import io
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from holdfast.functions.csv_text import is_well_quoted, split_record, unquote
from holdfast.functions.sql import (
    array_of,
    pushdown_barrier,
    disambiguate_names,
    case_when,
    quote_identifier,
    quote_identifiers,
    literal,
    lookup,
    to_aliased_columns,
)
from holdfast.functions.values import nullify_missing_values, nullify_missing_text
from holdfast.operators.joins import lookup_join
from holdfast.session import collect_bounded, materialize, shared_folder

# Maximum number of distinct headers in a directory; each is read into a separate DataFrame.
MAX_HEADERS = 1000

# Quotes are doubled rather than escaped with a backslash, and whitespace is preserved.
_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {**_DIALECT, "lineSep": "\n"}

# For reading back ``write_csv`` output. multiLine is acceptable here because each file was written by a single task.
READ_OPTIONS = {
    **_DIALECT,
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}

# Candidate types for schema inference, narrowest first.
_INFERRED_TYPES = ("int", "bigint", "double")


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory as CSV files with headers, one per task."""
    df.write.options(**WRITE_OPTIONS).csv(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV records as ``file``, ``is_header`` and ``record`` columns, skipping empty data records."""
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS place",
        "value AS line",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS toggles""",
    )
    split_keys = ["file", "split_start"]
    preceding_splits = (
        Window.partitionBy("file")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_totals = lines.groupBy(*split_keys).agg(
        *to_aliased_columns(toggles="sum(toggles)")
    )
    prefix_sums = materialize(
        split_totals.select(
            *split_keys, F.sum("toggles").over(preceding_splits).alias("carry")
        )
    )
    split_window = Window.partitionBy(*split_keys).orderBy("place")
    annotated = lookup_join(
        lines, prefix_sums, split_keys, spread_by="place"
    ).withColumns(
        {
            "seen": F.expr("coalesce(carry, 0)") + F.sum("toggles").over(split_window),
            "is_header": F.expr("split_start = 0")
            & (F.row_number().over(split_window) == 1),
        }
    )
    is_single_line = "toggles = 0 AND seen % 2 = 0"
    sorted_lines = "sort_array(collect_list((split_start, place, line))).line"
    fragments = annotated.filter(f"NOT ({is_single_line})").groupBy(
        "file", *to_aliased_columns(record_no="(seen - toggles) DIV 2")
    )
    multiline = fragments.agg(
        *to_aliased_columns(
            is_header="bool_or(is_header)", line=f"array_join({sorted_lines}, '\\n')"
        )
    ).drop("record_no")
    records = (
        annotated.filter(is_single_line)
        .select(multiline.columns)
        .unionByName(multiline)
    )
    record_expr = pushdown_barrier(
        "IF(endswith(line, '\\r'), left(line, length(line) - 1), line)"
    )
    return records.selectExpr("file", "is_header", f"{record_expr} AS record").filter(
        "is_header OR record != ''"
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV files with headers into a typed DataFrame. Row order is not preserved.

    ``headers`` maps field names to CSV column names where they differ. Missing-value markers, NaN and infinities
    become null. The job fails on a header mismatch, a wrong field count, malformed quoting or a value that cannot be
    cast to its type. Without a schema, types are inferred, which requires materializing the records first.
    """
    if schema is None:
        raw_df, *other_dfs = read_by_header(spark, path)
        if other_dfs:
            raise ValueError(f"the files in {path} have different headers")
    else:
        expected_header = array_of(
            literal((headers or {}).get(name, name).replace('"', '""'))
            for name in schema.names
        )
        is_valid = (
            f"IF(is_header, fields = {expected_header}, size(fields) = {len(schema)})"
        )
        raw_df = _cells(read_records(spark, path), schema.names, is_valid)
    raw_df = raw_df.select(
        *to_aliased_columns(
            {
                name: nullify_missing_text(quote_identifier(name))
                for name in raw_df.columns
            }
        )
    )
    schema = schema or _infer_schema(raw_df)
    typed_df = raw_df.select(
        *to_aliased_columns({field.name: _cast_field_expr(field) for field in schema})
    )
    return typed_df.select(
        *to_aliased_columns(nullify_missing_values(schema, schema.names))
    )


def read_by_header(spark: SparkSession, path: str) -> list[DataFrame]:
    """Return one DataFrame of string columns for each distinct header among the files at ``path``.

    Short records are padded with nulls; extra fields or malformed quoting fail the job. Duplicate column names are
    numbered.
    """
    records = materialize(read_records(spark, path))
    header_df = materialize(records.filter("is_header").select("file", "record"))
    headers = sorted(
        row.record
        for row in collect_bounded(
            header_df.drop("file").distinct(), MAX_HEADERS, "headers"
        )
    )
    if not headers:
        raise ValueError(f"{path} holds no file with a header")
    header_no_expr = lookup(
        "record", {header: header_no for header_no, header in enumerate(headers)}
    )
    header_lookup = header_df.selectExpr("file", f"{header_no_expr} AS header_no")
    # Partition by header so that each DataFrame scans only its own records.
    staging_dir = f"{shared_folder(spark)}/records-{uuid.uuid4().hex}"
    lookup_join(records, header_lookup, ["file"], spread_by="record").write.partitionBy(
        "header_no"
    ).parquet(staging_dir)
    tables = []
    for header_no, header in enumerate(headers):
        columns = disambiguate_names(
            next(csv.reader(io.StringIO(header, newline="")), [""])
        )
        partition_df = spark.read.schema(records.schema).parquet(
            f"{staging_dir}/header_no={header_no}"
        )
        tables.append(_cells(partition_df, columns, f"size(fields) <= {len(columns)}"))
    return tables


def _cells(records: DataFrame, columns: Sequence[str], is_valid: str) -> DataFrame:
    """Split records into columns and drop headers. All must satisfy ``is_valid``, a SQL predicate on ``fields``."""
    fields_expr = pushdown_barrier(
        f"IF({is_well_quoted('record')}, {split_record('record')}, NULL)"
    )
    error_expr = "raise_error(concat(file, ' has a record that does not fit its columns: ', left(record, 200)))"
    validated_df = records.selectExpr("*", f"{fields_expr} AS fields").filter(
        f"IF({is_valid}, NOT is_header, {error_expr})"
    )
    return validated_df.selectExpr(
        *(unquote(f"get(fields, {index})") for index in range(len(columns)))
    ).toDF(*columns)


def _infer_schema(df: DataFrame) -> StructType:
    def narrowest_type_expr(column: str) -> str:
        cast_checks = {
            dtype: f"count(try_cast({column} AS {dtype})) = count({column})"
            for dtype in _INFERRED_TYPES
        }
        return case_when({"string": f"count({column}) = 0", **cast_checks}, "string")

    dtypes = df.selectExpr(
        *map(narrowest_type_expr, quote_identifiers(df.columns))
    ).first()
    return StructType.fromDDL(
        ", ".join(
            f"{name} {dtype}"
            for name, dtype in zip(quote_identifiers(df.columns), dtypes)
        )
    )


def _cast_field_expr(field: StructField) -> str:
    column = quote_identifier(field.name)
    if isinstance(field.dataType, StringType):
        return column
    dtype = field.dataType.simpleString()
    error_expr = (
        f"raise_error(concat({literal(f'{field.name} is not a {dtype}: ')}, {column}))"
    )
    return f"IF({column} IS NULL, NULL, coalesce(try_cast({column} AS {dtype}), {error_expr}))"
