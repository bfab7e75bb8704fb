"""Parse lines from CSV files with different headers into a common schema.

Each header is reduced to a fixed-size layout: its field count and the position of every target column. Lines are
joined to their layout and parsed without grouping by file, so a large upload is parallelized like any other data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.functions.csv_text import is_well_quoted, split_record, unquote
from holdfast.functions.sql import (
    Scalar,
    array_of,
    pushdown_barrier,
    case_when,
    literal,
    to_aliased_columns,
    literal_at,
)
from holdfast.functions.values import to_number, nullify_missing_text
from holdfast.operators.joins import lookup_join


@dataclass(frozen=True)
class UploadColumn:
    """A target column, with its accepted header names in priority order and a default for uploads that omit it."""

    name: str
    headers: tuple[str, ...]
    default: Scalar
    is_number: bool = False


def parse_header_layouts(
    files: DataFrame, columns: Sequence[UploadColumn]
) -> DataFrame:
    """Parse each valid ``header_text`` into its field count (``width``) and 1-based column positions (null if absent)."""

    def build_position_expr(column: UploadColumn) -> str:
        candidates = ", ".join(
            f"nullif(array_position(names, {literal(header)}), 0)"
            for header in column.headers
        )
        return f"int(coalesce({candidates}))"

    names_expr = (
        f"transform({split_record('header_text')}, field -> {unquote('field')})"
    )
    return (
        files.filter(f"header_text != '' AND {is_well_quoted('header_text')}")
        .selectExpr("upload_id", f"{names_expr} AS names")
        .selectExpr(
            "upload_id",
            "size(names) AS width",
            f"{array_of(map(build_position_expr, columns))} AS positions",
        )
    )


def find_defaulted_columns(
    layouts: DataFrame, columns: Sequence[UploadColumn]
) -> DataFrame:
    """Return one row for each target column missing from an upload's header."""
    return (
        layouts.selectExpr(
            "upload_id", "posexplode(positions) AS (column_no, position)"
        )
        .filter("position IS NULL")
        .selectExpr(
            "upload_id",
            f"{literal_at((column.name for column in columns), 'column_no')} AS field_name",
        )
    )


def conform_lines(
    lines: DataFrame, layouts: DataFrame, columns: Sequence[UploadColumn]
) -> DataFrame:
    """Parse each line into the target columns. Unparseable lines get a ``reject_reason`` and keep their raw text."""
    reject_conditions = {
        "no_header": "width IS NULL",
        "blank": "line_text IS NULL OR line_text = ''",
        "bad_quotes": "fields IS NULL",
        "too_many_fields": "size(fields) > width",
    }

    def build_value_expr(index: int, column: UploadColumn) -> str:
        return to_number(f"cells[{index}]") if column.is_number else f"cells[{index}]"

    fields_expr = (
        f"IF({is_well_quoted('line_text')}, {split_record('line_text')}, NULL)"
    )
    defaults_expr = array_of(f"string({literal(column.default)})" for column in columns)
    cell_expr = unquote(nullify_missing_text("get(fields, position - 1)"))
    cells_expr = f"zip_with(positions, {defaults_expr}, (position, stand_in) -> IF(position IS NULL, stand_in, {cell_expr}))"
    return (
        lookup_join(lines, layouts, ["upload_id"], spread_by="line_id", how="left")
        .selectExpr("*", f"{pushdown_barrier(fields_expr)} AS fields")
        .selectExpr("*", f"{case_when(reject_conditions)} AS reject_reason")
        .selectExpr("*", f"IF(reject_reason IS NULL, {cells_expr}, NULL) AS cells")
        .select(
            "line_id",
            "upload_id",
            *to_aliased_columns(line_text="IF(reject_reason IS NULL, NULL, line_text)"),
            "reject_reason",
            *to_aliased_columns(
                {
                    column.name: build_value_expr(index, column)
                    for index, column in enumerate(columns)
                }
            ),
        )
    )
