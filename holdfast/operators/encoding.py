"""Ordinal, binary and one-hot encoding of categorical columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.functions.features import ordinal_encode
from holdfast.functions.sql import (
    quote_identifier,
    is_in,
    literal,
    lookup,
    to_aliased_columns,
)
from holdfast.operators.joins import lookup_join, shuffle_join
from holdfast.operators.ordering import rank_report, rank_within
from holdfast.operators.reshape import stack
from holdfast.session import collect_bounded, materialize, create_small_df

# Columns with up to this many levels use an inline lookup expression; the rest use a join. The result is the same.
MAX_INLINE_LEVELS = 128

_CODEBOOK_SCHEMA = "feature_name STRING, level_text STRING, code INT, encoding STRING"
_ENCODED_NAME_EXPR = "IF(encoding = 'one_hot', concat(feature_name, '_', level_text), feature_name) AS encoded_name"


def fit_codebook(
    df: DataFrame,
    columns: Sequence[str],
    ordinal_levels: Mapping[str, Sequence[str]],
    levels_df: DataFrame | None = None,
) -> DataFrame:
    """Build a codebook with one row per column and level, holding its code and the column's encoding.

    Columns in ``ordinal_levels`` use the given order. Other columns index their non-null levels in code point order,
    and are ``binary`` with exactly two levels and ``one_hot`` otherwise. Pass their precomputed
    ``level_class_counts`` as ``levels_df`` to avoid a scan.
    """
    ordinal_rows = [
        (name, level, code, "ordinal")
        for name in columns
        for code, level in enumerate(ordinal_levels.get(name, ()))
    ]
    codebook = create_small_df(df.sparkSession, ordinal_rows, _CODEBOOK_SCHEMA)
    nominal_columns = {
        name: quote_identifier(name) for name in columns if name not in ordinal_levels
    }
    if not nominal_columns:
        return codebook
    if levels_df is None:
        levels_df = stack(df, nominal_columns, "feature_name", "level_text")
    levels_df = levels_df.filter(
        f"level_text IS NOT NULL AND {is_in('feature_name', nominal_columns)}"
    )
    levels_df = levels_df.select("feature_name", "level_text").distinct()
    return codebook.unionByName(
        rank_within(levels_df, ["feature_name"], ["level_text"], "place").selectExpr(
            "feature_name",
            "level_text",
            "int(place - 1) AS code",
            "IF(place_total = 2, 'binary', 'one_hot') AS encoding",
        )
    )


@dataclass(frozen=True)
class Encoder:
    """Encodes columns using a codebook. Nulls and unseen levels map to null codes, or all zeros in one-hot columns."""

    codebook: DataFrame
    encodings: Mapping[str, str]
    level_counts: Mapping[str, int]

    @classmethod
    def of(cls, codebook: DataFrame, columns: Sequence[str]) -> Encoder:
        """Create an encoder for ``columns``. The codebook is read several times, so it should be materialized."""
        filtered_codebook_df = codebook.filter(is_in("feature_name", columns))
        count_rows = (
            filtered_codebook_df.groupBy("feature_name", "encoding").count().collect()
        )
        fitted_specs = {name: (encoding, count) for name, encoding, count in count_rows}
        specs = {name: fitted_specs.get(name, ("one_hot", 0)) for name in columns}
        return cls(
            filtered_codebook_df,
            {name: specs[name][0] for name in specs},
            {name: specs[name][1] for name in specs},
        )

    def width(self, column: str) -> int:
        """Return the number of encoded features that ``column`` produces."""
        return (
            max(self.level_counts[column] - 1, 0)
            if self.encodings[column] == "one_hot"
            else 1
        )

    def sparse(self, df: DataFrame, key: str) -> DataFrame:
        """Return the null or non-zero encoded values in long format.

        There is at most one value per input row and column, regardless of the column's cardinality.
        """
        unpivoted_df = stack(
            df,
            {name: quote_identifier(name) for name in self.encodings},
            "feature_name",
            "level_text",
            keep=[key],
        )
        codes_df = self.codebook.drop("encoding")
        return (
            lookup_join(
                unpivoted_df,
                codes_df,
                ["feature_name", "level_text"],
                spread_by=key,
                how="left",
            )
            .select(
                "*",
                *to_aliased_columns(encoding=lookup("feature_name", self.encodings)),
            )
            .filter("coalesce(code > 0, encoding != 'one_hot')")
            .selectExpr(
                quote_identifier(key),
                "feature_name",
                "encoding",
                _ENCODED_NAME_EXPR,
                "IF(encoding = 'one_hot', 1, code) AS encoded_value",
            )
        )

    def transform(self, df: DataFrame, key: str) -> DataFrame:
        """Replace each categorical column with its code or one-hot vector, preserving column order.

        One-hot vectors are sparse, ``struct(size, indices, values)``, so row size is independent of
        cardinality. Index ``i`` corresponds to the level with code ``i + 1``.
        """
        output_exprs = {name: quote_identifier(name) for name in df.columns}
        inline_columns = [
            name
            for name, count in self.level_counts.items()
            if count <= MAX_INLINE_LEVELS
        ]
        inline_levels = self.levels(
            inline_columns, MAX_INLINE_LEVELS * len(inline_columns)
        )
        for index, (name, encoding) in enumerate(self.encodings.items()):
            code_expr = f"_code_{index}"
            if name in inline_levels:
                code_expr = ordinal_encode(quote_identifier(name), inline_levels[name])
            else:
                codes_df = self.codebook.filter(f"feature_name = {literal(name)}")
                df = lookup_join(
                    df,
                    codes_df.select(
                        *to_aliased_columns({name: "level_text", code_expr: "code"})
                    ),
                    [name],
                    key,
                    "left",
                )
            output_exprs[name] = (
                _one_hot_expr(code_expr, self.width(name))
                if encoding == "one_hot"
                else code_expr
            )
        return df.select(*to_aliased_columns(output_exprs))

    def levels(self, columns: Sequence[str], limit: int) -> dict[str, list[str]]:
        """Collect each column's levels in code order. Raises if there are more than ``limit`` in total."""
        rows = collect_bounded(
            self.codebook.filter(is_in("feature_name", columns)), limit, "levels"
        )
        rows.sort(key=lambda row: row.code)
        return {
            name: [row.level_text for row in rows if row.feature_name == name]
            for name in columns
        }

    def transposed(self, df: DataFrame, key: str, rows: int) -> DataFrame:
        """Encode and transpose the first ``rows`` rows, ordered by ``key``.

        The result has one row per encoded feature, with the values in columns ``value_1`` onwards.
        """
        head_df = materialize(
            rank_report(
                df.orderBy(quote_identifier(key)).limit(rows),
                [quote_identifier(key)],
                "_place",
            )
        )
        head_count = head_df.count()
        numeric_exprs = {
            name: f"double({quote_identifier(name)})"
            for name in df.columns
            if name not in (key, *self.encodings)
        }
        feature_keys = ["feature_name", "encoded_name"]
        numeric_df = stack(
            head_df, numeric_exprs, "feature_name", "encoded_value", keep=["_place"]
        )
        values_df = (
            self.sparse(head_df, "_place").drop("encoding")
            if self.encodings
            else numeric_df.limit(0)
        )
        values_df = values_df.unionByName(
            numeric_df.selectExpr("*", "feature_name AS encoded_name"),
            allowMissingColumns=True,
        )
        value_maps_df = values_df.groupBy(*feature_keys).agg(
            *to_aliased_columns(
                cells="map_from_entries(collect_list((_place, encoded_value)))"
            )
        )

        all_features_df = (
            self.codebook.filter("code > 0")
            .selectExpr("feature_name", _ENCODED_NAME_EXPR)
            .distinct()
        )
        all_features_df = all_features_df.union(
            create_small_df(
                df.sparkSession,
                zip(numeric_exprs, numeric_exprs),
                "feature STRING, encoded STRING",
            )
        )
        value_exprs = {
            f"value_{row_no}": f"IF(map_contains_key(cells, {row_no}), cells[{row_no}], IF({row_no} > {head_count}, NULL, 0))"
            for row_no in range(1, rows + 1)
        }
        return shuffle_join(
            all_features_df, value_maps_df, feature_keys, "left"
        ).select(*feature_keys, *to_aliased_columns(value_exprs))


def _one_hot_expr(code: str, width: int) -> str:
    num_nonzeros = f"IF({code} > 0, 1, 0)"
    return f"struct({width} AS size, array_repeat({code} - 1, {num_nonzeros}) AS indices, array_repeat(1D, {num_nonzeros}) AS values)"
