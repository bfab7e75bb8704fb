"""Distributed ranks, running totals and exact quantiles that do not require a group to fit in one task.

A window partitioned by a low-cardinality key, such as a label or model name, would sort billions of rows in a
few tasks. Instead, rows are split into range partitions of roughly equal size and summed within each partition.
The few groups that span multiple partitions are then offset by the totals of their preceding partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from holdfast.functions.sql import (
    to_column_map,
    quote_identifier,
    quote_identifiers,
    literal,
    to_aliased_columns,
)
from holdfast.session import materialize

SortOrder = Sequence[str | Column]


@dataclass(frozen=True)
class RangePartitions:
    """A DataFrame split into ``count`` range partitions on ``(by, order)``, with the partition ID in ``_slice``."""

    sliced: DataFrame
    by: Sequence[str]
    order: SortOrder
    count: int

    @classmethod
    def cut(cls, df: DataFrame, by: Sequence[str], order: SortOrder) -> RangePartitions:
        """Range-partition ``df``. The sort order must not produce large sets of ties within a group.

        Spark samples the range bounds, so the result is materialized to give every consumer the same partitions.
        """
        partitioned_df = materialize(
            df.repartitionByRange(*quote_identifiers(by), *order).withColumn(
                "_slice", F.spark_partition_id()
            )
        )
        return cls(partitioned_df, by, order, partitioned_df.rdd.getNumPartitions())

    @property
    def rows(self) -> DataFrame:
        """The DataFrame without the partition ID column."""
        return self.sliced.drop("_slice")

    @property
    def window(self) -> WindowSpec:
        """An ordered window over a group's rows within one partition. Tied rows always share a partition."""
        return Window.partitionBy(*quote_identifiers(self.by), "_slice").orderBy(
            *self.order
        )

    def accumulate(self, sum_exprs: Mapping[str, str]) -> RangePartitions:
        """Add each expression's running total, including ties, as ``<name>`` and its group total as ``<name>_total``."""
        running_window = self.window
        total_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        local_sums, global_sums = {}, {}
        for name, expr in sum_exprs.items():
            summed = F.expr(f"sum({expr})")
            local_sums |= {
                name: summed.over(running_window),
                f"{name}_total": summed.over(total_window),
            }
            global_sums[name] = f"{name} + coalesce(_carry.{name}_before, 0)"
            global_sums[f"{name}_total"] = (
                f"coalesce(_carry.{name}_total, {name}_total)"
            )
        summed = self.sliced.withColumns(local_sums)
        if self.count <= 1:
            return replace(self, sliced=summed)
        join_condition = " AND ".join(
            f"{key} <=> _carry.{key}" for key in quote_identifiers([*self.by, "_slice"])
        )
        joined_df = summed.join(
            F.broadcast(self._carries(sum_exprs)), F.expr(join_condition), "left"
        )
        return replace(
            self,
            sliced=joined_df.withColumns(to_column_map(global_sums)).drop("_carry"),
        )

    def _carries(self, sum_exprs: Mapping[str, str]) -> DataFrame:
        """Compute per-partition offsets and group totals for groups that span multiple partitions.

        Only a partition's first and last groups can do so, so the result has at most two rows per partition.
        """
        group_window = Window.partitionBy(*quote_identifiers(self.by)).orderBy("_slice")
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        total_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        offset_columns = {"_spanned": F.expr("count(*)").over(total_window)}
        for name in sum_exprs:
            offset_columns |= {
                f"{name}_before": F.sum(name).over(preceding_window),
                f"{name}_total": F.sum(name).over(total_window),
            }
        return (
            self.sliced.groupBy(*quote_identifiers(self.by), "_slice")
            .agg(
                *to_aliased_columns(
                    {name: f"sum({expr})" for name, expr in sum_exprs.items()}
                )
            )
            .withColumns(offset_columns)
            .filter("_spanned > 1")
            .selectExpr("struct(*) AS _carry")
        )


def running_totals(
    df: DataFrame, by: Sequence[str], order: SortOrder, sum_exprs: Mapping[str, str]
) -> DataFrame:
    """Add running totals within each group, plus the group totals as ``<name>_total``."""
    return RangePartitions.cut(df, by, order).accumulate(sum_exprs).rows


def rank_within(
    df: DataFrame, by: Sequence[str], order: SortOrder, rank_column: str = "rank_no"
) -> DataFrame:
    """Add a 1-based rank per group and the group size as ``<rank_column>_total``. ``order`` must have no ties."""
    return running_totals(df, by, order, {rank_column: "1"})


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    k: int,
    rank_column: str = "rank_no",
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based rank.

    For small ``k``, Spark keeps only ``k`` rows per group in each task before the shuffle, which mitigates skew.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            rank_column,
            F.row_number().over(
                Window.partitionBy(*quote_identifiers(by)).orderBy(*order)
            ),
        )
        return ranked_df.filter(f"{rank_column} <= {k}")
    top_k_df = rank_within(df, by, order, rank_column).filter(f"{rank_column} <= {k}")
    return top_k_df.withColumn(rank_column, F.expr(f"int({rank_column})")).drop(
        f"{rank_column}_total"
    )


def rank_report(
    report: DataFrame, order: SortOrder, rank_column: str = "rank_no"
) -> DataFrame:
    """Add a 1-based rank to a small report, such as one with a row per feature or model."""
    return report.withColumn(rank_column, F.row_number().over(Window.orderBy(*order)))


def cumulative_value_counts(
    df: DataFrame,
    by: Sequence[str],
    value_column: str,
    sum_exprs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the ``row_count`` and inclusive cumulative count (``seen``) of each distinct non-null value per group.

    ``sum_exprs`` defines additional running totals over the same ordering.
    """
    non_null_df = df.select(
        *quote_identifiers(by),
        *to_aliased_columns(value=f"double({quote_identifier(value_column)})"),
    ).filter("value IS NOT NULL")
    counts = non_null_df.groupBy(*quote_identifiers(by), "value").agg(
        *to_aliased_columns(row_count="count(*)")
    )
    return running_totals(
        counts, by, ["value"], {"seen": "row_count", **(sum_exprs or {})}
    )


def quantile_exprs(probabilities: Mapping[str, float]) -> dict[str, str]:
    """Build aggregate expressions for exact, linearly interpolated quantiles over ``cumulative_value_counts``."""

    def interpolation_expr(probability: float) -> str:
        position = f"{literal(probability)} * (seen_total - 1)"
        lower = f"min(IF(seen > floor({position}), value, NULL))"
        upper = f"min(IF(seen > ceil({position}), value, NULL))"
        return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"

    return {
        name: interpolation_expr(probability)
        for name, probability in probabilities.items()
    }


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute exact quantiles per group. Unlike ``percentile``, this never holds a group's values in memory."""
    return (
        cumulative_value_counts(df, by, value_column)
        .groupBy(*quote_identifiers(by))
        .agg(*to_aliased_columns(quantile_exprs(probabilities)))
    )
