"""Distributions of numeric columns: summary statistics, histograms, densities, box plots and correlations.

``groups`` maps each group name to a SQL predicate, and groups may overlap. A series is one column within one
group. Statistics have one row per series, so they are small enough to broadcast. Missing values are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import (
    array_of,
    to_column_map,
    quote_identifier,
    literal,
    lookup,
    to_aliased_columns,
)
from holdfast.functions.statistics import pearson
from holdfast.functions.values import finite_or_null
from holdfast.operators.ordering import quantile_exprs, cumulative_value_counts
from holdfast.operators.reshape import stack
from holdfast.session import create_small_df

ALL_ROWS = {"all": "true"}
QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}

_SERIES_KEYS = ["field_name", "group_name"]
# Values within this tolerance of a fence are not counted as outliers.
_FENCE_TOLERANCE = 1e-9
# KDE settings: the number of bins per bandwidth, and the kernel truncation radius in bandwidths.
_KDE_BINS_PER_BANDWIDTH = 16
_KERNEL_CUTOFF = 7


def _unpivot_series(
    df: DataFrame, columns: Sequence[str], groups: Mapping[str, str]
) -> DataFrame:
    """Unpivot to one ``(field_name, group_name, value)`` row per finite value and matching group."""
    groups_expr = array_of(
        f"IF({condition}, {literal(name)}, NULL)" for name, condition in groups.items()
    )
    numeric_df = df.select(
        *to_aliased_columns(
            {
                name: finite_or_null(f"double({quote_identifier(name)})")
                for name in columns
            },
            _groups=groups_expr,
        )
    )
    return (
        stack(
            numeric_df,
            {name: quote_identifier(name) for name in columns},
            "field_name",
            "value",
            keep=["_groups"],
        )
        .filter("value IS NOT NULL")
        .selectExpr("field_name", "explode(_groups) AS group_name", "value")
        .filter("group_name IS NOT NULL")
    )


def _materialize_stats(stats_df: DataFrame) -> DataFrame:
    """Materialize per-series statistics so that every consumer sees identical floating-point values."""
    return stats_df.sparkSession.createDataFrame(stats_df.toArrow(), stats_df.schema)


def describe_numeric(
    df: DataFrame, columns: Sequence[str], groups: Mapping[str, str] = ALL_ROWS
) -> DataFrame:
    """Compute count, mean, sample standard deviation, range, exact quartiles and bias-corrected skewness per series."""
    cumulative_df = cumulative_value_counts(
        _unpivot_series(df, columns, groups),
        _SERIES_KEYS,
        "value",
        {"mass": "value * row_count"},
    )
    stats_df = cumulative_df.groupBy(*_SERIES_KEYS).agg(
        *to_aliased_columns(
            quantile_exprs(QUARTILES),
            n="sum(row_count)",
            mean_value="max(mass_total / seen_total)",
            min_value="min(value)",
            max_value="max(value)",
            squares="sum(row_count * pow(value - mass_total / seen_total, 2))",
            cubes="sum(row_count * pow(value - mass_total / seen_total, 3))",
        )
    )
    all_series_df = create_small_df(
        df.sparkSession,
        product(columns, groups),
        "field_name STRING, group_name STRING",
    )
    return all_series_df.join(F.broadcast(stats_df), _SERIES_KEYS, "left").selectExpr(
        *_SERIES_KEYS,
        "coalesce(n, 0) AS value_count",
        "mean_value",
        "CASE WHEN n < 2 THEN NULL WHEN min_value = max_value THEN 0D ELSE sqrt(squares / (n - 1)) END AS std_value",
        "min_value",
        *QUARTILES,
        "max_value",
        """CASE WHEN n < 3 THEN NULL WHEN min_value = max_value THEN 0D
                ELSE try_divide(cubes, pow(squares, 1.5D)) * n * sqrt(n - 1) / (n - 2) END AS skewness""",
    )


def box_stats(
    df: DataFrame,
    columns: Sequence[str],
    groups: Mapping[str, str] = ALL_ROWS,
    iqr_multiplier: float = 1.5,
) -> DataFrame:
    """Compute quartiles, fences at ``iqr_multiplier`` IQRs beyond Q1 and Q3, whiskers and outlier counts."""
    cumulative_df = cumulative_value_counts(
        _unpivot_series(df, columns, groups), _SERIES_KEYS, "value"
    )
    margin_expr = f"{literal(iqr_multiplier)} * (q3 - q1)"
    quartiles_df = cumulative_df.groupBy(*_SERIES_KEYS).agg(
        *to_aliased_columns(quantile_exprs(QUARTILES))
    )
    fences_df = quartiles_df.withColumns(
        to_column_map(
            lower_fence=f"q1 - {margin_expr}", upper_fence=f"q3 + {margin_expr}"
        )
    )
    is_low_outlier = f"lower_fence - value > {literal(_FENCE_TOLERANCE)}"
    is_high_outlier = f"value - upper_fence > {literal(_FENCE_TOLERANCE)}"
    return (
        cumulative_df.join(F.broadcast(fences_df), _SERIES_KEYS)
        .groupBy(*fences_df.columns)
        .agg(
            *to_aliased_columns(
                lower_whisker=f"min(IF({is_low_outlier} OR {is_high_outlier}, NULL, value))",
                upper_whisker=f"max(IF({is_low_outlier} OR {is_high_outlier}, NULL, value))",
                low_outliers=f"sum(IF({is_low_outlier}, row_count, 0))",
                high_outliers=f"sum(IF({is_high_outlier}, row_count, 0))",
                outlier_pct=f"100D * sum(IF({is_low_outlier} OR {is_high_outlier}, row_count, 0)) / sum(row_count)",
            )
        )
    )


def histogram(
    df: DataFrame,
    columns: Sequence[str],
    bins: int | Mapping[str, int],
    groups: Mapping[str, str] = ALL_ROWS,
) -> DataFrame:
    """Compute an equal-width histogram over each series' range, including empty bins. ``bins`` may vary by group."""
    values_df = _unpivot_series(df, columns, groups)
    padding_expr = "IF(min(value) = max(value), 0.5D, 0D)"
    ranges_df = _materialize_stats(
        values_df.groupBy(*_SERIES_KEYS).agg(
            *to_aliased_columns(
                lo=f"min(value) - {padding_expr}",
                hi=f"max(value) + {padding_expr}",
                n="count(*)",
                bins=(
                    literal(bins)
                    if isinstance(bins, int)
                    else lookup("group_name", bins)
                ),
            )
        )
    )
    bin_counts_df = (
        values_df.join(F.broadcast(ranges_df), _SERIES_KEYS)
        .groupBy(
            *_SERIES_KEYS,
            *to_aliased_columns(
                bin_no="int(least(floor(try_divide(bins * (value - lo), hi - lo)), bins - 1))"
            ),
        )
        .agg(*to_aliased_columns(rows="count(*)"))
    )
    return (
        ranges_df.selectExpr("*", "explode(sequence(0, bins - 1)) AS bin_no")
        .join(F.broadcast(bin_counts_df), [*_SERIES_KEYS, "bin_no"], "left")
        .selectExpr(
            *_SERIES_KEYS,
            "bin_no",
            "lo + (hi - lo) * bin_no / bins AS lower_edge",
            "IF(bin_no = bins - 1, hi, lo + (hi - lo) * (bin_no + 1) / bins) AS upper_edge",
            "coalesce(rows, 0) AS row_count",
            "try_divide(coalesce(rows, 0) / n, (hi - lo) / bins) AS density",
        )
    )


def kde(
    df: DataFrame,
    columns: Sequence[str],
    groups: Mapping[str, str] = ALL_ROWS,
    num_points: int = 1000,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate for each series, using Scott's rule for the bandwidth.

    The grid extends past the data by half its range on each side. Values are aggregated into bins that retain
    their count, mean and variance, and each bin contributes only to grid points within the kernel cutoff.
    The cost after the two scans is therefore independent of the row count, and the result is within about 1e-5
    of the exact curve, relative to its peak.
    """
    values_df = _unpivot_series(df, columns, groups)
    grid_params_df = _materialize_stats(
        values_df.groupBy(*_SERIES_KEYS)
        .agg(
            *to_aliased_columns(
                n="count(*)",
                bandwidth="stddev_samp(value) * pow(count(*), -0.2D)",
                start="min(value) - (max(value) - min(value)) / 2",
                step=f"2 * (max(value) - min(value)) / {num_points - 1}",
            )
        )
        .filter("step > 0 AND bandwidth > 0")
    )
    bins_df = (
        values_df.join(F.broadcast(grid_params_df), _SERIES_KEYS)
        .groupBy(
            *grid_params_df.columns,
            *to_aliased_columns(
                clump=f"floor((value - start) / bandwidth * {_KDE_BINS_PER_BANDWIDTH})"
            ),
        )
        .agg(
            *to_aliased_columns(
                mass="count(*) / n",
                centre="avg(value)",
                width="sqrt(pow(bandwidth, 2) + var_pop(value))",
            )
        )
    )
    first_point_expr = (
        f"int(greatest(0, floor((centre - {_KERNEL_CUTOFF} * width - start) / step)))"
    )
    last_point_expr = f"int(least({num_points - 1}, ceil((centre + {_KERNEL_CUTOFF} * width - start) / step)))"
    kernel_expr = f"exp(-pow((start + point_no * step - centre) / width, 2) / 2) / width / {literal(math.sqrt(math.tau))}"
    densities_df = (
        bins_df.selectExpr(
            "*", f"explode(sequence({first_point_expr}, {last_point_expr})) AS point_no"
        )
        .groupBy(*_SERIES_KEYS, "point_no")
        .agg(*to_aliased_columns(height=f"sum(mass * {kernel_expr})"))
    )
    return (
        grid_params_df.selectExpr(
            "*", f"explode(sequence(0, {num_points - 1})) AS point_no"
        )
        .join(F.broadcast(densities_df), [*_SERIES_KEYS, "point_no"], "left")
        .selectExpr(
            *_SERIES_KEYS,
            "point_no",
            "start + point_no * step AS x_value",
            "bandwidth",
            "coalesce(height, 0D) AS density",
        )
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's r for each pair of columns, in list order, using pairwise-complete rows."""
    index_pairs = list(combinations(range(len(columns)), 2))
    # Unpivot to one row per pair so the aggregation stays small enough for the JVM to compile at any column count.
    stack_args = ", ".join(
        f"{pair_no}, x{i}, x{j}" for pair_no, (i, j) in enumerate(index_pairs)
    )
    correlations_df = (
        df.select(
            *to_aliased_columns(
                {
                    f"x{index}": finite_or_null(f"double({quote_identifier(name)})")
                    for index, name in enumerate(columns)
                }
            )
        )
        .selectExpr(f"stack({len(index_pairs)}, {stack_args}) AS (pair_no, a, b)")
        .groupBy("pair_no")
        .agg(
            *to_aliased_columns(pair_count="count(a, b)", correlation=pearson("a", "b"))
        )
    )
    pair_rows = [
        (pair_no, columns[i], columns[j]) for pair_no, (i, j) in enumerate(index_pairs)
    ]
    all_pairs_df = create_small_df(
        df.sparkSession, pair_rows, "pair_no INT, field_a STRING, field_b STRING"
    )
    return (
        all_pairs_df.join(F.broadcast(correlations_df), "pair_no", "left")
        .drop("pair_no")
        .fillna(0, "pair_count")
    )
