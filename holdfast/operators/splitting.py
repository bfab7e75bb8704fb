"""Stratified splits and folds of exact size.

A hash of the key defines a pseudo-random row order, and the boundary digests of each class are found from bucket
counts. Rows are then assigned by comparing their digest with constants, so assignment needs no sort or shuffle
and is reproducible across jobs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.draws import DEFAULT_SEED, digest
from holdfast.functions.sql import (
    balanced_sum,
    pushdown_barrier,
    quote_identifier,
    literal,
    to_aliased_columns,
)
from holdfast.operators.ordering import rank_within
from holdfast.session import collect_bounded

CLASSES = (0, 1)
ClassSizes = Mapping[int, int]

_PREFIX_DIGITS = 15
_PREFIX_RANGE = 16**_PREFIX_DIGITS
_DIGEST_UPPER_BOUND = "g"
# Ratio of a bucket's distance from the expected split point to its width.
# The bucket count grows logarithmically with the row count: 10,000 per class and split point for a trillion rows.
_RESOLUTION = 256
# A bucket containing a split point holds about sqrt(rows) / _RESOLUTION rows: a few thousand out of a trillion.
_MAX_BOUNDARY_ROWS = 100_000


@dataclass(frozen=True)
class ClassPartitions:
    """A division of each class into contiguous hash ranges.

    ``number`` is a SQL expression for a row's 0-based partition index; ``sizes`` holds the class sizes per partition.
    """

    number: str
    sizes: Sequence[ClassSizes]


def partition_classes(
    df: DataFrame,
    key: str,
    label: str,
    salt: str,
    split_fractions: Sequence[float],
    get_split_points: Callable[[ClassSizes], Mapping[int, Sequence[int]]],
) -> ClassPartitions:
    """Partition each class in hash order at the exact row offsets that ``get_split_points`` returns for the class sizes.

    ``split_fractions`` gives the expected split points. Rows are counted in buckets that narrow towards those points,
    so each split point either falls between two buckets or is resolved by a second scan filtered to one small bucket.
    """

    def signed_log_distance(fraction: float) -> str:
        distance = f"(prefix - {int(fraction * _PREFIX_RANGE)})"
        return f"bigint(signum({distance})) * floor(log1p(abs({distance})) * {_RESOLUTION})"

    hashed_df = df.select(
        *to_aliased_columns(
            label=f"int({quote_identifier(label)})",
            digest=pushdown_barrier(digest(salt, quote_identifier(key))),
        )
    )
    bucket_stats = (
        hashed_df.selectExpr(
            "*", f"bigint(conv(left(digest, {_PREFIX_DIGITS}), 16, 10)) AS prefix"
        )
        .groupBy(
            "label",
            *to_aliased_columns(
                bucket=balanced_sum(
                    [signed_log_distance(fraction) for fraction in split_fractions]
                )
            ),
        )
        .agg(
            *to_aliased_columns(
                size="count(*)", first="min(prefix)", last="max(prefix)"
            )
        )
        .toArrow()
        .sort_by("bucket")
    )
    labels, bucket_sizes, min_prefixes = (
        bucket_stats[name].to_numpy() for name in ("label", "size", "first")
    )
    class_sizes = {cls: int(bucket_sizes[labels == cls].sum()) for cls in CLASSES}
    split_points = get_split_points(class_sizes)

    bounds: dict[tuple[int, int], str] = {}
    boundary_buckets: dict[tuple[int, int], tuple[str, str, int]] = {}
    for cls in CLASSES:
        class_mask = labels == cls
        bucket_starts = np.cumsum(bucket_sizes[class_mask]) - bucket_sizes[class_mask]
        for position in split_points[cls]:
            bucket_idx = np.searchsorted(bucket_starts, position, side="right") - 1
            if position >= class_sizes[cls]:
                bounds[cls, position] = _DIGEST_UPPER_BOUND
            elif position == bucket_starts[bucket_idx]:
                bounds[cls, position] = (
                    f"{min_prefixes[class_mask][bucket_idx]:0{_PREFIX_DIGITS}x}"
                )
            else:
                stats_idx = np.flatnonzero(class_mask)[bucket_idx]
                low, high = (
                    f"{bucket_stats[name][stats_idx].as_py():0{_PREFIX_DIGITS}x}"
                    for name in ("first", "last")
                )
                boundary_buckets[cls, position] = (
                    low,
                    high + _DIGEST_UPPER_BOUND,
                    int(position - bucket_starts[bucket_idx]),
                )
    if boundary_buckets:
        range_indicators = (
            f"int(label = {cls} AND digest >= {literal(low)} AND digest < {literal(high)})"
            for (cls, _), (low, high, _) in boundary_buckets.items()
        )
        boundary_df = hashed_df.filter(
            f"{balanced_sum(list(range_indicators))} > 0"
        ).orderBy("digest")
        boundary_rows = collect_bounded(
            boundary_df, _MAX_BOUNDARY_ROWS, f"rows at a cut; is {key} unique?"
        )
        for (cls, position), (low, high, offset) in boundary_buckets.items():
            bucket_digests = [
                row.digest
                for row in boundary_rows
                if row.label == cls and low <= row.digest < high
            ]
            bounds[cls, position] = bucket_digests[offset]

    def build_boundary_indicator(negative_position: int, positive_position: int) -> str:
        bound = f"IF({quote_identifier(label)} = 0, {literal(bounds[0, negative_position])}, {literal(bounds[1, positive_position])})"
        return f"int({digest(salt, quote_identifier(key))} >= {bound})"

    partition_sizes = zip(
        *(
            np.diff([0, *split_points[cls], class_sizes[cls]]).tolist()
            for cls in CLASSES
        )
    )
    return ClassPartitions(
        balanced_sum(
            list(map(build_boundary_indicator, split_points[0], split_points[1]))
        ),
        [dict(zip(CLASSES, sizes)) for sizes in partition_sizes],
    )


@dataclass(frozen=True)
class Split:
    """Rows marked ``train`` or ``test`` in ``split_name``, with the class sizes of each set."""

    rows: DataFrame
    train_sizes: ClassSizes
    test_sizes: ClassSizes

    @property
    def train(self) -> DataFrame:
        """The training rows."""
        return filter_split(self.rows, "train")

    @property
    def test(self) -> DataFrame:
        """The held-out test rows."""
        return filter_split(self.rows, "test")

    def require_equal_rates(self, tolerance: float) -> None:
        """Raise ``ValueError`` if the train and test positive rates differ by ``tolerance`` or more."""
        rates = [
            sizes[1] / sum(sizes.values())
            for sizes in (self.train_sizes, self.test_sizes)
            if any(sizes.values())
        ]
        if rates and max(rates) - min(rates) >= tolerance:
            raise ValueError(
                f"train and test rates differ by {max(rates) - min(rates):.4f}"
            )


def filter_split(rows: DataFrame, split_name: str) -> DataFrame:
    """Filter to the given split and drop the ``split_name`` column."""
    return rows.filter(f"split_name = {literal(split_name)}").drop("split_name")


def allocate_holdout_counts(class_sizes: ClassSizes, share: float) -> dict[int, int]:
    """Allocate ``ceil(share * rows)`` holdout rows across classes by largest remainder; ties go to the lower label."""
    total = sum(class_sizes.values())
    holdout_size = math.ceil(Fraction(str(share)) * total)
    exact_quotas = {
        cls: Fraction(holdout_size * size, total or 1)
        for cls, size in class_sizes.items()
    }
    quotas = {cls: math.floor(quota) for cls, quota in exact_quotas.items()}
    by_remainder = sorted(
        class_sizes, key=lambda cls: (quotas[cls] - exact_quotas[cls], cls)
    )
    for cls in by_remainder[: holdout_size - sum(quotas.values())]:
        quotas[cls] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    test_fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> Split:
    """Hold out the rows of each class with the lowest MD5 digests of ``<seed>:<key>``. Keys must be unique."""

    def get_split_points(class_sizes: ClassSizes) -> dict[int, list[int]]:
        return {
            cls: [quota]
            for cls, quota in allocate_holdout_counts(
                class_sizes, test_fraction
            ).items()
        }

    partitions = partition_classes(
        df, key, label, str(seed), [test_fraction], get_split_points
    )
    test_sizes, train_sizes = partitions.sizes
    split_df = df.withColumn(
        "split_name", F.expr(f"IF({partitions.number} = 0, 'test', 'train')")
    )
    return Split(split_df, train_sizes, test_sizes)


def assign_shuffled_folds(
    df: DataFrame,
    key: str,
    label: str,
    folds: int = 5,
    seed: int = DEFAULT_SEED,
    name: str = "fold_no",
) -> DataFrame:
    """Assign random stratified folds whose sizes differ by at most one row within each class."""

    def get_split_points(class_sizes: ClassSizes) -> dict[int, list[int]]:
        return {
            cls: [size * fold // folds for fold in range(1, folds)]
            for cls, size in class_sizes.items()
        }

    split_fractions = [fold / folds for fold in range(1, folds)]
    return df.withColumn(
        name,
        F.expr(
            partition_classes(
                df, key, label, f"folds-{seed}", split_fractions, get_split_points
            ).number
        ),
    )


def assign_ordered_folds(
    df: DataFrame, key: str, label: str, folds: int = 5, name: str = "fold_no"
) -> DataFrame:
    """Assign stratified folds by dividing each class evenly into contiguous ranges in key order."""
    ranked = rank_within(df, [label], [quote_identifier(key)], "_place")
    fold = F.expr(f"int({folds} * (_place - 1) DIV _place_total)")
    return ranked.withColumn(name, fold).drop("_place", "_place_total")
