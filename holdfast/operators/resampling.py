"""Resampling methods for imbalanced training sets. Sampling is deterministic given the row keys and the seed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.draws import DEFAULT_SEED, random_below, random_fraction
from holdfast.functions.sql import (
    array_of,
    quote_identifier,
    quote_identifiers,
    literal,
    to_aliased_columns,
)
from holdfast.operators.joins import shuffle_join
from holdfast.operators.neighbours import nearest_neighbours
from holdfast.operators.ordering import rank_within
from holdfast.operators.profiling import class_balance
from holdfast.operators.splitting import CLASSES, ClassSizes, partition_classes
from holdfast.session import run_concurrently, materialize, get_shuffle_partitions

NEIGHBOURS = 5

# Copies of a row are generated in chunks of this size to keep arrays small under heavy class imbalance.
_COPIES_PER_CHUNK = 100_000


def class_sizes(df: DataFrame, label: str) -> dict[int, int]:
    """Return the row counts of class 0 and class 1."""
    balance = class_balance(df, label).first()
    return {0: balance.negatives, 1: balance.positives}


def minority_class(sizes: ClassSizes) -> int:
    """Return the minority class label, or the positive class on a tie."""
    return 0 if sizes[0] < sizes[1] else 1


def class_weights(sizes: ClassSizes) -> dict[int, float]:
    """Return balanced class weights, which give every non-empty class the same total weight."""
    return {
        cls: sum(sizes.values()) / (len(CLASSES) * size)
        for cls, size in sizes.items()
        if size
    }


def sample_per_class(
    df: DataFrame, key: str, label: str, n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``n`` rows per class uniformly without replacement, keeping all rows of a smaller class."""

    def get_split_points(sizes: ClassSizes) -> dict[int, list[int]]:
        return {cls: [min(n, size)] for cls, size in sizes.items()}

    return df.filter(
        f"{partition_classes(df, key, label, f'sample-{seed}', [0.0], get_split_points).number} = 0"
    )


def random_undersample(
    df: DataFrame,
    key: str,
    label: str,
    sizes: ClassSizes | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Keep all minority rows and sample the same number of majority rows without replacement."""
    sizes = sizes or class_sizes(df, label)
    minority_size = min(sizes.values())
    fraction = minority_size / max(*sizes.values(), 1)
    splits = partition_classes(
        df,
        key,
        label,
        f"undersample-{seed}",
        [fraction],
        lambda _: {cls: [minority_size] for cls in CLASSES},
    )
    return df.filter(f"{splits.number} = 0")


def random_oversample(
    df: DataFrame,
    key: str,
    label: str,
    sizes: ClassSizes | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Balance the classes by adding numbered copies of random minority rows. Original rows have ``copy_no`` 0."""
    sizes = sizes or class_sizes(df, label)
    original_df = df.selectExpr("*", "0 AS copy_no")
    if min(sizes.values()) in (0, max(sizes.values())):
        return original_df
    minority_df = df.filter(f"{quote_identifier(label)} = {minority_class(sizes)}")
    return original_df.unionByName(
        _copies(
            _sample_with_replacement(minority_df, key, sizes, f"oversample-{seed}"), key
        )
    )


def smote(
    df: DataFrame,
    key: str,
    label: str,
    features: Sequence[str],
    sizes: ClassSizes | None = None,
    k: int = NEIGHBOURS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Balance the classes by adding synthetic minority rows (Chawla et al. 2002). Original rows have ``copy_no`` 0.

    Each synthetic row is interpolated by the fraction ``gap`` from a sampled minority row towards ``neighbour_id``,
    one of its ``k`` nearest minority neighbours. No rows are added unless the minority class has more than ``k`` rows.
    """
    sizes = sizes or class_sizes(df, label)
    key_type = df.schema[key].dataType.simpleString()
    original_df = df.select(
        quote_identifier(key),
        *to_aliased_columns(
            copy_no="0", neighbour_id=f"CAST(NULL AS {key_type})", gap="double(NULL)"
        ),
        quote_identifier(label),
        *to_aliased_columns(
            {name: f"double({quote_identifier(name)})" for name in features}
        ),
    )
    if min(sizes.values()) <= k or sizes[0] == sizes[1]:
        return original_df

    minority_df = original_df.filter(
        f"{quote_identifier(label)} = {minority_class(sizes)}"
    )
    minority_df = materialize(
        minority_df.select(
            quote_identifier(key),
            quote_identifier(label),
            *to_aliased_columns(_start=array_of(quote_identifiers(features))),
        )
    )
    sampled_df, neighbours_df = run_concurrently(
        df.sparkSession,
        lambda: _sample_with_replacement(minority_df, key, sizes, f"smote-{seed}"),
        lambda: nearest_neighbours(minority_df, key, "_start", k),
    )
    # Rows with identical features all share the same few neighbours, which would create hot join keys.
    # At distance 0, join on the row's own key instead, since the features are the same.
    keyed_neighbours = neighbours_df.selectExpr(
        "*", f"IF(distance = 0, {quote_identifier(key)}, neighbour_id) AS _target"
    )
    neighbour_features = shuffle_join(
        keyed_neighbours,
        minority_df.selectExpr(f"{quote_identifier(key)} AS _target", "_start AS _end"),
        ["_target"],
    )
    sorted_neighbours_agg = to_aliased_columns(
        _choices="sort_array(collect_list((rank_no, neighbour_id, _end)))"
    )
    candidates_df = neighbour_features.groupBy(quote_identifier(key)).agg(
        *sorted_neighbours_agg
    )
    synthetic_df = _copies(
        shuffle_join(sampled_df, candidates_df, [key]), key
    ).selectExpr(
        "*",
        f"inline(array(_choices[int({random_below(k, f'smote-neighbour-{seed}', quote_identifier(key), 'copy_no')})]))",
        f"{random_fraction(f'smote-gap-{seed}', quote_identifier(key), 'copy_no')} AS gap",
    )
    interpolation_exprs = {
        name: f"_start[{i}] + gap * (_end[{i}] - _start[{i}])"
        for i, name in enumerate(features)
    }
    return original_df.unionByName(
        synthetic_df.select(
            quote_identifier(key),
            "copy_no",
            "neighbour_id",
            "gap",
            quote_identifier(label),
            *to_aliased_columns(interpolation_exprs),
        )
    )


def _sample_with_replacement(
    minority_df: DataFrame, key: str, sizes: ClassSizes, salt: str
) -> DataFrame:
    """Sample enough minority rows to balance the classes, uniformly with replacement.

    Each sampled row is returned once, with the number of times it was sampled in ``_copies``.
    """
    minority_size, majority_size = sorted(sizes.values())
    sample_counts = (
        minority_df.sparkSession.range(majority_size - minority_size)
        .groupBy(
            *to_aliased_columns(_place=f"{random_below(minority_size, salt, 'id')} + 1")
        )
        .agg(*to_aliased_columns(_copies="count(*)"))
    )
    ranked_keys = rank_within(
        minority_df.select(quote_identifier(key)), [], [quote_identifier(key)], "_place"
    )
    return shuffle_join(
        shuffle_join(ranked_keys, sample_counts, ["_place"]).select(
            quote_identifier(key), "_copies"
        ),
        minority_df,
        [key],
    )


def _copies(sampled_df: DataFrame, key: str) -> DataFrame:
    """Replicate each sampled row with ``copy_no`` from 1 to ``_copies``, repartitioning by chunk to avoid skew."""
    return (
        sampled_df.selectExpr(
            "*", f"explode(sequence(1L, _copies, {_COPIES_PER_CHUNK}L)) AS _run"
        )
        .repartition(
            get_shuffle_partitions(sampled_df.sparkSession),
            quote_identifier(key),
            "_run",
        )
        .selectExpr(
            "*",
            f"explode(sequence(_run, least(_run + {_COPIES_PER_CHUNK - 1}, _copies))) AS _copy",
        )
        .selectExpr(
            *quote_identifiers(sampled_df.drop("_copies").columns),
            "int(_copy) AS copy_no",
        )
    )


def resampling_summary(df: DataFrame, label: str, k: int = NEIGHBOURS) -> DataFrame:
    """Report the class counts and weights each balancing method would produce, without resampling the data."""
    minority_size = "least(negatives, positives)"
    majority_size = "greatest(negatives, positives)"
    size_templates = {
        "original": "{size}",
        "oversample": f"IF({minority_size} > 0, {majority_size}, {{size}})",
        "synthetic": f"IF({minority_size} > {k}, {majority_size}, {{size}})",
        "undersample": minority_size,
        "class_weights": "{size}",
    }
    methods_expr = array_of(
        f"""struct({literal(method)} AS method_name, {template.format(size="negatives")} AS new_negatives,
                   {template.format(size="positives")} AS new_positives)"""
        for method, template in size_templates.items()
    )
    return (
        class_balance(df, label)
        .selectExpr("negatives", "positives", f"inline({methods_expr})")
        .selectExpr("*", "new_negatives + new_positives AS total_count")
        .selectExpr(
            "*",
            "posexplode(array(new_negatives, new_positives)) AS (class_no, class_count)",
        )
        .selectExpr(
            "method_name",
            f"class_no AS {quote_identifier(label)}",
            "class_count",
            "total_count",
            "try_divide(class_count, total_count) AS class_share",
            "class_count - IF(class_no = 0, negatives, positives) AS rows_changed",
            "IF(method_name = 'class_weights', round(try_divide(total_count, 2 * class_count), 4), 1D) AS class_weight",
            "try_divide(new_negatives, new_positives) AS imbalance_ratio",
        )
    )
