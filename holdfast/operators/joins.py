"""Join strategies for large fact tables, handling large lookup tables and skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from holdfast.functions.sql import quote_identifier, lookup
from holdfast.session import get_shuffle_partitions

# Per-row overhead in a broadcast hash table, excluding the values.
_ROW_BYTES = 64

# Hash buckets per shuffle partition for skew detection, enough that few cold keys share a bucket with a hot key.
_BUCKETS_PER_PARTITION = 16


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
    max_broadcast_bytes: int | None = None,
) -> DataFrame:
    """Run an inner or left join, broadcasting ``lookup_df`` if its measured size allows and salting hot keys otherwise.

    ``spread_by`` is the ``fact_df`` column to derive the salt from. It should vary within a join key, as a row ID does.
    ``max_broadcast_bytes`` defaults to the session's ``spark.sql.autoBroadcastJoinThreshold``.
    """
    if max_broadcast_bytes is None:
        max_broadcast_bytes = fact_df.sparkSession._jconf.autoBroadcastJoinThreshold()
    row_size_expr = " + ".join(
        [f"{_ROW_BYTES}L", *map(_field_size_expr, lookup_df.schema)]
    )
    lookup_bytes = lookup_df.selectExpr(f"sum({row_size_expr})").first()[0] or 0
    if lookup_bytes <= max_broadcast_bytes:
        return fact_df.join(F.broadcast(lookup_df), list(on), how)
    return salted_join(fact_df, lookup_df, on, spread_by, how)


def shuffle_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both grow with the input, on keys that are not skewed.

    Without the hint, Spark may broadcast one side because size estimates from compressed files can be far too low.
    """
    return left_df.join(right_df.hint("merge"), list(on), how)


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle join, salting each join key in proportion to its share of ``fact_df``.

    Only the ``lookup_df`` rows in hot buckets are replicated, so the overhead stays low even under heavy skew.
    """
    num_partitions = get_shuffle_partitions(fact_df.sparkSession)
    # Cast the join keys so equal values hash identically on both sides, even if one side uses a narrower type.
    cast_keys = ", ".join(
        f"try_cast({quote_identifier(key)} AS {fact_df.schema[key].dataType.simpleString()})"
        for key in on
    )
    bucket_expr = (
        f"pmod(xxhash64({cast_keys}), {num_partitions * _BUCKETS_PER_PARTITION})"
    )
    bucket_sizes = dict(fact_df.groupBy(F.expr(bucket_expr)).count().collect())
    target_rows_per_salt = sum(bucket_sizes.values()) / num_partitions / 2
    salt_counts = {
        bucket_id: math.ceil(size / target_rows_per_salt)
        for bucket_id, size in bucket_sizes.items()
        if size > target_rows_per_salt
    }
    salt_count_expr = f"coalesce({lookup(bucket_expr, salt_counts)}, 1)"
    salted_df = fact_df.withColumn(
        "_lane",
        F.expr(
            f"int(pmod(xxhash64({quote_identifier(spread_by)}), {salt_count_expr}))"
        ),
    )
    replicated_df = lookup_df.withColumn(
        "_lane", F.expr(f"explode(sequence(0, {salt_count_expr} - 1))")
    )
    return shuffle_join(salted_df, replicated_df, [*on, "_lane"], how).drop("_lane")


def _field_size_expr(field: StructField) -> str:
    """Build a SQL expression that estimates a value's size in bytes, erring on the high side.

    Arrays are assumed to contain numbers or small numeric structs.
    """
    if isinstance(field.dataType, StringType | BinaryType):
        return f"16L + coalesce(octet_length({quote_identifier(field.name)}), 0)"
    if isinstance(field.dataType, ArrayType):
        return f"24L + 32L * coalesce(array_size({quote_identifier(field.name)}), 0)"
    return "8L"
