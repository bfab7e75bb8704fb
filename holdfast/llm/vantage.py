"""Euclidean nearest-neighbour search with one vantage-point tree per shard.

A few levels of vantage points, fitted on a sample, partition the space into regions. Each region's vectors are
hash-partitioned by id into shards of bounded size, which avoids skew even when many vectors are identical. One tree is
built per shard.

A query first searches one shard of its own region to bound its search radius, then searches only the regions within
that radius. Queries are batched into blocks: a task searches one tree for one block of queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.draws import random_fraction
from holdfast.functions.sql import literal, to_aliased_columns, literal_at
from holdfast.llm.corpus import materialise_and_release
from holdfast.llm.tasks import prepare_tasks
from holdfast.llm.vantage_tree import Regions, NeighbourSearch, VantagePointTree
from holdfast.operators.joins import shuffle_join
from holdfast.operators.ordering import top_per_group
from holdfast.session import get_shuffle_partitions

EXACT = 1.0

# Number of vector components in a shard (4 MB), a query block (4 MB) and the sample (at most 32 MB).
SHARD_VALUES = 1 << 19
BLOCK_VALUES = 1 << 19
SAMPLE_VALUES = 1 << 22

_SAMPLE_ROWS_PER_REGION = 16
_MAX_REGIONS = 4096


@dataclass(frozen=True)
class VantageIndex:
    """A sharded index: the ``regions``, the number of ``shards`` in each, and a DataFrame with one tree per shard."""

    regions: Regions
    shards: list[int]
    trees: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        shard_values: int = SHARD_VALUES,
        sample_values: int = SAMPLE_VALUES,
    ) -> VantageIndex:
        """Index every valid row of ``vectors``, which must have ``vec_id`` and ``embedding`` columns.

        Only the region boundaries are fitted on a sample, which has at most ``sample_values`` components.

        Rows with a null id are skipped, as are vectors that are null, empty or zero or contain a null or non-finite
        component. Identical rows are deduplicated, but distinct vectors with the same id are all indexed. Other columns
        are ignored, and searching an empty index returns no rows.
        """
        valid_vectors = _filter_valid_vectors(vectors)
        regions = _fit_regions(valid_vectors, shard_values, sample_values)
        sharded_vectors, shard_counts = _partition_within_regions(
            _assign_regions(valid_vectors, regions), regions, "shard", shard_values
        )
        schema = "width INT, region LONG, shard INT, ids BINARY, vectors BINARY, shells BINARY"
        return cls(
            regions,
            shard_counts,
            materialise_and_release(
                sharded_vectors.groupBy("width", "region", "shard").applyInArrow(
                    _grow, schema
                )
            ),
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        relaxation: float = EXACT,
        block_values: int = BLOCK_VALUES,
    ) -> DataFrame:
        """Return the ``k`` nearest neighbours of each valid query.

        The output columns are ``query_id``, one-based ``rank``, ``vec_id`` and ``score`` (the distance).

        A region or branch is pruned when ``relaxation`` times its triangle-inequality lower bound exceeds the current
        k-th best distance. At 1 the search is exact; above 1, the k-th distance is within that factor of the true one.

        Ties are broken by smallest id. A query never matches its own id or vectors of another dimension, and returns
        fewer than ``k`` rows only if there are no more candidates. If queries share an id, the smallest vector is used.
        """
        if k < 1 or relaxation < EXACT:
            raise ValueError("k and the relaxation must be at least 1")
        unique_queries = (
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(*to_aliased_columns(embedding="min(embedding)"))
        )
        unbounded_queries = materialise_and_release(
            unique_queries.selectExpr(
                "*", "size(embedding) AS width", "double('inf') AS radius"
            )
        )
        initial_queries = _assign_regions(unbounded_queries, self.regions)
        initial_matches = materialise_and_release(
            self._visit(initial_queries, "array(0)", k, relaxation, block_values)
        )

        radii = initial_matches.groupBy(*to_aliased_columns(vec_id="query_id")).agg(
            *to_aliased_columns(found=f"IF(count(*) = {k}, max(score), NULL)")
        )
        bounded_queries = shuffle_join(
            initial_queries, radii, ["vec_id"], "left"
        ).selectExpr(
            "vec_id",
            "embedding",
            "width",
            "region AS home",
            "coalesce(found, radius) AS radius",
        )
        expanded_queries = _assign_regions(
            materialise_and_release(bounded_queries), self.regions, relaxation
        )
        remaining_shards_sql = f"filter(sequence(0, {literal_at(self.shards, 'int(region)')} - 1), shard -> shard > 0 OR region <> home)"
        remaining_matches = self._visit(
            expanded_queries, remaining_shards_sql, k, relaxation, block_values
        )
        top_k = top_per_group(
            initial_matches.union(remaining_matches),
            ["query_id"],
            ["score", "vec_id"],
            k,
            "rank",
        )
        return top_k.select("query_id", "rank", "vec_id", "score")

    def _visit(
        self,
        routed_queries: DataFrame,
        shards_sql: str,
        k: int,
        relaxation: float,
        block_values: int,
    ) -> DataFrame:
        """Find each query's nearest neighbours in every shard of its assigned region listed by ``shards_sql``."""

        def search_shard(query_block: pa.Table, trees: pa.Table) -> pa.Table:
            columns = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
            if len(query_block) and len(trees):
                tree = VantagePointTree.from_bytes(
                    *(trees[name][0].as_py() for name in VantagePointTree._fields)
                )
                ids = query_block["vec_id"].to_numpy()
                radii = query_block["radius"].to_numpy()
                columns = NeighbourSearch(
                    tree, ids, _to_embedding_matrix(query_block), radii, k, relaxation
                ).run()
            return pa.table(columns, ["query_id", "vec_id", "score"])

        partitioned_queries, block_counts = _partition_within_regions(
            routed_queries, self.regions, "block", block_values
        )
        shard_queries = partitioned_queries.withColumn(
            "shard", F.expr(f"explode({shards_sql})")
        )
        replicated_trees = self.trees.withColumn(
            "block",
            F.expr(
                f"explode(sequence(0, {literal_at(block_counts, 'int(region)')} - 1))"
            ),
        )
        keys = ["width", "region", "shard", "block"]
        n_partitions = get_shuffle_partitions(routed_queries.sparkSession)
        grouped_queries, grouped_trees = (
            df.repartition(n_partitions, *keys).groupBy(*keys)
            for df in (shard_queries, replicated_trees)
        )
        return grouped_queries.cogroup(grouped_trees).applyInArrow(
            search_shard, "query_id LONG, vec_id LONG, score DOUBLE"
        )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved``, for tuning the relaxation; 1 if ``exact`` is empty."""
    hits = shuffle_join(
        exact,
        retrieved.selectExpr("query_id", "vec_id", "1 AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return (
        hits.agg(*to_aliased_columns(recall="coalesce(avg(coalesce(hit, 0)), 1)"))
        .first()
        .recall
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    prepare_tasks(vectors.sparkSession)
    typed_vectors = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS ARRAY<DOUBLE>) AS embedding"
    )
    is_finite_sql = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_vectors = typed_vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite_sql} AND exists(embedding, x -> x <> 0)"
    )
    return valid_vectors.withColumn("width", F.size("embedding"))


def _fit_regions(vectors: DataFrame, shard_values: int, sample_values: int) -> Regions:
    """Fit about one region per shard, limited by the sample size, on the vectors of the most common dimension."""
    width, n_rows = vectors.groupBy("width").count().orderBy(
        F.desc("count"), "width"
    ).first() or (0, 0)
    target_regions = min(
        n_rows * width // shard_values,
        sample_values // (_SAMPLE_ROWS_PER_REGION * width or 1),
        _MAX_REGIONS,
    )
    if target_regions < 2:
        return Regions.fit(np.zeros((0, width)), depth=0)
    depth = target_regions.bit_length() - 1
    sample_size = _SAMPLE_ROWS_PER_REGION << depth
    candidates = vectors.filter(f"width = {width}").withColumn(
        "draw", F.expr(random_fraction("regions", "vec_id"))
    )
    sample = (
        candidates.filter(f"draw < {literal(2 * sample_size / n_rows)}")
        .orderBy("draw", "embedding")
        .limit(sample_size)
        .toArrow()
    )
    return Regions.fit(
        pc.list_flatten(sample["embedding"]).to_numpy().reshape(-1, width), depth
    )


def _assign_regions(
    vectors: DataFrame, regions: Regions, relaxation: float | None = None
) -> DataFrame:
    """Add each row's ``region`` or, given a ``relaxation``, replicate the row for every region within its ``radius``."""
    broadcast_regions = vectors.sparkSession.sparkContext.broadcast(regions)
    max_fanout = len(regions) if relaxation else 1

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batch_by_dimension(batches, SHARD_VALUES // max_fanout):
            radii = batch["radius"].to_numpy() / relaxation if relaxation else None
            row_indices, region_ids = broadcast_regions.value.within(
                _to_embedding_matrix(batch), radii
            )
            yield batch.take(row_indices).append_column("region", pa.array(region_ids))

    return vectors.mapInArrow(route, vectors.selectExpr("*", "0L AS region").schema)


def _batch_by_dimension(
    batches: Iterator[pa.RecordBatch], batch_values: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds vectors of one dimension, up to about ``batch_values`` components in total."""
    for batch in batches:
        for width in batch["width"].unique().to_pylist():
            rows, step = batch.filter(pc.equal(batch["width"], width)), math.ceil(
                batch_values / width
            )
            yield from (
                rows[start : start + step] for start in range(0, len(rows), step)
            )


def _partition_within_regions(
    vectors: DataFrame, regions: Regions, partition_column: str, partition_values: int
) -> tuple[DataFrame, list[int]]:
    """Return the rows with a per-region hash partition id in ``partition_column``, and each region's partition count."""
    region_sizes = dict(vectors.groupBy("region").sum("width").collect())
    partition_counts = [
        math.ceil(region_sizes.get(region, 1) / partition_values)
        for region in range(len(regions))
    ]
    return (
        vectors.withColumn(
            partition_column,
            F.expr(
                f"int(pmod(xxhash64(vec_id), {literal_at(partition_counts, 'int(region)')}))"
            ),
        ),
        partition_counts,
    )


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(rows), -1)


def _grow(rows: pa.Table) -> pa.Table:
    """Build and serialise the tree for a shard's distinct rows. The result is independent of row order."""
    unique_rows = np.unique(
        np.column_stack(
            [rows["vec_id"].to_numpy(), _to_embedding_matrix(rows).view(np.int64)]
        ),
        axis=0,
    )
    tree = VantagePointTree.grow(
        unique_rows[:, 0].copy(), unique_rows[:, 1:].copy().view(np.float64)
    )
    shard_key = {name: rows[name][:1] for name in ("width", "region", "shard")}
    return pa.table(
        shard_key | {name: [array.tobytes()] for name, array in tree._asdict().items()}
    )
