"""Compare vantage-point search with brute-force nearest-neighbour search."""

import math

import numpy as np
import pandas as pd
import pytest

from holdfast.llm import jobs
from holdfast.llm.vantage import VantageIndex, recall
from holdfast.sources.tables import table_path
from tests.llm.comparison import row_multiset

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def brute_force_neighbours(points, query_ids, k=10):
    rows = []
    for query_id in query_ids:
        distances = np.sqrt(np.square(points - points[query_id]).sum(axis=1))
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, distances[vec_id])
            for rank, vec_id in enumerate(nearest_ids, start=1)
        ]
    return rows


@pytest.fixture(scope="module")
def points():
    """Return coarse grid points far from the origin to exercise distance ties and rounding; a third are identical."""
    grid = np.random.default_rng(0).integers(0, 9, (1500, 4)) / 10 + 1e4
    grid[::3] = grid[0]
    return grid


@pytest.fixture(scope="module")
def vectors(frame, points):
    return frame(enumerate(points.tolist()), SCHEMA)


@pytest.mark.parametrize("values", [100_000, 800])
def test_unrelaxed_search_is_exact_for_any_shard_and_block_size(
    vectors, points, values
):
    result_df = VantageIndex.build(vectors, values).search(
        vectors.where("vec_id % 7 = 0"), block_values=values // 4
    )
    assert sorted(row_multiset(result_df).elements()) == brute_force_neighbours(
        points, range(0, len(points), 7)
    )


def test_relaxation_lowers_recall_within_approximation_bound(vectors):
    index = VantageIndex.build(vectors)
    exact_df, relaxed_df, very_relaxed_df = (
        index.search(vectors, relaxation=factor) for factor in (1, 1.5, 30)
    )
    assert (
        recall(very_relaxed_df, exact_df)
        < recall(relaxed_df, exact_df)
        < recall(exact_df, exact_df)
        == 1
    )
    exact_scores, relaxed_scores = (
        dict(df.where("rank = 10")["query_id", "score"].collect())
        for df in (exact_df, relaxed_df)
    )
    assert all(
        score <= relaxed_scores[query_id] <= 1.5 * score
        for query_id, score in exact_scores.items()
    )


def test_search_prunes_distant_regions_and_stays_exact(frame, monkeypatch):
    rng = np.random.default_rng(1)
    clustered = rng.normal(size=(64, 8)).repeat(50, axis=0) + rng.normal(
        scale=0.01, size=(3200, 8)
    )
    vectors_df = frame(enumerate(clustered.tolist()), SCHEMA)
    visit_counts = []
    original_visit = VantageIndex._visit

    def visit_spy(index, routed_df, *args):
        visit_counts.append(routed_df.count())
        return original_visit(index, routed_df, *args)

    monkeypatch.setattr(VantageIndex, "_visit", visit_spy)
    index = VantageIndex.build(vectors_df, shard_values=800)
    result_df = index.search(vectors_df.where("vec_id % 10 = 0"))
    assert sorted(row_multiset(result_df).elements()) == brute_force_neighbours(
        clustered, range(0, len(clustered), 10)
    )
    assert (
        len(index.regions) == 32
        and visit_counts[0] == 320
        and visit_counts[1] < 2 * 320
    )


def test_sample_size_limits_region_count_but_all_rows_are_indexed(vectors, points):
    index = VantageIndex.build(vectors, shard_values=200, sample_values=256)
    assert len(index.regions) == 4 and sum(index.shards) >= 30
    shard_sizes = [len(row.ids) // 8 for row in index.trees.collect()]
    assert sum(shard_sizes) == len(points) and max(shard_sizes) < 100


def test_nearest_embeddings_job_meets_recall_target(spark, small_dir):
    embeddings_pdf = pd.read_parquet(table_path(small_dir, "embeddings")).sort_values(
        "vec_id"
    )
    expected = brute_force_neighbours(
        np.stack(embeddings_pdf.embedding).astype(float),
        range(0, len(embeddings_pdf), 100),
    )
    actual = row_multiset(
        jobs.nearest_embeddings(spark, small_dir), "query_id", "vec_id", "score"
    )
    assert len(actual) == len(expected)
    assert (
        np.mean(
            [
                (query_id, vec_id, score) in actual
                for query_id, _, vec_id, score in expected
            ]
        )
        >= 0.95
    )


def test_search_handles_edge_case_rows(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 1.0]),
        (1, [4.0, 5.0]),
        (1, [4.0, 5.0]),
        (2, [1.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 3),
    ]
    vectors_df = frame(rows, SCHEMA).selectExpr(
        "*", "'mine' AS shard", "'mine' AS width", "'mine' AS score"
    )
    index = VantageIndex.build(vectors_df)
    empty_df = vectors_df.limit(0)
    assert sorted(row_multiset(index.search(vectors_df)).elements()) == [
        (0, 1, 1, 5.0),
        (1, 1, 0, 5.0),
    ]
    assert (
        index.search(empty_df).collect()
        == VantageIndex.build(empty_df).search(vectors_df).collect()
        == []
    )
