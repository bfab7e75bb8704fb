"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from holdfast.llm import jaccard, jobs
from holdfast.llm.jaccard import (
    JaccardJoin,
    choose_required_matches,
    drop_near_duplicates,
    similar_documents,
)
from tests.llm.comparison import assert_extra_columns_preserved, row_multiset
from tests.llm.made_up import replace_random_words, random_text


def shingles(text, width):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(texts, join=JaccardJoin()):
    shingle_sets = [shingles(text, join.shingle_words) for text in texts]
    numerator, denominator = Fraction(str(join.threshold)).as_integer_ratio()
    components, degrees = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if denominator * min(len(left), len(right)) >= numerator * max(
            len(left), len(right), 1
        ):
            if not left.isdisjoint(right) and denominator * len(
                left & right
            ) >= numerator * len(left | right):
                degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
                min_id, max_id = sorted((components[i], components[j]))
                components = [
                    min_id if component == max_id else component
                    for component in components
                ]
    return list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), components, degrees)
    )


def make_near_duplicate_texts():
    """Generate near-threshold clusters, a chain of successive edits, pages dominated by a shared passage, and short texts."""
    texts = [
        replace_random_words(random_text(cluster, 120), (cluster, i), i % 6)
        for cluster in range(4)
        for i in range(40)
    ]
    edited_text = random_text("drift", 100)
    for step in range(25):
        texts.append(edited_text := replace_random_words(edited_text, step, 2))
    texts += [
        f"{random_text('shared', 40)} {random_text(page, page % 14)}"
        for page in range(100, 170)
    ]
    texts += [
        "a",
        "A",
        "a b",
        "a  B\n",
        "b a",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
        "a a a a",
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(cell_classes=1),
        JaccardJoin(cell_classes=3),
        JaccardJoin(max_matches=1, cell_shingles=500),
        JaccardJoin(shingle_words=2, threshold=0.9, max_matches=200),
    ],
)
def test_links_and_components_match_brute_force(corpus, join):
    texts = make_near_duplicate_texts()
    assert sorted(
        row_multiset(similar_documents(corpus(texts), join))
    ) == brute_force_clusters(texts, join)


@pytest.mark.parametrize("cell_classes", [1, 8])
def test_components_are_unchanged_without_link_counts(corpus, cell_classes):
    texts = make_near_duplicate_texts()
    result = similar_documents(
        corpus(texts), JaccardJoin(count_links=False, cell_classes=cell_classes)
    )
    assert sorted(row_multiset(result)) == [
        row[:3] for row in brute_force_clusters(texts)
    ]


@pytest.mark.parametrize(
    ("count_links", "edits", "expected"), [(True, 3, (0, 599)), (False, 9, (0,))]
)
def test_large_duplicate_cluster_avoids_all_pairs_comparison(
    corpus, monkeypatch, count_links, edits, expected
):
    tile_counts, original_verify = [], jaccard._verify

    def verify_spy(tiles, *args):
        tile_counts.append(tiles.count())
        return original_verify(tiles, *args)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    texts = [
        replace_random_words(random_text("crowd", 300), i, i % edits)
        for i in range(600)
    ]
    result = similar_documents(
        corpus(texts), JaccardJoin(count_links=count_links, cell_classes=10)
    )
    # An all-pairs comparison of the 35 or more cells would produce over 600 tiles.
    assert (
        row_multiset(result.drop("doc_id", "n_shingles")) == {expected: 600}
        and tile_counts[0] < 150
    )


def test_job_matches_brute_force(spark, small_dir, documents):
    assert sorted(
        row_multiset(jobs.near_duplicate_components(spark, small_dir))
    ) == brute_force_clusters(documents.text)


def test_similarity_threshold_is_inclusive(corpus):
    texts = ["a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"]
    assert sorted(row_multiset(similar_documents(corpus(texts)))) == [
        (0, 3, 0, 1),
        (1, 4, 0, 1),
        (2, 2, 2, 0),
        (3, 3, 3, 0),
    ]


def test_prefix_extends_over_rare_shingles_and_stops_before_frequent_ones():
    assert (
        choose_required_matches(np.full(400, 3), shortest=100, size=400, most=16) == 16
    )
    assert (
        choose_required_matches(
            np.array([3] * 103 + [10**6] * 297), shortest=100, size=400, most=16
        )
        == 4
    )
    assert choose_required_matches(np.full(4, 3), shortest=2, size=4, most=16) == 1


def test_handles_edge_cases_and_empty_input(odd, empty):
    singletons = [(-8, 1), (1, 0), (2, 0), (3, 0), (4, 119_996), (5, 1)]
    expected = [(doc_id, size, doc_id, 0) for doc_id, size in singletons] + [
        (6, 56, 6, 1),
        (7, 56, 6, 1),
    ]
    assert sorted(row_multiset(similar_documents(odd)).elements()) == expected
    deduplicated = drop_near_duplicates(odd).collect()
    assert sorted(row.doc_id or 0 for row in deduplicated) == [
        -8,
        0,
        0,
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    assert_extra_columns_preserved(deduplicated)
    assert drop_near_duplicates(empty).collect() == []
