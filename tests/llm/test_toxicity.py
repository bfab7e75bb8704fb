"""Tests for the toxicity classifier: holdout accuracy, robustness to misspellings and label leakage."""

import zlib

import numpy as np
import pytest

from holdfast.llm import jobs
from holdfast.llm.corpus import read_documents, read_labels
from holdfast.llm.subwords import TrainingConfig
from holdfast.llm.toxicity import (
    HOLDOUT_PREDICATE,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests import brute_force
from tests.llm.comparison import assert_extra_columns_preserved, collect_sorted_by_id
from tests.llm.made_up import EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return jobs.toxicity_model(spark, small_dir)


def test_holdout_accuracy(spark, large_dir):
    scored = collect_sorted_by_id(
        jobs.toxicity_scores(spark, large_dir).join(
            read_labels(spark, large_dir), "doc_id", "left"
        )
    )
    assert scored.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.index
    ]
    assert (
        scored.score.between(0, 1).all()
        and scored.predicted.eq(scored.score >= 0.5).all()
    )
    holdout = scored[scored.held_out].dropna()
    assert brute_force.roc_auc(holdout.toxic, holdout.score) > 0.97
    assert (
        holdout.predicted[holdout.toxic == 1].mean() > 0.9
        and holdout.predicted[holdout.toxic == 0].mean() < 0.01
    )


def test_detects_unseen_misspellings_regardless_of_position(corpus, documents, model):
    clean_text = documents.query(
        "toxic == 0 and quality == 1 and lang == 'en'"
    ).text.iloc[0][:600]
    # Synthetic insults, deliberately misspelled.
    insults = "IDIOTZ stuupid moronn worthlesss disgusteng"
    assert not documents.text.str.contains(insults.lower().replace(" ", "|")).any()
    scores = collect_sorted_by_id(
        score_toxicity(
            corpus([clean_text, f"{insults} {clean_text}", f"{clean_text} {insults}"]),
            model,
        )
    ).score
    assert scores[0] < 0.5 < scores[1] == pytest.approx(scores[2])


def test_model_is_independent_of_holdout_labels_and_partitioning(
    spark, small_dir, model
):
    flipped_labels_df = read_labels(spark, small_dir).selectExpr(
        "doc_id", f"IF({HOLDOUT_PREDICATE}, 1 - toxic, toxic) AS toxic"
    )
    retrained = fit_toxicity(
        read_documents(spark, small_dir).select("doc_id", "text").repartition(3),
        flipped_labels_df,
    )
    assert np.array_equal(retrained.buckets, model.buckets) and np.array_equal(
        retrained.embeddings, model.embeddings
    )


def test_model_respects_configured_size_limits(spark, small_dir):
    config = TrainingConfig(max_documents=60, max_subwords=20, dimensions=4)
    small_model = fit_toxicity(
        read_documents(spark, small_dir), read_labels(spark, small_dir), config
    )
    assert small_model.embeddings.shape == (20, 4) and small_model.output.shape == (
        4,
        2,
    )


@pytest.mark.parametrize(
    "marks", [[], [(6, 1), (3, 1)], [(6, None), (3, 2), (None, 1), (404, 0)]]
)
def test_scores_are_zero_when_training_data_lacks_a_class(frame, odd, marks):
    untrained_model = fit_toxicity(odd, frame(marks, "doc_id BIGINT, toxic INT"))
    assert [
        row.score
        for row in score_toxicity(odd, untrained_model).select("score").collect()
    ] == [0] * len(EDGE_CASE_TEXTS)


def test_training_handles_edge_case_rows(frame, odd):
    labels_df = frame(
        [(doc_id, doc_id % 2) for doc_id in [*range(-8, 8), 7]],
        "doc_id BIGINT, toxic INT",
    )
    trained_model = fit_toxicity(odd, labels_df)
    assert (
        trained_model.classes == (0, 1)
        and collect_sorted_by_id(score_toxicity(odd, trained_model))
        .score.between(0, 1)
        .all()
    )


def test_scoring_and_filtering_handle_edge_case_rows(spark, odd, empty, model):
    rows = score_toxicity(odd, model).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) and all(
        0 <= row.score <= 1 for row in rows
    )
    (blank_score,) = {row.score for row in rows if not (row.text or "").strip()}
    assert blank_score < 0.5
    assert_extra_columns_preserved(rows + drop_toxic(odd, model).collect())
    assert drop_toxic(empty, model).collect() == []
    # Synthetic input containing invalid UTF-8.
    assert (
        drop_toxic(spark.sql("SELECT string(unhex('61FF62')) AS text"), model).count()
        == 1
    )
