"""Tests for data mixing: fitting bounded sampling rates to targets and resampling at those rates."""

import numpy as np
import pandas as pd
import pytest

from holdfast.llm import jobs
from holdfast.llm.mixing import Targets, Weights, fit_mixture, resample_to_mixture
from tests.llm.comparison import (
    assert_extra_columns_preserved,
    row_multiset,
    collect_sorted_by_id,
)
from tests.llm.made_up import EDGE_CASE_TEXTS

DOMAINS = ("code", "news", "talk")
EQUAL_WEIGHTS = Weights(exponent=0)


@pytest.fixture(scope="module")
def members(frame):
    """Return soft domain memberships with a skewed source distribution and one very long document."""
    rng, n_docs = np.random.default_rng(0), 6000
    token_counts = np.append(rng.integers(0, 200, n_docs - 1), 5000)
    sources = rng.choice(["hot", "small", None], n_docs, p=[0.6, 0.25, 0.15])
    posteriors = list(rng.dirichlet([0.6, 0.3, 0.1], n_docs))
    return frame(
        pd.DataFrame(
            {
                "doc_id": range(n_docs),
                "source": sources,
                "n_tokens": token_counts,
                "posteriors": posteriors,
            }
        )
    )


def shares(sampled, weight_col):
    token_shares = sampled.n_tokens * sampled[weight_col] / sampled.n_tokens.sum()
    return [
        *token_shares @ np.stack(sampled.posteriors),
        *token_shares.groupby(sampled.source.fillna("")).sum(),
    ]


def test_expected_and_sampled_totals_match_targets(members):
    targets = Targets(
        Weights({"code": 0.3, "news": 0.45, "talk": 0.25}),
        EQUAL_WEIGHTS,
        budget=0.8,
        max_rate=4,
    )
    mixture = fit_mixture(members, DOMAINS, targets)
    sampled = collect_sorted_by_id(mixture.draw(members))
    target_shares = 0.8 * np.array([0.3, 0.45, 0.25, 1 / 3, 1 / 3, 1 / 3])
    assert (sampled.rate.min(), sampled.rate.max()) == (0, 4) and (
        sampled.copies - sampled.rate
    ).abs().max() < 1
    assert shares(sampled, "rate") == pytest.approx(
        target_shares, abs=targets.tolerance
    )
    assert shares(sampled, "copies") == pytest.approx(target_shares, abs=0.02)
    assert collect_sorted_by_id(mixture.draw(members.repartition(3))).copies.equals(
        sampled.copies
    )


def test_infeasible_targets_yield_least_squares_mixture(members, caplog):
    mixture = fit_mixture(
        members,
        DOMAINS,
        Targets(Weights({"talk": 0.9}), Weights(exponent=1), max_rate=2),
    )
    assert "misses a target" in caplog.text
    rows = collect_sorted_by_id(members)
    memberships = np.hstack(
        [np.stack(rows.posteriors), pd.get_dummies(rows.source.fillna(""))]
    )
    tokens = memberships.T * rows.n_tokens.to_numpy()
    rates = np.ones(len(rows))
    for _ in range(3000):
        rates = np.clip(
            rates
            - 0.5
            * memberships
            @ ((tokens @ rates - mixture.wanted) / tokens.sum(axis=1)),
            0,
            2,
        )
    actual_loss, optimal_loss = (
        np.array([mixture.expected, tokens @ rates]) - mixture.wanted
    ) ** 2 @ (1 / tokens.sum(axis=1))
    assert actual_loss == pytest.approx(optimal_loss, rel=0.02)


def test_fixed_shares_take_precedence_and_empty_groups_get_zero():
    weights = Weights({"a": 0.1, "d": 0.5, "absent": 0.2})
    assert weights.shares("abcd", np.array([5.0, 400, 100, 0])) == pytest.approx(
        [0.1, 0.6, 0.3, 0]
    )


def test_job_classifies_domains_and_meets_targets(spark, small_dir, documents):
    sampled = collect_sorted_by_id(jobs.mixture_rates(spark, small_dir))
    held_out = documents.quality.isna() & sampled.domain.ne(jobs.LOW_QUALITY)
    assert sampled.domain[held_out].eq(documents.lang[held_out]).mean() > 0.97
    posteriors = pd.DataFrame(map(dict, sampled.posteriors))
    before, after = (
        sampled.n_tokens * rate @ posteriors / sampled.n_tokens.sum()
        for rate in (1, sampled.rate)
    )
    sqrt_shares = before.drop(jobs.LOW_QUALITY) ** 0.5
    assert after.to_dict() == pytest.approx(
        {**(0.95 * sqrt_shares / sqrt_shares.sum()), jobs.LOW_QUALITY: 0.05}, abs=1e-3
    )


def test_handles_edge_cases_and_empty_input(spark, small_dir, odd, empty):
    model = jobs.domain_model(spark, small_dir)
    proportional_weights = Weights(exponent=1)
    upsampled = resample_to_mixture(
        odd, model, Targets(proportional_weights, proportional_weights, budget=2)
    )
    expected = {
        row: EDGE_CASE_TEXTS.count(row) * (1 if row[0] is None else 2)
        for row in EDGE_CASE_TEXTS
    }
    assert row_multiset(upsampled, "doc_id", "text") == expected
    assert_extra_columns_preserved(upsampled.collect())
    assert resample_to_mixture(empty, model).collect() == []
    assert resample_to_mixture(odd.where("doc_id IN (1, 2)"), model).count() == 2
