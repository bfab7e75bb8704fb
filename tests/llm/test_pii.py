"""Tests for PII detection. All addresses and numbers here are synthetic."""

import hashlib
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import jobs
from holdfast.llm.pii import detect_pii, fit_detector
from holdfast.llm.pii_candidates import KINDS, find_validated_spans
from holdfast.llm.pii_examples import generate_synthetic_examples
from holdfast.llm.span_trees import BoostedTrees, platt_scaling
from holdfast.models.base import sigmoid
from tests.llm.comparison import assert_extra_columns_preserved, collect_sorted_by_id
from tests.llm.made_up import EDGE_CASE_TEXTS


def reference_spans(text):
    """Return ``(start, kind, end)`` for each well-formed PII value, using simple regexes and validators."""

    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(digits):
        return (
            sum(
                2 * n - 9 * (n > 4) if i % 2 else n
                for i, n in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    rules = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": bool,
        r"[0-9]+(\.[0-9]+){3}": lambda value: max(map(int, value.split("."))) <= 255,
        r"[0-9]([ -]?[0-9])+": lambda value: 14 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
        r"\+[0-9][ ().0-9-]+[0-9]": lambda value: 10
        <= len(extract_digits(value))
        <= 15,
    }
    indexed_rules = enumerate(rules.items())
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in indexed_rules
        for match in re.finditer(pattern, text)
    )
    return sorted(
        (match.start(), kind, match.end())
        for kind, match, is_valid in matches
        if is_valid(match[0])
    )


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))


@settings(database=None, deadline=None, max_examples=1000)
@given(
    st.lists(
        st.sampled_from(
            [*"a@._- +()0é٣", "a@b.c", "1.2.", "256", "0255", "4111", "1111", "+1 "]
        ),
        max_size=25,
    )
)
def test_validated_spans_match_reference(parts):
    assert find_validated_spans("".join(parts)) == reference_spans("".join(parts))


def test_redacts_obfuscated_and_adjacent_pii_without_false_positives(corpus, detector):
    cases = {
        "😀 write to jo.doe@example.org.": "😀 write to <EMAIL>.",
        "reach me as jo [at] example [dot] org today": "reach me as <EMAIL> today",
        "blocked 203.0.113[.]77 and 2001:db8::8a2e then": "blocked <IP> and <IP> then",
        "please call (212) 555-0147 soon": "please call <PHONE> soon",
        "use +1 (212) 555-0147 4111111111111111 now": "use <PHONE> <CARD> now",
        "card 4111 1111 1111 1111, thanks": "card <CARD>, thanks",
    }
    non_pii = [
        "on 2024-03-15 at 12:45:20",
        "order 4111111111111112",
        "pi is 3.1415926",
        "from 1990-2020",
        "std::map",
    ]
    result = collect_sorted_by_id(detect_pii(corpus([*cases, *non_pii]), detector))
    assert result.redacted.tolist() == [*cases.values(), *non_pii]
    assert [span["certain"] for span in (*result.spans[0], *result.spans[4])] == [
        True,
        False,
        False,
    ]


def test_held_out_precision_and_recall(spark, detector):
    held_out = generate_synthetic_examples(spark, 1500, seed=7).withColumnRenamed(
        "spans", "marked"
    )
    rows = detect_pii(held_out, detector).collect()
    true_spans = {(row.text, *span) for row in rows for span in row.marked}
    rule_spans = {
        (row.text, *span[:3]) for row in rows for span in row.spans if span.certain
    }
    model_spans = {
        (row.text, *span[:3]) for row in rows for span in row.spans
    } - rule_spans
    assert (
        len(rule_spans & true_spans) / len(true_spans) < 0.55
        and len((rule_spans | model_spans) & true_spans) / len(true_spans) > 0.92
    )
    assert len(model_spans & true_spans) / len(model_spans) > 0.95


def test_trees_learn_interaction_and_platt_scaling_recovers_coefficients():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 8, (4000, 3)).astype(np.uint8)
    labels = (features[:, 0] > 5) != (features[:, 1] > 2)
    assert np.array_equal(
        BoostedTrees.fit(features, labels, rounds=10, depth=3, rate=0.5).margins(
            features
        )
        > 0,
        labels,
    )
    margins = rng.normal(0, 4, 20_000)
    outcomes = rng.random(20_000) < sigmoid(margins / 2 - 1)
    assert platt_scaling(margins, outcomes) == pytest.approx((0.5, -1), abs=0.06)


@pytest.mark.parametrize("unit", ["a", "1", "a.", "a@", "+1", ":", "("])
def test_scans_repetitive_input_in_linear_time(detector, unit):
    start_time = time.process_time()
    detector.find(pa.array([unit * 100_000 + " 1@"]))
    assert time.process_time() - start_time < 10


def test_job_detects_reference_spans(spark, small_dir, documents):
    result = collect_sorted_by_id(jobs.personal_data(spark, small_dir))
    for text, row in zip(documents.text, result.itertuples(index=False), strict=True):
        expected = [
            f"{KINDS[kind]}:{start}:{end}" for start, kind, end in reference_spans(text)
        ]
        assert row[:4] == tuple(
            sum(span.startswith(kind) for span in expected) for kind in KINDS
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert set(expected) <= set(row.spans.split(",")) and bool(row.spans) == bool(
            expected
        )
    assert result.spans.ne("").sum() > 20


def test_untrained_detector_finds_only_validated_spans(spark, corpus):
    untrained = fit_detector(generate_synthetic_examples(spark, 0))
    result = detect_pii(corpus(["a@b.de or (212) 555-0147"]), untrained).first()
    assert result.redacted == "<EMAIL> or (212) 555-0147"


def test_handles_edge_cases_and_empty_input(odd, empty, detector):
    rows = detect_pii(odd, detector).collect()
    assert Counter((row.doc_id, row.redacted) for row in rows) == Counter(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_TEXTS
    )
    assert not any(row.spans for row in rows)
    assert_extra_columns_preserved(rows)
    assert detect_pii(empty, detector).collect() == []
