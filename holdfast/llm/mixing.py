"""Resample a corpus to target mixture weights under soft domain membership.

A document contributes its tokens to each domain in proportion to a classifier's posterior, and in full to its source.
Each document gets a sampling rate such that the expected token totals of all domains and sources meet their targets.
The rates solve a least-squares problem subject to ``0 <= rate <= max_rate``, using projected gradient descent.

A document's gradient is its memberships times one shared residual vector, so rates are never persisted between
passes. Each pass replays the few earlier step vectors in a column expression and aggregates the new totals.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.draws import DEFAULT_SEED, random_fraction
from holdfast.functions.sql import (
    balanced_sum,
    array_of,
    pushdown_barrier,
    literal,
    lookup,
)
from holdfast.llm.corpus import materialise_and_release, unpack_doc_results
from holdfast.llm.subwords import SubwordClassifier
from holdfast.llm.tasks import apply_text_udf
from holdfast.llm.words import Words
from holdfast.session import collect_bounded

log = logging.getLogger(__name__)

MAX_SOURCES = 10_000


@dataclass(frozen=True)
class Weights:
    """Target token shares.

    Groups named in ``fixed`` get that share. The others split the remainder in proportion to their token counts raised
    to ``exponent``: 1 preserves their proportions and 0 makes them uniform. Groups without tokens get a zero share.
    """

    fixed: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 0.5

    def shares(self, names: Sequence[str], tokens: np.ndarray) -> np.ndarray:
        """Return each group's share. Shares sum to 1 unless all of them are zero."""
        is_free = np.array([name not in self.fixed for name in names], bool) & (
            tokens > 0
        )
        shares = np.array([self.fixed.get(name, 0.0) for name in names]) * (tokens > 0)
        shares[is_free] = (
            max(1 - shares.sum(), 0)
            * tokens[is_free] ** self.exponent
            / (tokens[is_free] ** self.exponent).sum()
        )
        return shares / (shares.sum() or 1)


@dataclass(frozen=True)
class Targets:
    """Mixture targets: ``budget`` times the corpus token count, split across ``domains`` and across ``sources``.

    No document is repeated more than ``max_rate`` times. Fitting stops when every residual is at most ``tolerance``
    times the token budget, when no step reduces the loss, or after ``max_passes``.
    """

    domains: Weights = Weights()
    sources: Weights = Weights()
    budget: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 5e-4
    max_passes: int = 60


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture: its gradient steps, and target (``wanted``) and ``expected`` tokens per domain, then source."""

    domains: tuple[str, ...]
    sources: tuple[str, ...]
    targets: Targets
    wanted: np.ndarray
    expected: np.ndarray
    steps: tuple[np.ndarray, ...] = ()

    def with_rates(self, memberships: DataFrame) -> DataFrame:
        """Add each document's sampling ``rate``: its expected number of copies in the mixture."""
        max_rate = literal(float(self.targets.max_rate))
        rate_expr = f"least({literal(float(self.targets.budget))}, {max_rate})"
        if self.steps:
            terms = [f"posteriors[{i}] * step[{i}]" for i in range(len(self.domains))]
            update_expr = f"so_far - {balanced_sum([*terms, 'coalesce(get(step, source_place), 0)'])}"
            steps_expr = array_of(array_of(map(literal, step)) for step in self.steps)
            rate_expr = f"aggregate({steps_expr}, {rate_expr}, (so_far, step) -> least(greatest({update_expr}, 0), {max_rate}))"
        source_indices = {
            source: len(self.domains) + i for i, source in enumerate(self.sources)
        }
        indexed = memberships.withColumn(
            "source_place", F.expr(f"int({lookup(_SOURCE_EXPR, source_indices)})")
        )
        return indexed.withColumn("rate", F.expr(pushdown_barrier(rate_expr))).drop(
            "source_place"
        )

    def draw(self, memberships: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
        """Add ``rate`` and its stochastic rounding, ``copies``. The random draw depends only on the id and seed."""
        copies_expr = (
            f"int(floor(rate + {random_fraction(f'mixture:{seed}', 'doc_id')}))"
        )
        return self.with_rates(memberships).withColumn("copies", F.expr(copies_expr))


_SOURCE_EXPR = "coalesce(source, '')"


def compute_domain_posteriors(
    docs: DataFrame, classifier: SubwordClassifier, token_count: Column | None = None
) -> DataFrame:
    """Materialise ``doc_id``, ``source``, ``n_tokens`` and the classifier's domain ``posteriors`` for each row.

    ``token_count`` gives a document's size and defaults to its word count. A null text or count means zero tokens.
    """
    spark = docs.sparkSession
    n_tokens = (
        apply_text_udf(spark, _count_words, "long")
        if token_count is None
        else F.greatest(token_count.cast("long"), F.lit(0))
    )
    columns = [
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        n_tokens,
        classifier.posteriors(spark),
    ]
    return materialise_and_release(
        docs.select(*columns).toDF("doc_id", "source", "n_tokens", "posteriors")
    )


def fit_mixture(
    memberships: DataFrame, domains: Sequence[str], targets: Targets = Targets()
) -> Mixture:
    """Fit sampling rates for ``memberships``, whose posteriors are in the order of ``domains``.

    Null sources are treated as one source. Duplicate rows each count. Documents without tokens affect no total.
    If the targets cannot all be met within ``max_rate``, the closest mixture is returned and a warning is logged.
    """
    sources, tokens = _totals(memberships.withColumn("rate", F.lit(1.0)), len(domains))
    domain_tokens, source_tokens = np.split(tokens, [len(domains)])
    budget = targets.budget * source_tokens.sum()
    target_tokens = budget * np.append(
        targets.domains.shares(domains, domain_tokens),
        targets.sources.shares(sources, source_tokens),
    )
    mixture = Mixture(
        tuple(domains),
        sources,
        targets,
        target_tokens,
        min(targets.budget, targets.max_rate) * tokens,
    )

    # With each squared residual divided by its group's token count, a step size of 0.5 can never overshoot.
    scale = np.divide(1, tokens, out=np.zeros_like(tokens), where=tokens > 0)
    safe_step_size = 0.5
    step_size = safe_step_size
    for _ in range(targets.max_passes):
        residuals = mixture.expected - target_tokens
        if np.abs(residuals).max(initial=0) <= targets.tolerance * budget:
            return mixture
        step = step_size * scale * residuals
        candidate = replace(mixture, steps=(*mixture.steps, step))
        _, expected = _totals(candidate.with_rates(memberships), len(domains))
        if scale @ (expected - target_tokens) ** 2 < 0.999 * scale @ residuals**2:
            # Set the next step size from the curvature along this step (Barzilai and Borwein 1988).
            delta = mixture.expected - expected
            mixture = replace(candidate, expected=expected)
            step_size = max(step @ delta / (scale @ delta**2), safe_step_size)
        elif step_size > safe_step_size:
            step_size = max(step_size / 4, safe_step_size)
        else:
            break
    log.warning(
        "the mixture misses a target by %.0f of %.0f tokens",
        np.abs(mixture.expected - target_tokens).max(),
        budget,
    )
    return mixture


def resample_to_mixture(
    docs: DataFrame,
    classifier: SubwordClassifier,
    targets: Targets = Targets(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a mixture and return each row of ``docs``, unchanged, as many times as it is sampled.

    Once the mixture is fitted, a rate depends only on its row, so texts are reclassified to avoid a shuffle.

    Duplicate rows are sampled together. Rows with a null id cannot be sampled and are kept once. Null or empty texts
    add no tokens, long texts are not truncated, and null sources are treated as one source. All columns pass through,
    and empty input gives empty output.
    """
    mixture = fit_mixture(
        compute_domain_posteriors(docs, classifier), classifier.classes, targets
    )
    packed_docs = docs.selectExpr(
        "struct(*) AS doc",
        "bigint(doc_id) AS doc_id",
        "string(source) AS source",
        "text",
    )
    with_copies = mixture.draw(
        packed_docs.withColumn("posteriors", classifier.posteriors(docs.sparkSession)),
        seed,
    )
    return unpack_doc_results(
        with_copies.selectExpr(
            "doc", "explode(array_repeat(0, IF(doc_id IS NULL, 1, copies)))"
        )
    )


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(np.diff(Words(texts).bounds))


def _totals(
    doc_rates: DataFrame, num_domains: int
) -> tuple[tuple[str, ...], np.ndarray]:
    """Return the sorted sources, and the expected token totals per domain followed by those per source."""
    domain_sums = [
        F.expr(f"sum(rate * n_tokens * posteriors[{i}])") for i in range(num_domains)
    ]
    per_source = doc_rates.groupBy(F.expr(_SOURCE_EXPR)).agg(
        F.expr("sum(rate * n_tokens)"), *domain_sums
    )
    rows = sorted(
        collect_bounded(per_source.orderBy(per_source[0]), MAX_SOURCES, "sources")
    )
    totals = np.array([row[1:] for row in rows]).reshape(len(rows), 1 + num_domains)
    return tuple(row[0] for row in rows), np.append(
        totals[:, 1:].sum(axis=0), totals[:, 0]
    )
