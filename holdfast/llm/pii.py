"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

High-recall generators produce overlapping candidate spans, boosted trees score each on its format and context, and a
calibrated threshold per kind selects the spans to redact. Values that pass format validation are always redacted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.corpus import sanitise_text, unpack_doc_results
from holdfast.llm.pii_candidates import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    candidate_spans,
    find_validated_spans,
    features,
)
from holdfast.llm.span_trees import (
    BoostedTrees,
    platt_scaling,
    find_threshold_for_precision,
)
from holdfast.llm.tasks import apply_text_udf, prepare_tasks
from holdfast.models.base import sigmoid

SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
SPANS_DDL = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"

_DETECTED_SPANS_TYPE = pa.list_(
    pa.struct(
        [*SPANS.value_type, ("probability", pa.float64()), ("certain", pa.bool_())]
    )
)
_DETECTION_RESULT_TYPE = pa.struct(
    {"spans": _DETECTED_SPANS_TYPE, "redacted": pa.string()}
)
_DETECTION_RESULT_DDL = """STRUCT<
    spans: ARRAY<STRUCT<kind: STRING, start: INT, end: INT, probability: DOUBLE, certain: BOOLEAN>>,
    redacted: STRING>"""


@dataclass(frozen=True)
class DetectorTrainingConfig:
    """Training settings. At most ``max_candidates`` are collected; a third of texts are held out for calibration."""

    max_candidates: int = 50_000
    rounds: int = 60
    depth: int = 5
    learning_rate: float = 0.3
    precision: float = 0.98


@dataclass(frozen=True)
class Detector:
    """A PII detector: boosted trees, Platt scaling parameters for their margins, and a threshold per kind."""

    trees: BoostedTrees
    slope: float
    offset: float
    thresholds: tuple[float, ...]

    def find(self, texts: pa.Array) -> pa.Array:
        """Return the detected spans and redacted form of each text, or null if nothing is detected."""
        row_indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        )
        matched_texts = texts.take(row_indices).to_pylist()
        candidates = [list(candidate_spans(text)) for text in matched_texts]
        feature_rows = [
            features(text, span)
            for text, spans in zip(matched_texts, candidates)
            for span in spans
        ]
        probs = iter(
            sigmoid(
                self.slope * self.trees.margins(_to_feature_matrix(feature_rows))
                + self.offset
            ).tolist()
        )
        results = [None] * len(texts)
        for row_index, text, spans in zip(
            row_indices.to_pylist(), matched_texts, candidates
        ):
            if selected := self._select(text, zip(spans, probs)):
                span_records = [
                    (KINDS[span.kind], span.start, span.end, prob, certain)
                    for span, prob, certain in selected
                ]
                results[row_index] = (
                    span_records,
                    _redact_spans(text, [span for span, _, _ in selected]),
                )
        return pa.array(results, _DETECTION_RESULT_TYPE)

    def _select(
        self, text: str, scored_spans: Iterable[tuple[Span, float]]
    ) -> list[tuple[Span, float, bool]]:
        """Select the validated spans, then add non-overlapping accepted candidates by descending expected length."""
        selected = [(span, 1.0, True) for span in find_validated_spans(text)]
        covered = np.zeros(len(text), bool)
        for span, _, _ in selected:
            covered[span.start : span.end] = True
        accepted = [
            (span, prob)
            for span, prob in scored_spans
            if prob >= self.thresholds[span.kind]
        ]
        for span, prob in sorted(
            accepted,
            key=lambda entry: (entry[1] * (entry[0].start - entry[0].end), entry[0]),
        ):
            if not covered[span.start : span.end].any():
                covered[span.start : span.end] = True
                selected.append((span, prob, False))
        return sorted(selected)


def fit_detector(
    examples: DataFrame, config: DetectorTrainingConfig = DetectorTrainingConfig()
) -> Detector:
    """Train a detector on rows of ``text`` and labelled PII ``spans``. Only exact span matches count as positives.

    A kind with no examples gets an unreachable threshold, so only its validated values are detected.
    """
    prepare_tasks(examples.sparkSession)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {
                "draw": pa.int64(),
                "kind": pa.int32(),
                "features": pa.binary(),
                "right": pa.bool_(),
            }
        )
        for batch in batches:
            labelled_rows = [
                row
                for example in batch.to_pylist()
                for row in _label_candidates(**example)
            ]
            yield pa.RecordBatch.from_pylist(labelled_rows, schema)

    hashed_examples = examples.select(
        sanitise_text().alias("text"), "spans", F.xxhash64("text").alias("draw")
    )
    candidates = hashed_examples.mapInArrow(
        extract_features, "draw LONG, kind INT, features BINARY, right BOOLEAN"
    )
    sample = (
        candidates.orderBy(*candidates.columns).limit(config.max_candidates).toArrow()
    )
    feature_matrix, labels = _to_feature_matrix(sample["features"].to_pylist()), sample[
        "right"
    ].to_numpy().astype(float)
    is_holdout = sample["draw"].to_numpy() % 3 == 0

    trees = BoostedTrees.fit(
        feature_matrix[~is_holdout],
        labels[~is_holdout],
        config.rounds,
        config.depth,
        config.learning_rate,
    )
    margins, labels, kinds = (
        trees.margins(feature_matrix[is_holdout]),
        labels[is_holdout],
        sample["kind"].to_numpy()[is_holdout],
    )
    slope, offset = platt_scaling(margins, labels)
    probs = sigmoid(slope * margins + offset)
    kind_masks = (kinds == kind for kind in range(len(KINDS)))
    thresholds = tuple(
        find_threshold_for_precision(probs[mask], labels[mask], config.precision)
        for mask in kind_masks
    )
    return Detector(trees, slope, offset, thresholds)


def detect_pii(docs: DataFrame, detector: Detector) -> DataFrame:
    """Add the detected PII ``spans`` and the ``redacted`` text, with placeholders such as ``<EMAIL>``, to ``docs``.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``probability`` and a ``certain``
    flag. Spans are sorted by start and then by kind. Null text is treated as empty. Rows are processed independently
    with no shuffle, so duplicate rows and rows with a null id are scanned like any other, and no text is truncated.
    Other columns pass through unless they share a name with an output column. Empty input gives empty output.
    """
    detection_col = apply_text_udf(
        docs.sparkSession, detector.find, _DETECTION_RESULT_DDL
    )
    return unpack_doc_results(
        docs.select(F.struct("*").alias("doc"), detection_col.alias("found")),
        spans=F.expr("coalesce(found.spans, array())"),
        redacted=F.expr("coalesce(found.redacted, doc.text, '')"),
    )


def _label_candidates(text: str, spans: list[dict] | None, draw: int) -> Iterator[dict]:
    true_spans = {
        (span["kind"], span["start"], span["end"]) for span in spans or () if span
    }
    for span in candidate_spans(text):
        is_positive = (KINDS[span.kind], span.start, span.end) in true_spans
        yield {
            "draw": draw,
            "kind": span.kind,
            "features": features(text, span),
            "right": is_positive,
        }


def _to_feature_matrix(feature_rows: Sequence[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(feature_rows), np.uint8).reshape(
        -1, len(feature_rows[0]) if feature_rows else 1
    )


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{KINDS[span.kind].upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
