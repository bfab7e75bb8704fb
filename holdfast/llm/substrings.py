"""Deduplicate long passages across a corpus by hashing lines or paragraphs.

Each unit is normalised, hashed and grouped by digest over the whole corpus. Only the earliest occurrence is kept.

A passage pasted into the middle of a line changes that line's digest, so selected word n-grams are hashed as units too.
Selection depends only on content (Schleimer et al. 2003, "Winnowing"), so every copy yields the same n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.sql import to_aliased_columns
from holdfast.llm.arrays import change_mask, count_pairs, to_list_array, segment_indices
from holdfast.llm.corpus import (
    materialise_and_release,
    select_texts,
    unpack_doc_results,
    join_doc_results,
)
from holdfast.llm.tasks import prepare_tasks, slice_batches
from holdfast.llm.words import Words, span_hashes
from holdfast.operators.joins import lookup_join

_TEXT_CHUNK_CHARS = 1024


@dataclass(frozen=True)
class SpanDedupConfig:
    """Settings for deduplicating by ``line`` or ``paragraph``. Duplicates of ``min_words`` or more are always removed.

    A shorter duplicate is removed if it is a whole text, or adjoins removed text directly or through other duplicates.

    Any duplicate passage of ``passage_words`` words is also detected, at any offset, and removed except for at most
    ``passage_words - min_words`` words at either end. Set it to ``None`` to match only whole lines or paragraphs.
    """

    kind: str = "line"
    min_words: int = 30
    passage_words: int | None = 51

    def __post_init__(self) -> None:
        if self.kind not in ("line", "paragraph"):
            raise ValueError("a unit is a line or a paragraph")
        if (
            self.min_words < 1
            or (self.passage_words or self.min_words) < self.min_words
        ):
            raise ValueError("min_words must be from 1 to passage_words")


def repeated_spans(
    docs: DataFrame,
    units: SpanDedupConfig = SpanDedupConfig(),
    rank: Column | None = None,
) -> DataFrame:
    """Return duplicate spans as ``doc_id``, ``start``, ``end`` and the ``source_id`` of a document that retains them.

    Offsets are code points in the original text, with an exclusive end. A document's spans never overlap or touch.
    Case and whitespace are ignored. Occurrences are ordered by the numeric ``rank`` (ascending, nulls last), then
    by id, then by offset. Rows that share an id are treated as copies of one row; rows with a null id are ignored.
    """
    prepare_tasks(docs.sparkSession)
    sort_key = (
        F.lit(0.0)
        if rank is None
        else F.coalesce(rank.cast("double"), F.lit(float("inf")))
    )
    texts = select_texts(docs, rank=sort_key).dropna(subset="doc_id")
    arrays_ddl = "high ARRAY<LONG>, low ARRAY<LONG>, start ARRAY<INT>, end ARRAY<INT>, suffices ARRAY<BOOLEAN>"
    hashed = materialise_and_release(
        texts.mapInArrow(
            partial(_hash_units, units), f"doc_id LONG, rank DOUBLE, {arrays_ddl}"
        )
    )
    occurrences = hashed.selectExpr(
        "doc_id", "rank", "inline(arrays_zip(high, low, start, end, suffices))"
    )
    agg_exprs = to_aliased_columns(
        first="min(struct(rank, doc_id, start, end))", n="count(*)"
    )
    repeated = occurrences.groupBy("high", "low").agg(*agg_exprs).filter("n > 1")
    first_occurrences = materialise_and_release(
        repeated.selectExpr(
            "high", "low", "first.doc_id AS source_id", "first.end AS source_end"
        )
    )
    with_source = lookup_join(occurrences, first_occurrences, ["high", "low"], "doc_id")
    duplicates = with_source.filter("doc_id <> source_id OR start >= source_end")
    return _merge_spans(duplicates)


def remove_repeated_spans(
    docs: DataFrame,
    units: SpanDedupConfig = SpanDedupConfig(),
    rank: Column | None = None,
) -> DataFrame:
    """Return every row of ``docs`` with its ``repeated_spans`` removed from ``text`` and listed in ``removed``.

    Null texts stay null, and full duplicates become empty. Rows with a null id are returned unchanged. Texts are
    searched without truncation. Other columns pass through, except an existing ``removed``. Empty input stays empty.
    """
    agg_exprs = to_aliased_columns(
        spans="sort_array(collect_list(struct(start, end, source_id)))"
    )
    spans = repeated_spans(docs, units, rank).groupBy("doc_id").agg(*agg_exprs)
    return unpack_doc_results(
        join_doc_results(docs, spans),
        text=F.expr(
            f"IF(spans IS NULL, doc.text, {_remove_spans('make_valid_utf8(doc.text)', 'spans')})"
        ),
        removed=F.expr("coalesce(spans, array())"),
    )


def _remove_spans(text: str, spans: str) -> str:
    """Build SQL that removes sorted spans from a text. The text is chunked because ``substr`` scans from the start."""
    gap = f"(coalesce(get({spans}, i - 1).end, 0) AS start, coalesce(get({spans}, i).start, length({text})) AS end)"
    first_chunk = f"int(gap.start DIV {_TEXT_CHUNK_CHARS})"
    last_chunk = f"int(gap.end DIV {_TEXT_CHUNK_CHARS})"
    enclosing_text = f"array_join(slice(pieces, {first_chunk} + 1, {last_chunk} - {first_chunk} + 1), '')"
    gap_text = f"substr({enclosing_text}, gap.start % {_TEXT_CHUNK_CHARS} + 1, gap.end - gap.start)"
    retained_segments = f"transform(transform(sequence(0, size({spans})), i -> {gap}), gap -> {gap_text})"
    # The outer lambda only binds the chunks to a name, so that the text is not split again for every gap.
    chunks = f"regexp_extract_all({text}, '(?s).{{1,{_TEXT_CHUNK_CHARS}}}+', 0)"
    return (
        f"array_join(transform(array({chunks}), pieces -> {retained_segments})[0], '')"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per document, keeping those where at least one unit has ``suffices`` set."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    numbered = flagged.withColumn("span_no", F.count_if("opens").over(doc_window))
    agg_exprs = to_aliased_columns(
        start="min(start)",
        end="max(end)",
        source_id="min(IF(suffices, source_id, NULL))",
    )
    return (
        numbered.groupBy("doc_id", "span_no")
        .agg(*agg_exprs)
        .filter("source_id IS NOT NULL")
        .drop("span_no")
    )


def _hash_units(
    units: SpanDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield, per document, both halves of each unit's 128-bit digest and its offsets, including trailing whitespace.

    A text's first unit also includes leading whitespace. ``suffices`` marks whole texts and units of ``min_words`` or more.
    """
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        hashes = Words(pc.utf8_lower(batch["text"])).hashes
        ranges = np.concatenate(
            [_find_unit_bounds(words, units), _winnow_ngrams(words, hashes, units)],
            axis=1,
        )
        start_words, end_words, _ = count_pairs(*ranges)
        view = memoryview(hashes)
        digests = b"".join(
            [
                xxhash.xxh3_128_digest(view[a:b])
                for a, b in zip(start_words.tolist(), end_words.tolist())
            ]
        )
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        doc_indices = words.text_at(words.starts[start_words])
        byte_ends = np.minimum(
            np.append(words.starts, len(words.data))[end_words],
            words.offsets[doc_indices + 1] - 1,
        )
        byte_starts = np.where(
            start_words == words.bounds[doc_indices],
            words.offsets[doc_indices],
            words.starts[start_words],
        )
        start, end = words.code_points(np.stack([byte_starts, byte_ends])).astype(
            np.int32
        )
        is_removable = (
            end_words - start_words
            >= np.minimum(np.diff(words.bounds), units.min_words)[doc_indices]
        )
        lengths = np.bincount(doc_indices, minlength=len(batch))
        columns = {
            "high": high,
            "low": low,
            "start": start,
            "end": end,
            "suffices": is_removable,
        }
        list_columns = {
            name: to_list_array(values, lengths) for name, values in columns.items()
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "rank": batch["rank"], **list_columns}
        )


def _find_unit_bounds(words: Words, units: SpanDedupConfig) -> np.ndarray:
    """Return the start and exclusive end word index of each line or paragraph.

    A text with no long unit is itself a unit. In copies of other texts, short units are removed along with a long one.
    """
    bounds = words.line_bounds
    if units.kind == "paragraph":
        bounds = np.union1d(bounds[:-1][np.diff(bounds) == 0], words.bounds)
    unit_ranges, text_ranges = (
        np.stack([edges[:-1], edges[1:]])[:, np.diff(edges) > 0]
        for edges in (bounds, words.bounds)
    )
    long_before_start, long_before_end = np.searchsorted(
        bounds[:-1][np.diff(bounds) >= units.min_words], text_ranges
    )
    return np.concatenate(
        [unit_ranges, text_ranges[:, long_before_start == long_before_end]], axis=1
    )


def _winnow_ngrams(
    words: Words, hashes: np.ndarray, units: SpanDedupConfig
) -> np.ndarray:
    """Select n-grams of ``min_words`` words: the one with the lowest hash per passage, and each text's first and last."""
    if units.passage_words is None:
        return np.zeros((2, 0), np.int64)
    width = units.passage_words - units.min_words + 1
    counts = np.maximum(np.diff(words.bounds) - units.min_words + 1, 0)
    doc_indices, positions = segment_indices(counts)
    starts = words.bounds[doc_indices] + positions
    remaining = counts[doc_indices] - positions
    ngram_hashes = (span_hashes(hashes, starts, starts + units.min_words) >> 33).astype(
        np.int32
    )
    window_minima = np.where(
        remaining >= width, _sliding_window_reduce(np.minimum, ngram_hashes, width), -1
    )
    selected = np.flatnonzero(
        _sliding_window_reduce(np.maximum, window_minima[::-1], width)[::-1]
        == ngram_hashes
    )
    # Deduplicate ties: in a text that repeats itself word for word, every n-gram has the lowest hash.
    selected = selected[
        change_mask(ngram_hashes[selected])
        | change_mask(doc_indices[selected])
        | change_mask(positions[selected] // width)
    ]
    starts = np.concatenate(
        [starts[selected], starts[(positions == 0) | (remaining == 1)]]
    )
    return np.stack([starts, starts + units.min_words])


def _sliding_window_reduce(
    reducer: np.ufunc, values: np.ndarray, width: int
) -> np.ndarray:
    """Return the rolling minimum or maximum over each value and the next ``width - 1`` values."""
    result, covered = values.copy(), 1
    while covered < width:
        step = min(covered, width - covered)
        result[:-step] = reducer(result[:-step], result[step:])
        covered += step
    return result
