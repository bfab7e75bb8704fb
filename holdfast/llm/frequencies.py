"""Compute the corpus-wide document frequency of each term in each document.

One row per term would shuffle several times the corpus size and skew every occurrence of a common term onto one task.
Instead, documents are hash-partitioned into blocks of a few megabytes. Each block sends its distinct terms, packed and
pre-aggregated, to the buckets that own them, and receives the corpus totals in the same order.

In a large corpus a block would have only a term or two per bucket, and the bucket of a common term would receive a
request from every block. Requests are then routed through intermediate aggregators, each of which sums the counts of
a subset of blocks and forwards them. Group sizes therefore stay bounded, and the totals are the same either way.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from holdfast.llm.arrays import change_mask, count_pairs, pack, unpack
from holdfast.llm.corpus import materialise_and_release, select_texts
from holdfast.llm.tasks import SLICE_BYTES, prepare_tasks
from holdfast.session import get_shuffle_partitions

# Maximum receivers per sender. This many buckets handle 128 GB of text directly, or 2 PB with one intermediate stage.
FAN_OUT = 1 << 14

_BLOCK_BYTES = 2 * SLICE_BYTES

# Bytes of text per bucket: about a million distinct terms, few enough that 32-bit hashes rarely collide.
_BUCKET_BYTES = 8 * SLICE_BYTES

# Per-document overhead in a block, excluding the text.
_ROW_BYTES = 32

_REQUEST_SCHEMA = "sender LONG, receiver LONG, terms BINARY, counts BINARY"
_RESPONSE_SCHEMA = "sender LONG, receiver LONG, counts BINARY"


class Postings:
    """The term postings of a block, built from the document index and 64-bit hash of each occurrence.

    ``hashes`` holds the sorted distinct term hashes, and ``term_of`` maps each occurrence to its index in ``hashes``.
    ``docs`` and ``terms`` hold the distinct (document, term) pairs, sorted by document and then by term.
    """

    def __init__(self, doc_indices: np.ndarray, hashes: np.ndarray) -> None:
        self.hashes, self.term_of = np.unique(hashes, return_inverse=True)
        self.docs, self.terms, _ = count_pairs(doc_indices, self.term_of)


class Block(Protocol):
    """A batch of documents tokenised into terms."""

    postings: Postings

    def finish(self, frequencies: np.ndarray) -> pa.Table:
        """Return the block's result, given the corpus-wide document frequency of each of ``postings.hashes``."""


def map_with_frequencies(
    docs: DataFrame,
    parse: Callable[[np.ndarray, pa.Array], Block],
    schema: str,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Parse each block's ids and texts, call ``finish`` with its document frequencies, and materialise the result.

    Frequencies are never underestimated and are consistent across blocks. Fewer than one term in a thousand shares its
    count with another through a hash collision. Null ids are dropped, and rows are deduplicated by id, keeping the
    text that sorts first.
    """
    spark = docs.sparkSession
    prepare_tasks(spark)
    total_bytes = (
        docs.selectExpr(
            f"sum(coalesce(octet_length(text), 0) + {_ROW_BYTES}L)"
        ).first()[0]
        or 0
    )
    num_partitions = min(
        get_shuffle_partitions(spark),
        max(
            math.ceil(total_bytes / _BLOCK_BYTES), spark.sparkContext.defaultParallelism
        ),
    )
    num_blocks, num_buckets = (
        num_partitions * (1 + total_bytes // (num_partitions * target_bytes))
        for target_bytes in (_BLOCK_BYTES, _BUCKET_BYTES)
    )
    stages = _plan_shuffle_stages(num_buckets, fan_out)

    def parse_block(rows: pa.Table) -> Block:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        rows = rows.filter(change_mask(rows["doc_id"].to_numpy()))
        return parse(rows["doc_id"].to_numpy(), rows["text"].combine_chunks())

    def build_requests(rows: pa.Table) -> pa.Table:
        postings = parse_block(rows).postings
        return stages[0].questions(
            rows["block"][0].as_py(), postings.hashes, np.bincount(postings.terms)
        )

    def finish_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        return parse_block(rows).finish(_totals(responses))

    docs_with_block = (
        select_texts(docs)
        .dropna(subset="doc_id")
        .selectExpr(f"pmod(xxhash64(doc_id), {num_blocks}) AS block", "*")
    )
    blocks = _group_round_robin(docs_with_block, "block", num_partitions)
    responses = _resolve_frequency_requests(
        blocks.applyInArrow(build_requests, _REQUEST_SCHEMA), stages, num_partitions
    )
    return materialise_and_release(
        blocks.cogroup(
            _group_round_robin(responses, "sender", num_partitions)
        ).applyInArrow(finish_block, schema)
    )


class _ShuffleStage(NamedTuple):
    """One aggregation stage: the hash space is split into ``ranges``, each with ``lanes`` receivers."""

    ranges: int
    lanes: int

    @property
    def term_type(self) -> type:
        """The hash dtype. Intermediate stages forward all 64 bits; buckets need only the 32 not used for routing."""
        return np.uint64 if self.lanes > 1 else np.uint32

    def questions(
        self, sender: int, hashes: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Range-partition the sorted ``hashes`` and return one request row per receiver."""
        range_ids, lengths = np.unique(
            (hashes >> 32) * self.ranges >> 32, return_counts=True
        )
        return pa.table(
            {
                "sender": np.full(len(range_ids), sender),
                "receiver": range_ids.astype(np.int64) * self.lanes
                + sender % self.lanes,
                "terms": pack(hashes.astype(self.term_type), lengths),
                "counts": _pack_counts(counts, lengths),
            }
        )


class _MergedRequests:
    """One receiver's requests, aggregated into distinct ``terms`` and their summed ``counts``."""

    def __init__(self, requests: pa.Table, stage: _ShuffleStage) -> None:
        requested_terms, self._lengths = unpack(requests["terms"], stage.term_type)
        self.terms, self._places = np.unique(requested_terms, return_inverse=True)
        self.counts = np.bincount(
            self._places, unpack(requests["counts"], np.uint32)[0]
        )
        self._parties = requests.select(["sender", "receiver"])

    def reply(self, totals: np.ndarray) -> pa.Table:
        """Return one response row per request, given the total for each of ``terms``."""
        return self._parties.append_column(
            "counts", _pack_counts(totals[self._places], self._lengths)
        )


def _plan_shuffle_stages(num_buckets: int, fan_out: int) -> list[_ShuffleStage]:
    """Plan the fewest stages needed to reach ``num_buckets`` within the fan-out limit."""
    num_stages = max(math.ceil(math.log(num_buckets, fan_out)), 1)
    stage_fan_out = math.ceil(num_buckets ** (1 / num_stages))
    return [
        _ShuffleStage(stage_fan_out**depth, stage_fan_out ** (num_stages - depth))
        for depth in range(1, num_stages + 1)
    ]


def _group_round_robin(
    df: DataFrame, group_col: str, num_partitions: int
) -> GroupedData:
    """Group by an integer column, assigning groups to partitions round-robin.

    Hash-partitioning so few large groups would give some tasks twice the average load.
    """
    assigned = df.selectExpr("*", f"int({group_col} % {num_partitions}) AS task")
    return assigned.repartitionById(num_partitions, "task").groupBy("task", group_col)


def _resolve_frequency_requests(
    requests: DataFrame, stages: Sequence[_ShuffleStage], num_partitions: int
) -> DataFrame:
    """Return the corpus totals for the first stage's requests, recursing through the remaining ``stages``."""
    stage, *remaining_stages = stages

    def aggregate_counts(rows: pa.Table) -> pa.Table:
        merged = _MergedRequests(rows, stage)
        return merged.reply(merged.counts)

    def forward_requests(rows: pa.Table) -> pa.Table:
        merged = _MergedRequests(rows, stage)
        return remaining_stages[0].questions(
            rows["receiver"][0].as_py(), merged.terms, merged.counts
        )

    def route_responses(rows: pa.Table, responses: pa.Table) -> pa.Table:
        return _MergedRequests(rows, stage).reply(_totals(responses))

    by_receiver = _group_round_robin(requests, "receiver", num_partitions)
    if not remaining_stages:
        return by_receiver.applyInArrow(aggregate_counts, _RESPONSE_SCHEMA)
    responses = _resolve_frequency_requests(
        by_receiver.applyInArrow(forward_requests, _REQUEST_SCHEMA),
        remaining_stages,
        num_partitions,
    )
    return by_receiver.cogroup(
        _group_round_robin(responses, "sender", num_partitions)
    ).applyInArrow(route_responses, _RESPONSE_SCHEMA)


def _pack_counts(counts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pack(np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32), lengths)


def _totals(responses: pa.Table) -> np.ndarray:
    """Unpack the totals from one sender's responses, in the order of its terms."""
    return unpack(responses.sort_by("receiver")["counts"], np.uint32)[0].astype(
        np.int64
    )
