"""Count the tokens in documents without encoding them.

A byte-level BPE tokenizer encodes each pre-token independently, so a document's token count is the sum, over its
distinct pre-tokens, of frequency times piece count. A corpus has far fewer distinct pre-tokens than tokens, and each
one is tokenized only once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import Model

from holdfast.functions.sql import is_in, to_aliased_columns
from holdfast.llm.arrays import to_byte_strings, count_pairs
from holdfast.llm.corpus import materialise_and_release, select_texts
from holdfast.llm.pre_tokens import PreTokenizer
from holdfast.llm.tasks import apply_text_udf, prepare_tasks, slice_batches
from holdfast.llm.vocabularies import read_vocabulary
from holdfast.operators.joins import shuffle_join
from holdfast.session import BATCH_BYTES

# Size limit for the broadcast part of the piece-count table: about half a million pre-tokens.
MAX_BROADCAST_BYTES = 8 << 20

# Byte-level vocabularies map printable Latin-1 bytes to themselves and all other bytes to U+0100 onwards.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = {
    byte: 0x100 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}

_PRE_TOKEN_COUNTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "pre_token": pa.string(),
        "n": pa.int64(),
        "n_bytes": pa.int64(),
    }
)


class _Frequencies(NamedTuple):
    """Sparse pre-token counts for a batch of texts.

    ``times[i]`` is the count of ``pre_tokens[terms[i]]`` in text ``docs[i]``. ``specials`` holds the number of special
    tokens in each text.
    """

    pre_tokens: pa.Array
    docs: np.ndarray
    terms: np.ndarray
    times: np.ndarray
    specials: np.ndarray


class PieceCounter:
    """Splits texts into pre-tokens and counts the pieces in each, using a byte-level BPE ``tokenizer.json``."""

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        is_plain_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not config["normalizer"]
        )
        has_boundary_rules = any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
        if (
            not is_plain_byte_level
            or pre_tokenizer["add_prefix_space"]
            or has_boundary_rules
        ):
            raise ValueError(
                "only byte-level tokenizers that neither normalise nor strip or add spaces are supported"
            )
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._any_special = "|".join(map(re.escape, special_tokens)) or r"[^\s\S]"
        self._split = PreTokenizer()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PieceCounter:
        """Create a counter from a tokenizer's JSON file."""
        return cls(read_vocabulary(spark, path).decode())

    def frequencies(self, texts: pa.Array) -> _Frequencies:
        """Count the occurrences of each pre-token in each text, after removing special tokens."""
        segments = pc.split_pattern_regex(texts, self._any_special)
        pre_tokens = self._split(segments.flatten())
        encoded = pre_tokens.flatten().dictionary_encode()
        doc_indices = (
            segments.value_parent_indices()
            .to_numpy()
            .repeat(pre_tokens.value_lengths().to_numpy())
        )
        pair_counts = count_pairs(doc_indices, encoded.indices.to_numpy())
        return _Frequencies(
            encoded.dictionary, *pair_counts, segments.value_lengths().to_numpy() - 1
        )

    def pieces_of(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the number of BPE pieces in each pre-token."""
        byte_level_strings = (
            raw.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            for raw in to_byte_strings(pre_tokens)
        )
        return pa.array(
            map(len, map(self._model.tokenize, byte_level_strings)), pa.int32()
        )

    @cached_property
    def _model(self) -> Model:
        return Tokenizer.from_str(self._definition).model


def piece_counts(docs: DataFrame, counter: PieceCounter) -> DataFrame:
    """Return each distinct ``pre_token``, the number of rows containing it (``n_rows``) and its number of ``pieces``."""
    spark = docs.sparkSession
    prepare_tasks(spark)
    broadcast_counter = spark.sparkContext.broadcast(counter)

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, BATCH_BYTES):
            frequencies = broadcast_counter.value.frequencies(batch["text"])
            yield pa.record_batch(
                {
                    "pre_token": frequencies.pre_tokens,
                    "n_rows": np.bincount(frequencies.terms),
                }
            )

    partial_counts = (
        select_texts(docs)
        .select("text")
        .mapInArrow(count_pre_tokens, "pre_token STRING, n_rows LONG")
    )
    total_counts = partial_counts.groupBy("pre_token").agg(
        *to_aliased_columns(n_rows="sum(n_rows)")
    )
    return materialise_and_release(
        total_counts.withColumn(
            "pieces", apply_text_udf(spark, counter.pieces_of, "int", "pre_token")
        )
    )


def count_tokens(
    docs: DataFrame,
    counter: PieceCounter,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and the text's ``n_bytes`` and ``n_tokens`` for each row of ``docs``.

    Per-document pre-token frequencies are joined to ``piece_counts``. Common pre-tokens would be hot keys and account
    for most rows of that join, so up to ``max_broadcast_bytes`` of them are broadcast, then joined and summed map-side.
    Only the remaining pre-tokens are shuffled. This setting does not affect the counts.

    Null text is treated as empty, and a special token's string counts as one token. Duplicate rows and rows with a null
    id each get their own count. Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    piece_counts_df = piece_counts(docs, counter)
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (counter, _select_common_pre_tokens(piece_counts_df, max_broadcast_bytes))
    )

    def emit_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, BATCH_BYTES):
            yield from _emit_pre_token_counts(batch, *broadcast_state.value)

    texts = select_texts(docs).withColumn("text_hash", F.xxhash64("text"))
    pre_token_counts = texts.mapInArrow(
        emit_counts,
        "doc_id LONG, text_hash LONG, pre_token STRING, n LONG, n_bytes LONG",
    )
    # Salt the summary rows' null join keys to avoid skew. They cannot match: no pre-token mixes punctuation and digits.
    salted = pre_token_counts.withColumn(
        "pre_token", F.expr("coalesce(pre_token, '#' || hash(doc_id, text_hash))")
    )
    joined = shuffle_join(salted, piece_counts_df, ["pre_token"], "left")
    aggregations = to_aliased_columns(
        copies="count(n_bytes)",
        n_bytes="max(n_bytes)",
        n="sum(n * coalesce(pieces, 1))",
    )
    doc_totals = joined.groupBy("doc_id", "text_hash").agg(*aggregations)
    exploded = doc_totals.withColumn("copy", F.expr("explode(sequence(1, copies))"))
    return exploded.selectExpr("doc_id", "n_bytes", "n DIV copies AS n_tokens")


def _select_common_pre_tokens(piece_counts_df: DataFrame, max_bytes: int) -> pa.Table:
    """Collect up to ``max_bytes`` of the pre-tokens that save the most shuffled rows per byte, with their piece counts."""
    size_sql = "(octet_length(pre_token) + 8L)"
    bucketed = piece_counts_df.withColumn(
        "grade", F.expr(f"floor(8 * log2(n_rows / {size_sql}))")
    )
    bucket_sizes = dict(
        sorted(
            bucketed.groupBy("grade").agg(F.expr(f"sum({size_sql})")).collect(),
            reverse=True,
        )
    )
    selected_buckets = [
        bucket
        for bucket, cumulative_bytes in zip(
            bucket_sizes, accumulate(bucket_sizes.values())
        )
        if cumulative_bytes <= max_bytes
    ]
    return (
        bucketed.filter(is_in("grade", selected_buckets))
        .select("pre_token", "pieces")
        .toArrow()
        .combine_chunks()
    )


def _emit_pre_token_counts(
    batch: pa.RecordBatch, counter: PieceCounter, common_pre_tokens: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield a summary row per document, then a row per document and pre-token not in ``common_pre_tokens``.

    A summary row's ``n`` counts the document's special tokens plus the pieces of its common pre-tokens.
    """
    pre_tokens, doc_indices, term_indices, counts, special_counts = counter.frequencies(
        batch["text"]
    )
    pieces = (
        common_pre_tokens["pieces"]
        .take(pc.index_in(pre_tokens, common_pre_tokens["pre_token"]))
        .fill_null(0)
        .to_numpy()[term_indices]
    )
    subtotals = special_counts + np.bincount(
        doc_indices, counts * pieces, len(batch)
    ).astype(np.int64)
    keys = batch.select(["doc_id", "text_hash"])
    yield pa.record_batch(
        [
            *keys.columns,
            pa.nulls(len(batch)),
            subtotals,
            pc.binary_length(batch["text"]),
        ],
        schema=_PRE_TOKEN_COUNTS_SCHEMA,
    )

    rare_indices = np.flatnonzero(pieces == 0)
    rare_columns = [
        *keys.take(doc_indices[rare_indices]).columns,
        pre_tokens.take(term_indices[rare_indices]),
        counts[rare_indices],
        pa.nulls(len(rare_indices)),
    ]
    yield pa.record_batch(rare_columns, schema=_PRE_TOKEN_COUNTS_SCHEMA)
