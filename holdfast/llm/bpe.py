"""Byte-level BPE encoding and decoding, by dynamic programming over byte prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes
(Berglund and van der Merwe 2023, "Formalizing BPE Tokenization"). Every prefix of a pre-tokenised piece therefore has
exactly one valid last token: the one compatible with the last token of the preceding bytes. The last-token table gives
the encoding of every prefix, and no entry depends on later bytes, which makes appends and edits cheap and exact.
"""

from __future__ import annotations

import base64
import operator
from array import array
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.arrays import to_byte_strings, pack, to_list_array, unpack
from holdfast.llm.corpus import sanitise_text, unpack_doc_results
from holdfast.llm.pre_tokens import PreTokenizer
from holdfast.llm.tasks import apply_text_udf, prepare_tasks
from holdfast.llm.vocabularies import read_vocabulary

# Per-worker cache limits for pieces, and for state transitions and token pairs. Each cache resets at about 50 MB.
_MAX_PIECES = 300_000
_MAX_STEPS = 1_000_000

# Start-of-sequence sentinel that precedes the first token.
_START = -1

_ROUND_TRIP_FIELDS = ("token_ids", "packed_ids", "decoded")
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_EDIT_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "last_tokens": _TOKEN_IDS_TYPE,
        "token_ids": _TOKEN_IDS_TYPE,
        "recomputed": pa.int32(),
    }
)

Split = Callable[[pa.Array], pa.ListArray]


class _Memo(dict):
    """A dict that memoises a function. Unlike ``functools.cache``, a cache hit has no call overhead."""

    __slots__ = ("_compute",)

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key):
        result = self[key] = self._compute(key)
        return result


class BytePairEncoder:
    """A BPE tokeniser that uses merge ranks as token ids. ``split`` divides texts into independently encoded pieces."""

    def __init__(self, ranks: Mapping[bytes, int], split: Split | None = None) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.ranks = dict(ranks)
        self.split = split or PreTokenizer()
        self.tokens = {_START: b""} | {rank: token for token, rank in ranks.items()}
        self._by_id = pa.array(
            map(self.tokens.get, range(max(self.tokens) + 1)), pa.binary()
        )
        self._beginnings = {
            token[:length] for token in ranks for length in range(1, len(token) + 1)
        }
        self._packed_ids = _Memo(self._pack_piece)
        self._forget_steps()

    def __reduce__(self) -> tuple:
        return type(self), (self.ranks, self.split)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, split: Split | None = None
    ) -> BytePairEncoder:
        """Load an encoder from a rank file with a Base64 token and its rank on each line."""
        entries = (
            line.split() for line in read_vocabulary(spark, path).splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, split
        )

    def last_tokens(self, piece: bytes, prefix_table: Sequence[int] = ()) -> list[int]:
        """Return the last token of the encoding of each prefix of ``piece``, resuming from ``prefix_table``."""
        if self._step_count > _MAX_STEPS:
            self._forget_steps()
        table, (transitions, _) = [_START, *prefix_table], self._states[b""]
        for byte in piece[: len(prefix_table)]:
            transitions, _ = transitions[byte]
        for byte in piece[len(prefix_table) :]:
            transitions, candidates = transitions[byte]
            for token, length, can_follow in candidates:
                if can_follow[table[-length]]:
                    table.append(token)
                    break
        return table[1:]

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        piece_lists = self.split(texts)
        pieces = piece_lists.flatten().dictionary_encode()
        packed_pieces = pa.array(
            map(self._packed_ids.__getitem__, to_byte_strings(pieces.dictionary)),
            pa.binary(),
        )
        packed_texts = pc.binary_join(
            pa.ListArray.from_arrays(
                piece_lists.offsets, packed_pieces.take(pieces.indices)
            ),
            b"",
        )
        return to_list_array(*unpack(packed_texts, np.int32))

    def decode_lists(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to bytes, or to null if the list is null or contains a null or unknown id."""
        ids = id_lists.flatten()
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._by_id))), ids, None
        )
        return pc.if_else(
            id_lists.is_valid(),
            pc.binary_join(to_list_array(self._by_id.take(valid_ids), lengths), b""),
            None,
        )

    def re_encode(
        self, old_text: str, old_table: Sequence[int], new_text: str
    ) -> tuple[list[int], list[int], int]:
        """Encode ``new_text`` incrementally, returning its last-token table, token ids and recomputed entry count."""
        old_pieces, new_pieces = (
            to_byte_strings(pieces.values)
            for pieces in self.split(pa.array([old_text, new_text]))
        )
        prefix_length = _common_prefix_length(old_pieces, new_pieces)
        suffix_length = _common_prefix_length(
            old_pieces[prefix_length:][::-1], new_pieces[prefix_length:][::-1]
        )
        shift = len(old_table) - sum(map(len, new_pieces))
        new_table, ids, num_recomputed = [], [], 0
        for index, piece in enumerate(new_pieces):
            offset, num_reusable = len(new_table), 0
            if index >= len(new_pieces) - suffix_length:
                offset, num_reusable = offset + shift, len(piece)
            elif index <= prefix_length and index < len(old_pieces):
                num_reusable = _common_prefix_length(old_pieces[index], piece)
            piece_table = old_table[offset : offset + num_reusable]
            if num_reusable < len(piece):
                piece_table = self.last_tokens(piece, piece_table)
            new_table += piece_table
            ids += self._read_back(piece, piece_table)
            num_recomputed += len(piece) - num_reusable
        return new_table, ids, num_recomputed

    def _read_back(self, piece: bytes, table: Sequence[int]) -> list[int]:
        """Backtrack through ``table`` for the token ids. An in-vocabulary piece is one token, as rank files intend."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        ids, end = [], len(piece)
        while end:
            ids.append(token := table[end - 1])
            end -= len(self.tokens[token])
        return ids[::-1]

    def _pack_piece(self, piece: bytes) -> bytes:
        if len(self._packed_ids) >= _MAX_PIECES:
            self._packed_ids.clear()
        return array("i", self._read_back(piece, self.last_tokens(piece))).tobytes()

    def _forget_steps(self) -> None:
        self._states = _Memo(self._state_at)
        self._candidates = _Memo(
            lambda token: (
                token,
                len(self.tokens[token]),
                _Memo(partial(self._follows, token)),
            )
        )
        self._step_count = 0

    def _state_at(self, tail: bytes) -> tuple[_Memo, list[tuple[int, int, _Memo]]]:
        """Return a state's byte transitions and the tokens ending there, longest first, with their predecessor checks.

        ``tail`` is the longest suffix of the input so far that is a prefix of some token.
        """
        suffixes = (tail[start:] for start in range(len(tail)))
        tokens = (self.ranks[suffix] for suffix in suffixes if suffix in self.ranks)
        return _Memo(partial(self._state_after, tail)), [
            self._candidates[token] for token in tokens
        ]

    def _state_after(
        self, tail: bytes, byte: int
    ) -> tuple[_Memo, list[tuple[int, int, _Memo]]]:
        self._step_count += 1
        tail += bytes([byte])
        while tail not in self._beginnings:
            tail = tail[1:]
        return self._states[tail]

    def _follows(self, right: int, left: int) -> bool:
        """Return whether merging the bytes of two tokens, lowest rank first, yields exactly those two tokens."""
        self._step_count += 1
        expected = [self.tokens[token] for token in (left, right) if token != _START]
        parts = [bytes([byte]) for token in expected for byte in token]
        while merges := [
            (self.ranks[pair], i)
            for i, pair in enumerate(_concat_adjacent_pairs(parts))
            if pair in self.ranks
        ]:
            _, i = min(merges)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == expected


def _concat_adjacent_pairs(parts: Sequence[bytes]) -> Iterator[bytes]:
    return map(operator.add, parts, parts[1:])


def _common_prefix_length(left: Sequence, right: Sequence) -> int:
    return sum(takewhile(bool, map(operator.eq, left, right)))


def encode(docs: DataFrame, encoder: BytePairEncoder) -> DataFrame:
    """Add a ``token_ids`` column by tokenising each full text, row by row and without a shuffle.

    Null or empty texts produce no tokens, and special-token strings are treated as ordinary text. ``doc_id`` is unused,
    so duplicate rows and rows with a null id are encoded normally. Runtime is linear in text length, even for one very
    long word. Other columns pass through, but an existing ``token_ids`` is replaced. Empty input gives empty output.
    """
    return docs.withColumn(
        "token_ids",
        apply_text_udf(docs.sparkSession, encoder.encode_texts, "array<int>"),
    )


def decode(encoded_df: DataFrame, encoder: BytePairEncoder) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column; null for a null list or any null or unknown id."""
    prepare_tasks(encoded_df.sparkSession)
    broadcast_encoder = encoded_df.sparkSession.sparkContext.broadcast(encoder)

    def decode_lists(id_lists: pa.Array) -> pa.Array:
        return broadcast_encoder.value.decode_lists(id_lists)

    return encoded_df.withColumn(
        "decoded", F.arrow_udf(decode_lists, "binary")("token_ids")
    )


def round_trip(docs: DataFrame, encoder: BytePairEncoder) -> DataFrame:
    """Combine ``encode`` and ``decode``, using one Python worker per task instead of two.

    Also adds ``packed_ids``: the ids as little-endian unsigned 32-bit integers, the format of training shards.
    """
    result_type = "struct<token_ids: array<int>, packed_ids: binary, decoded: binary>"
    result_column = apply_text_udf(
        docs.sparkSession, partial(_round_trip_batch, encoder), result_type
    )
    packed_df = docs.select(F.struct("*").alias("doc"), result_column.alias("trip"))
    return unpack_doc_results(
        packed_df, **{name: F.col("trip")[name] for name in _ROUND_TRIP_FIELDS}
    )


def _round_trip_batch(encoder: BytePairEncoder, texts: pa.Array) -> pa.StructArray:
    ids = encoder.encode_texts(texts)
    packed_ids = pack(
        ids.values.to_numpy().astype("<u4"), ids.value_lengths().to_numpy()
    )
    return pa.StructArray.from_arrays(
        [ids, packed_ids, encoder.decode_lists(ids)], _ROUND_TRIP_FIELDS
    )


def encode_edited(
    docs: DataFrame, new_text: Column, encoder: BytePairEncoder
) -> DataFrame:
    """Replace ``text`` with ``new_text``, for example after an append, and re-encode only around the change.

    The result has the new ``text``, its ``token_ids``, its ``last_tokens`` table with one entry per byte, and the
    number of ``recomputed`` entries. Pass it back in for the next edit. Rows without a table are encoded in full,
    and null texts are treated as empty.
    """
    prepare_tasks(docs.sparkSession)
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def re_encode(
        old_texts: pa.Array, tables: pa.Array, new_texts: pa.Array
    ) -> pa.Array:
        edits = zip(old_texts.to_pylist(), tables.to_pylist(), new_texts.to_pylist())
        rows = [
            (
                new,
                *broadcast_encoder.value.re_encode(
                    old if table else "", table or [], new
                ),
            )
            for old, table, new in edits
        ]
        return pa.array(rows, _EDIT_RESULT_TYPE)

    tables = (
        F.col("last_tokens")
        if "last_tokens" in docs.columns
        else F.lit(None).cast("array<int>")
    )
    result_type = "struct<text: string, last_tokens: array<int>, token_ids: array<int>, recomputed: int>"
    result_column = F.arrow_udf(re_encode, result_type)(
        sanitise_text(), tables, F.make_valid_utf8(F.coalesce(new_text, F.lit("")))
    )
    packed_df = docs.select(F.struct("*").alias("doc"), result_column.alias("edited"))
    return unpack_doc_results(
        packed_df, **{name: F.col("edited")[name] for name in _EDIT_RESULT_TYPE.names}
    )
