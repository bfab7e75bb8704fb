"""Tokenize a batch of texts into word offsets and 64-bit hashes, without allocating a Python string per word."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.arrays import lengths_to_offsets, segment_sums, segment_indices

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_GOLDEN_INVERSE = np.uint64(pow(int(_GOLDEN), -1, 1 << 64))


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each hash with the corresponding 64-bit value, using the SplitMix64 mixing function."""
    mixed = hashes + values.view(np.uint64) * _GOLDEN
    mixed = (mixed ^ (mixed >> 30)) * _FIRST
    mixed = (mixed ^ (mixed >> 27)) * _SECOND
    return mixed ^ (mixed >> 31)


class Words:
    """A batch of texts split into words on ASCII whitespace. A null text has no words.

    ``data`` holds all texts as UTF-8, each starting at its entry in ``offsets`` and terminated by a line feed.
    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains the words from ``bounds[t]`` to ``bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.offsets = lengths_to_offsets(pc.binary_length(terminated_texts).to_numpy())
        self.data = np.frombuffer(
            terminated_texts.buffers()[2], np.uint8, self.offsets[-1]
        )
        is_word_byte = (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        self.starts, self.ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
        )
        self.bounds = np.searchsorted(self.starts, self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=1)

        def hash_chunks(
            byte_offsets: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            return combine_hashes(
                uint64_windows[byte_offsets]
                << (64 - 8 * np.minimum(remaining_bytes, 8)).view(np.uint64),
                remaining_bytes,
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_words] - 1) // 8
        segments, positions = segment_indices(extra_chunk_counts)
        word_indices = long_words[segments]
        chunk_offsets = 8 * (positions + 1)
        extra_hashes = hash_chunks(
            self.starts[word_indices] + chunk_offsets,
            lengths[word_indices] - chunk_offsets,
        )
        hashes[long_words] += segment_sums(
            extra_hashes, lengths_to_offsets(extra_chunk_counts)
        )
        return hashes

    @cached_property
    def line_ends(self) -> np.ndarray:
        """The byte offset in ``data`` of each line's terminating line feed."""
        return np.flatnonzero(self.data == ord("\n"))

    @cached_property
    def line_bounds(self) -> np.ndarray:
        """Word offsets per line: line ``n`` contains the words from ``line_bounds[n]`` to ``line_bounds[n + 1]``."""
        return np.concatenate([[0], np.searchsorted(self.starts, self.line_ends)])

    def strings(self, word_indices: np.ndarray) -> pa.Array:
        """Return the words at ``word_indices``, which must be in ascending order."""
        offsets = np.append(
            np.column_stack([self.starts[word_indices], self.ends[word_indices]]),
            len(self.data),
        ).astype(np.int32)
        words_and_gaps = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return words_and_gaps.take(np.arange(len(word_indices)) * 2)

    def text_at(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte offset in ``data``."""
        return np.searchsorted(self.offsets, byte_offsets, side="right") - 1

    def code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets from the start of the containing text."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        text_starts = self.offsets[self.text_at(byte_offsets)]
        return (
            byte_offsets
            - text_starts
            - (
                np.searchsorted(continuations, byte_offsets)
                - np.searchsorted(continuations, text_starts)
            )
        )


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a rolling hash of each short span ``hashes[start:end]``, in constant time per span."""
    powers = np.cumprod(np.full(len(hashes), _GOLDEN))
    inverse_powers = np.cumprod(np.full(len(hashes) + 1, _GOLDEN_INVERSE))
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return combine_hashes(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts],
        ends - starts,
    )
