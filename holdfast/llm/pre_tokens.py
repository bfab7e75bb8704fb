"""Vectorised pre-tokenization for byte-level BPE, without allocating a Python string per pre-token.

A pre-token is a run of letters, digits or other symbols with an optional leading space, a run of whitespace,
or an English contraction.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex
from tokenizers.normalizers import Replace

from holdfast.llm.arrays import (
    lengths_to_offsets,
    change_mask,
    code_points,
    to_list_array,
)

# The equivalent regex, as published with the vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_LETTER, _DIGIT, _BLANK, _MARK = range(4)
_SURROGATES = slice(0xD800, 0xE000)


class PreTokenizer:
    """Finds the matches of ``SPLIT_PATTERN``. Stores its character lookup table so that all tasks split identically."""

    def __init__(self) -> None:
        self._kinds = _character_kinds()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the pre-tokens of each text. ``texts`` must not contain nulls."""
        joined = pc.binary_join(
            to_list_array(texts.cast(pa.string()), [len(texts)]), ""
        )[0]
        text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        token_starts = np.flatnonzero(
            self._openings(code_points(joined.as_py()), text_starts)
        )
        data = joined.as_buffer()
        byte_offsets = np.flatnonzero(
            np.append(np.frombuffer(data, np.uint8) & 0xC0 != 0x80, True)
        )
        token_offsets = pa.py_buffer(byte_offsets[token_starts].astype(np.int32))
        pre_tokens = pa.StringArray.from_buffers(
            len(token_starts) - 1, token_offsets, data
        )
        return to_list_array(
            pre_tokens, np.diff(np.searchsorted(token_starts, text_starts))
        )

    def _openings(self, chars: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return a mask of the characters that start a pre-token, plus a sentinel marking the end of the last one."""
        chars = np.append(chars, chars.dtype.type(0))
        kinds = self._kinds[chars]
        is_text_start = np.zeros(len(chars), bool)
        is_text_start[text_starts] = True
        is_token_start = change_mask(kinds) | is_text_start

        # Split off the last whitespace character before a non-whitespace run; a plain space becomes that run's prefix.
        is_last_whitespace = (
            (kinds[:-1] == _BLANK) & (kinds[1:] != _BLANK) & ~is_text_start[1:]
        )
        is_token_start[:-1] |= is_last_whitespace
        is_token_start[1:] &= ~(is_last_whitespace & (chars[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(is_token_start & (chars == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[
                    (chars[matches + offset] == ord(letter))
                    & ~is_text_start[matches + offset]
                ]
            is_token_start[matches + 1], is_token_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return is_token_start


@cache
def _character_kinds() -> np.ndarray:
    """Classify every code point using ``tokenizers``, whose Unicode version may differ from Python's."""
    kinds = np.full(sys.maxunicode + 1, _MARK, np.uint8)
    characters = (
        np.delete(np.arange(len(kinds), dtype="<u4"), _SURROGATES)
        .tobytes()
        .decode("utf-32-le")
    )
    non_symbols = Replace(Regex(r"[^\s\p{L}\p{N}]+"), "").normalize_str(characters)
    for kind, exclude_pattern in {
        _LETTER: r"\P{L}+",
        _DIGIT: r"\P{N}+",
        _BLANK: r"\S+",
    }.items():
        kinds[
            code_points(Replace(Regex(exclude_pattern), "").normalize_str(non_symbols))
        ] = kind
    return kinds
