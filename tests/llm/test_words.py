"""Tests for the vectorised word scanner, corpus-wide document frequencies and connected components."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm.arrays import segment_indices
from holdfast.llm.components import connected_components
from holdfast.llm.frequencies import FAN_OUT, Postings, map_with_frequencies
from holdfast.llm.tasks import byte_slices
from holdfast.llm.words import Words, span_hashes

WORD_PATTERN = re.compile(r"[^ \t-\r]+")


@settings(database=None, deadline=None)
@given(st.lists(st.none() | st.text("ab\0é😀 \n\t\xa0", max_size=40), max_size=6))
def test_word_scanner_matches_regex(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    matches = [match for text in texts for match in WORD_PATTERN.finditer(text or "")]
    expected_words = [match[0] for match in matches]
    assert words.strings(np.arange(len(matches))).to_pylist() == expected_words
    assert words.code_points(words.starts).tolist() == [
        match.start() for match in matches
    ]
    assert np.diff(words.bounds).tolist() == [
        len(WORD_PATTERN.findall(text or "")) for text in texts
    ]
    assert (
        len(set(zip(expected_words, words.hashes)))
        == len(set(expected_words))
        == len(set(words.hashes))
    )


def test_span_hashes_depend_on_content_and_order_but_not_position():
    hashes = Words(pa.array(["a b a b a a b"])).hashes
    bigrams = span_hashes(hashes, np.arange(6), np.arange(6) + 2)
    assert (
        bigrams[0] == bigrams[2] == bigrams[5]
        and bigrams[1] == bigrams[3]
        and len(set(bigrams)) == 3
    )


def test_byte_slices_cover_all_texts_without_splitting_them():
    texts = pa.array(["aaaa", None, "bb", "c" * 30, "d"])
    assert [texts[batch].to_pylist() for batch in byte_slices(texts, 5)] == [
        ["aaaa", None, "bb"],
        ["c" * 30],
        ["d"],
    ]


@pytest.mark.parametrize(
    "fan_out", [FAN_OUT, 3, 2], ids=["direct", "one relay", "two relays"]
)
def test_every_block_receives_global_document_frequencies(corpus, fan_out):
    class WordBlock:
        def __init__(self, ids, texts):
            self.words = Words(texts)
            self.postings = Postings(
                segment_indices(np.diff(self.words.bounds))[0], self.words.hashes
            )

        def finish(self, frequencies):
            word_strings = self.words.strings(np.arange(len(self.words.starts)))
            return pa.table(
                {"word": word_strings, "n": frequencies[self.postings.term_of]}
            )

    rng = random.Random(0)
    texts = [
        " ".join(f"w{int(rng.paretovariate(0.4))}" for _ in range(30))
        for _ in range(300)
    ]
    actual = (
        map_with_frequencies(corpus(texts), WordBlock, "word STRING, n LONG", fan_out)
        .distinct()
        .collect()
    )
    assert sorted(map(tuple, actual)) == sorted(
        Counter(word for text in texts for word in set(text.split())).items()
    )


def test_connected_components_handles_long_chain_star_and_self_loop(frame):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (70, 70),
        (81, 80),
        (80, 81),
    ]
    expected = (
        dict.fromkeys(range(1, 60), 0)
        | dict.fromkeys([*range(101, 300), 999], 100)
        | {81: 80}
    )
    actual = connected_components(frame(edges, "a BIGINT, b BIGINT")).collect()
    assert sorted(map(tuple, actual)) == sorted(expected.items())
