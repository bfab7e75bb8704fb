"""Compare byte-pair encoding and token counts with the reference tokenizer libraries."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from holdfast.llm import bpe, jobs
from holdfast.llm.pre_tokens import SPLIT_PATTERN, PreTokenizer
from holdfast.llm.token_counts import PieceCounter, count_tokens, piece_counts
from holdfast.llm.vocabularies import vocabulary_path
from tests.llm.comparison import (
    assert_extra_columns_preserved,
    row_multiset,
    collect_sorted_by_id,
)
from tests.llm.made_up import EDGE_CASE_TEXTS

HARD_TEXTS = [
    "I'll say it's 'S ''s  twice\n\n \n  end  ",
    "a<|endoftext|> <|endoftext|>b <|endoftext",
    "日本語のテキスト 한국어 Привет مرحبا é 👩‍👩‍👧 ½²٣",
    "\x1c\x1f \x85\xa0 ​﻿ x\r\n\x0b\x0c",
    "=" * 1000 + " " * 1000 + "ab" * 1000 + "1234567890" * 30,
]
FRAGMENTS = st.lists(
    st.sampled_from([*"aehnst' \n1.é日", "the", "ing", "'re", "  "]), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def encoder(spark):
    return bpe.BytePairEncoder.load(spark, vocabulary_path(jobs.RANK_FILE))


def to_tiktoken_encoding(encoder):
    return tiktoken.Encoding(
        "peer", pat_str=SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def peer_ids(encoder):
    return to_tiktoken_encoding(encoder).encode_ordinary


@pytest.fixture(scope="module")
def counter(spark):
    return PieceCounter.load(spark, f"file://{vocabulary_path(jobs.TOKENIZER_FILE)}")


@pytest.fixture(scope="module")
def peer_count():
    tokenizer = Tokenizer.from_file(vocabulary_path(jobs.TOKENIZER_FILE))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_encoding_matches_tiktoken_and_round_trips(corpus, encoder, peer_ids):
    actual = collect_sorted_by_id(
        bpe.decode(bpe.encode(corpus(HARD_TEXTS), encoder), encoder)
    )
    assert actual.token_ids.map(list).tolist() == list(map(peer_ids, HARD_TEXTS))
    assert actual.decoded.tolist() == [text.encode() for text in HARD_TEXTS]


@pytest.mark.parametrize("seed", range(20))
def test_encoding_handles_shuffled_ranks_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    multibyte_tokens = dict.fromkeys(
        "".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(40)
    )
    tokens = [*(bytes([byte]) for byte in range(256)), *multibyte_tokens]
    toy_encoder = bpe.BytePairEncoder(
        {token: rank for rank, token in enumerate(tokens)}
    )
    texts = ["".join(rng.choices("abc", k=rng.randint(1, 30))) for _ in range(300)]
    assert toy_encoder.encode_texts(pa.array(texts)).to_pylist() == list(
        map(to_tiktoken_encoding(toy_encoder).encode_ordinary, texts)
    )


@settings(database=None, deadline=None, max_examples=300)
@given(FRAGMENTS, FRAGMENTS, FRAGMENTS, FRAGMENTS)
def test_incremental_encoding_matches_full_encoding(
    encoder, peer_ids, prefix, old, new, suffix
):
    table, _, _ = encoder.re_encode("", [], prefix + old + suffix)
    updated_table, ids, _ = encoder.re_encode(
        prefix + old + suffix, table, prefix + new + suffix
    )
    assert (
        ids == peer_ids(prefix + new + suffix)
        and updated_table == encoder.re_encode("", [], prefix + new + suffix)[0]
    )


def test_appends_and_edits_recompute_only_affected_spans(corpus, encoder, peer_ids):
    text = "some words " * 100 + "unbeliev"
    initial_df = bpe.encode_edited(corpus([text, None]), F.col("text"), encoder)
    appended_df = bpe.encode_edited(initial_df, F.expr("text || 'able'"), encoder)
    actual = collect_sorted_by_id(appended_df)
    assert actual.recomputed.tolist() == [4, 4]
    assert actual.token_ids.map(list).tolist() == [
        peer_ids(text + "able"),
        peer_ids("able"),
    ]
    edited_row = bpe.encode_edited(
        appended_df.filter("doc_id = 0"), F.expr("overlay(text, 'ld', 559, 1)"), encoder
    ).first()
    assert (
        "worlds" in edited_row.text
        and edited_row.token_ids == peer_ids(edited_row.text)
        and edited_row.recomputed == 3
    )


def test_unknown_and_null_ids_decode_to_null(frame, encoder):
    df = frame(
        [([encoder.ranks[b"a"]],), ([],), (None,), ([10**6],), ([-1],), ([None],)],
        "token_ids ARRAY<INT>",
    )
    assert [row.decoded for row in bpe.decode(df, encoder).collect()] == [
        b"a",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_encoding_digests_job_matches_reference(spark, small_dir, documents, peer_ids):
    digests_df = jobs.encoding_digests(spark, small_dir)
    assert (
        digests_df._jdf.queryExecution().executedPlan().toString().count("makeValid")
        == 1
    )
    for text, row in zip(
        documents.text,
        collect_sorted_by_id(digests_df).itertuples(index=False),
        strict=True,
    ):
        ids = np.array(peer_ids(text), "<u4")
        assert tuple(row) == (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )


def test_encoding_handles_edge_case_rows(odd, empty, encoder):
    rows = bpe.decode(bpe.encode(odd, encoder), encoder).collect()
    assert Counter((row.doc_id, row.decoded) for row in rows) == Counter(
        (doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_TEXTS
    )
    assert_extra_columns_preserved(rows)
    assert bpe.decode(bpe.encode(empty, encoder), encoder).collect() == []


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.text("'strevmld 1.\n\xa0é٣\0") | st.text() | st.sampled_from(HARD_TEXTS),
        max_size=5,
    )
)
def test_batch_pre_tokenization_matches_per_text_regex_split(texts):
    actual = PreTokenizer()(pa.array(["skipped", *texts])[1:])
    regex_splitter = Split(Regex(SPLIT_PATTERN), "isolated")
    assert actual.to_pylist() == [
        [piece for piece, _ in regex_splitter.pre_tokenize_str(text)] for text in texts
    ]


def test_unicode_tokenization_matches_both_reference_libraries(
    corpus, encoder, counter, peer_ids, peer_count
):
    text = "".join(
        f"{chr(code_point)}'s"
        for code_point in range(0, 0x40000, 7)
        if not 0xD800 <= code_point < 0xE000
    )
    assert encoder.encode_texts(pa.array([text])).to_pylist() == [peer_ids(text)]
    assert count_tokens(corpus([text]), counter).first().n_tokens == peer_count(text)


def test_piece_counts_deduplicates_pre_tokens(corpus, counter, peer_count):
    counts_df = piece_counts(
        corpus(["a zqxj zqxj<|endoftext|>a", None, "b zqxj"]).repartition(3), counter
    )
    assert sorted(row_multiset(counts_df).elements()) == [
        (" zqxj", 2, peer_count(" zqxj")),
        ("a", 1, 1),
        ("b", 1, 1),
    ]


@pytest.mark.parametrize("common_bytes", [0, 200, 1 << 20])
def test_token_counts_match_reference_for_any_broadcast_size(
    corpus, counter, peer_count, common_bytes
):
    actual = collect_sorted_by_id(
        count_tokens(corpus(HARD_TEXTS * 3).coalesce(2), counter, common_bytes)
    )
    assert actual.n_tokens.tolist() == list(map(peer_count, HARD_TEXTS * 3))


def test_document_lengths_job_matches_reference(
    spark, small_dir, documents, peer_count
):
    actual = collect_sorted_by_id(jobs.document_lengths(spark, small_dir))
    assert actual.n_tokens.tolist() == list(map(peer_count, documents.text))
    assert actual.n_bytes.tolist() == [len(text.encode()) for text in documents.text]
    assert actual.over_limit.equals(actual.n_tokens > 512)


def test_count_tokens_handles_edge_case_rows(odd, empty, counter, peer_count):
    expected = [
        (doc_id, len((text or "").encode()), peer_count(text))
        for doc_id, text in EDGE_CASE_TEXTS
    ]
    assert row_multiset(count_tokens(odd, counter)) == Counter(expected)
    assert count_tokens(empty, counter).collect() == []


def test_rejects_tokenizer_that_normalizes_text(spark):
    with pytest.raises(ValueError, match="byte-level"):
        PieceCounter.load(spark, vocabulary_path("word_bpe_49k.json"))
