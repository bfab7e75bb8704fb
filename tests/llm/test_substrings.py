"""Tests for line, paragraph and passage deduplication."""

import re
from collections import Counter

from pyspark.sql import functions as F

from holdfast.llm import jobs
from holdfast.llm.substrings import SpanDedupConfig, remove_repeated_spans
from tests.llm.comparison import assert_extra_columns_preserved, collect_sorted_by_id
from tests.llm.made_up import EDGE_CASE_TEXTS, random_text


def test_removes_duplicate_lines_ignoring_case_and_whitespace(corpus):
    texts = [
        "Été is a line\nown words here",
        "😀 first comes this\n  été  IS a\tline \nlast\nlast",
        "a b c\na b c\nd",
    ]
    result = collect_sorted_by_id(
        remove_repeated_spans(
            corpus(texts), SpanDedupConfig(min_words=3, passage_words=None)
        )
    )
    assert result.text.tolist() == [
        texts[0],
        "😀 first comes this\n  last\nlast",
        "a b c\nd",
    ]
    assert result.removed[1].tolist() == [{"start": 21, "end": 37, "source_id": 0}]


def test_paragraphs_match_across_different_line_breaks(corpus):
    texts = [
        "one two\nthree four\n\nfive",
        "six\n \none\ntwo three four",
        "one two\nthree four\nfive",
    ]
    result = collect_sorted_by_id(
        remove_repeated_spans(
            corpus(texts), SpanDedupConfig("paragraph", min_words=2, passage_words=None)
        )
    )
    assert result.text.tolist() == [texts[0], "six\n \n", texts[2]]


def test_keeps_best_ranked_occurrence(corpus):
    text = random_text(0, 40)
    result = collect_sorted_by_id(
        remove_repeated_spans(
            corpus([text] * 4), rank=F.expr("array(NULL, 5, 1, 1)[doc_id]")
        )
    )
    assert result.text.tolist() == ["", "", text, ""]


def test_empties_duplicate_documents_regardless_of_length(corpus):
    texts = [
        "one",
        " two words\n",
        "three\nshort\n\nlines",
        f"\n{random_text(0, 40)}\nend",
    ]
    assert (
        collect_sorted_by_id(remove_repeated_spans(corpus(texts * 2))).text.tolist()
        == texts + [""] * 4
    )


def test_removes_short_duplicate_lines_only_when_adjacent_to_removed_passage(corpus):
    passage = f"a title\nby someone\n{random_text(0, 60)}\n\nthe end\nreally\n"
    texts = [
        "really\nso",
        f"before\n{passage}after",
        f"mine\n{passage}also mine\na title\nstill mine",
    ]
    result = collect_sorted_by_id(remove_repeated_spans(corpus(texts)))
    assert result.text.tolist() == [*texts[:2], "mine\nalso mine\na title\nstill mine"]
    assert result.removed[2].tolist() == [
        {"start": 5, "end": 5 + len(passage), "source_id": 1}
    ]


def test_detects_all_inline_51_word_duplicates_and_preserves_surrounding_text(corpus):
    passages = [random_text(("passage", i), 51) for i in range(150)]
    contexts = [
        (random_text(("before", i), i % 70), random_text(("after", i), 45))
        for i in range(300)
    ]
    texts = [
        f"{prefix} {passage} {suffix}"
        for (prefix, suffix), passage in zip(contexts, passages * 2)
    ]
    result = collect_sorted_by_id(remove_repeated_spans(corpus(texts))).text.tolist()
    assert result[:150] == texts[:150]
    for (prefix, suffix), text, cleaned in zip(
        contexts[150:], texts[150:], result[150:]
    ):
        assert (
            cleaned.startswith(prefix)
            and cleaned.endswith(suffix)
            and len(cleaned.split()) <= len(text.split()) - 30
        )


def test_removes_thousands_of_duplicate_spans_from_long_document(corpus):
    unique_lines = [f"😀 {random_text(i, 20)}\n" for i in range(20_000)]
    result = remove_repeated_spans(
        corpus(["said once before", "said once before\n".join(unique_lines)]),
        SpanDedupConfig("line", 3, None),
    )
    assert collect_sorted_by_id(result).text.tolist() == [
        "said once before",
        "".join(unique_lines),
    ]


def test_job_removes_all_long_duplicates_and_preserves_other_text(
    spark, small_dir, documents
):
    result = collect_sorted_by_id(jobs.repeated_passages(spark, small_dir))
    ngrams_by_width = {30: {}, 51: {}}
    seen_lines_and_docs = set()
    for doc_id, text in documents.text.items():
        spans, matches = result.removed[doc_id], list(re.finditer(r"[^ \t-\r]+", text))
        retained_ranges = zip(
            [0, *(span["end"] for span in spans)],
            [*(span["start"] for span in spans), len(text)],
        )
        assert result.text[doc_id] == "".join(
            text[start:end] for start, end in retained_ranges
        )

        word_hashes = [hash(match[0].lower()) for match in matches]
        removed_offsets = {
            offset for span in spans for offset in range(span["start"], span["end"])
        }
        removed_positions = {
            pos for pos, match in enumerate(matches) if match.start() in removed_offsets
        }
        duplicate_positions = set()
        for width, first_occurrences in ngrams_by_width.items():
            for pos in range(len(word_hashes) - width + 1):
                first_doc, first_pos = first_occurrences.setdefault(
                    hash(tuple(word_hashes[pos : pos + width])), (doc_id, pos)
                )
                if first_doc < doc_id or first_pos + width <= pos:
                    duplicate_positions.update(range(pos, pos + width))
                    assert width == 30 or not removed_positions.isdisjoint(
                        range(pos, pos + width)
                    )

        if tuple(word_hashes) in seen_lines_and_docs:
            duplicate_positions.update(range(len(word_hashes)))
            assert removed_positions == duplicate_positions
        for span in spans:
            assert any(
                span["start"] <= matches[pos].start() < span["end"]
                for pos in duplicate_positions
            )
        end = 0
        for line in text.split("\n"):
            start, end = end, end + len(re.findall(r"[^ \t-\r]+", line))
            if tuple(
                word_hashes[start:end]
            ) in seen_lines_and_docs and not removed_positions.isdisjoint(
                range(start - 1, end + 1)
            ):
                duplicate_positions.update(range(start, end))
                assert removed_positions.issuperset(range(start, end))
            seen_lines_and_docs.add(tuple(word_hashes[start:end]))
        seen_lines_and_docs.add(tuple(word_hashes))
        assert removed_positions <= duplicate_positions
    assert 50 < result.n_removed.gt(0).sum() < 400


def test_handles_edge_cases_and_empty_input(odd, empty):
    rows = remove_repeated_spans(odd).collect()
    expected = [
        (doc_id, "" if doc_id == 7 else text) for doc_id, text in EDGE_CASE_TEXTS
    ]
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(expected)
    assert_extra_columns_preserved(rows)
    assert remove_repeated_spans(empty).collect() == []
