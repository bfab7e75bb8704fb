"""Tests for template line detection against a single-process reference parser."""

import math
import re
from collections import Counter

import pytest

from corpus_pipeline import BOILERPLATE_CONFIG
from holdfast.llm import jobs
from holdfast.llm.templates import TemplateTree, drop_template_lines, template_lines
from tests.llm.comparison import (
    assert_extra_columns_preserved,
    row_multiset,
    collect_sorted_by_id,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, replace_random_words, random_text, words


def reference_template_lines(texts, tree=TemplateTree()):
    """Return the line numbers in each text that match a recurring template."""

    def tokenise_with_positions(line):
        tokens = re.findall(r"[^ \t-\r]+", line)
        masked = ["<*>" if re.search("[0-9]", token) else token for token in tokens]
        tokens = tokens if set(masked) == {"<*>"} else masked
        return [
            (len(tokens), *tokens[: tree.leading_tokens], position, token)
            for position, token in enumerate(tokens)
        ]

    parsed = [
        [tokenise_with_positions(line) for line in text.split("\n")] for text in texts
    ]
    token_doc_freq = Counter(
        token
        for lines in parsed
        for token in {token for line in lines for token in line}
    )

    def extract_template(line):
        support = (
            sorted(map(token_doc_freq.get, line))[
                -math.ceil(round(tree.similarity * len(line), 6))
            ]
            if line
            else 0
        )
        min_freq = max(support / 2, tree.min_documents)
        return support >= tree.min_documents and tuple(
            token[-1] if token_doc_freq[token] >= min_freq else "<*>" for token in line
        )

    templates = [list(map(extract_template, lines)) for lines in parsed]
    template_doc_freq = Counter(
        template
        for doc_templates in templates
        for template in set(doc_templates)
        if template
    )
    return [
        [
            line_no
            for line_no, template in enumerate(doc_templates)
            if template_doc_freq[template] >= tree.min_documents
        ]
        for doc_templates in templates
    ]


def make_page(page_no):
    (author,) = words(("author", page_no), 1)
    return f"Posted by {author} in the news\n{random_text(page_no, 30)}\n\n{page_no} {page_no}\nCopyright {1990 + page_no} Acme"


def test_masks_variable_fields_and_preserves_content(corpus):
    docs = corpus([make_page(i) for i in range(12)] + ["Posted by hand and left alone"])
    result = row_multiset(template_lines(docs), "line_no", "template", "n_documents")
    assert result == {
        (0, "Posted by <*> in the news", 12): 12,
        (4, "Copyright <*> Acme", 12): 12,
    }
    expected = [f"{random_text(i, 30)}\n\n{i} {i}" for i in range(12)]
    assert collect_sorted_by_id(drop_template_lines(docs)).text.tolist() == [
        *expected,
        "Posted by hand and left alone",
    ]


def test_ignores_repeated_lines_below_min_document_frequency(corpus):
    assert template_lines(corpus(["the same line\n" * 50] * 4)).count() == 0


@pytest.mark.parametrize("share", [0.0, 0.25])
def test_min_original_share_preserves_duplicate_document_bodies(corpus, share):
    body = random_text("copied", 40)
    docs = corpus(
        [f"{body}\nCopyright 2001 Acme"] * 8 + [make_page(i) for i in range(6)]
    )
    texts = collect_sorted_by_id(
        drop_template_lines(docs, TemplateTree(min_original_share=share))
    ).text
    assert (
        set(texts[:8]) == {body if share else ""}
        and not texts.str.contains("Acme").any()
    )


def test_removes_shared_footer_despite_thousands_of_duplicate_documents(corpus):
    bodies = [random_text("copied", 40)] * 3000 + [
        random_text(i, 30) for i in range(36)
    ]
    docs = corpus([f"{body}\n{random_text('footer', 6)}" for body in bodies])
    assert (
        collect_sorted_by_id(
            drop_template_lines(docs, BOILERPLATE_CONFIG)
        ).text.tolist()
        == bodies
    )


def test_only_exact_and_near_duplicates_keep_recurring_lines(corpus):
    opening = random_text("opening", 30)
    body = random_text("rest", 170)
    menu = random_text("menu", 30)
    # A different first word on the body line makes most of a near duplicate look like original content.
    duplicates = [f"{opening}\n{random_text(('first', i), 1)} {body}" for i in range(6)]
    duplicates += [
        f"{opening}\n{replace_random_words(body, i, i % 2)}" for i in range(40)
    ]
    unique_texts = [random_text(i, 20) for i in range(12)]
    with_menu = [f"{menu}\n{text}" for text in unique_texts[:10]]
    with_quote = [f"{text}\n{opening}" for text in unique_texts[10:]]
    result = drop_template_lines(
        corpus(duplicates + with_menu + with_quote), BOILERPLATE_CONFIG
    )
    assert collect_sorted_by_id(result).text.tolist() == duplicates + unique_texts


def test_job_matches_reference_parser(spark, small_dir, documents):
    result = collect_sorted_by_id(jobs.boilerplate_lines(spark, small_dir))
    expected = reference_template_lines(documents.text)
    assert (
        result.dropped_lines.map(list).tolist() == expected
        and result.n_dropped.sum() > 100
    )
    for text, dropped_lines, cleaned in zip(documents.text, expected, result.text):
        assert cleaned == "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if line_no not in dropped_lines
        )


def test_handles_edge_cases_and_empty_input(odd, empty):
    rows = drop_template_lines(odd, TemplateTree(min_documents=2)).collect()
    expected = [
        (doc_id, "" if doc_id in (6, 7) else text) for doc_id, text in EDGE_CASE_TEXTS
    ]
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(expected)
    assert_extra_columns_preserved(rows)
    assert drop_template_lines(empty).collect() == []
