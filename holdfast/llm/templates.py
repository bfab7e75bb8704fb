"""Remove boilerplate lines, including those whose dates, names or numbers vary between pages.

Lines are parsed like log messages, using a fixed-depth parse tree (He et al. 2017, "Drain"): the token count selects a
branch, and the leading tokens select a leaf. Within a leaf, a token is replaced by the wildcard ``<*>`` if it contains
a digit or if its document frequency at that position is far below that of the rest of the line. The result is the
line's template.

Variable fields are detected from frequencies rather than by comparing lines sequentially, so the result is independent
of line order, and no leaf is ever collected into a single task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import to_aliased_columns
from holdfast.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    segment_sums,
    segment_indices,
)
from holdfast.llm.corpus import (
    materialise_and_release,
    select_texts,
    unpack_doc_results,
    join_doc_results,
)
from holdfast.llm.frequencies import Postings, map_with_frequencies
from holdfast.llm.jaccard import JaccardJoin, similar_documents
from holdfast.llm.words import Words, combine_hashes
from holdfast.operators.joins import lookup_join

WILDCARD = "<*>"


@dataclass(frozen=True)
class TemplateTree:
    """Settings for parsing lines and classifying templates as boilerplate.

    ``similarity`` is the minimum fraction of a line's tokens that must recur at the same positions. A template must
    occur in at least ``min_documents`` documents.

    Setting ``min_original_share`` above 0 preserves the body of a heavily duplicated document, which would otherwise be
    removed entirely. A document is an original if it consists mostly of non-recurring lines. Exact and near-duplicate
    detection runs on all other documents, and on those containing a template whose share of originals is below the
    threshold. A duplicate keeps the lines that no longer recur once each duplicate cluster counts as one document.
    All other documents lose their recurring lines regardless of this setting.
    """

    leading_tokens: int = 2
    similarity: float = 0.6
    min_documents: int = 5
    min_original_share: float = 0.0

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1 or self.min_documents < 2:
            raise ValueError(
                "the similarity must be above 0 and at most 1, and min_documents at least 2"
            )


def template_lines(docs: DataFrame, tree: TemplateTree = TemplateTree()) -> DataFrame:
    """Return the boilerplate lines: ``doc_id``, zero-based ``line_no``, ``template`` and its ``n_documents``.

    Lines are split on line feeds and tokens on ASCII whitespace. Blank lines have no template. Rows with the same id
    count as one document, and rows with a null id are ignored.
    """
    schema = "doc_id LONG, line_no INT, template STRING, in_original BOOLEAN"
    lines = map_with_frequencies(docs, partial(_ParsedBlock, tree), schema)
    doc_templates = lines.drop("line_no").distinct()
    counts = doc_templates.groupBy("template").agg(
        *to_aliased_columns(
            n_documents="count(*)", original_share="avg(int(in_original))"
        )
    )
    frequent_templates = counts.filter(f"n_documents >= {tree.min_documents}")
    boilerplate = lookup_join(
        lines, materialise_and_release(frequent_templates), ["template"], "doc_id"
    )
    if tree.min_original_share > 0:
        boilerplate = _exclude_copied_bodies(
            docs, materialise_and_release(boilerplate), tree
        )
    return boilerplate.select("doc_id", "line_no", "template", "n_documents")


def drop_template_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Remove the ``template_lines`` from each row's ``text`` and list their line numbers in ``dropped_lines``.

    Null text stays null, and text that is all boilerplate becomes empty. Rows with the same id lose the same lines;
    rows with a null id lose none. Lines and texts are never truncated. Other columns are preserved, except that an
    existing ``dropped_lines`` is overwritten. Empty input gives empty output.
    """
    line_numbers = (
        template_lines(docs, tree)
        .groupBy("doc_id")
        .agg(*to_aliased_columns(dropped="sort_array(collect_list(line_no))"))
    )
    # The outer lambda only binds the split text to a name, to avoid splitting it again for every line.
    kept_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), dropped), line_no -> lines[line_no])"
    cleaned_text_sql = f"array_join(transform(array(split(doc.text, '\\n')), lines -> {kept_lines_sql})[0], '\\n')"
    return unpack_doc_results(
        join_doc_results(docs, line_numbers),
        text=F.expr(
            f"IF(dropped IS NULL OR doc.text IS NULL, doc.text, {cleaned_text_sql})"
        ),
        dropped_lines=F.expr("coalesce(dropped, array())"),
    )


def _exclude_copied_bodies(
    docs: DataFrame, lines: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Filter out the ``lines`` of duplicate documents whose template recurs only because of the duplication."""
    candidate_ids = lines.filter(
        f"NOT in_original OR original_share < {tree.min_original_share}"
    ).select("doc_id")
    if candidate_ids.isEmpty():
        return lines
    texts = materialise_and_release(
        lookup_join(
            select_texts(docs),
            materialise_and_release(candidate_ids.distinct()),
            ["doc_id"],
            "doc_id",
        )
    )
    duplicates = similar_documents(texts, JaccardJoin(count_links=False)).filter(
        "doc_id <> component_id"
    )
    cluster_members = duplicates.selectExpr(
        "explode(array(doc_id, component_id)) AS doc_id", "component_id"
    ).distinct()
    clustered_lines = materialise_and_release(
        lookup_join(
            lines,
            materialise_and_release(cluster_members),
            ["doc_id"],
            "line_no",
            "left",
        )
    )
    template_clusters = clustered_lines.selectExpr(
        "template", "coalesce(component_id, doc_id) AS holder"
    ).distinct()
    body_templates = (
        template_clusters.groupBy("template")
        .agg(*to_aliased_columns(n_holders="count(*)"))
        .filter(f"n_holders < {tree.min_documents}")
    )
    flagged_lines = lookup_join(
        clustered_lines,
        materialise_and_release(body_templates),
        ["template"],
        "doc_id",
        "left",
    )
    return flagged_lines.filter("component_id IS NULL OR n_holders IS NULL")


class _ParsedBlock:
    """A block of tokenized documents whose postings are keyed by token, parse-tree leaf and position in the line."""

    def __init__(self, tree: TemplateTree, ids: np.ndarray, texts: pa.Array) -> None:
        self.tree = tree
        self.ids = ids
        self.words = Words(texts)
        words, bounds = self.words, self.words.line_bounds
        self.lengths = np.diff(bounds)
        self.line_docs = words.text_at(words.line_ends)
        line_indices, positions = segment_indices(self.lengths)

        digit_offsets = np.flatnonzero(
            (words.data >= ord("0")) & (words.data <= ord("9"))
        )
        self.masked = np.zeros(len(line_indices), bool)
        self.masked[np.searchsorted(words.starts, digit_offsets, side="right") - 1] = (
            True
        )
        # A line containing only numbers is data, so leave it unmasked to require an exact match.
        self.masked &= (segment_sums(self.masked, bounds) < self.lengths)[line_indices]

        token_hashes = combine_hashes(words.hashes * ~self.masked, positions)
        leaf_hashes = combine_hashes(
            segment_sums(token_hashes * (positions < tree.leading_tokens), bounds),
            self.lengths,
        )
        self.postings = Postings(
            self.line_docs[line_indices], token_hashes + leaf_hashes[line_indices]
        )

    def finish(self, frequencies: np.ndarray) -> pa.Table:
        """Return the template of each line that has enough frequent tokens to match a recurring template."""
        words = self.words
        counts = frequencies[self.postings.term_of]
        min_matches = np.maximum(
            np.ceil(self.tree.similarity * self.lengths - 1e-9), 1
        ).astype(np.int64)
        candidate_lines = np.flatnonzero(
            segment_sums(counts >= self.tree.min_documents, words.line_bounds)
            >= min_matches
        )
        lengths = self.lengths[candidate_lines]
        doc_indices = self.line_docs[candidate_lines]

        line_indices, positions = segment_indices(lengths)
        token_indices = words.line_bounds[candidate_lines][line_indices] + positions
        counts = counts[token_indices]
        support = counts[np.lexsort((counts, line_indices))][
            lengths_to_offsets(lengths)[1:] - min_matches[candidate_lines]
        ]
        is_variable = self.masked[token_indices] | (
            counts < np.maximum(support[line_indices] / 2, self.tree.min_documents)
        )
        templates = pc.binary_join(
            to_list_array(
                pc.if_else(is_variable, WILDCARD, words.strings(token_indices)), lengths
            ),
            " ",
        )

        is_original = 2 * np.bincount(doc_indices, lengths, len(self.ids)) <= np.diff(
            words.bounds
        )
        line_numbers = (
            candidate_lines - np.searchsorted(self.line_docs, doc_indices)
        ).astype(np.int32)
        columns = [
            self.ids[doc_indices],
            line_numbers,
            templates,
            is_original[doc_indices],
        ]
        return pa.table(columns, ["doc_id", "line_no", "template", "in_original"])
