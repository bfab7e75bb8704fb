"""Synthetic test documents: random text, near duplicates and edge-case rows."""

from __future__ import annotations

import random
import string

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    *(
        "doc",
        "block",
        "bucket",
        "rank",
        "start",
        "n",
        "count",
        "_lane",
        "label",
        "rate",
        "copies",
        "row_no",
    ),
    *(
        "found",
        "dropped",
        "component_id",
        "row_key",
        "posteriors",
        "n_tokens",
        "keep_id",
        "odd.name",
    ),
)
SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def words(seed, count: int) -> list[str]:
    """Generate random words that are effectively unique to the seed."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(string.ascii_lowercase + "éß", k=rng.randint(5, 11)))
        for _ in range(count)
    ]


def random_text(seed, n_words: int) -> str:
    """Generate a single line of random words."""
    return " ".join(words(seed, n_words))


def replace_random_words(text: str, seed, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text with new ones."""
    tokens = text.split(" ")
    for position, word in zip(
        random.Random(str(seed)).sample(range(len(tokens)), n_edits),
        words((seed, "edit"), n_edits),
    ):
        tokens[position] = word
    return " ".join(tokens)


ORDINARY_TEXT = random_text("ordinary", 60)
LONG_TEXT = random_text("long", 120_000)

# Null, empty, blank and very long texts, a duplicate text, a duplicate row, and null ids.
EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \n\t\r\n"),
    (4, LONG_TEXT),
    (5, "x" * 200_000),
    (6, ORDINARY_TEXT),
    (7, ORDINARY_TEXT),
    (7, ORDINARY_TEXT),
    (None, ORDINARY_TEXT),
    (None, None),
    (-8, "😀\0İ é"),
]
