"""Synthetic sentences with labelled PII spans, for training a detector when no annotated text is available.

All values are randomly generated. PII is mixed with hard negatives, such as dates, amounts and order numbers,
both with and without a preceding cue word.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.draws import DEFAULT_SEED
from holdfast.llm.pii import SPANS, SPANS_DDL
from holdfast.llm.pii_candidates import (
    CARD,
    CUE_WORDS,
    KINDS,
    NON_PII_CUE_WORDS,
    passes_luhn,
)
from holdfast.llm.tasks import prepare_tasks

# Placeholders: # = digit, N = digit from 2 to 9, O = octet (0-255), H = hex digits, W = word, T = top-level domain.
_PII_TEMPLATES = (
    (
        "W@W.T",
        "W.W##@W.W.T",
        "W @ W.T",
        "W [at] W [dot] T",
        "W.W(at)W(dot)T",
        "W at W dot T",
        "W[at]W.T",
        "Wé@Wü.T",
    ),
    (
        "O.O.O.O",
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "O.O.O[.]O",
        "H:H:H:H:H:H:H:H",
        "2001:H::H",
        "fe80::H:H:H:H",
    ),
    (
        "4###############",
        "4### #### #### ####",
        "5###-####-####-####",
        "37## ###### #####",
        "4###.####.####.####",
    ),
    (
        *(
            "+1 (N##) N##-####",
            "+1 N## N## ####",
            "+N# ## #### ####",
            "+N# # ## ## ## ##",
            "+N##########",
        ),
        *(
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
            "0N ## ## ## ##",
            "0N# #### ####",
            "0N## #######",
        ),
    ),
)
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "20##-0#-1#",
        "1#.0#.20##",
        "20##-0#-2# 1#:3#:0#",
        "19##-20##",
        "1#:4#:2#",
        "N ### ###",
        "$N## ### ###.##",
    ),
    *(
        "N.#######",
        "N#.###### N#.######",
        "978-#-###-#####-#",
        "978##########",
        "#####-####",
    ),
    *(
        "N######",
        "N#########",
        "1############",
        "N###############",
        "#### #### #### ####",
    ),
    *("#.#.#.#.#", "N##.N##.N##.N##", "v#.#.#.##", "O O O O O O"),
    *(
        "19## 19## 20## 20##",
        "H#######H########H",
        "W-########",
        "W at W.T",
        "W@#.#.#",
        "W @ N#.##",
        "(20##) N##-N##",
    ),
)
# Templates that are PII only when preceded by a cue word of their kind.
_AMBIGUOUS_TEMPLATES = (
    ("W at W.T",),
    ("#.#.#.#",),
    ("4############",),
    ("N#########", "N##-####", "N## N## ####"),
)

_PLACEHOLDER_GENERATORS = {
    "#": lambda rng: rng.choice(string.digits),
    "N": lambda rng: str(rng.randint(2, 9)),
    "O": lambda rng: str(rng.randint(0, 255)),
    "H": lambda rng: f"{rng.getrandbits(16):x}",
    "W": lambda rng: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))),
    "T": lambda rng: rng.choice(("com", "org", "net", "de", "fr", "info")),
}


def generate_synthetic_examples(
    spark: SparkSession, count: int = 4000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``count`` rows, each with a sentence in ``text`` and its PII annotations in ``spans``."""
    prepare_tasks(spark)

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            texts, spans = zip(
                *(
                    _generate_sentence(Random(f"{seed}:{row_id}"))
                    for row_id in batch["id"].to_pylist()
                )
            )
            yield pa.record_batch(
                [pa.array(texts), pa.array(spans, SPANS)], ["text", "spans"]
            )

    return spark.range(count).mapInArrow(
        generate_batches, f"text STRING, spans {SPANS_DDL}"
    )


def _generate_sentence(rng: Random) -> tuple[str, list[tuple[str, int, int]]]:
    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        kind = rng.randrange(len(KINDS))
        draw = rng.random()
        is_pii = draw < 0.5
        is_ambiguous = 0.44 < draw < 0.56
        templates = (
            _AMBIGUOUS_TEMPLATES[kind]
            if is_ambiguous
            else _PII_TEMPLATES[kind] if is_pii else _HARD_NEGATIVE_TEMPLATES
        )
        text += _fill_template("W " * rng.choice((0, 2, 4, 5, 6)), rng)
        if is_ambiguous or rng.random() < 0.3:
            text += rng.choice(
                CUE_WORDS[kind] if is_pii else NON_PII_CUE_WORDS
            ) + rng.choice((" ", ": ", " is "))
        value = _fill_template(rng.choice(templates), rng)
        if is_pii and kind == CARD:
            digits = "".join(filter(str.isdigit, value))[:-1]
            value = value[:-1] + next(
                check_digit
                for check_digit in string.digits
                if passes_luhn(digits + check_digit)
            )
        if is_pii:
            spans.append((KINDS[kind], len(text), len(text) + len(value)))
        text += value + rng.choice((" ", " ", " ", ". ", ", ", "\n"))
    return text, spans


def _fill_template(template: str, rng: Random) -> str:
    return "".join(
        _PLACEHOLDER_GENERATORS[char](rng) if char in _PLACEHOLDER_GENERATORS else char
        for char in template
    )
