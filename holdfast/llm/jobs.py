"""Corpus jobs. Each applies one operator, with its production settings, to a whole table in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.sql import array_of, literal, to_aliased_columns
from holdfast.llm.bpe import BytePairEncoder, round_trip
from holdfast.llm.corpus import read_documents, read_embeddings, read_labels
from holdfast.llm.exact import ascii_lower, exact_duplicates
from holdfast.llm.jaccard import similar_documents
from holdfast.llm.mixing import Targets, Weights, fit_mixture, compute_domain_posteriors
from holdfast.llm.pii import detect_pii, fit_detector
from holdfast.llm.pii_candidates import KINDS
from holdfast.llm.pii_examples import generate_synthetic_examples
from holdfast.llm.substrings import remove_repeated_spans
from holdfast.llm.subwords import SubwordClassifier, TrainingConfig, fit_classifier
from holdfast.llm.templates import drop_template_lines
from holdfast.llm.token_counts import PieceCounter, count_tokens
from holdfast.llm.toxicity import (
    HOLDOUT_PREDICATE,
    THRESHOLD,
    fit_toxicity,
    score_toxicity,
)
from holdfast.llm.vantage import VantageIndex
from holdfast.llm.vocabularies import vocabulary_path
from holdfast.operators.joins import shuffle_join

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"

LOW_QUALITY = "low_quality"
DOMAIN_WEIGHTS = Weights(fixed={LOW_QUALITY: 0.05})

# Language and low quality are evident in every sentence, so a small training sample and short n-grams are enough.
DOMAIN_TRAINING = TrainingConfig(max_documents=2000, gram_sizes=(3,))

# DuckDB equivalent of ``duplicate_groups``.
DUPLICATE_GROUPS_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW equal AS (PARTITION BY text)
"""


def toxicity_model(spark: SparkSession, data_dir: str) -> SubwordClassifier:
    """Train the toxicity classifier on the labelled documents."""
    return fit_toxicity(read_documents(spark, data_dir), read_labels(spark, data_dir))


def domain_model(spark: SparkSession, data_dir: str) -> SubwordClassifier:
    """Train the domain classifier on the labelled documents: one class per language, plus one for low-quality text."""
    docs = read_documents(spark, data_dir)
    labels = read_labels(spark, data_dir)
    labelled = shuffle_join(
        docs.select("doc_id", "lang"), labels.select("doc_id", "quality"), ["doc_id"]
    )
    domain_expr = (
        f"CASE quality WHEN 1 THEN lang WHEN 0 THEN {literal(LOW_QUALITY)} END"
    )
    return fit_classifier(
        docs, labelled.selectExpr("doc_id", f"{domain_expr} AS label"), DOMAIN_TRAINING
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag those whose labels were held out from training."""
    scored = score_toxicity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored.selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        f"int(score >= {THRESHOLD}) AS predicted",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that duplicate earlier text, and list the removed spans by their original offsets."""
    removed_chars = (
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )
    cleaned = remove_repeated_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        *to_aliased_columns(n_removed="size(removed)", removed_chars=removed_chars),
        "removed",
        "text",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of documents with a five-word shingle Jaccard similarity of at least 0.75."""
    return similar_documents(read_documents(spark, data_dir))


def encode_and_verify(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, SHA-256 digests of the ids and decoded bytes, and ``token_ids`` for each row."""
    encoder = BytePairEncoder.load(
        docs.sparkSession, vocabulary_path(RANK_FILE, tokenizer_dir)
    )
    return round_trip(docs.select("doc_id", "text"), encoder).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def encoding_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests for verifying both steps."""
    return encode_and_verify(read_documents(spark, data_dir), tokenizer_dir).drop(
        "token_ids"
    )


def document_lengths(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count the bytes and tokens of every document, and flag those with more than ``limit`` tokens."""
    counter = PieceCounter.load(spark, vocabulary_path(TOKENIZER_FILE, tokenizer_dir))
    return count_tokens(read_documents(spark, data_dir), counter).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, relaxation: float = 5.0
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of each one whose id is divisible by 100."""
    vectors = read_embeddings(spark, data_dir)
    return VantageIndex.build(vectors).search(
        vectors.filter("vec_id % 100 = 0"), k, relaxation
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines whose template recurs across documents, and list the dropped line numbers."""
    cleaned = drop_template_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.selectExpr(
        "doc_id", "size(dropped_lines) AS n_dropped", "dropped_lines", "text"
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the document with the largest id as the one to keep."""
    return exact_duplicates(
        read_documents(spark, data_dir), ascii_lower, keep="largest"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in every document, returning counts and a digest of the validated spans, plus all detected spans."""

    def format_spans(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    detector = fit_detector(generate_synthetic_examples(spark))
    detections = detect_pii(
        read_documents(spark, data_dir).select("doc_id", "text"), detector
    )
    count_exprs = {
        f"n_{kind}": f"bigint(size(filter(certain, span -> span.kind = '{kind}')))"
        for kind in KINDS
    }
    return detections.selectExpr(
        "doc_id", "spans", "filter(spans, span -> span.certain) AS certain"
    ).select(
        "doc_id",
        *to_aliased_columns(
            count_exprs,
            base_sha256=f"sha2({format_spans('certain')}, 256)",
            spans=format_spans("spans"),
        ),
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sampling rates and copy counts that rebalance languages and sources and cut low-quality text to 5%."""
    model = domain_model(spark, data_dir)
    memberships = compute_domain_posteriors(read_documents(spark, data_dir), model)
    with_copies = fit_mixture(memberships, model.classes, Targets(DOMAIN_WEIGHTS)).draw(
        memberships
    )
    domain_names = f"CAST({array_of(map(literal, model.classes))} AS ARRAY<STRING>)"
    return with_copies.selectExpr(
        "doc_id",
        "source",
        "n_tokens",
        f"get({domain_names}, int(array_position(posteriors, array_max(posteriors))) - 1) AS domain",
        "rate",
        "copies",
        f"map_from_arrays({domain_names}, posteriors) AS posteriors",
    )
