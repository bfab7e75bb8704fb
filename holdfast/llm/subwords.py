"""A text classifier that feeds averaged character n-gram embeddings into a linear softmax layer.

The model follows Joulin et al. (2017), "Bag of Tricks for Efficient Text Classification". An out-of-vocabulary word,
such as a misspelling, still shares most of its n-grams, and so their embeddings, with a word seen in training.

Spark draws a bounded sample of labelled texts, selects the most discriminative subwords and counts them.
Only that count matrix is collected to the driver, where the embeddings and softmax layer are trained jointly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.draws import DEFAULT_SEED, random_fraction
from holdfast.functions.sql import (
    Scalar,
    balanced_sum,
    lookup,
    to_aliased_columns,
    literal_at,
)
from holdfast.llm.arrays import (
    lengths_to_offsets,
    code_points,
    count_pairs,
    to_list_array,
    segment_sums,
    segment_indices,
)
from holdfast.llm.corpus import select_texts
from holdfast.llm.tasks import apply_text_udf, prepare_tasks, slice_batches
from holdfast.operators.joins import shuffle_join
from holdfast.session import collect_bounded, materialize

BUCKET_BITS = 22
MAX_CLASSES = 64

# Punctuation stripped from both ends of a word.
_TRIM_CHARS = ".,;:?\"'()"

# Sentinel bucket for n-grams that would run past the end of their word.
_NO_SUBWORD = 1 << BUCKET_BITS

# Critical value of the G-test at p = 0.001 with two classes.
_G_TEST_CRITICAL_VALUE = 10.83

# Cap each text's count of a subword during feature selection, so that no single text can get it selected.
_MAX_COUNT_PER_TEXT = 4
_MIN_SUBWORD_COUNT = _MAX_COUNT_PER_TEXT + 1

# Enumerating every subword of every text takes about 200 bytes of memory per byte of text.
_BAG_SLICE_BYTES = 256 << 10


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``max_documents`` by ``max_subwords`` values are collected to the driver."""

    max_documents: int = 8000
    max_subwords: int = 1024
    gram_sizes: tuple[int, ...] = (3, 4, 5, 6)
    dimensions: int = 16
    epochs: int = 150
    learning_rate: float = 0.1
    l2_penalty: float = 0.3
    seed: int = DEFAULT_SEED


class _SubwordBags:
    """The hashed subwords of a batch of texts. Each distinct word is split into n-grams only once."""

    def __init__(self, texts: pa.Array, gram_sizes: Sequence[int]) -> None:
        tokens = pc.utf8_split_whitespace(texts.cast(pa.string()))
        encoded = tokens.flatten().dictionary_encode()
        self.words = encoded.indices.to_numpy()
        self.text_bounds = tokens.offsets.to_numpy()
        delimited = pc.binary_join_element_wise(
            "<", pc.utf8_trim(pc.utf8_lower(encoded.dictionary), _TRIM_CHARS), ">", ""
        )
        self.lengths = pc.utf8_length(delimited).to_numpy().astype(np.int64)
        self.gram_sizes = gram_sizes
        self._characters = code_points(
            pc.binary_join(to_list_array(delimited, [len(delimited)]), "")[0].as_py()
        )

    def grams(self) -> Iterator[np.ndarray]:
        """Yield, per n-gram size, the hash bucket of the n-gram starting at each character of the distinct words."""
        remaining = np.repeat(np.cumsum(self.lengths), self.lengths) - np.arange(
            len(self._characters)
        )
        rolling_hash = np.zeros_like(self._characters)
        for size in range(1, max(self.gram_sizes) + 1):
            rolling_hash = (
                (rolling_hash ^ (rolling_hash >> 15))
                + np.roll(self._characters, 1 - size)
            ) * np.uint32(0x9E3779B1)
            if size in self.gram_sizes:
                yield np.where(
                    remaining >= size, rolling_hash >> (32 - BUCKET_BITS), _NO_SUBWORD
                )

    def per_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which has one entry per distinct word, over the words of each text."""
        return segment_sums(word_values[self.words], self.text_bounds)

    def sizes(self) -> np.ndarray:
        """Return the number of subwords in each text, with a minimum of 1."""
        return np.maximum(
            self.per_text(
                sum(np.maximum(self.lengths - size + 1, 0) for size in self.gram_sizes)
            ),
            1,
        )

    def listing(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse subword counts as parallel arrays of text indices, buckets and counts."""
        text_indices = np.repeat(
            np.arange(len(self.text_bounds) - 1), np.diff(self.text_bounds)
        )
        token_indices, positions = segment_indices(self.lengths[self.words])
        char_indices = (
            lengths_to_offsets(self.lengths)[self.words[token_indices]] + positions
        )
        buckets = np.concatenate([grams[char_indices] for grams in self.grams()])
        is_valid = buckets != _NO_SUBWORD
        return count_pairs(
            np.tile(text_indices[token_indices], len(self.gram_sizes))[is_valid],
            buckets[is_valid],
        )


def _build_bucket_index(buckets: np.ndarray) -> np.ndarray:
    """Build a lookup table from each hash bucket to its index in ``buckets``, or -1 if absent."""
    bucket_index = np.full(_NO_SUBWORD + 1, -1, np.min_scalar_type(-len(buckets) - 1))
    bucket_index[buckets] = np.arange(len(buckets))
    return bucket_index


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class SubwordClassifier:
    """A fitted classifier. ``embeddings`` has one row per entry in ``buckets``; other subwords map to the zero vector."""

    classes: tuple
    gram_sizes: tuple[int, ...]
    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def posteriors(self, spark: SparkSession) -> Column:
        """Return a column of class probabilities for the full ``text``. Null or empty texts are scored by the bias alone."""
        return apply_text_udf(spark, self._posterior_lists, "array<double>")

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return one row of class probabilities per text."""
        bags = _SubwordBags(texts, self.gram_sizes)
        char_to_word = np.repeat(np.arange(len(bags.lengths)), bags.lengths)
        # The output layer is linear, so it can be applied to each embedding before averaging.
        subword_logits = (self.embeddings @ self.output).T.astype(float)
        word_logits = np.zeros((len(subword_logits), len(bags.lengths)))
        for grams in bags.grams():
            rows = self._rows[grams]
            in_vocab = np.flatnonzero(rows >= 0)
            word_indices = char_to_word[in_vocab]
            rows = rows[in_vocab]
            for class_logits, class_weights in zip(word_logits, subword_logits):
                class_logits += np.bincount(
                    word_indices, class_weights[rows], len(class_logits)
                )
        logits = np.array(
            [bags.per_text(class_logits) for class_logits in word_logits]
        ).reshape(len(subword_logits), len(texts))
        return _softmax((logits / bags.sizes()).T + self.bias)

    def _posterior_lists(self, texts: pa.Array) -> pa.Array:
        return to_list_array(
            self.predict(texts).ravel(), np.full(len(texts), len(self.classes))
        )

    @cached_property
    def _rows(self) -> np.ndarray:
        return _build_bucket_index(self.buckets)


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    background: Scalar = None,
) -> SubwordClassifier:
    """Fit a classifier that predicts ``label`` from the full text alone, joining ``labels`` to ``docs`` on ``doc_id``.

    Classes are weighted equally. Duplicate texts with the same label count once, and rows with a null id or label are
    ignored. With fewer than two classes training is skipped: the model gives the only class, if any, probability 1.

    ``background`` is the fallback label for texts with no evidence of another class. No subwords are selected as
    indicators of it, so it is also predicted for texts in an unseen language.
    """
    prepare_tasks(docs.sparkSession)
    classes, sample = _draw_balanced_sample(select_texts(docs), labels, config)
    class_counts = dict(sample.groupBy("class_no").count().collect())
    class_sizes = np.array(
        [class_counts.get(class_no, 1) for class_no in range(len(classes))]
    )
    background_no = classes.index(background) if background in classes else None
    buckets, scales = _select_subwords(sample, class_sizes, background_no, config)
    frequencies, targets = _compute_subword_frequencies(sample, buckets, config)
    embeddings, output, bias = _train(frequencies, scales, targets, class_sizes, config)
    return SubwordClassifier(
        classes, config.gram_sizes, buckets, embeddings, output, bias
    )


def _draw_balanced_sample(
    texts: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[tuple, DataFrame]:
    """Return the classes and a roughly balanced sample of texts with ``class_no``. Only sampled texts are shuffled."""
    valid_labels = labels.selectExpr("bigint(doc_id) AS doc_id", "label").dropna()
    draws = texts.selectExpr(
        "doc_id", f"{random_fraction(f'sample:{config.seed}', 'text')} AS draw"
    )
    labelled = (
        shuffle_join(draws, valid_labels, ["doc_id"])
        .groupBy("label", "draw")
        .agg(*to_aliased_columns(doc_id="min(doc_id)"))
    )
    labelled = materialize(labelled)
    counts = dict(
        sorted(
            collect_bounded(labelled.groupBy("label").count(), MAX_CLASSES, "classes")
        )
    )
    class_no = lookup("label", {label: index for index, label in enumerate(counts)})
    indexed = labelled.selectExpr("doc_id", "draw", f"int({class_no}) AS class_no")
    approx_rank = F.expr(f"draw * {literal_at(counts.values(), 'class_no')}")
    # Prefilter on the approximate rank within each class; otherwise every task would send a full sample.
    candidates = indexed.filter(approx_rank < 2 * config.max_documents + 100)
    sampled_ids = candidates.orderBy(approx_rank, "doc_id", "class_no").limit(
        config.max_documents
    )
    num_partitions = min(
        texts.sparkSession.sparkContext.defaultParallelism,
        1 + config.max_documents // 100,
    )
    sampled_texts = texts.join(F.broadcast(sampled_ids), "doc_id").repartition(
        num_partitions, "doc_id"
    )
    return tuple(counts), materialize(
        sampled_texts.groupBy("doc_id", "class_no").agg(
            *to_aliased_columns(text="min(text)")
        )
    )


def _iter_subword_bags(
    batches: Iterator[pa.RecordBatch], gram_sizes: Sequence[int]
) -> Iterator[tuple[pa.RecordBatch, _SubwordBags]]:
    return (
        (batch, _SubwordBags(batch["text"], gram_sizes))
        for batch in slice_batches(batches, _BAG_SLICE_BYTES)
    )


def _count_subwords(
    gram_sizes: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, bags in _iter_subword_bags(batches, gram_sizes):
        text_indices, buckets, counts = bags.listing()
        counts = np.minimum(counts, _MAX_COUNT_PER_TEXT)
        bucket_class_counts = count_pairs(
            buckets.repeat(counts),
            batch["class_no"].to_numpy()[text_indices].repeat(counts),
        )
        yield pa.record_batch(list(bucket_class_counts), ["bucket", "class_no", "n"])


def _select_subwords(
    sample: DataFrame,
    class_sizes: np.ndarray,
    background: int | None,
    config: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Select the most class-dependent buckets by G-test and return them with their feature scales.

    Common words dominate a text's average, so even slight noise in their embeddings would mask the few informative
    ones. Subwords that are nearly absent from some class are therefore scaled to learn fastest.
    """
    if len(class_sizes) < 2:
        return np.zeros(0, np.int64), np.zeros(0)
    trials = _MAX_COUNT_PER_TEXT * class_sizes
    partial_counts = sample.mapInArrow(
        partial(_count_subwords, config.gram_sizes),
        "bucket LONG, class_no LONG, n LONG",
    )
    class_aggs = {
        f"n{class_no}": f"sum(IF(class_no = {class_no}, n, 0))"
        for class_no in range(len(class_sizes))
    }
    counts = partial_counts.groupBy("bucket").agg(
        *to_aliased_columns(class_aggs, n="sum(n)", share=f"sum(n) / {trials.sum()}")
    )
    terms = [
        f"IF({observed} > 0, 2 * {observed} * ln({observed} / ({size} * {expected_rate})), 0)"
        for name, size in zip(class_aggs, trials)
        for observed, expected_rate in (
            (name, "share"),
            (f"({size} - {name})", "(1 - share)"),
        )
    ]
    frequent = counts.filter(f"n >= {min(class_sizes.min(), _MIN_SUBWORD_COUNT)}")
    informative = frequent.withColumn("g", F.expr(balanced_sum(terms))).filter(
        "g > 1e-9"
    )
    if background is not None:
        informative = informative.filter(
            f"n{background} < {trials[background]} * share"
        )
    ranked = informative.orderBy(F.desc("g"), "bucket").select(
        "bucket", "g", *class_aggs
    )
    selected = np.array(ranked.take(config.max_subwords), float).reshape(
        -1, len(ranked.columns)
    )
    selected = selected[
        selected[:, 1] >= min(_G_TEST_CRITICAL_VALUE, selected[:, 1].max(initial=0) / 2)
    ]
    rates = selected[:, 2:] / class_sizes + 1 / class_sizes.sum()
    return selected[:, 0].astype(np.int64), np.log(
        rates.max(axis=1) / rates.min(axis=1)
    ) ** 3 * np.sqrt(selected[:, 1])


def _compute_subword_frequencies(
    sample: DataFrame, buckets: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bucket's relative frequency in each sampled text, and the texts' classes, ordered by id."""

    def compute_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bucket_index = _build_bucket_index(buckets)
        for batch, bags in _iter_subword_bags(batches, config.gram_sizes):
            text_indices, batch_buckets, counts = bags.listing()
            in_vocab = bucket_index[batch_buckets] >= 0
            text_indices, lengths = text_indices[in_vocab], np.bincount(
                text_indices[in_vocab], minlength=len(batch)
            )
            feature_indices = to_list_array(
                bucket_index[batch_buckets[in_vocab]].astype(np.int32), lengths
            )
            values = to_list_array(
                (counts[in_vocab] / bags.sizes()[text_indices]).astype(np.float32),
                lengths,
            )
            yield batch.drop_columns("text").append_column(
                "places", feature_indices
            ).append_column("values", values)

    table = sample.mapInArrow(
        compute_frequencies,
        "doc_id LONG, class_no INT, places ARRAY<INT>, values ARRAY<FLOAT>",
    ).toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("class_no", "ascending")])
    frequencies = np.zeros((len(table), len(buckets)), np.float32)
    for row, feature_indices, values in zip(
        frequencies, table["places"], table["values"]
    ):
        row[feature_indices.values.to_numpy()] = values.values.to_numpy()
    return frequencies, table["class_no"].to_numpy()


def _train(
    frequencies: np.ndarray,
    scales: np.ndarray,
    targets: np.ndarray,
    class_sizes: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimise cross-entropy jointly over the embeddings, output layer and bias using gradient descent with momentum.

    Step sizes are normalised per layer rather than per weight, which preserves the effect of the subword ``scales``.
    """
    rng = np.random.default_rng(config.seed)
    num_classes = len(class_sizes)
    embeddings = np.zeros((len(scales), config.dimensions), np.float32)
    output = rng.normal(
        0, config.dimensions**-0.5, (config.dimensions, num_classes)
    ).astype(np.float32)
    bias = np.zeros(num_classes, np.float32)
    if not frequencies.any():
        return embeddings, output, bias
    inputs = frequencies * scales.astype(np.float32)
    mean_norm = np.linalg.norm(inputs, axis=1).mean()
    inputs /= mean_norm
    one_hot_targets = np.eye(num_classes, dtype=np.float32)[targets]
    sample_weights = (1 / (num_classes * class_sizes)).astype(np.float32)[targets, None]
    layers = (embeddings, output, bias)
    weight_decay = config.l2_penalty / len(targets)
    velocities = [np.zeros_like(layer) for layer in layers]
    second_moments = np.zeros(len(layers))
    for epoch in range(1, config.epochs + 1):
        text_embeddings = inputs @ embeddings
        errors = (
            _softmax(text_embeddings @ output + bias) - one_hot_targets
        ) * sample_weights
        gradients = (
            inputs.T @ errors @ output.T + weight_decay * embeddings,
            text_embeddings.T @ errors + weight_decay * output,
            errors.sum(axis=0),
        )
        second_moments = (
            0.99 * second_moments
            + 0.01 * np.array([np.abs(gradient).max() for gradient in gradients]) ** 2
        )
        step_sizes = config.learning_rate / (
            np.sqrt(second_moments / (1 - 0.99**epoch)) + 1e-8
        )
        for layer, velocity, gradient, step_size in zip(
            layers, velocities, gradients, step_sizes
        ):
            velocity += 0.1 * (gradient - velocity)
            layer -= step_size * velocity
    return embeddings * (scales / mean_norm)[:, None], output, bias
