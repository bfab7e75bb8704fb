"""Score documents for toxicity with the subword classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.subwords import SubwordClassifier, TrainingConfig, fit_classifier

THRESHOLD = 0.5

# Hold out 20% of the documents for model evaluation.
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 5 = 0"


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SubwordClassifier:
    """Train on the ``toxic`` column of ``labels``, excluding the holdout set and values other than 0 and 1."""
    train_labels = labels.filter(
        f"toxic IN (0, 1) AND NOT {HOLDOUT_PREDICATE}"
    ).selectExpr("doc_id", "int(toxic) AS label")
    return fit_classifier(docs, train_labels, config, background=0)


def toxicity_score(spark: SparkSession, model: SubwordClassifier) -> Column:
    """Return the probability that the full ``text`` is toxic, or 0 if the training data lacked either class."""
    return model.posteriors(spark)[1] if model.classes == (0, 1) else F.lit(0.0)


def score_toxicity(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Add a toxicity ``score`` column to ``docs``.

    The score depends only on the text, so duplicate rows and rows with a null id are scored like any other. Null text
    is scored as empty text, which has no informative subwords. Averaging covers the full text, without truncation.
    Other columns are preserved, except that an existing ``score`` is overwritten. Empty input gives empty output.
    """
    return docs.withColumn("score", toxicity_score(docs.sparkSession, model))


def drop_toxic(
    docs: DataFrame, model: SubwordClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score strictly below ``threshold``, unchanged."""
    return docs.filter(toxicity_score(docs.sparkSession, model) < threshold)
