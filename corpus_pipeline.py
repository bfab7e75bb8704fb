"""From raw documents to token ids: filter, strip boilerplate, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
directory containing the ``documents`` and ``labels`` tables used to train the classifiers. All stages except the last
return only the columns of ``documents``. Empty input produces empty output at every stage, and texts are never
truncated.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm import jobs
from holdfast.llm.corpus import DOCUMENT_COLUMNS, read_documents
from holdfast.llm.jaccard import drop_near_duplicates
from holdfast.llm.mixing import Targets, resample_to_mixture
from holdfast.llm.templates import TemplateTree, drop_template_lines
from holdfast.llm.toxicity import drop_toxic
from holdfast.session import build_session
from holdfast.sources.workspace import Workspace

# Preserve the body of duplicate documents so the next stage can deduplicate them. Remove all other recurring lines.
BOILERPLATE_CONFIG = TemplateTree(min_original_share=0.25)

# Upsampling would undo the deduplication, so boost low-resource languages by downsampling the others.
MIXTURE_TARGETS = Targets(jobs.DOMAIN_WEIGHTS, budget=0.5, max_rate=1.0)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of 0.5 or more. Only the text is scored, and null is treated as empty."""
    return drop_toxic(
        docs.select(*DOCUMENT_COLUMNS), jobs.toxicity_model(spark, sf_dir)
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring template lines and update ``n_chars``. No rows are dropped, and null texts stay null."""
    stripped_df = drop_template_lines(
        docs.select(*DOCUMENT_COLUMNS), BOILERPLATE_CONFIG
    )
    n_chars = F.expr("IF(size(dropped_lines) > 0, length(text), n_chars)")
    return stripped_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar documents, keeping the smallest id per cluster. Rows with no words or no id are kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to half of the tokens using the target weights. Duplicate rows are kept or dropped together."""
    return resample_to_mixture(
        docs.select(*DOCUMENT_COLUMNS),
        jobs.domain_model(spark, sf_dir),
        MIXTURE_TARGETS,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, then decode them to compute a round-trip digest. Null text yields no tokens."""
    return jobs.encode_and_verify(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each result as Parquet and reading it back for the next stage.

    If ``output_dir`` is not set, results are written to a new directory under ``spark.checkpoint.dir``.
    """
    workspace = Workspace(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = workspace.publish(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
