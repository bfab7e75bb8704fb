"""Locate and read the vocabulary files of pretrained tokenizers."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return f"{folder.rstrip('/')}/{name}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a file from a local path or any URI that Spark supports. Local files only need to exist on the driver."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first().content)
    return Path(path).read_bytes()
