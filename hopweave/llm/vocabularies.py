"""Vocabulary files for public tokenizers, read once and broadcast to the executors."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from hopweave.errors import HopweaveError
from hopweave.sources import files

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 << 20


def get_vocabulary_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise HopweaveError(
            f"name the folder that holds {file_name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return f"{directory}/{file_name}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary file after checking that it is small enough to broadcast.

    A path without a scheme is local to the machine that runs the application.
    """
    uri = path if ":/" in path else f"file://{os.path.abspath(path)}"
    if files.size_in_bytes(spark, uri) > MAX_FILE_BYTES:
        raise HopweaveError(
            f"{path} is over {MAX_FILE_BYTES} bytes, too large for a vocabulary"
        )
    return files.read_bytes(spark, uri)
