"""Helpers for reading corpus tables and locating tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``conversations`` table from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver reads the file; tasks receive the vocabulary from the driver.
    """
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
