"""Convert raw documents to token ids for training: filter, deduplicate, mix and encode.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Every
stage but the last preserves its input columns, regardless of their names. Null text is treated
as an empty string, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.llm import bpe, mixing, quality, simhash, toxicity
from cartloom.llm.corpus import read_table, resolve_tokenizer_path
from cartloom.llm.queries import BPE_FILE, train_toxicity_model
from cartloom.session import ScratchSpace, build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return toxicity.drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the web quality policy, including empty and very short texts."""
    metrics_df = quality.with_quality_metrics(_wrap_documents(docs, "text"))
    return metrics_df.filter(quality.passes_policy(quality.WEB_POLICY)).select(
        "document.*"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row per group: that with the smallest doc_id."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance the corpus by upsampling small sources and downsampling large ones."""
    return mixing.mix_sources(_wrap_documents(docs, "doc_id", "text", "source")).select(
        "document.*"
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing ``text`` with ``token_ids`` and ``n_tokens``."""
    return bpe.encode(
        docs, bpe.ByteBpeTokenizer(resolve_tokenizer_path(BPE_FILE))
    ).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet in shared storage, so losing an executor does
    not recompute earlier stages. The output is released once the next stage has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch = ScratchSpace(spark)
    for _, stage in STAGES:
        previous_scratch = scratch
        scratch = ScratchSpace(spark)
        with previous_scratch:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_documents(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a ``document`` struct, safe from name collisions."""
    return docs.select(F.struct("*").alias("document"), *columns)


def main() -> None:
    """Run the pipeline as a standalone job with ``python`` or ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description="Turn a corpus into token ids for training."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids as Parquet")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
