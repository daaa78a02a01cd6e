"""Predefined queries that each apply one operator to a directory's full ``documents`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.llm import (
    bpe,
    licenses,
    mixing,
    quality,
    sharding,
    simhash,
    token_counts,
    toxicity,
)
from cartloom.llm.columns import text_or_empty
from cartloom.llm.corpus import read_table, resolve_tokenizer_path

BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
NUM_SHARDS = 8


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    tokenizer = bpe.ByteBpeTokenizer(resolve_tokenizer_path(BPE_FILE))
    return bpe.encode(
        _read_texts(spark, data_dir), tokenizer, packed=True, with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses named or quoted in each document, with their positions."""
    return licenses.scan_licenses(_read_texts(spark, data_dir)).drop("text")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot among eight shards, and its shard after adding a ninth.

    ``size`` is its byte length including a separator. ``law`` records the sharding strategy, by key.
    """
    records = _read_texts(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = sharding.shard_for_key(F.col("doc_id"), NUM_SHARDS + 1)
    return sharding.assign_shards(records, NUM_SHARDS).withColumn(
        "grown_shard", shard_after_resize
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity using a model trained without the held-out third's labels."""
    scored = toxicity.classify(
        _read_texts(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and log probability under a unigram model."""
    model = token_counts.UnigramModel(resolve_tokenizer_path(SENTENCEPIECE_FILE))
    return token_counts.count_tokens(_read_texts(spark, data_dir), model).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample documents into a more uniform source mix, using the corpus word count as the budget."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    n_tokens = mixing.word_count().alias("n_tokens")
    return mixed.select(
        "doc_id", "source", "source_weight", "epoch", "progress", n_tokens
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest doc_id in its near-duplicate cluster."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return simhash.find_near_duplicates(_read_texts(spark, data_dir)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failure bitmask, and base and web policy results."""
    ledger = quality.apply_policy(
        quality.with_quality_metrics(_read_texts(spark, data_dir)), quality.WEB_POLICY
    )
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.passes_policy(quality.BASE_POLICY)).alias("base_failed"),
        "kept",
        "n_lines",
        "n_stutters",
        "n_letters",
        "n_capitals",
        "failure_bits",
        "policy",
        "policy_version",
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words that each quality rule filters out under each policy."""
    return quality.compute_rule_ablations(
        quality.with_quality_metrics(_read_texts(spark, data_dir))
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on a directory's labelled documents, excluding the held-out third."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.train(_read_texts(spark, data_dir), labels)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
