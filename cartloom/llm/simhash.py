"""Near-duplicate detection using SimHash, with multi-index hashing to find candidate pairs.

Two fingerprints within Hamming distance d differ by at most d // m bits in one of their m segments.
Each fingerprint therefore probes that small Hamming ball around each segment, then verifies the
full distance to each candidate (Norouzi et al., "Fast Search in Hamming Space with Multi-Index
Hashing", 2012). The search has no false negatives.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.llm.batches import CHUNK_BYTES, iter_chunks, get_list_lengths
from cartloom.llm.columns import (
    evaluate_once,
    text_or_empty,
    make_unique_column_name,
    extract_words,
)
from cartloom.operators.components import contract_to_stars
from cartloom.operators.joins import join_dimension
from cartloom.session import materialize
from cartloom.sources.literals import literal_array

# Exact duplicates are spread over up to this many salted keys when joined to their component.
_NUM_SALTS = 1024
# A bucket holds the fingerprints for which ``fingerprint & mask == bits``.
_BUCKET_KEYS = ["mask", "bits"]


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. Texts match if their fingerprints differ by at most ``max_distance`` bits.

    ``segments`` and ``tile_size`` only affect performance. Two 32-bit segments keep buckets small
    for up to tens of billions of documents. A bucket larger than ``tile_size`` is reindexed on its
    remaining bits and, if still too large, split into tiles across several tasks.
    """

    shingle_words: int = 3
    max_distance: int = 3
    segments: int = 2
    tile_size: int = 128


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SimHashConfig.shingle_words
) -> DataFrame:
    """Return one (doc_id, text_hash, fingerprint) row per distinct id and text.

    ASCII letters are lowercased. A bit is set if it is set in the XXH64 of over half the shingles,
    counting duplicates. Text shorter than a shingle forms one shingle; text with no words gives 0.
    """

    def hash_shingles(words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            shingle = (F.get(words, start + offset) for offset in range(shingle_words))
            return F.xxhash64(F.concat_ws(" ", *shingle))

        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0))
        )
        return F.when(F.size(words) > 0, F.transform(starts, hash_shingle)).otherwise(
            F.array(zero)
        )

    zero = F.lit(0).cast("bigint")
    words = extract_words(
        F.translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase)
    )
    hashed_docs = docs.select("doc_id", _text_hash(), "text")
    shingles = hashed_docs.withColumn(
        "h", F.explode(evaluate_once(words, hash_shingles))
    )
    # Each sum packs two counters: bit i in the low 32 bits and bit i + 32 in the high 32 bits.
    sum_exprs = ", ".join(
        f"sum(shiftrightunsigned(h, {bit}) & {1 << 32 | 1}L)" for bit in range(32)
    )
    bit_counts = shingles.groupBy("doc_id", "text_hash").agg(
        F.expr(f"array({sum_exprs})").alias("sums"), F.count("h").alias("n")
    )

    def compute_majority_bits(packed_counts: Column, bit: Column) -> Column:
        low = packed_counts.bitwiseAND(2**32 - 1)
        high = F.shiftright(packed_counts, 32)
        low_bit, high_bit = (
            (2 * count > F.col("n")).cast("bigint") for count in (low, high)
        )
        return F.call_function("shiftleft", low_bit + F.shiftleft(high_bit, 32), bit)

    fingerprint = F.aggregate(
        F.transform("sums", compute_majority_bits),
        zero,
        lambda acc, x: acc.bitwiseOR(x),
    )
    return bit_counts.select("doc_id", "text_hash", fingerprint.alias("fingerprint"))


def find_spanning_edges(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return (high, low) edges spanning each near-duplicate component of distinct fingerprints.

    Each task reduces its verified pairs to a spanning forest, which preserves connectivity
    without emitting every pair in a large cluster.
    """
    entries = _generate_probes(fingerprints, config.segments, 0)
    probes = _generate_probes(
        fingerprints, config.segments, config.max_distance // config.segments
    )

    skewed_buckets = _find_skewed_buckets(entries, config.tile_size)
    entries = _split_skewed_buckets(entries, skewed_buckets, config.max_distance)
    probes = _split_skewed_buckets(probes, skewed_buckets, config.max_distance)
    skewed_sub_buckets = _find_skewed_buckets(
        entries.filter("is_narrowed"), config.tile_size
    )

    n_tiles = F.coalesce("tiles", F.lit(1))
    tiles = (
        entries.join(skewed_sub_buckets, _BUCKET_KEYS, "left")
        .groupBy(
            *_BUCKET_KEYS, F.pmod(F.xxhash64("fingerprint"), n_tiles).alias("tile")
        )
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    # Force a sort-merge join: Spark estimates one probe per fingerprint and would broadcast them.
    candidates = (
        probes.join(skewed_sub_buckets, _BUCKET_KEYS, "left")
        .withColumn("tile", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .join(tiles.hint("merge"), [*_BUCKET_KEYS, "tile"])
        .filter(F.col("members") != F.array("fingerprint"))
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch, CHUNK_BYTES):
                src = np.repeat(
                    chunk["fingerprint"].to_numpy(), get_list_lengths(chunk["members"])
                )
                dst = chunk["members"].flatten().to_numpy()
                is_match = (
                    np.bitwise_count((src ^ dst).view(np.uint64)) <= config.max_distance
                )
                yield pa.record_batch(
                    _build_spanning_forest(src[is_match], dst[is_match]),
                    ["high", "low"],
                )

    return candidates.select("fingerprint", "members").mapInArrow(
        verify_candidates, "high bigint, low bigint"
    )


def find_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, its component's smallest doc_id.

    Rows with the same id and text are one document; ``text_hash`` distinguishes those sharing an id.
    ``is_first`` marks one representative per connected component, ordered by id (nulls last), then
    text hash. ``component_id`` is null if all its ids are null. Text is not truncated, and null or
    blank text is matched like any other. Other columns are ignored. Empty input gives empty output.

    Fingerprints are deduplicated before the search, and results are mapped back with a salted join.
    """
    salt = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(_NUM_SALTS)).alias("salt")
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "text_hash")
    doc_fingerprints = materialize(compute_fingerprints(docs, config.shingle_words))
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.collect_set(salt).alias("salts")
        )
    )

    star_edges = contract_to_stars(
        find_spanning_edges(distinct_fingerprints, config)
    ).toDF("fingerprint", "centre")
    components = distinct_fingerprints.join(star_edges, "fingerprint", "left")
    components = materialize(
        components.withColumn("centre", F.coalesce("centre", "fingerprint"))
    )
    # Every side of these joins has about one row per document, so avoid broadcasting.
    representatives = (
        components.groupBy("centre").agg(F.min("first").alias("first")).hint("merge")
    )
    salted_lookup = join_dimension(
        components.drop("first"), representatives, "centre"
    ).withColumn("salt", F.explode("salts"))
    return (
        doc_fingerprints.select("*", salt)
        .join(salted_lookup.hint("merge"), ["fingerprint", "salt"])
        .select(
            "doc_id",
            "text_hash",
            "fingerprint",
            F.col("first.doc_id").alias("component_id"),
            (F.col("first") == sort_key).alias("is_first"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep each component's representative document, preserving all columns regardless of name.

    Among rows with the same id and text, an arbitrary one is kept.
    """
    join_key = make_unique_column_name(docs, "_identity")
    representatives = find_near_duplicates(docs, config).filter("is_first")
    representative_keys = representatives.select(
        F.concat_ws("/", "text_hash", "doc_id").alias(join_key)
    )
    # Duplicate rows are dropped map-side, and the join reuses the deduplication's partitioning.
    keyed_docs = docs.withColumn(join_key, F.concat_ws("/", _text_hash(), "doc_id"))
    return (
        keyed_docs.dropDuplicates([join_key])
        .join(representative_keys, join_key)
        .drop(join_key)
    )


def _text_hash() -> Column:
    return F.xxhash64(text_or_empty()).alias("text_hash")


def _generate_probes(fingerprints: DataFrame, segments: int, radius: int) -> DataFrame:
    """Generate the values within Hamming distance ``radius`` of each fingerprint segment.

    A pair only needs to be found in one direction, so values greater than the segment are skipped.
    """
    probe_exprs = []
    for segment in range(segments):
        start, end = 64 * segment // segments, 64 * (segment + 1) // segments
        bit_masks = [1 << bit for bit in range(start, end)]
        flips = [
            sum(subset)
            for n in range(radius + 1)
            for subset in combinations(bit_masks, n)
        ]
        probe_exprs += [
            f"({_to_signed_int64(sum(bit_masks))}L, {_to_signed_int64(flip)}L)"
            for flip in flips
        ]
    probe_masks = F.inline(F.expr(f"array({', '.join(probe_exprs)})")).alias(
        "mask", "flip"
    )
    segment_bits = F.col("fingerprint").bitwiseAND(F.col("mask"))
    probe_bits = segment_bits.bitwiseXOR(F.col("flip"))
    return (
        fingerprints.select("fingerprint", probe_masks)
        .filter(probe_bits <= segment_bits)
        .select("fingerprint", "mask", probe_bits.alias("bits"))
    )


def _find_skewed_buckets(entries: DataFrame, tile_size: int) -> DataFrame:
    """Return the buckets larger than ``tile_size``, with the number of ``tiles`` each needs."""
    sizes = entries.groupBy(*_BUCKET_KEYS).agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    return materialize(sizes.filter(F.col("tiles") > 1))


def _split_skewed_buckets(
    df: DataFrame, skewed_buckets: DataFrame, max_distance: int
) -> DataFrame:
    """Reindex rows of skewed buckets into sub-buckets, one for each part of their remaining bits.

    There are ``max_distance + 1`` parts, so a matching pair is identical in at least one of them.
    """
    n_parts = max_distance + 1
    part_masks = [
        _to_signed_int64(sum(1 << bit for bit in range(start, 64, n_parts)))
        for start in range(n_parts)
    ]
    is_skewed = F.col("tiles").isNotNull()
    mask = F.col("mask")
    part = F.col("part")
    row_parts = F.when(is_skewed, literal_array(part_masks, "bigint")).otherwise(
        F.array(F.lit(0))
    )
    extra_bits = F.col("fingerprint").bitwiseAND(part).bitwiseAND(F.bitwise_not(mask))
    return (
        df.join(skewed_buckets, _BUCKET_KEYS, "left")
        .withColumn("part", F.explode(row_parts))
        .select(
            "fingerprint",
            mask.bitwiseOR(part).alias("mask"),
            F.col("bits").bitwiseOR(extra_bits).alias("bits"),
            is_skewed.alias("is_narrowed"),
        )
    )


def _to_signed_int64(bits: int) -> int:
    return bits - 2**64 if bits >= 2**63 else bits


def _build_spanning_forest(src: np.ndarray, dst: np.ndarray) -> list[np.ndarray]:
    """Return one edge from each non-root node to the smallest node in its connected component."""
    nodes, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    is_non_root = roots < np.arange(len(nodes))
    return [nodes[is_non_root], nodes[roots[is_non_root]]]
