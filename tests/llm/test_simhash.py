import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from cartloom.llm import queries, simhash
from cartloom.session import materialize
from tests.helpers import get_final_plan, settings
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    get_executed_plan,
    generate_prose,
)


def reference_simhash(text, shingle_size=3):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    shingles = (b" ".join(words[start : start + shingle_size]) for start in starts)
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def brute_force_near_pairs(fingerprints, max_distance=3):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b
        and ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("size", [3, 1])
def test_fingerprints_match_brute_force(spark, size):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c d",
        "a a a a b",
        generate_prose(1, 100_000),
    ]
    rows = collect_by_id(
        simhash.compute_fingerprints(make_documents(spark, texts), size)
    )
    actual = [rows[n].fingerprint % 2**64 for n in range(len(texts))]
    assert actual == [reference_simhash(text, size) for text in texts]


@pytest.mark.parametrize(("distance", "segments"), [(3, 2), (3, 4), (6, 3), (1, 1)])
def test_index_matches_brute_force_components_with_bounded_edge_count(
    spark, distance, segments
):
    rng = random.Random(distance)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = {flip_random_bits(0, rng.randint(0, 3)) for _ in range(600)}
    for _ in range(150):
        values |= {
            (base := rng.getrandbits(64)),
            flip_random_bits(base, distance + rng.randint(0, 1)),
        }
        values.add(base ^ 1 << 63)
    fingerprints = {value - 2**63: value for value in values}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )

    config = simhash.SimHashConfig(
        max_distance=distance, segments=segments, tile_size=16
    )
    edges = simhash.find_spanning_edges(fingerprints_df, config).collect()
    pairs = brute_force_near_pairs(fingerprints, distance)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, pairs)
    assert len(edges) <= 8 * len(fingerprints)


def test_skewed_bucket_is_searched_exhaustively(spark):
    hot_bucket = np.random.default_rng(1).integers(-(2**31), 2**31, 30_000) << 32
    values = np.unique(
        [*hot_bucket, *(hot_bucket[:500] ^ (1 << 3 | 1 << 40 | 1 << 53))]
    )
    pairs = [
        (value, neighbor)
        for i, value in enumerate(values)
        for neighbor in values[:i][
            np.bitwise_count((values[:i] ^ value).view(np.uint64)) <= 3
        ]
    ]
    edges_df = simhash.find_spanning_edges(
        spark.createDataFrame(pa.table({"fingerprint": values}))
    )
    assert reference_connected_components(
        values, edges_df.collect()
    ) == reference_connected_components(values, pairs)


def test_deduplication_handles_duplicate_texts_nulls_and_duplicate_rows(spark):
    long_text = generate_prose(1, 3000)
    other_text = generate_prose(2, 300)
    rows = [
        (9, long_text),
        (4, long_text + " more"),
        (6, long_text.upper()),
        (None, long_text),
        (3, None),
        (2, " "),
    ]
    rows += [
        (5, other_text),
        (5, other_text),
        (5, generate_prose(3, 300)),
        (None, generate_prose(4, 300)),
    ]
    rows += [(n, other_text) for n in range(100, 3000)]
    ids, texts = zip(*rows)
    docs = make_documents(
        spark, texts, ids, fingerprint=["mine"] * len(rows), _identity=texts
    )

    component_rows = simhash.find_near_duplicates(docs).collect()
    assignments = {(row.doc_id, row.component_id) for row in component_rows}
    expected = {(9, 4), (4, 4), (6, 4), (None, 4), (3, 2), (2, 2), (5, 5), (None, None)}
    assert assignments == expected | {(n, 5) for n in range(100, 3000)}
    assert len(component_rows) == len(set(rows))

    deduplicated_rows = simhash.drop_near_duplicates(docs).collect()
    representatives = [rows[n] for n in (1, 5, 6, 8, 9)]
    assert sorted(deduplicated_rows, key=lambda row: row[1]) == sorted(
        [(*row, "mine", row[1]) for row in representatives], key=lambda row: row[1]
    )


def test_deduplication_without_broadcast_avoids_skew_and_shuffles_text_once(spark):
    text = F.when(F.col("id") % 3 == 0, "a copy").otherwise(F.col("id").cast("string"))
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), text.alias("text"))
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with settings(spark, no_aqe_conf | {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        components_df = simhash.find_near_duplicates(docs)
        rows = components_df.select("component_id", F.spark_partition_id()).collect()
        plan = get_executed_plan(simhash.drop_near_duplicates(docs))
    assert Counter(component_id for component_id, _ in rows)[0] == 3000
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 900
    assert len(re.findall(r"Exchange hashpartitioning\(\S*_identity", plan)) == 2


def test_query_matches_brute_force(spark, corpus_folder, corpus_texts):
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in corpus_texts.items()
    }
    component_ids = reference_connected_components(
        fingerprints, brute_force_near_pairs(fingerprints)
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert (
        sorted(queries.simhash_components(spark, corpus_folder).collect()) == expected
    )


def test_neither_probes_nor_documents_are_broadcast(spark):
    fingerprints_df = materialize(
        spark.range(2000).select(F.xxhash64("id").alias("fingerprint"))
    )
    search_plan = get_final_plan(simhash.find_spanning_edges(fingerprints_df))
    assert not re.search(r"BroadcastHashJoin.*Inner", search_plan)
    docs = spark.range(2000).selectExpr("id AS doc_id", "string(id % 1500) AS text")
    assert "Broadcast" not in get_final_plan(simhash.find_near_duplicates(docs))
