import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cartloom.llm import queries
from cartloom.llm.sharding import (
    assign_shards,
    find_reassigned_rows,
    shard_for_key,
    write_shards,
)
from tests.llm.texts import collect_by_id, make_documents


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def collect_shard_assignments(spark, *layouts):
    return (
        spark.range(30_000)
        .select(*(shard_for_key(F.col("id"), layout) for layout in layouts))
        .collect()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    sizes = Counter(
        shard
        for (shard,) in collect_shard_assignments(spark, {3: 1, 5: 2.5, 8: 6.5, 9: 0})
    )
    assert dict(sizes) == pytest.approx({3: 3000, 5: 7500, 8: 19_500}, rel=0.05)


def test_resharding_moves_records_only_to_or_from_changed_shard(spark):
    equal_weights = dict.fromkeys(range(8), 1)
    rows = collect_shard_assignments(
        spark, 8, 9, equal_weights | {2: 0}, equal_weights | {5: 3}
    )
    assert {
        after_add for original, after_add, _, _ in rows if after_add != original
    } == {8}
    assert sum(after_add == 8 for _, after_add, _, _ in rows) == pytest.approx(
        30_000 / 9, rel=0.05
    )
    assert {
        original for original, _, after_remove, _ in rows if after_remove != original
    } == {2}
    assert {
        after_reweight
        for original, _, _, after_reweight in rows
        if after_reweight != original
    } == {5}


@pytest.mark.parametrize("shards", [0, {0: 0}, {0: 1, 1: -1}, {0: float("nan")}])
def test_rejects_invalid_weights(spark, shards):
    with pytest.raises(ValueError, match="weights"):
        shard_for_key(F.col("id"), shards)


def test_assignments_are_independent_of_partitioning_and_key_width(spark):
    bigint_df = spark.range(500, numPartitions=1).toDF("doc_id")
    int_df = bigint_df.select(F.col("doc_id").cast("int")).repartition(7)
    assert collect_by_id(assign_shards(bigint_df, 4)) == collect_by_id(
        assign_shards(int_df, 4)
    )


def test_hot_key_is_distributed_across_tasks_with_contiguous_slots(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    key = F.expr("CASE WHEN id % 2 = 0 THEN 7 WHEN id % 5 > 0 THEN id END").alias(
        "doc_id"
    )
    assigned_df = assign_shards(session.range(4000, numPartitions=16).select(key), 3)
    rows = assigned_df.collect()
    assert (
        len(rows) == 4000
        and len({row.shard for row in rows if row.doc_id is None}) == 1
    )
    assert_contiguous_slots(rows)
    file_dfs = map(spark.read.parquet, assigned_df.inputFiles())
    assert max(df.count() for df in file_dfs) < 1000


def test_shards_round_trip_and_reassigned_rows_are_listed(spark, tmp_path):
    assigned_df = assign_shards(make_documents(spark, ["text"] * 90), 2)
    write_shards(assigned_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_by_id(written_df.select(assigned_df.columns)) == collect_by_id(
        assigned_df
    )
    assert {
        row.new_shard for row in find_reassigned_rows(assigned_df, 3).collect()
    } == {2}


def test_manifest_query_lists_every_document(spark, corpus_folder, corpus_texts):
    rows = collect_by_id(queries.shard_manifest(spark, corpus_folder))
    assert_contiguous_slots(rows.values())
    assert {row.shard for row in rows.values()} == set(range(8))
    for doc_id, text in corpus_texts.items():
        row = rows[doc_id]
        assert (row.size, row.text_crc32) == (
            len(text.encode()) + 1,
            zlib.crc32(text.encode()),
        )
        assert row.grown_shard in (row.shard, 8)
