"""Shard assignment using weighted rendezvous hashing.

Each record goes to the shard with the highest score ``weight / -ln(u)``, where u is a uniform hash
of the record key and shard id. Shard sizes are proportional to their weights. Scores are
independent, so adding, removing or reweighting a shard only moves records to or from that shard.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.llm.numbering import with_group_index
from cartloom.sources.literals import literal_array

# Either a count of equally weighted shards, numbered from 0, or a mapping of shard id to weight.
ShardSpec = int | Mapping[int, float]


def shard_for_key(key: Column, shards: ShardSpec, seed: int = 0) -> Column:
    """Return a key's shard. Keys are hashed as strings, so widening their type moves no records."""
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not any(weights.values()) or not all(
        0 <= w < math.inf for w in weights.values()
    ):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    key_hash = F.xxhash64(F.lit(seed), key.cast("string"))

    def score_shard(shard: Column, weight: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key_hash, shard), 12) + 0.5
        ) / 2.0**52
        return F.struct((weight / -F.ln(uniform)).alias("bid"), shard.alias("shard"))

    scores = F.zip_with(
        literal_array(weights, "int"),
        literal_array(weights.values(), "double"),
        score_shard,
    )
    return F.array_max(scores)["shard"]


def assign_shards(
    df: DataFrame, shards: ShardSpec, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by key hash, giving a reproducible pseudorandom order. Rows with the same key,
    including null, get consecutive slots in one shard. No shard has to fit in a single task.
    Empty input gives empty output. Existing output columns are overwritten; others are untouched.
    """
    sharded = df.withColumn("shard", shard_for_key(F.col(key), shards, seed)).drop(
        "slot"
    )
    key_str = F.col(key).cast("string")
    return with_group_index(
        sharded, "shard", [F.xxhash64(key_str, F.lit(seed)), key_str], "slot"
    )


def find_reassigned_rows(
    assigned: DataFrame, shards: ShardSpec, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Return the rows whose shard changes under a new shard spec, with their ``new_shard``."""
    reassigned = assigned.withColumn(
        "new_shard", shard_for_key(F.col(key), shards, seed)
    )
    return reassigned.filter(F.col("new_shard") != F.col("shard"))


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard`` with each file sorted by slot."""
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
