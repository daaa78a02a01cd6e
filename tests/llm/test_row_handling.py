"""Tests for behaviour shared by all operators that add columns."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartloom.llm import (
    bpe,
    licenses,
    mixing,
    quality,
    queries,
    sharding,
    token_counts,
    toxicity,
)
from cartloom.llm.batches import iter_chunks, apply_in_chunks
from cartloom.llm.corpus import resolve_tokenizer_path
from tests.llm.texts import make_documents

OPERATORS = {
    "bpe": lambda docs: bpe.encode(
        docs, bpe.ByteBpeTokenizer(resolve_tokenizer_path(queries.BPE_FILE))
    ),
    "licenses": licenses.scan_licenses,
    "mixing": mixing.mix_sources,
    "quality": lambda docs: quality.apply_policy(quality.with_quality_metrics(docs)),
    "sharding": lambda docs: sharding.assign_shards(docs, 2),
    "token_counts": lambda docs: token_counts.count_tokens(
        docs,
        token_counts.UnigramModel(resolve_tokenizer_path(queries.SENTENCEPIECE_FILE)),
    ),
    "toxicity": lambda docs: toxicity.classify(docs, toxicity.ToxicityModel([4], 0.0)),
}
PASSTHROUGH_COLUMNS = (
    "_fields",
    "_at",
    "_run",
    "_plan",
    "weight",
    "group",
    "with.dot",
    "x_1",
)


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_handles_column_collisions_duplicate_rows_and_empty_input(spark, operator):
    texts = ["All rights reserved.", "All rights reserved.", None]
    docs = make_documents(spark, texts, [1, 1, None], source=[None] * 3)
    baseline_df = operator(docs)
    added_columns = baseline_df.columns[len(docs.columns) :]

    extra_columns = {
        name: F.lit("mine")
        for name in (*PASSTHROUGH_COLUMNS, *map(str.upper, added_columns))
    }
    collision_df = operator(docs.withColumns(extra_columns))
    rows = collision_df.collect()
    assert len(rows) == 3 and len(collision_df.columns) == len(
        baseline_df.columns
    ) + len(PASSTHROUGH_COLUMNS)
    assert all(row[name] == "mine" for row in rows for name in PASSTHROUGH_COLUMNS)
    projected_rows = collision_df.select(baseline_df.columns).collect()
    assert Counter(map(str, projected_rows)) == Counter(map(str, baseline_df.collect()))

    empty_df = operator(docs.limit(0))
    assert empty_df.collect() == [] and empty_df.dtypes == baseline_df.dtypes


def test_only_single_value_chunks_exceed_byte_limit():
    values = ["x" * size for size in (10, 5000, *[100] * 50)]
    chunks = list(iter_chunks(pa.array(values), 1000))
    assert [value for chunk in chunks for value in chunk.to_pylist()] == values
    assert all(chunk.nbytes <= 1000 or len(chunk) == 1 for chunk in chunks)


def test_chunked_results_align_with_input_rows(spark):
    result_col = apply_in_chunks(
        lambda values: [values], F.col("id"), "copy bigint", chunk_bytes=64
    )
    assert spark.range(1000).filter(result_col["copy"] == F.col("id")).count() == 1000
