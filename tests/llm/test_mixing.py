import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cartloom.errors import BadInput
from cartloom.llm import queries
from cartloom.llm.mixing import MixTarget, apply_mix, mix_sources, plan_mix
from tests.helpers import LARGE_SCALE_CONF, settings
from tests.llm.texts import (
    make_documents,
    get_executed_plan,
    uses_python_worker,
    split_words,
)

DOC_COUNTS = {"web": 2000, "books": 600, None: 300, "code": 100}
MAX_DOC_LENGTH = 9


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, count in DOC_COUNTS.items() for _ in range(count)]
    texts = ["w " * (n % (MAX_DOC_LENGTH + 1)) for n in range(len(sources))]
    return make_documents(spark, texts, source=sources)


def entropy(plan):
    return -sum(row.weight * math.log2(row.weight) for row in plan)


def test_mix_meets_target_entropy_and_source_quotas(docs):
    plan_df = plan_mix(docs, MixTarget(entropy_bits=1.8, budget=12_000))
    plan = plan_df.collect()
    mixed_df = apply_mix(docs, plan_df)
    assert entropy(plan) == pytest.approx(1.8, abs=1e-5)
    powers = [row.n_tokens**row.exponent for row in plan]
    assert [row.weight for row in plan] == pytest.approx(
        [p / sum(powers) for p in powers]
    )

    rows = mixed_df.collect()
    for source_plan in plan:
        source_rows = [row for row in rows if row.source == source_plan.source]
        token_count = sum(len(split_words(row.text)) for row in source_rows)
        assert (
            abs(token_count - 12_000 * source_plan.weight) <= MAX_DOC_LENGTH / 2 + 0.5
        )
        repeat_counts = Counter(row.doc_id for row in source_rows)
        assert set(repeat_counts.values()) <= {
            math.floor(source_plan.epochs),
            math.ceil(source_plan.epochs),
        }
        assert len(repeat_counts) == source_plan.n_docs or source_plan.epochs < 1
        assert all(0 < row.progress <= 1 for row in source_rows)
    assert Counter(apply_mix(docs.repartition(5), plan_df).collect()) == Counter(rows)

    blocks = defaultdict(lambda: defaultdict(set))
    for row in sorted(rows, key=lambda row: row.progress):
        if row.source == "code":
            blocks[row.epoch][row.progress].add(row.doc_id)
    first_epoch, second_epoch = (list(blocks[epoch].values()) for epoch in (0, 1))
    assert len(first_epoch) == 10 and first_epoch != second_epoch
    assert sorted(first_epoch, key=min) == sorted(second_epoch, key=min)


def test_max_epochs_constrains_exponent(docs):
    plan = plan_mix(
        docs, MixTarget(flatten=1, max_epochs=2), tokens=F.lit(10)
    ).collect()
    assert (
        max(row.epochs for row in plan) == pytest.approx(2, abs=1e-3)
        and entropy(plan) < 1.9
    )


@pytest.mark.parametrize(("bits", "exponent"), [(0.1, 1), (5, 0)])
def test_unreachable_target_entropy_clamps_exponent(docs, bits, exponent):
    plan_df = plan_mix(docs, MixTarget(entropy_bits=bits, max_epochs=100))
    assert {row.exponent for row in plan_df.collect()} == {exponent}


def test_rejects_budget_exceeding_max_epochs(docs):
    with pytest.raises(BadInput, match="budget"):
        plan_mix(docs, MixTarget(budget=10**6))


def test_single_source_and_zero_token_source_get_one_epoch(spark):
    texts = ["a b", "a b", "c", None, ""]
    sources = ["only", "only", "only", "blank", "blank"]
    docs = make_documents(spark, texts, [1, 1, None, 3, 4], source=sources)
    assert Counter(mix_sources(docs).select(docs.columns).collect()) == Counter(
        docs.collect()
    )


def test_hot_source_does_not_skew_partitions_when_plan_is_too_large_to_broadcast(spark):
    source = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        (F.col("id") % 5000).cast("string")
    )
    ids_df = spark.range(120_000, numPartitions=16)
    docs = ids_df.select(
        F.col("id").alias("doc_id"), F.lit("w").alias("text"), source.alias("source")
    )
    with settings(spark, LARGE_SCALE_CONF):
        mixed_df = mix_sources(docs, MixTarget(flatten=0)).withColumn(
            "task", F.spark_partition_id()
        )
        partition_sizes = [
            row["count"] for row in mixed_df.groupBy("task").count().collect()
        ]
    assert sum(partition_sizes) == 120_000 and max(partition_sizes) < 12_000


def test_query_meets_token_budget_without_shuffling_text(
    spark, corpus_folder, corpus_texts
):
    result = queries.source_mix(spark, corpus_folder)
    assert "Exchange hashpartitioning" not in get_executed_plan(
        result
    ) and not uses_python_worker(result)
    total_tokens = sum(len(split_words(text)) for text in corpus_texts.values())
    assert sum(row.n_tokens for row in result.collect()) == pytest.approx(
        total_tokens, rel=0.03
    )
