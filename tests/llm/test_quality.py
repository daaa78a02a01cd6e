import random
from collections import Counter

import duckdb
import pytest

from cartloom.llm import quality, queries, sql
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    get_executed_plan,
    generate_prose,
    uses_python_worker,
    split_words,
)

# Synthetic low-quality texts, keyed by the rule each one fails.
LOW_QUALITY_TEXTS = {
    "too_short": generate_prose(1, 19),
    "repeated_passages": " ".join([generate_prose(2, 20), generate_prose(3, 20)] * 2),
    "symbol_heavy": generate_prose(4, 60).replace(" ", "## "),
    "mostly_repeated_lines": "".join(
        f"{generate_prose(n, 30)}\nshare\nlike\nshare\n" for n in range(6)
    ),
    "stuttering": " ".join(f"{word} {word}" for word in generate_prose(5, 60).split()),
    "shouting": generate_prose(6, 60).upper(),
    "few_letters": " ".join(str(n * 7919) for n in range(60)),
    "odd_word_length": " ".join(word * 9 for word in generate_prose(7, 60).split()),
}


def measured_by_hand(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    symbol_count = sum(c in "#*$%&|<>" for c in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a "] * 12 + ["b ", "#\n", "\n", "a\r\n"]
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(120)]
    texts += [
        *EDGE_CASE_TEXTS,
        "x " * 8,
        "x " * 9,
        generate_prose(1, 100_000) + generate_prose(1, 50),
        "x " * 100_000,
    ]
    rows = collect_by_id(
        quality.with_quality_metrics(make_documents(spark, texts)).drop("text")
    )
    assert [rows[n][1:6] for n in range(len(texts))] == list(
        map(measured_by_hand, texts)
    )


def test_each_rule_sets_its_own_bit(spark):
    metrics_df = quality.with_quality_metrics(
        make_documents(
            spark, [*LOW_QUALITY_TEXTS.values(), generate_prose(8, 20), None]
        )
    )
    bits = [
        row.failure_bits & quality.WEB_POLICY.mask
        for row in metrics_df.orderBy("doc_id").collect()
    ]
    assert bits == [
        *(quality.RULE_BITS[rule] for rule in LOW_QUALITY_TEXTS),
        0,
        quality.RULE_BITS["too_short"],
    ]


def test_policies_and_ablations_require_only_precomputed_metrics(spark):
    rows = [(0, 100), (1, 5), (1, 7), (5, 3), (4, 60), (512, 30)]
    metrics_df = spark.createDataFrame(rows, "failure_bits bigint, n_words bigint")
    policies = (quality.BASE_POLICY, quality.WEB_POLICY)
    kept_counts = [
        quality.apply_policy(metrics_df, policy).filter("kept").count()
        for policy in policies
    ]
    assert kept_counts == [3, 2]

    web_policy_v2 = quality.QualityPolicy(
        "web", 2, ("too_short", "symbol_heavy", "shouting")
    )
    assert sorted(
        quality.compute_rule_ablations(metrics_df, [web_policy_v2]).collect()
    ) == [
        ("web", 2, "shouting", 2, 0, 0, 0, None),
        ("web", 2, "symbol_heavy", 2, 2, 1, 60, 0),
        ("web", 2, "too_short", 2, 3, 2, 12, 0),
    ]
    assert quality.compute_rule_ablations(metrics_df.limit(0)).isEmpty()


def test_query_matches_reference_sql_and_labels(spark, corpus_folder):
    result = queries.quality_ledger(spark, corpus_folder)
    assert "Exchange" not in get_executed_plan(result) and not uses_python_worker(
        result
    )
    rows = collect_by_id(result)
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS FROM '{corpus_folder}/documents.parquet'"
        )
        assert sorted(rows.values()) == sorted(
            conn.execute(sql.QUALITY_LEDGER_SQL).fetchall()
        )
        labels = conn.execute(
            f"SELECT doc_id, quality FROM '{corpus_folder}/labels.parquet'"
        )
        labeled_rows = [
            (rows[doc_id], bool(label)) for doc_id, label in labels.fetchall()
        ]
    matches = [row.kept == label for row, label in labeled_rows if row.n_words >= 20]
    assert sum(matches) / len(matches) == pytest.approx(1, abs=0.01)
