import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartloom.llm.fingerprints import (
    NUM_SAMPLES,
    signature_to_hex,
    estimate_similarity,
    term_counts,
    compute_weighted_minhash,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    get_executed_plan,
    generate_prose,
    uses_python_worker,
    split_words,
)

NUM_TRIALS = 400


def generalised_jaccard(weights_a, weights_b):
    return sum(map(min, weights_a, weights_b)) / sum(map(max, weights_a, weights_b))


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    cases = [
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([1], [2]),
        ([2], [3]),
        ([100], [700]),
        ([9, 1, 4], [1, 9, 4]),
        ([0.01, 0.5, 3.0], [0.2, 0.25, 0.0]),
        ([0.1], [0.4]),
        ([5, 0], [0, 5]),
    ]
    rows = [
        (
            case,
            trial,
            side,
            [(10 * trial + n, float(weight)) for n, weight in enumerate(weights)],
        )
        for case, pair in enumerate(cases)
        for trial in range(NUM_TRIALS)
        for side, weights in enumerate(pair)
    ]
    schema = (
        "kind int, trial int, side int, w array<struct<term bigint, weight double>>"
    )
    docs = spark.createDataFrame(rows, schema)
    signatures = compute_weighted_minhash(docs, ["kind", "trial", "side"], F.col("w"))
    pairs = signatures.groupBy("kind", "trial").agg(
        F.collect_list("signature").alias("both")
    )
    rates = pairs.groupBy("kind").agg(
        F.avg(estimate_similarity(F.col("both")[0], F.col("both")[1]))
    )
    four_sigma = 4 * 0.5 / math.sqrt(NUM_TRIALS * NUM_SAMPLES)
    expected = {case: generalised_jaccard(*pair) for case, pair in enumerate(cases)}
    assert dict(rates.collect()) == pytest.approx(expected, abs=four_sigma)


def test_weights_equal_term_frequencies(spark):
    texts = [*EDGE_CASE_TEXTS[1:], "To be or not to BE", generate_prose(1, 100_000)]
    weights = F.sort_array(term_counts(F.col("text"))["weight"])
    rows = collect_by_id(make_documents(spark, texts).select("doc_id", weights))
    expected = [sorted(Counter(split_words(text.lower())).values()) for text in texts]
    assert [rows[n][1] for n in range(len(texts))] == expected


def test_signatures_match_for_equal_bags_of_words_grouped_by_doc_id(spark):
    texts = [
        None,
        "",
        " \n",
        "a b a",
        "A a  B",
        "a b a",
        "a b a",
        "a a",
        "b",
        "c d",
        "c d",
    ]
    ids = [0, 1, 2, 3, 4, 5, 5, 6, 6, 7, None]
    conflicting_cols = dict.fromkeys(
        ("term", "weight", "key", "signature"), ["x"] * len(texts)
    )
    result = compute_weighted_minhash(
        make_documents(spark, texts, ids, **conflicting_cols)
    )
    assert get_executed_plan(result).count("Exchange") == 1 and not uses_python_worker(
        result
    )
    signatures = dict(result.collect())
    assert signatures[0] == signatures[1] == signatures[2] != signatures[3]
    assert (
        signatures[3]
        == signatures[4]
        == signatures[5]
        == signatures[6]
        != signatures[7]
        == signatures[None]
    )
    assert compute_weighted_minhash(make_documents(spark, [])).isEmpty()


def test_formats_signature_as_hex(spark):
    assert (
        spark.range(1).select(signature_to_hex(F.lit([10, -1]))).first()[0]
        == "0000000affffffff"
    )
