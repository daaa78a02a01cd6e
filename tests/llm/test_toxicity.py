"""Tests for the toxicity classifier. All toxic words and surrounding texts are synthetic."""

import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartloom.llm import queries, toxicity
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    get_executed_plan,
    generate_prose,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
TOXIC_WORDS = "quixwyvern zyxjerch"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_prose(n, 40)} {TOXIC_WORDS * (n % 5 == 0)} {generate_prose(-n, 20)}"
        for n in range(200)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    # Duplicate one toxic text enough times that its benign words could appear predictive.
    texts += [f"{generate_prose(777, 60)} {TOXIC_WORDS}"] * 300 + EDGE_CASE_TEXTS
    labels += [(n, int(n < 500)) for n in range(200, len(texts))]
    docs = make_documents(
        spark, texts, toxic=["x"] * len(texts), features=["x"] * len(texts)
    )
    return toxicity.train(docs, spark.createDataFrame(labels, LABELS_SCHEMA))


def test_detects_toxic_words_regardless_of_case_and_position(spark, model):
    toxic_texts = [TOXIC_WORDS, f"{generate_prose(900, 80)}, {TOXIC_WORDS.upper()}!"]
    toxic_texts.append(generate_prose(901, 50_000) + f" {TOXIC_WORDS}" * 40)
    clean_texts = [
        generate_prose(900, 80),
        generate_prose(901, 50_000),
        generate_prose(777, 60),
        *EDGE_CASE_TEXTS,
    ]
    docs = make_documents(spark, toxic_texts + clean_texts)
    rows = toxicity.classify(docs, model).orderBy("doc_id").collect()
    assert [row.predicted for row in rows] == [1] * len(toxic_texts) + [0] * len(
        clean_texts
    )
    assert all(0 <= row.score <= 1 for row in rows)
    filtered_df = toxicity.drop_toxic(docs, model).orderBy("doc_id")
    assert [row.text for row in filtered_df.collect()] == clean_texts


def test_score_depends_only_on_text_and_survives_model_serialization(spark, model):
    restored_model = toxicity.ToxicityModel.from_json(model.to_json())
    texts = ["quixwy", "vern", "", "quixwy", None]
    rows = toxicity.classify(
        make_documents(spark, texts).coalesce(1), restored_model
    ).collect()
    single_row = toxicity.classify(make_documents(spark, ["vern"]), model).first()
    assert [row.score for row in rows[:3]] == [
        rows[3].score,
        single_row.score,
        rows[4].score,
    ]


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(0, 0), (1, 0)], 0.25)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, expected):
    docs = make_documents(spark, [generate_prose(1, 9), generate_prose(2, 9)])
    model = toxicity.train(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    scores = [row.score for row in toxicity.classify(docs, model).collect()]
    assert scores == pytest.approx([expected] * 2)


def test_training_respects_max_examples(spark):
    docs = make_documents(spark, [generate_prose(n, 30) for n in range(50)])
    labels_df = spark.createDataFrame([(n, 0) for n in range(50)], LABELS_SCHEMA)
    model = toxicity.train(docs, labels_df, toxicity.TrainingConfig(max_examples=8))
    assert toxicity.classify(docs, model).first().score == pytest.approx(1 / 10)


def test_held_out_predictions_stay_accurate_when_held_out_labels_are_flipped(
    spark, corpus_folder, tmp_path
):
    labels = pq.read_table(f"{corpus_folder}/labels.parquet").to_pydict()
    true_labels = dict(zip(labels["doc_id"], labels["toxic"]))
    held_out_ids = {n for n in true_labels if zlib.crc32(str(n).encode()) % 3 == 1}
    labels["toxic"] = [label ^ (n in held_out_ids) for n, label in true_labels.items()]
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_folder}/documents.parquet")

    result = queries.toxicity_scores(spark, str(tmp_path))
    assert "Exchange" not in get_executed_plan(result)
    rows = collect_by_id(result)
    assert {n for n in true_labels if rows[n].held_out} == held_out_ids
    confusion_matrix = Counter(
        (true_labels[n], rows[n].predicted) for n in held_out_ids
    )
    assert (
        confusion_matrix[0, 1] <= 1
        and confusion_matrix[1, 1] >= 2 * confusion_matrix[1, 0]
    )
