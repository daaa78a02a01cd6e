from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cartloom.llm.corpus import read_table
from cartloom.session import materialize
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents, split_words

CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "n_words",
    "fingerprint",
    "epoch",
    "progress",
    "document",
    "a.b",
)


@pytest.fixture(scope="module")
def stages(spark, corpus_folder) -> list[list]:
    """Collect the input and each stage's output for the corpus plus edge-case rows and columns."""
    docs = read_table(spark, corpus_folder, "documents")
    edge_cases_df = make_documents(
        spark, EDGE_CASE_TEXTS, [None] * len(EDGE_CASE_TEXTS)
    )
    docs = docs.union(docs.filter("doc_id < 9")).unionByName(
        edge_cases_df, allowMissingColumns=True
    )
    results = [docs.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], corpus_folder)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    return [result.collect() for result in results]


def test_toxicity_and_quality_filters_agree_with_labels(stages, corpus_folder):
    labels = pq.read_table(f"{corpus_folder}/labels.parquet").to_pylist()
    non_toxic_ids, high_quality_ids = (
        {row.doc_id for row in rows} for rows in stages[1:3]
    )
    long_doc_ids = {row.doc_id for row in stages[1] if len(split_words(row.text)) >= 20}
    confusion = Counter(
        (row["toxic"], row["doc_id"] in non_toxic_ids) for row in labels
    )
    assert confusion[0, False] <= 2 and confusion[1, False] >= 5 * confusion[1, True]
    misclassified = [
        r for r in labels if bool(r["quality"]) != (r["doc_id"] in high_quality_ids)
    ]
    assert sum(row["doc_id"] in long_doc_ids for row in misclassified) <= 2


def test_stage_outputs_are_subsets_of_their_inputs(stages):
    assert all(set(after) < set(before) for before, after in zip(stages, stages[1:-1]))
    assert len({row.text for row in stages[3]}) == len(stages[3])


def test_mixing_reduces_source_imbalance(stages):
    def compute_imbalance_ratio(rows):
        word_counts = Counter()
        for row in rows:
            word_counts[row.source] += len(split_words(row.text))
        return max(word_counts.values()) / min(word_counts.values())

    assert compute_imbalance_ratio(stages[4]) < compute_imbalance_ratio(stages[3])


def test_final_stage_encodes_every_sampled_row(stages, vocabulary):
    decoded = vocabulary.decode(
        pa.array([row.token_ids for row in stages[5]])
    ).to_pylist()
    assert Counter(decoded) == Counter(row.text for row in stages[4])


def test_empty_corpus_returns_no_rows(spark, corpus_folder, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{corpus_folder}/{name}").empty_table(), tmp_path / name
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.isEmpty() and result.columns[-2:] == ["token_ids", "n_tokens"]
