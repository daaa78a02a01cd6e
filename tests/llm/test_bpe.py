import hashlib
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartloom.llm import bpe, queries
from cartloom.llm.corpus import resolve_tokenizer_path
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    get_executed_plan,
    generate_prose,
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(queries.BPE_FILE))


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text() | st.text("ab 's\n=é1", max_size=300), min_size=1, max_size=5)
)
def test_encode_matches_reference_tokenizer(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == [encode_with_reference(library, text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == texts


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 51_000) | st.just(50_256)))
def test_decode_matches_reference_tokenizer(vocabulary, library, ids):
    decoded = vocabulary.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_equal_rank_pairs_merge_left_to_right_at_every_tree_width(vocabulary, library):
    texts = [
        unit * n
        for unit in ("a", "-", "ha")
        for n in (*range(1, 20), 255, 256, 257, 30_001)
    ]
    expected = [encode_with_reference(library, text) for text in texts]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == expected


def test_special_tokens_can_be_encoded_as_plain_text(vocabulary):
    texts = pa.array(["<|endoftext|>"])
    assert vocabulary.encode(texts).to_pylist() == [[50_256]]
    assert vocabulary.encode(texts, False).to_pylist() == [
        [27, 91, 437, 1659, 5239, 91, 29]
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteBpeTokenizer(resolve_tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_and_long_texts_round_trip(spark, vocabulary, library, packed):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 60_000)]
    encoded_df = bpe.encode(make_documents(spark, texts), vocabulary, packed=packed)
    rows = collect_by_id(bpe.decode(encoded_df, vocabulary))
    for doc_id, text in enumerate(texts):
        ids = encode_with_reference(library, text)
        expected_ids = struct.pack(f"<{len(ids)}I", *ids) if packed else ids
        assert rows[doc_id][2:] == (expected_ids, len(ids), text or "")


def test_decode_skips_null_arrays_and_invalid_ids(spark, vocabulary):
    df = spark.createDataFrame([(None,), ([None, 64, -5],)], "token_ids array<bigint>")
    assert [row.decoded for row in bpe.decode(df, vocabulary).collect()] == ["", "a"]


def test_round_trip_query_hashes_every_document(
    spark, library, corpus_folder, corpus_texts
):
    result = queries.bpe_round_trip(spark, corpus_folder)
    assert (
        "Exchange" not in get_executed_plan(result)
        and get_executed_plan(result).count("ArrowEvalPython") == 1
    )
    rows = collect_by_id(result)
    for doc_id, text in corpus_texts.items():
        ids = encode_with_reference(library, text)
        payloads = (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        assert rows[doc_id][1:] == (
            len(ids),
            *(hashlib.sha256(p).hexdigest() for p in payloads),
        )
