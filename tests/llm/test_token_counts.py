import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cartloom.llm import queries
from cartloom.llm.corpus import resolve_tokenizer_path
from cartloom.llm.token_counts import UnigramModel, count_tokens
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    get_executed_plan,
    generate_prose,
)


@pytest.fixture(scope="module")
def model():
    return UnigramModel(resolve_tokenizer_path(queries.SENTENCEPIECE_FILE))


def viterbi(model, text):
    """Return the token count and log probability of the best segmentation of the full text."""
    data = model.normalize(text or "").encode()
    best = [(0.0, 0)]
    for end in range(1, len(data) + 1):
        scores = {
            start: model.pieces.get(data[start:end])
            for start in range(max(end - 48, 0), end)
        }
        best.append(
            min(
                (best[start][0] - score, best[start][1] + 1)
                for start, score in scores.items()
                if score
            )
        )
    return best[-1][1], -best[-1][0]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.text() | st.text("the ring\n-é", max_size=60), min_size=1, max_size=6)
)
def test_prefix_sharing_preserves_token_counts(model, texts):
    assert list(zip(*model.count(pa.array(texts)))) == [
        viterbi(model, text) for text in texts
    ]


def test_counts_match_sentencepiece_for_unigram_model_file(tmp_path):
    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type=1):
        numeric_fields = b"\x15" + struct.pack("<f", score) + bytes([24, piece_type])
        return encode_field(1, encode_field(1, text.encode()) + numeric_fields)

    # Write a synthetic vocabulary as a model file with byte fallback and no normalisation.
    scores = {
        "▁": -2.1,
        "a": -2.3,
        "b": -2.9,
        "ab": -3.2,
        "ba": -3.1,
        "▁ab": -4.4,
        "bab": -7.7,
    }
    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    pieces += [encode_piece(text, score) for text, score in scores.items()]
    path = tmp_path / "unigram.model"
    path.write_bytes(b"".join(pieces) + encode_field(2, b"\x18\x01\x98\x02\x01"))

    texts = ["abab", "bab  bababa", "ab é b", "aaa bbb ababab", ""]
    expected = [
        len(ids) for ids in SentencePieceProcessor(model_file=str(path)).encode(texts)
    ]
    assert UnigramModel(str(path)).count(pa.array(texts))[0].tolist() == expected


def test_counts_match_viterbi_for_edge_cases_and_long_texts(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 5000), "ab" * 20_000, "ab" * 9 + "out"]
    rows = collect_by_id(count_tokens(make_documents(spark, texts), model))
    assert [rows[n][2:] for n in range(len(texts))] == [
        viterbi(model, text) for text in texts
    ]
    assert rows[0][2:] == rows[1][2:] == (0, 0.0)


def test_query_approximates_sentencepiece_bpe_token_count(
    spark, model, corpus_folder, corpus_texts
):
    result = queries.unigram_token_counts(spark, corpus_folder)
    assert "Exchange" not in get_executed_plan(result)
    rows = collect_by_id(result)
    assert all(rows[n][1:] == viterbi(model, corpus_texts[n]) for n in range(10))
    bpe_tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.SENTENCEPIECE_FILE)
    )
    total_tokens = sum(map(len, bpe_tokenizer.encode(list(corpus_texts.values()))))
    assert sum(row.n_tokens for row in rows.values()) == pytest.approx(
        total_tokens, rel=0.05
    )
