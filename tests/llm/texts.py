"""Synthetic test texts and helpers for building and inspecting document DataFrames."""

import random
import re

import pyarrow as pa

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "it's they'll   we'VE 'd ''s 12,345.6\n\n  indented\r\n",
    "naïve ÉCOLE İstanbul ß e\u0301 \u00a0\u2003\u0085\x1c\x00 \ufeff\ufffd",
    "日本語のテキスト。 한국어 مرحبا Привет 🙂👩‍👩‍👧 𝔘",
    "before<|endoftext|> after <|endoftext|><|endoftext|> <|endoftext|",
    "\U000323b0's a\u088f1 \u2581marked",
    "a" * 700 + " " * 300 + "=" * 513,
]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate deterministic text from synthetic words, a few frequent and most rare."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(spark, texts, ids=None, **columns):
    """Build a DataFrame of doc_id (0-based by default), text and any extra string columns."""
    arrays = {"doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64())}
    for name, values in {"text": texts, **columns}.items():
        arrays[name] = pa.array(values, pa.string())
    return spark.createDataFrame(pa.table(arrays))


def collect_by_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_worker(df) -> bool:
    return bool(re.search("Python|Pandas|InArrow", get_executed_plan(df)))
