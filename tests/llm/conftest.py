import pyarrow.parquet as pq
import pytest

from cartloom.llm.bpe import ByteBpeTokenizer
from cartloom.llm.corpus import resolve_tokenizer_path
from cartloom.llm.queries import BPE_FILE


@pytest.fixture(scope="session")
def vocabulary() -> ByteBpeTokenizer:
    return ByteBpeTokenizer(resolve_tokenizer_path(BPE_FILE))


@pytest.fixture(scope="session")
def corpus_folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus_folder) -> dict[int, str]:
    columns = pq.read_table(f"{corpus_folder}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))
