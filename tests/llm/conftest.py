"""Shared tokenizer and sample corpus fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from lakeloom.llm.queries import TOKENIZER
from lakeloom.llm.vocabulary import Vocabulary, get_tokenizer_path


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_file(get_tokenizer_path(TOKENIZER))


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(TOKENIZER))


@pytest.fixture(scope="session")
def sample_texts(medium_extract) -> dict[int, str]:
    documents = pq.read_table(f"{medium_extract}/documents.parquet").to_pydict()
    return dict(zip(documents["doc_id"], documents["text"]))
