"""Corpus and tokenizer fixtures for the text operator tests."""

import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_rows():
    return corpora.make_edge_case_rows()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return corpora.documents(spark, odd_rows)


@pytest.fixture(scope="session")
def no_docs(spark):
    return corpora.documents(spark, [])


@pytest.fixture(scope="session")
def sample_rows(small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def library_tokenizer():
    return lambda name: Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )
