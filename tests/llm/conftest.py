"""Shared sample table and tokenizer fixtures for the corpus tests."""

import os

import pyarrow.parquet as pq
import pytest

from fleetmetrics.llm.corpus import PIECE_MODEL, tokenizer_path
from fleetmetrics.llm.sentence_pieces import load_piece_model


@pytest.fixture(scope="session")
def corpus_dir(samples_dir):
    """Return the directory of the 1,000-document sample corpus."""
    return os.path.join(samples_dir, "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(corpus_dir):
    """Return the sample corpus as a mapping from document ID to text."""
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@pytest.fixture(scope="session")
def piece_model():
    return load_piece_model(tokenizer_path(PIECE_MODEL))
