"""Fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(corpus_dir):
    """Return the sample corpus texts, keyed by document id."""
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }
