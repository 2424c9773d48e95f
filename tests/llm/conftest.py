import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def documents(corpus_dir) -> list[dict]:
    """Return the corpus documents as dicts, left-joined with their labels."""
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return (
        table.join(pq.read_table(f"{corpus_dir}/labels.parquet"), "doc_id")
        .sort_by("doc_id")
        .to_pylist()
    )


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
