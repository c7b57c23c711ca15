import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def sample_docs(archive) -> list[dict]:
    return pq.read_table(f"{archive}/documents.parquet").to_pylist()
