from pathlib import Path

import pytest

from tests.llm.corpora import read_sample_table


@pytest.fixture(scope="session")
def sample_dir(data_root) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[tuple[int, str]]:
    return read_sample_table(sample_dir, "documents", "doc_id", "text")
