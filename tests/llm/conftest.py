import os

import pytest

from tests.conftest import folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Builds a documents table from (id, text) or (id, text, source) rows."""
    def build(rows):
        return spark.createDataFrame([(r[0], r[1], "en", r[2] if len(r) > 2 else "a", len(r[1] or "")) for r in rows], SCHEMA)
    return build


@pytest.fixture(scope="session")
def small_documents(spark):
    return spark.read.parquet(os.path.join(folder("sf0.01"), "documents.parquet"))


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
