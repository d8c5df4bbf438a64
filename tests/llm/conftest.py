import os

import pytest


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def table(spark):
    """Rows of documents made up for the tests, with columns whose names could clash."""
    def build(rows, schema="doc_id long, text string"):
        return spark.createDataFrame(rows, schema)
    return build
