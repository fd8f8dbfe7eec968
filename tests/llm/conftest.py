import os

import pytest


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents with further columns whose names the operators use themselves."""

    def make(rows):
        return spark.createDataFrame(
            [(i, t, "x", 1) for i, t in rows], "doc_id long, text string, node string, n_words int"
        )

    return make
