import os

import pytest


@pytest.fixture(scope="session")
def ranks():
    """Rank file of the public byte-level vocabulary."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="session")
def frame(spark):
    """Make a small table of documents; rows are (doc_id, text, ...) with further columns named in ``more``."""
    def make(rows, more=""):
        return spark.createDataFrame(rows, "doc_id long, text string" + more)
    return make
