import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def library(tokenizer_file):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made up: nulls in every column, empty and long texts, repeated rows, and columns with clashing names."""
    rows = [(1, None, "x"), (2, "", "x"), (3, "one two three", None), (4, "one two three", "y"), (4, "one two three", "y"),
            (None, "one two three", "y"), (5, "word " * 30_000, "z"), (6, "!" * 3000, "z"), (7, "\t \n", "z")]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string").selectExpr(
        "doc_id", "text", "kept", "kept as token_ids", "kept as lang_pred", "kept as n_words", "kept as component_id")
