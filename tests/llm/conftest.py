import os

import pytest

#: Made up for the tests: odd texts that every operator must survive.
ODD_TEXTS = [
    None, "", " ", "\n", "word", "two  spaces and\ttabs \n\n", "<|endoftext|> inside <|endoftext|>", "don't I'LL 's",
    "日本語 のテスト 🙂🙂 é x", "a" * 3000, "long text again " * 4000, " leading", "trailing ", "same text", "same text",
    "x\x1cy \x85 z",
]


@pytest.fixture(scope="session")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with nulls, repeated rows and columns whose names clash with results."""
    rows = [(i, text, None if i % 3 else "en", None if i % 4 == 0 else f"src{i % 2}", 1, "x") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept int, fingerprint string")
