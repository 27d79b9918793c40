import pytest

from tripintent.llm.encode import tokenizer_path


@pytest.fixture(scope="session")
def byte_bpe():
    return tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def word_bpe():
    return tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with null, empty, blank, repeated, long and non-Latin texts and a clashing column."""
    texts = [None, "", " ", "one", "two words", "a,b  c \t d\n\n e", "İ Σας é ́x 漢字 １２ 😀", "x<|endoftext|> y", "it's " * 400,
             "same old text\nin two lines", "same old text\nin two lines", "\x1c a\x01 b\x85c ", "word " * 30000]
    rows = [(i if i != 3 else None, t, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[8:10], "doc_id long, text string, n_words long")
