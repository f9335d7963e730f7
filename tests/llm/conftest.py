"""Small tables made up for the tests of the llm package."""

import random

import pytest

# The last columns have names that the jobs use for their own columns.
COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, "
           "key string, row long, size int, n long, word string, part int, shard int, class string, _salt int, spans string")


@pytest.fixture(scope="session")
def documents(spark):
    """Make a table of documents from (doc_id, text) or (doc_id, text, lang, source) rows."""
    def make(rows):
        filled = []
        for doc_id, text, *group in rows:
            lang, source = group or ("en", "web")
            filled.append((doc_id, text, lang, source, None if text is None else len(text),
                           "k", 1, 2, 3, "w", 4, 5, "c", 6, None))
        return spark.createDataFrame(filled, COLUMNS)
    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null, blank, repeated and very long rows."""
    words = random.Random(1).choices([f"w{i}" for i in range(5000)], k=30_000)
    return [(1, None, None, None), (2, "", "en", "web"), (3, " \n\t \r\n", "en", None), (4, " ".join(words), None, "web"),
            (5, "a short text", "en", "web"), (5, "a short text", "en", "web"), (None, "a text without an id", "de", "books"),
            (None, None, None, None), (6, "x" * 100_000, "en", "web"), (7, "ሠላም \U0001f600 é​ z", "am", "web")]
