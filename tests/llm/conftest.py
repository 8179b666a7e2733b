"""Small tables for the corpus operators; all texts in these tests are made up."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(*texts, first=1):
        return spark.createDataFrame([(first + k, t, "en", "web", len(t or "")) for k, t in enumerate(texts)], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null ids, texts and sources, repeated rows and ids, empty, blank and very long texts."""
    long = " ".join(f"w{k % 977}x{k}" for k in range(30_000))
    return spark.createDataFrame(
        [(1, "one two three four five six", "en", "web", 5), (1, "one two three four five six", "en", "web", 5),
         (1, "another text under the same id", "en", None, 5), (None, None, None, None, None), (2, "", "en", "web", 0),
         (3, " \n\t ", "en", "web", 4), (None, "text without an id", "de", "web", 9), (4, long, "en", "web", len(long)),
         (5, "é 漢字 🙂 <|endoftext|> a  b", "fr", "web", 9)], SCHEMA)
