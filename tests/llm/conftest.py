"""Small documents with odd rows, made up for the tests."""

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "doc string, text_sha256 string, size string, good string, words string")


def documents(spark, rows):
    """(doc_id, text, source) rows as documents, with extra columns named like inner ones."""
    return spark.createDataFrame([(i, t, "en", s, None, "x", "x", None, "x", "x") for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="session")
def odd(spark):
    """Null ids, texts and sources, empty and very long texts, copies and repeated rows."""
    long_text = " ".join(f"word{i % 9973}" for i in range(30_000))
    rows = [(1, "Same text here now", "a"), (5, "same TEXT here now", "b"), (3, "other words", None),
            (None, "same text here now", "a"), (None, None, None), (7, None, "a"), (8, "", "b"),
            (9, long_text, "a"), (10, long_text, "a"), (11, long_text + "!", "b"), (12, "É é", "b"),
            (13, "é é", "b"), (14, " \n\t ", "c"), (15, "repeated row", "c"), (15, "repeated row", "c")]
    return documents(spark, rows)


@pytest.fixture(scope="session")
def nothing(spark):
    return documents(spark, [])
