"""Odd documents that every operator on texts must take."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, body string, score double, tokens string"
CLEAN = ("The people of the town went to the market in the morning and it was a day that was good for all. "
         "She is at the house with a friend by the river, as this is where they are from on a quiet day. ")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty, blank and long texts, repeated rows and ids, names that operators use inside."""
    rows = [
        (1, CLEAN * 2, "en", "a"), (2, None, "en", "a"), (3, "", None, None), (4, " \n\t ", "fr", "b"), (5, CLEAN * 2, "en", "a"),
        (5, CLEAN * 2, "en", "a"), (None, CLEAN * 3, None, "b"), (7, "one", "en", "b"), (8, "word " * 30_000, "xx", "b"),
        (9, "x" * 50_000, "en", None), (10, "Ünïcode — 龘 ▁ 😀  two  spaces ", "de", "a"), (10, "another text of the same id", "en", "a"),
    ]
    return spark.createDataFrame([(i, t, g, s, None, "b", None, "t") for i, t, g, s in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
