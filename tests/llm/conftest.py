"""Small made-up corpora for the tests of the corpus operators."""

from __future__ import annotations

import os

import pytest

from tests.llm.texts import make_texts

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, size int"


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def corpus(spark):
    """Documents with null and repeated ids, repeated rows and columns with clashing names."""
    texts = make_texts()
    rows = [(7 * k % 1_009, t, "en", ["a", "b", None, "ü"][k % 4], len(t or ""), "r", k) for k, t in enumerate(texts)]
    rows += [rows[3], rows[3], (rows[5][0], rows[8][1], None, "b", None, None, None), (None, rows[9][1], "en", "a", 1, "", 0)]
    return spark.createDataFrame(rows, DOCUMENT).repartition(5)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENT)
