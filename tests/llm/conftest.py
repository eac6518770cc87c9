"""Small document tables for the corpus operators. All texts are made up for the tests."""

import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from corpus_texts import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture(scope="session")
def odd_texts():
    """Nulls, empty and blank texts, copies, near copies, shared passages, a long text and odd characters."""
    rng = random.Random(4)
    base, passage = prose(rng, 120), prose(rng, 60)
    near = base.split()
    near[60] = "changed"
    return [None, "", "   \n\t", base, base, " ".join(near), f"{prose(rng, 40)} {passage} {prose(rng, 40)}", f"{prose(rng, 30)} {passage}",
            "x", "one two three", prose(rng, 9000), "na na " * 300, "É漢字 😀\x00\x1c\u0085 don't we'll <|endoftext|> 12½",
            "call +1 (212) 555-0100 or a.b@mail.example.com from 10.0.0.1", *(prose(rng, 80) for _ in range(10))]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts as documents, with a repeated row, null columns and columns whose names operators also use."""
    rows = [(i, t, None if i % 5 == 0 else "en" if i % 2 else "de", None if i % 7 == 0 else "s", None) for i, t in enumerate(odd_texts)]
    docs = spark.createDataFrame([*rows, rows[6], (None, "a text without a key", None, None, None)], SCHEMA)
    return docs.selectExpr("*", *(f"'mine' as {c}" for c in ("code", "row", "words", "spans", "start", "key")))


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
