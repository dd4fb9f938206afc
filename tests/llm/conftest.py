from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, n_tokens string, score string"


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Made-up texts: null, empty, blank, short, repeated, very long, and with characters of several scripts."""
    pick = random.Random(5)
    parts = [" ".join(pick.choice(["tea", "Oak", "é", "ship", "a", "|", "run."]) for _ in range(pick.randrange(12, 60))) for _ in range(10)]
    mixed = ["\n".join(pick.choice(parts) for _ in range(pick.randrange(1, 5))) for _ in range(60)]
    return [None, "", " \n\t ", "one", "two words", "x" * 5000, "la " * 3000, "日本語 テキスト", "tail\n", *mixed, *mixed[:6]]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts as documents, with extra columns named like results."""
    return spark.createDataFrame([(i, t, "en", "kept", "kept") for i, t in enumerate(odd_texts)], SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
