"""Made-up documents with every oddity the operators must bear."""

from __future__ import annotations

import pytest

ALPHABET = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()

#: Columns whose names the operators use for themselves.
CLASHING = "row string, hits string, n_words string, set string, component string, text_key string, removed string, label string"
SCHEMA = f"doc_id long, text string, lang string, source string, n_chars long, {CLASHING}"


def sentence(seed: int, words: int) -> str:
    """A repeatable line of invented words."""
    return " ".join(ALPHABET[(seed * 31 + i * i * 7 + i * seed) % len(ALPHABET)] + str((seed + i) % 97) for i in range(words))


def odd_texts() -> list[str | None]:
    long = " ".join(sentence(i, 40) for i in range(400))
    shared = sentence(1, 60)
    return [
        None, "", " \n\t ", "one", "One TWO", "é ü 日本語 🙂", shared, shared, shared.upper(), shared + " end", sentence(2, 30),
        long, long + " tail", "$$$ ### *** &&&", "the the the the the the the the the the the the", "a" * 20_000, "1 " * 5_000,
        f"first line\n{shared}\nlast line", "x\r\ny\x0bz",
    ]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with NULLs in every column, repeated ids, repeated rows and clashing names."""
    texts = odd_texts()
    rows = [(i, t, ["en", "de", None][i % 3], ["a", "b", "c", None][i % 4], i, *["taken"] * 8) for i, t in enumerate(texts)]
    rows += [rows[6], rows[6], (7, "another text under the same id", "en", "a", None, *[None] * 8), (None, texts[10], None, None, None, *[None] * 8), tuple([None] * 13)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
