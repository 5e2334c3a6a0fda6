"""Small tables made up for the tests, with nulls, empty and long texts,
repeated rows and columns whose names clash with those of the results."""

import random

import pytest

WORDS = "the and stone river wind of light under walk tall green seven".split()
EXTRA = "words string, score double, fingerprint string, text_hash long, line string"


def prose(seed: int, n_words: int) -> str:
    pick = random.Random(seed)
    words = [pick.choice(WORDS) + pick.choice(("", "", pick.choice(WORDS))) for _ in range(n_words)]
    return "".join(w + (".\n" if i % 12 == 11 else " ") for i, w in enumerate(words))


@pytest.fixture(scope="session")
def texts():
    """(doc_id, text) pairs."""
    base = prose(1, 300)
    odd = [None, "", " \n\t ", "one", "Ünï cödé  😀 I'll\u3000go 12,5!", "same same " * 400, prose(2, 30_000)]
    copies = [base, base, base.replace("stone", "Stone", 1), base + " tail"]
    return list(enumerate(odd + copies + [prose(i, 40 + 9 * i) for i in range(3, 60)]))


@pytest.fixture(scope="session")
def documents(spark, texts):
    rows = [(i, text, None if i % 7 == 0 else f"src{i % 3}", "x", 1.0, "f", 5, "l") for i, text in texts]
    return spark.createDataFrame([*rows, rows[9]], f"doc_id long, text string, source string, {EXTRA}")


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)
