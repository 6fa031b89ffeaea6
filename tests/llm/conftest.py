"""Small corpora with odd rows, made up for the tests."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, n_words string"


def words(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choice("aeinorst") for _ in range(r.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="session")
def texts() -> dict:
    """Ids and texts: distinct, near and exact copies, null, empty, very short and very long."""
    out = {i: " ".join(words(i, 60)) for i in range(40)}
    near = words(3, 60)
    near[59] = "changed"
    return out | {
        40: out[0], 41: " ".join(near), 42: None, 43: "", 44: " \n\t ", 45: "Word", 46: "Word",
        47: " ".join(words(99, 30_000)), 48: "### $$$ %%% &&& " * 20, 49: "<|endoftext|> Größe ΣΑΣ é 日本",
    }


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The corpus with null columns, a repeated row and columns named like results."""
    rows = [(i, t, None if i == 5 else "xy"[i % 2], None if i % 7 == 0 else f"s{i % 3}", None, 0.5, "own") for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[1], (None, *rows[2][1:])], SCHEMA)


@pytest.fixture(scope="session")
def labels(spark):
    return spark.createDataFrame([(i, None if i == 9 else int(i != 48), 0) for i in range(50)], "doc_id long, quality int, toxic int")
