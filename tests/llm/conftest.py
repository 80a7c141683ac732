import random

import pytest

SCHEMA = "doc_id long, text string, lang string, score string, spans int, shard int"


def running_text(seed: int, words: int) -> str:
    """Made-up words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeghilmnorstu", k=draw.randrange(2, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    """Null, blank, short, long, repeated and near-equal texts, all made up for the tests."""
    long = running_text(1, 400)
    edited = long.split()
    edited[200] = "edited"
    shared = running_text(2, 90)
    return {
        1: None,
        2: "",
        3: " \n\t ",
        4: "one",
        5: "One",
        6: "two words",
        7: long,
        8: long,
        9: " ".join(edited),
        10: running_text(3, 60) + " " + shared + " " + running_text(4, 60),
        11: running_text(5, 80) + "\n" + shared,
        12: "é🙂 " * 300,
        13: "x" * 5000,
        14: running_text(6, 3000),
        15: "same line\n" * 40,
        16: running_text(7, 25),
    }


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts with columns whose names the operators use themselves."""
    rows = [(i, text, None if i % 5 == 0 else "en", "kept", 7, 9) for i, text in odd_texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
