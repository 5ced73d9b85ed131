"""Small tables of made-up documents with the cases every operator must survive."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, row int, count string, word string"


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Random sentences over few words, with copies, near copies and shared passages."""
    draw = random.Random(7)
    words = [a + b for a in ("ba", "do", "ki", "lu", "mé", "Na") for b in ("ra", "st", "ng", "o.", "x,")]

    def sentence(size: int) -> str:
        return " ".join(draw.choice(words) for _ in range(size))

    passage, original = sentence(70), sentence(200)
    out: dict[int, str | None] = {i: sentence(draw.choice((3, 40, 90, 300))) for i in range(40)}
    for i in range(40, 60):
        edited = original.split(" ")
        for _ in range(draw.randint(0, 3)):
            edited[draw.randrange(len(edited))] = draw.choice(words)
        out[i] = " ".join(edited)
    for i in range(60, 75):
        out[i] = f"{sentence(draw.randint(0, 60))} {passage}\n{sentence(draw.randint(0, 60))}"
    out |= {i: out[3] for i in range(75, 90)}
    out |= {90: None, 91: "", 92: "   \n\t ", 93: "\n".join(["same line here"] * 40),
            94: "word " * 30_000, 95: "a", 96: "a", 97: "漢字 и слова   🙂 " * 3, 98: passage}
    return out


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts, with further columns whose names operators might use themselves."""
    return spark.createDataFrame([(i, t, "en", 1, "x", None) for i, t in texts.items()],
                                 SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
