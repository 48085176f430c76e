"""Small documents made up for the tests, odd ones included."""

import random

WORDS = "the river bank of a red stone house under some old trees was built by two men and their dog".split()
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "", ","]) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, one word, many signs, repeated lines, a very long text."""
    long_text = "\n".join(prose(seed, 40) for seed in range(400))
    return [
        None,
        "",
        " \n\t ",
        "word",
        "two words",
        "Ünïcode  wörds   日本語 🎉\x0b end\r\n",
        "### $$$ *** | | | <>",
        "it's 'll 've  x\n\n\n  y 1234 ½",
        "\n".join(["the same line of text again and again"] * 30),
        prose(1, 60),
        prose(1, 60),
        prose(2, 60) + "\n" + prose(3, 9),
        long_text,
        "x" * 50_000,
    ]


def documents(spark, texts=None):
    texts = odd_texts() if texts is None else texts
    rows = [(i, text, [None, "en"][i % 2], [None, "b", "a"][i % 3], None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}
