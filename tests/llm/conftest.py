"""Small made-up documents for the text operators."""

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, _id string, block int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) or (doc_id, text, source); the extra columns have names that operators use."""
    def build(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "s", len(r[1] or ""), "x", 7) for r in rows]
        return spark.createDataFrame(full, COLUMNS)
    return build


def words(start: int, n: int) -> str:
    """``n`` different made-up words."""
    return " ".join(f"w{i}x{i * 7 % 13}" for i in range(start, start + n))


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (None, "no id here at all"), (5, "é😀 ü" * 50), (6, words(0, 30_000))]
