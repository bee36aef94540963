import pytest

# Made-up rows: words repeat, texts are missing, empty or copied, ids are missing or repeated.
LONG = " ".join(f"word{i % 97}x{i}" for i in range(300))
ROWS = [
    (1, LONG, "en", "a"), (2, LONG + " and one more", "en", "a"), (3, LONG, "en", "b"), (3, LONG, "en", "b"),
    (4, None, "en", None), (5, "", None, "a"), (6, " \n\t ", "en", "b"), (None, "only five words stand here", "en", "a"),
    (7, "one two", "en", "c"), (8, "ONE two", "en", "c"), (9, "same line\nsame line\n\nother " + "again and again so on " * 6, "en", "c"),
    (10, "é" * 3000 + " wörd", "de", "c"), (11, " ".join(f"w{i}" for i in range(50)), "en", "a"),
]


@pytest.fixture(scope="session")
def docs(spark):
    """Documents with extra columns whose names the operators use themselves."""
    table = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string")
    return table.selectExpr("*", "1 as size", "'x' as kept", "2 as copies", "'y' as text_key", "3 as row")


@pytest.fixture(scope="session")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (9, 0, 1), (None, 1, 1), (2, None, None)], "doc_id long, quality int, toxic int")
