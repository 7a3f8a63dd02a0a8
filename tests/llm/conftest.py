import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, size int"


@pytest.fixture()
def odd_documents(spark):
    """Made-up rows: nulls in every column, empty and long texts, ties, repeated rows, clashing names."""
    long_text = " ".join(f"w{k % 5000}" for k in range(60_000))
    common = " ".join(f"common{k}" for k in range(80))
    rows = [
        (1, common, "en", "a", 1, "x", 1),
        (2, common, "en", "b", 1, "x", 1),
        (2, common, "en", "b", 1, "x", 1),
        (3, common.upper(), "en", None, None, None, None),
        (4, common + " end", None, "a", 1, "x", 1),
        (5, None, None, None, None, None, None),
        (6, "", "en", "a", 0, "", 0),
        (None, common, "en", "a", 1, "x", 1),
        (None, None, None, None, None, None, None),
        (7, long_text, "en", "c", 1, "x", 1),
        (8, "only three words", "en", "c", 1, "x", 1),
        (8, "another text, same id", "en", "c", 1, "x", 1),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture()
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
