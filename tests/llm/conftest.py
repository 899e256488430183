import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """Make a documents table, with columns whose names clash with results, from {doc_id: text}."""

    def make(rows, **more):
        schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, n_words string, group string"
        return spark.createDataFrame([(i, t, "en", more.get("source", {}).get(i), None, "x", None) for i, t in rows.items()], schema)

    return make
