import pytest


@pytest.fixture
def documents(spark):
    """Makes documents from (doc_id, text) pairs, with columns whose names clash with those that
    the operators use inside."""
    def make(rows, lang="en", source="web"):
        return spark.createDataFrame(
            [(i, t, lang, source, "x", 1, "y", 2, "z") for i, t in rows],
            "doc_id long, text string, lang string, source string, node string, group int, "
            "bytes string, hash int, key string")
    return make
