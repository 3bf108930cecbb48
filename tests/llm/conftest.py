import pytest


@pytest.fixture()
def documents(spark):
    """Builds a documents table from (id, text) rows, with columns whose names the operators use too."""

    def build(rows):
        table = [(i, text, "en", "src", 1, 0.5, "x") for i, text in rows]
        return spark.createDataFrame(
            table, "doc_id long, text string, lang string, source string, n_chars long, score double, band string"
        )

    return build
