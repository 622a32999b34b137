import pytest

from parcelcalc.session import shared_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Builds documents from (id, text) or (id, text, lang, source) rows."""
    shared_dir(spark)

    def build(rows):
        full = [(*row, *[None] * (4 - len(row)), len(row[1]) if row[1] is not None else None) for row in rows]
        return spark.createDataFrame(full, SCHEMA)

    return build
