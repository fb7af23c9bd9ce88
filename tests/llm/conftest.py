from collections.abc import Callable, Mapping

import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import DOCUMENTS_SCHEMA


@pytest.fixture
def documents(spark) -> Callable[..., DataFrame]:
    """Return a DataFrame factory that accepts texts, an ID-to-text mapping or (id, text, ...) tuples."""

    def create_documents(data) -> DataFrame:
        rows = data.items() if isinstance(data, Mapping) else data
        rows = [
            row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
        ]
        complete_rows = [
            (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
        ]
        return spark.createDataFrame(complete_rows, DOCUMENTS_SCHEMA)

    return create_documents
