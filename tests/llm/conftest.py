from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession


@pytest.fixture(scope="session")
def rows(spark: SparkSession):
    """Documents from texts, numbered from 0, with columns that operators might use for their own results."""

    def build(texts: list[str | None], **columns: list) -> DataFrame:
        names = ["doc_id", "text", "lang", "source", "id", "kept", *columns]
        given = zip(range(len(texts)), texts, *columns.values(), strict=True)
        schema = "doc_id bigint, text string, lang string, source string, id string, kept string"
        schema += "".join(f", {name} {'int' if isinstance(v[0], int) else 'string'}" for name, v in columns.items())
        return spark.createDataFrame([(i, t, None, None, "x", "y", *more) for i, t, *more in given], schema).select(names)

    return build
