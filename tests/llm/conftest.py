import os

import pytest


@pytest.fixture(scope="session")
def documents(spark, sf_tiny):
    return spark.read.parquet(os.path.join(sf_tiny, "documents.parquet"))


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with extra columns whose names operators use themselves."""

    def make(rows):
        rows = [(i, t, "x", "y", 1) for i, t in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, id string, class string, size int")

    return make
