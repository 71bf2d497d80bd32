"""Edge-case and empty DataFrame fixtures that every corpus operator must handle."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    with_clashing_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    return with_clashing_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS))


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> DataFrame:
    path = str(tmp_path_factory.mktemp("empty") / "documents")
    make_documents_df(spark, []).write.parquet(path)
    return spark.read.parquet(path)
