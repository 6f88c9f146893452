import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sightline.llm.queries import load_training_vocabulary
from sightline.llm.vocabularies import JsonVocabulary
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def vocabulary(spark: SparkSession) -> JsonVocabulary:
    return load_training_vocabulary(spark)


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    """Edge-case documents with extra columns whose names collide with operator output and intermediate columns."""
    return documents(spark, EDGE_CASE_ROWS).select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return documents(spark, [])
