import pytest

from rxtrends.llm import recipes
from tests.llm import samples


@pytest.fixture(scope="session")
def documents(spark, small_dir):
    return recipes.load(spark, small_dir, "documents")


@pytest.fixture(scope="session")
def odd_docs(spark):
    return samples.documents(spark, samples.make_edge_case_rows())
