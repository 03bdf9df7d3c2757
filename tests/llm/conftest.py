import pytest

from courtledger.llm.corpus import Corpus
from tests.support.tables import data_folder


@pytest.fixture(scope="session")
def small(spark) -> Corpus:
    return Corpus(spark, data_folder("sf0.01"))


@pytest.fixture(scope="session")
def medium(spark) -> Corpus:
    return Corpus(spark, data_folder("sf0.1"))
