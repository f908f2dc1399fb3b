import pytest

from tests.llm.corpus import make_texts, write_documents


@pytest.fixture(scope="session")
def texts():
    return make_texts()


@pytest.fixture(scope="session")
def corpus_dir(spark, texts, tmp_path_factory):
    return write_documents(tmp_path_factory.mktemp("corpus"), texts)
