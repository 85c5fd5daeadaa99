import pytest

from rosterline.llm import plans


@pytest.fixture(scope="session")
def corpus_dir(data_dirs):
    return data_dirs["sample"]


@pytest.fixture(scope="session")
def tokenizer():
    return plans.multilingual_tokenizer()
