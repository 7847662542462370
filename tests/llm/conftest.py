import os

import pytest


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def labelled_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
