import pytest

from tests.llm.corpus import write_edge_case_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """A directory of small tables covering edge cases."""
    return write_edge_case_corpus(tmp_path_factory.mktemp("corpus"))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    """A directory of empty tables with the same schemas as ``odd_corpus``."""
    return write_edge_case_corpus(tmp_path_factory.mktemp("empty-corpus"), empty=True)
