import pytest
import tiktoken

from statefold.llm.queries import MULTILINGUAL_VOCABULARY
from statefold.llm.vocabulary import SPLIT_PATTERN, read_ranks


@pytest.fixture(scope="session")
def corpus_dir(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    return read_ranks(MULTILINGUAL_VOCABULARY)


@pytest.fixture(scope="session")
def library_encoding(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
