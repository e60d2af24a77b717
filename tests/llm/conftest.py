"""Shared corpus fixtures for the corpus operator tests."""

import pytest

from tests.llm.support import make_edge_case_corpus, write_corpus
from tests.support import get_sample_folder


@pytest.fixture(scope="session")
def sample_corpus() -> str:
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), **make_edge_case_corpus()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(request) -> str:
    """Parametrize a test over all corpora. The edge-case corpus uses small Arrow batches and no auto-broadcast."""
    if request.param == "odd":
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxBytesPerBatch": "20000",
        }
        request.getfixturevalue("configure")(settings)
    return request.getfixturevalue(f"{request.param}_corpus")
