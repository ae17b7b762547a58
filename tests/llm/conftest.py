"""Corpus directory fixtures used to test every query."""

import os

import pytest

from tests.llm.corpora import make_edge_case_rows, generate_text, write_corpus


@pytest.fixture(scope="session")
def small_corpus(test_data_dir):
    return os.path.join(test_data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    benchmark_items = [
        (1, " ".join(generate_text(7, 264, "de").split()[20:50])),
        (2, None),
        (3, ""),
        (None, "One two."),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), make_edge_case_rows(), benchmark_items
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.fixture(params=["small", "odd", "empty"])
def any_corpus(request):
    return request.getfixturevalue(f"{request.param}_corpus")
