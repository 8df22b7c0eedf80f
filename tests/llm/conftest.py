import os
from pathlib import Path

import pytest

from tests.llm.corpus import make_edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail("set TOKENIZER_DIR to the folder that holds the vocabulary files")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    """Write small edge-case corpus tables with nulls, duplicates, and empty and very long texts."""
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), **make_edge_case_tables()
    )


@pytest.fixture(params=["small_dir", "odd_corpus_dir"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)
