import pytest

from tests.llm.corpora import write_corpus_dir, make_edge_case_rows, read_table_rows


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def mixed_rows(data_root) -> list[tuple]:
    """Return the smallest sample corpus combined with the edge-case rows."""
    sample = read_table_rows(data_root / "sf0.001", "documents", "doc_id", "text")
    return [(doc_id + 100, text) for doc_id, text in sample] + make_edge_case_rows()


@pytest.fixture(scope="session")
def mixed_dir(tmp_path_factory, mixed_rows) -> str:
    return write_corpus_dir(tmp_path_factory.mktemp("mixed"), mixed_rows)


@pytest.fixture(scope="session")
def no_documents(tmp_path_factory) -> str:
    return write_corpus_dir(tmp_path_factory.mktemp("no_documents"), [])
