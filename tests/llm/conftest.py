import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_rows(data_dir):
    """Return the (doc_id, text) rows of the smallest sample corpus."""
    table = pq.read_table(data_dir / "sf0.001" / "documents.parquet").to_pydict()
    return list(zip(table["doc_id"], table["text"], strict=True))
