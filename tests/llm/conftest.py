"""Fixtures for the corpus operators."""

import pyarrow.parquet as pq
import pytest

from leadloom.sources.tables import table_path


@pytest.fixture(scope="session")
def sample(data_dir):
    """Return a function that reads a sample table as a list of dicts."""
    return lambda name: pq.read_table(table_path(data_dir, name)).to_pylist()
