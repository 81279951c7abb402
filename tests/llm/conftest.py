"""Fixtures specific to the corpus operator tests."""

import os
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from starsift.llm.token_store import TOKENIZER_FILE
from tests.plans import get_physical_plan


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture
def stored_plans():
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans
