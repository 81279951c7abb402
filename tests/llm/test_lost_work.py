"""Tests that corpus jobs return the same rows after losing shuffle output, as on executor failure."""

import os

import pytest

from starsift.llm import substrings, token_store
from tests.compare import assert_same_rows
from tests.test_lost_work import losing_map_outputs


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "query", [substrings.document_remainders, token_store.document_tokens]
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, query):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    expected = query(spark, data_dir).collect()
    with losing_map_outputs(spark) as injected_failures:
        assert_same_rows(query(spark, data_dir), expected)
    assert injected_failures
