"""Test the single-pass build of the analyst history and feature tables."""

import pytest

from spate.operators.skew import HOT_KEY_ROWS_OPTION
from spate.plans.marts.analysts import (
    FEATURE_TABLE,
    build_analyst_table,
    build_analyst_tables,
)
from spate.session import session_options
from spate.sources.tables import SCHEMAS
from tests.support.compare import assert_rows


@pytest.mark.parametrize("hot_key_rows", ["1", "100000"], ids=["sliced", "plain"])
def test_single_pass_build_matches_separate_builds(spark, awkward_dir, hot_key_rows):
    with session_options(spark, {HOT_KEY_ROWS_OPTION: hot_key_rows}):
        single_pass_tables = build_analyst_tables(spark, awkward_dir)
    for name in ("historical_readings", FEATURE_TABLE):
        expected_df = build_analyst_table(spark, awkward_dir, name)
        assert single_pass_tables[name].dtypes == expected_df.dtypes
        assert_rows(single_pass_tables[name], expected_df)
