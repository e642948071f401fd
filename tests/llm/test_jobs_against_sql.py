"""Tests that compare jobs with their reference SQL queries, run in DuckDB."""

import pytest

from rostrum.llm import jobs, jobs_sql
from tests.support import assert_rows, run_sql


@pytest.mark.parametrize(
    "name", ["nearest_neighbours", "near_duplicate_components", "archive_pages"]
)
def test_job_matches_reference_sql(spark, sample_dir, name):
    expected_columns, expected_rows = run_sql(
        sample_dir, getattr(jobs_sql, name.upper())
    )
    result_df = getattr(jobs, name)(spark, sample_dir)
    assert result_df.columns == expected_columns and expected_rows
    assert_rows(result_df, expected_rows)
