"""Check that every job with a reference SQL query returns exactly the same result as that query."""

import pytest

from rostrum.cli import discover_jobs
from rostrum.plans import (
    auditing_sql,
    crawling_sql,
    loading_sql,
    publishing_sql,
    releases_sql,
    research_sql,
    scraping_sql,
    streams_sql,
)
from tests.support import assert_rows, get_final_plan, run_sql

SQL_MODULES = (
    auditing_sql,
    crawling_sql,
    loading_sql,
    publishing_sql,
    releases_sql,
    research_sql,
    scraping_sql,
    streams_sql,
)

SQL_BY_JOB = {
    name: sql
    for module in SQL_MODULES
    for name in discover_jobs()
    if (sql := getattr(module, name.upper(), None))
}


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, name):
    columns, expected = run_sql(data_dir, SQL_BY_JOB[name])
    result_df = discover_jobs()[name](spark, data_dir)
    assert expected, "an empty result would prove nothing"
    assert result_df.columns == columns
    assert_rows(result_df, expected)


@pytest.mark.parametrize(
    "name",
    [
        "upsert_release",
        "publish_corrected_release",
        "country_mentions",
        "serve_load_requests",
        "preview_head_and_tail",
    ],
)
@pytest.mark.usefixtures("nothing_is_small")
def test_job_matches_reference_sql_without_broadcasts(spark, awkward_dir, name):
    result_df = discover_jobs()[name](spark, awkward_dir)
    assert "Broadcast" not in get_final_plan(result_df)
    assert_rows(result_df, run_sql(awkward_dir, SQL_BY_JOB[name])[1])
