"""Check physical plans for properties that affect performance on a cluster."""

import re

import pytest

from rostrum.cli import discover_jobs
from rostrum.operators.pages import prefilter_fetches
from rostrum.operators.scraping import scrape_urls
from rostrum.operators.statements import upsert_statements
from rostrum.plans.inputs import get_temp_release_store
from rostrum.sources.tables import read_table
from tests.support import assert_rows, get_final_plan, settings


@pytest.fixture
def plan(spark, sample_dir):
    return lambda name: get_final_plan(discover_jobs()[name](spark, sample_dir))


def count_shuffles(plan):
    return len(re.findall(r"- Exchange hashpartitioning", plan))


@pytest.mark.parametrize(
    "name",
    [
        "extract_paragraphs",
        "extract_titles_by_path",
        "scrape_records",
        "scrape_outcomes",
        "scrape_with_site_rules",
        "harvest_links",
        "resolve_page_links",
        "selector_drift",
        "collect_page_lists",
        "paged_list_audit",
    ],
)
def test_pages_are_parsed_in_a_single_python_step(plan, name):
    assert plan(name).count("EvalPython") == 1


@pytest.mark.parametrize(
    "name", ["load_by_country", "keyword_in_context", "extract_paragraphs"]
)
def test_scan_jobs_do_not_shuffle(plan, name):
    assert count_shuffles(plan(name)) == 0


@pytest.mark.parametrize(
    "name",
    ["unreleased_links", "approx_frequent_words", "assemble_records", "trial_batch"],
)
def test_jobs_shuffle_exactly_once(plan, name):
    assert count_shuffles(plan(name)) == 1


def test_selective_load_prunes_partitions_and_columns(plan):
    coverage_plan = plan("country_year_coverage")
    assert re.search(r"PartitionFilters: \[[^\]]*file_name", coverage_plan)
    assert (
        "ReadSchema: struct<country:string,url:string,text:string,date:date>"
        in coverage_plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "crawl_delay_breaches",
        "pagination_cutoff",
        "statement_conflicts",
        "coverage_gaps",
        "fill_missing_executives",
    ],
)
def test_metadata_jobs_prune_text_and_html_columns(plan, name):
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan(name))
    assert scans and not any(re.search(r"\b(text|html)#", columns) for columns in scans)


@pytest.mark.parametrize(
    "name",
    [
        "robots_policy",
        "country_mentions",
        "catalog_release_audit",
        "release_asset_check",
        "validate_load_requests",
    ],
)
def test_lookups_use_equi_joins_without_python_udfs(plan, name):
    assert not re.search("Cartesian|NestedLoop|Python", plan(name))


def test_preview_pushes_down_row_filters(plan):
    preview_plan = plan("preview_head_and_tail")
    assert count_shuffles(preview_plan) == 0
    assert re.search(r"PushedFilters: \[(IsNotNull\(row_id\), )?Or\(", preview_plan)


def test_pages_are_not_shuffled_when_fetch_log_is_bucketed_by_url(
    spark, sample_dir, folder
):
    queue_df, fetches_df = (
        read_table(spark, sample_dir, name) for name in ("link_queue", "fetched_pages")
    )
    fetches_df.write.bucketBy(8, "url").saveAsTable(
        "bucketed_fetches", path=folder.path
    )
    urls_df = queue_df.select("url").distinct()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        unbucketed_df = scrape_urls(urls_df, fetches_df)
        bucketed_df = scrape_urls(urls_df, spark.table("bucketed_fetches"))
        assert (
            count_shuffles(get_final_plan(unbucketed_df)),
            count_shuffles(get_final_plan(bucketed_df)),
        ) == (2, 1)
    assert_rows(bucketed_df, unbucketed_df.collect())


@pytest.mark.usefixtures("nothing_is_small")
def test_unrequested_and_superseded_pages_are_filtered_before_first_shuffle(spark):
    fetches_df = spark.range(30_000).selectExpr(
        "id AS fetch_id",
        "concat('u', if(id % 3 = 0, 0, id)) AS url",
        "timestamp_seconds(id) AS fetched_at",
        "if(id < 20000, 200, 500) AS status",
        "'page' AS html",
    )
    filtered_df = prefilter_fetches(
        fetches_df, spark.range(3_000).selectExpr("concat('u', id) AS url")
    )
    assert count_shuffles(get_final_plan(filtered_df)) == 0
    actual_ids = {row.fetch_id for row in filtered_df.collect()}
    required_ids = {19_998, *(i for i in range(3_000) if i % 3)}
    assert required_ids <= actual_ids and len(actual_ids - required_ids) < 100


def test_upsert_does_not_shuffle_text_of_unchanged_rows(spark, sample_dir, plan):
    release_df = get_temp_release_store(spark, sample_dir).read(
        "1.0.0", extra_columns={"para_no": "int"}
    )
    assert release_df.filter("para_no IS NULL").isEmpty()
    merged_df = upsert_statements(
        release_df,
        spark.createDataFrame(
            release_df.dropna(subset="url").take(3), release_df.schema
        ),
    )
    assert (
        count_shuffles(
            get_final_plan(merged_df.filter("origin = 'kept'")).partition("FileScan")[0]
        )
        == 0
    )
    assert count_shuffles(plan("upsert_release")) == 0


def test_expanded_page_ranges_are_never_broadcast(plan):
    assert "Broadcast" not in plan("harvest_links")


@pytest.mark.parametrize(
    "name",
    ["harvest_links", "scrape_records", "scrape_outcomes", "scrape_with_site_rules"],
)
def test_fetches_are_deduplicated_before_pages_are_shuffled(plan, name):
    assert re.search(
        r"Exchange hashpartitioning\(url.*\n.*Aggregate\(.*partial_max.*html",
        plan(name),
    )
