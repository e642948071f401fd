"""Test the side tables that jobs write alongside their main output, and job behavior on reruns."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import get

from rostrum import Folder, ReleaseStore, SchemaMismatch, css
from rostrum.operators import audits, scraping, statements
from rostrum.plans import loading, publishing, releases, research
from rostrum.plans import scraping as scraping_jobs
from rostrum.resumable import ResumableScrape
from rostrum.sources.tables import read_table, read_version
from tests import awkward_tables
from tests.awkward_tables import SITE_URL
from tests.support import assert_rows, table


@pytest.fixture
def run(spark, awkward_dir, folder):
    """Run a job on the edge-case tables, writing its output to the test's folder."""
    return lambda job, **options: job(
        spark, awkward_dir, output_dir=folder.path, **options
    )


@pytest.fixture
def stored(spark, folder):
    return lambda name: spark.read.parquet((folder / name).path)


def test_unserved_requests_are_recorded_with_reason(run, stored):
    run(loading.serve_load_requests)
    reasons = {
        2: "no_match",
        4: "no_selector",
        5: "bad_country",
        6: "bad_language",
        7: "no_rows",
    }
    reasons |= {8: "bad_country", 9: "no_rows", 10: "no_match"}
    assert_rows(stored("unserved").select("request_id", "reason"), reasons.items())


def test_unreadable_and_empty_listings_are_reported(run, stored):
    run(releases.list_releases)
    problems = dict.fromkeys([2, 3, 4, 9, 10], "unreadable") | {8: "empty"}
    assert_rows(stored("problems").select("listing_id", "problem"), problems.items())


def test_every_delivery_is_either_staged_or_quarantined(run, stored):
    run(publishing.accept_deliveries)
    assert_rows(
        stored("staging").select("delivery_id", get("texts", 0)),
        [(1, "shorter"), (5, "a")],
    )
    assert_rows(
        stored("quarantine").select("delivery_id"),
        [(i,) for i in range(13) if i not in (1, 5)],
    )


def test_publishing_twice_returns_same_manifest(run):
    assert_rows(
        run(publishing.publish_release), run(publishing.publish_release).collect()
    )


def test_extend_release_appends_rows_without_modifying_base_version(spark, run, folder):
    run(publishing.publish_release)
    store = ReleaseStore(spark, (folder / "releases").path)
    base_rows = store.read("1.0.0").collect()
    n_added = run(publishing.extend_release_from_pages).count()

    assert_rows(store.read("1.0.0"), base_rows)
    extended_rows = store.read("1.1.0").collect()
    assert set(base_rows) < set(extended_rows)
    assert (
        len({row.row_id for row in extended_rows})
        == len(extended_rows)
        == len(base_rows) + n_added
    )
    numbered_df = statements.with_paragraph_numbers(store.read("1.1.0"))
    assert_rows(
        store.read("1.1.0", extra_columns={"para_no": "int"}), numbered_df.collect()
    )
    failures = {
        "bad": "misaligned",
        "odd": "missing_field",
        "own": "missing_field",
        "empty": "empty_page",
    }
    failures |= {"down": "fetch_failed", "nowhere": "not_fetched"}
    expected = [(SITE_URL + name, status) for name, status in failures.items()]
    assert_rows(store.side_table("1.1.0", "rescrape").select("url", "status"), expected)


def test_upserting_same_deliveries_is_idempotent(spark, run, folder):
    store = ReleaseStore(spark, (folder / "releases").path)
    first_run_rows = run(publishing.upsert_release).collect()
    reasons = {3: "failed", 4: "misaligned", 7: "no_url", 9: "unknown_file"}
    reasons |= {10: "empty_field", 11: "empty_field", 12: "failed"}
    assert_rows(
        store.side_table("1.1.0", "quarantine").select("delivery_id", "reason"),
        reasons.items(),
    )
    with pytest.raises(FileExistsError):
        run(publishing.upsert_release)

    assert run(
        publishing.upsert_release, base_version="1.1.0", version="1.2.0"
    ).count() == len(first_run_rows)
    assert audits.find_changed_statements(
        store.read("1.1.0"), store.read("1.2.0")
    ).isEmpty()


@pytest.mark.parametrize(
    "job", [publishing.upsert_release, publishing.extend_release_from_pages]
)
def test_interrupted_publish_commits_no_version_and_can_be_retried(
    spark, awkward_dir, run, folder, job
):
    with patch.object(
        ReleaseStore, "publish", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        run(job)
    assert ReleaseStore(spark, (folder / "releases").path).versions() == []
    assert_rows(run(job), job(spark, awkward_dir).collect())


@pytest.mark.parametrize(
    "job, log, side_table, n_rows",
    [
        (publishing.upsert_release, "scrape_deliveries", "quarantine", 7),
        (publishing.extend_release_from_pages, "link_queue", "rescrape", 6),
    ],
)
def test_side_tables_include_rows_added_after_interrupted_run(
    spark, tmp_path, folder, job, log, side_table, n_rows
):
    full_tables = awkward_tables.build_tables()
    awkward_tables.write(tmp_path, full_tables | {log: full_tables[log][:4]})
    original_move_to = Folder.move_to

    def interrupt_final_move(source, target):
        if target.name == "1.1.0":
            raise InterruptedError
        original_move_to(source, target)

    with patch.object(Folder, "move_to", interrupt_final_move), pytest.raises(
        InterruptedError
    ):
        job(spark, str(tmp_path), folder.path)
    awkward_tables.write(tmp_path, full_tables)
    job(spark, str(tmp_path), folder.path)
    assert (
        ReleaseStore(spark, (folder / "releases").path)
        .side_table("1.1.0", side_table)
        .count()
        == n_rows
    )


def test_release_correction_logs_every_change_and_is_idempotent(spark, run, folder):
    run(publishing.publish_release)
    store = ReleaseStore(spark, (folder / "releases").path)
    base_rows_by_id = {row.row_id: row for row in store.read("1.0.0").collect()}
    changes = [
        (
            row.row_id,
            column,
            *(
                None if value is None else str(value)
                for value in (old_value, row[column])
            ),
        )
        for row in run(publishing.publish_corrected_release).collect()
        for column, old_value in base_rows_by_id[row.row_id].asDict().items()
        if row[column] != old_value
    ]
    assert changes
    assert_rows(store.side_table("1.0.1", "changes"), changes)
    assert_rows(store.read("1.0.0"), base_rows_by_id.values())
    run(publishing.publish_corrected_release, base_version="1.0.1", version="1.0.2")
    assert store.side_table("1.0.2", "changes").isEmpty()


def test_upsert_supports_base_release_without_paragraph_numbers(
    spark, awkward_dir, run, folder
):
    ReleaseStore(spark, (folder / "releases").path).publish(
        read_version(spark, awkward_dir), "1.0.0"
    )
    assert_rows(
        run(publishing.upsert_release),
        publishing.upsert_release(spark, awkward_dir).collect(),
    )


def test_term_matrix_export_partitions_by_language_and_lists_statements_without_terms(
    spark, awkward_dir, run, stored
):
    matrix_df = run(research.export_document_term_matrix)
    english_df = stored("document_terms/matrix/language=english")
    assert 0 < english_df.count() == matrix_df.filter("language = 'english'").count()
    doc_frequency_df = matrix_df.groupBy("language", "term_no", "word").count()
    assert_rows(
        stored("document_terms/vocabulary").drop("idf"), doc_frequency_df.collect()
    )
    all_statements_df = (
        read_version(spark, awkward_dir).select("file_name", "url").dropna().distinct()
    )
    assert_rows(
        stored("document_terms/statements").select("file_name", "url"),
        all_statements_df.collect(),
    )


def test_static_scraper_writes_records_failures_and_permissions(run, stored):
    records = run(scraping_jobs.scrape_static_sites).collect()
    assert_rows(stored("records"), records)
    failures = [
        (f"{SITE_URL}bad", "misaligned"),
        (f"{SITE_URL}nowhere", "not_fetched"),
        (f"{SITE_URL}odd", "missing_field"),
    ]
    assert_rows(
        stored("rescrape").filter("site_id = 1").select("url", "status"), failures
    )
    permissions_df = (
        stored("permissions")
        .filter("site_id IN (1, 2, 5)")
        .select("site_id", "allowed", "crawl_delay")
    )
    assert_rows(permissions_df, [(1, True, 2.5), (2, True, 5.0), (5, None, None)])


def test_rescrape_list_can_be_used_as_link_queue(spark, awkward_dir, run, stored):
    failed_rows = run(scraping_jobs.rescrape_list).select("queue_id").collect()
    retry_failures_df = scraping.find_failed_entries(
        stored("rescrape"), read_table(spark, awkward_dir, "fetched_pages")
    )
    assert_rows(retry_failures_df.select("queue_id"), failed_rows)


def test_resuming_completed_scrape_is_idempotent(run, folder):
    progress = run(scraping_jobs.resume_scrape).collect()
    records = ResumableScrape(folder).records().collect()
    assert {row.done_in for row in progress} == {1, 2, None}
    assert_rows(run(scraping_jobs.resume_scrape), progress)
    assert_rows(ResumableScrape(folder).records(), records)


def test_sites_with_unsupported_selectors_are_reported(run, stored):
    run(scraping_jobs.scrape_with_site_rules)
    assert_rows(stored("unsupported_selectors"), [(4, "text", "p:first-child")])


def test_captures_with_mismatched_column_lengths_are_reported(run, stored):
    run(scraping_jobs.extract_table_rows)
    assert_rows(stored("refused"), [(1, 3, 2, 1), (2, 3, 2, 1), (7, 2, 1, 0)])
    run(scraping_jobs.scrape_paged_tables)
    assert_rows(stored("set_aside"), [(2, 3, 2, 1)])


def test_unsupported_selector_is_rejected_before_reading_pages(spark):
    with pytest.raises(ValueError, match="Unsupported css"):
        scraping_jobs.extract_paragraphs(spark, "no/such/folder", selector="p + p")
    with pytest.raises(ValueError, match="Unsupported xpath"):
        scraping_jobs.extract_titles_by_path(spark, "no/such/folder", path="//p/text()")


def test_fields_and_selectors_are_configurable(spark, awkward_dir):
    fields = {"heading": css("#story h2"), "style": css("p.x", "class")}
    records_df = scraping_jobs.scrape_records(spark, awkward_dir, fields)
    assert_rows(
        records_df.select("record_no", "heading", "style").distinct(),
        [(1, "Own", "x"), (2, "Own", "x")],
    )


def test_country_code_lookup_rejects_duplicate_countries(spark):
    codes_df = table(
        spark,
        "country_codes",
        {"country": "Velmora", "vdem": 1},
        {"country": "Velmora", "vdem": 2},
    )
    with pytest.raises(ValueError, match="Velmora"):
        statements.with_country_codes(codes_df.select("country"), codes_df)


def test_conform_to_schema_rejects_wrong_column_type(spark):
    with pytest.raises(SchemaMismatch, match="'text'"):
        statements.conform_to_schema(spark.range(1).toDF("text"))
