"""Test that the conflict audit cheaply filters out consistent statements without missing conflicts."""

from datetime import date

import pytest

from rostrum.operators import audits, bloom
from tests.support import assert_rows, count_shuffled_bytes, table


def statements(spark, n_statements):
    """Build a DataFrame with two rows per statement. Every 100th statement has conflicting titles."""
    return spark.range(2 * n_statements, numPartitions=4).selectExpr(
        "'1.0.0' AS version",
        "'velmora' AS file_name",
        "string(id div 2) AS url",
        "DATE '2020-05-01' AS date",
        "if(id % 200 = 0, 'Draft', 'Address') AS title",
        "'President' AS executive",
        "'speech' AS type",
        "2020 AS year_of_statement",
    )


def test_prefiltering_consistent_statements_reduces_shuffle_size(spark):
    df = statements(spark, 10_000)
    assert (
        count_shuffled_bytes(audits.find_conflicts(df))
        < count_shuffled_bytes(df.repartition("url")) / 5
    )


@pytest.mark.parametrize("max_blocks", [1, bloom.MAX_BLOCKS])
def test_bloom_filter_size_does_not_affect_results(spark, monkeypatch, max_blocks):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", max_blocks)
    expected = [
        ("1.0.0", "velmora", str(url), "title", 2) for url in range(0, 50_000, 100)
    ]
    assert_rows(audits.find_conflicts(statements(spark, 50_000)), expected)


def test_nulls_duplicates_and_other_versions_do_not_cause_or_mask_conflicts(spark):
    def make_row(url, **overrides):
        return {"row_id": 1, "version": "1", "file_name": "a", "url": url, **overrides}

    day = date(2020, 5, 1)
    df = table(
        spark,
        "statement_rows",
        *(make_row(None, title=title) for title in "xy"),
        *(
            make_row("copies", title="x", date=day, year_of_statement=2020)
            for _ in range(2)
        ),
        *(make_row("gap", title=title) for title in ("x", None)),
        *(make_row("versions", version=version, title=version) for version in "12"),
        *(make_row("titles", title=title) for title in ("x", "X", "", None, "x")),
        make_row("shifted", title="x", executive="y"),
        make_row("shifted", executive="x", type="y"),
        *(make_row("no year", date=day) for _ in range(3)),
        make_row("no date", year_of_statement=2020),
        *(make_row("shared", file_name=name) for name in "ab"),
        *(make_row("no file", file_name=name) for name in ("a", None)),
        *(
            make_row("no version", version=None, type=statement_type)
            for statement_type in "xy"
        ),
    )
    expected = [
        ("1", "a", "titles", "title", 3),
        ("1", "a", "shifted", "executive", 2),
        ("1", "a", "no year", "year", 3),
        ("1", "a", "no date", "year", 1),
        ("1", "a", "shared", "shared_url", 2),
        ("1", "b", "shared", "shared_url", 2),
        (None, "a", "no version", "type", 2),
    ]
    assert_rows(audits.find_conflicts(df), expected)
    assert audits.find_conflicts(df.filter("url = 'copies'")).isEmpty()
    assert audits.find_conflicts(df.limit(0)).isEmpty()
