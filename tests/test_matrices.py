"""Tests for document-term matrix correctness and shuffle size across statement lengths and vocabulary sizes."""

import pytest
from pyspark.sql.functions import arrays_zip

from rostrum.operators import bags, matrices, skew
from rostrum.plans import research, research_sql
from tests.support import assert_rows, run_sql, settings, count_shuffled_bytes, table


@pytest.mark.parametrize(
    "broadcast_bytes, bytes_per_cell", [(skew.MAX_BROADCAST_BYTES, 40), (0, 250)]
)
def test_urls_are_not_shuffled_once_per_word(
    spark, monkeypatch, broadcast_bytes, bytes_per_cell
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    base_row = {
        "file_name": "a",
        "language": "English",
        "text": " ".join(f"w{word}" for word in range(200)),
    }
    statements_df = table(
        spark,
        "statement_rows",
        *(base_row | {"row_id": i, "url": f"{i:0300}"} for i in range(50)),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            count_shuffled_bytes(
                matrices.build_document_term_matrix(statements_df).matrix
            )
            < 50 * 200 * bytes_per_cell
        )


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, 0])
def test_splitting_statements_across_bags_preserves_weights(
    spark, awkward_dir, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(bags, "TEXT_BYTES_PER_BAG", 16)
    _, expected = run_sql(awkward_dir, research_sql.EXPORT_DOCUMENT_TERM_MATRIX)
    assert_rows(research.export_document_term_matrix(spark, awkward_dir), expected)


def test_long_statements_are_split_across_bags(spark, monkeypatch):
    monkeypatch.setattr(bags, "TEXT_BYTES_PER_BAG", 1_000)
    long_rows = [
        {"url": "long", "text": " ".join(f"w{word}" for word in range(1_000))}
    ] * 3
    short_rows = [{"url": "short", "text": text} for text in ("b A", None, "a")] + [
        {"url": "wordless", "text": "..."}
    ]
    bags_df = bags.build_word_bags(
        table(spark, "statement_rows", *long_rows, *short_rows)
    )
    assert_rows(
        bags_df.filter("whole").select("statement.url", "words", "counts"),
        [("short", ["a", "b"], [2, 1])],
    )
    partial_bags = [
        cells
        for (cells,) in bags_df.filter("NOT whole")
        .select(arrays_zip("words", "counts"))
        .collect()
    ]
    assert max(map(len, partial_bags)) < 200
    assert sorted(cell for cells in partial_bags for cell in cells) == sorted(
        (f"w{word}", 3) for word in range(1_000)
    )
