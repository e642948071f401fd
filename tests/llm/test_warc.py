"""WARC round-trip tests on synthetic pages, some of which deliberately mimic or corrupt records."""

import gzip
import hashlib
import tracemalloc
import zlib
from pathlib import Path

import pyarrow as pa
import pytest

from rostrum.llm import warc, warc_records
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns
from tests.support import assert_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(page_id, block, compress=False):
    return warc_records.format_record(
        {"WARC-Type": "resource", "Page-ID": page_id}, block, compress
    )


def write_files(folder, **contents):
    Path(folder.path).mkdir()
    for name, content in contents.items():
        (Path(folder.path) / name.replace("_", ".")).write_bytes(content)


@pytest.mark.parametrize("compress", [False, True])
def test_payloads_round_trip_across_splits_with_embedded_records(
    spark, folder, compress
):
    embedded = b"".join(
        record(900 + i, generate_prose(40, i).encode()) for i in range(60)
    ).decode()
    texts = [
        *EDGE_CASE_TEXTS,
        embedded,
        "\r\n\r\nWARC/1.1\r\n",
        "WARC/1.0\r\nContent-Length: 5\r\n\r\n",
        generate_prose(9000, 0),
    ]
    rows = [
        (page_id, f"https://site.example/{page_id}", text)
        for page_id, text in enumerate(texts)
    ]
    assert warc.write_archives(
        spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(2), folder, compress=compress
    ) == len(rows)
    records_df = warc.read_archives(folder, split_bytes=4000).select(
        "page_id", "url", "payload", "payload_digest"
    )
    payloads = [(page_id, url, (text or "").encode()) for page_id, url, text in rows]
    assert_rows(
        records_df, [(*row, hashlib.sha1(row[2]).hexdigest()) for row in payloads]
    )


def test_embedded_record_is_rejected_even_when_followed_by_valid_record(spark, folder):
    embedded_record = record(666, b"x" * 150)[:-4]
    stored_member = gzip.compress(
        record(4, record(667, b"y", compress=True)), compresslevel=0
    )
    write_files(
        folder,
        plain_warc=record(1, b"-" * 130 + embedded_record)
        + record(2, b"")
        + record(3, embedded_record),
        packed_warc_gz=stored_member + record(5, b"z", compress=True),
    )
    for split_bytes in (150, 10**6):
        assert_rows(
            warc.read_archives(folder, split_bytes).select("page_id"),
            [(1,), (2,), (3,), (4,), (5,)],
        )


def test_large_duplicate_payloads_become_revisit_records_referencing_max_page_id(
    spark, folder
):
    large_html = "é" * 500
    small_html = "x" * 999
    same_id_html = "t" * 2000
    rows = [
        (1, large_html),
        (9, large_html),
        (4, large_html),
        (None, large_html),
        (2, small_html),
        (3, small_html),
        (5, same_id_html),
        (5, same_id_html),
        (6, None),
    ]
    pages = spark.createDataFrame(
        [(page_id, "u", html) for page_id, html in rows], PAGES_SCHEMA
    )
    warc.write_archives(with_conflicting_columns(pages), folder)
    records_df = warc.read_archives(folder)
    expected = [(page_id, "revisit", 9, 1000, True) for page_id in (1, 4, None)]
    sizes = [(9, 1000), (2, 999), (3, 999), (5, 2000), (5, 2000), (6, 0)]
    expected += [(page_id, "response", None, size, False) for page_id, size in sizes]
    columns = [
        "page_id",
        "record_type",
        "refers_to_page_id",
        "payload_bytes",
        records_df.payload.isNull(),
    ]
    assert_rows(records_df.select(*columns), expected)
    assert {row.refers_to for row in records_df.collect()} == {
        None,
        records_df.filter("page_id = 9").first().record_id,
    }


def test_urls_are_escaped_to_prevent_header_injection(spark, folder):
    long_url = "https://site.example/" + "é" * 20_000
    rows = [
        (1, "a b\r\nContent-Length: 0\r\n\r\n", "one"),
        (2, None, "two"),
        (3, long_url, "three"),
    ]
    warc.write_archives(spark.createDataFrame(rows, PAGES_SCHEMA), folder)
    expected = [
        ("a%20b%0D%0AContent-Length:%200%0D%0A%0D%0A", b"one"),
        ("about:blank", b"two"),
        (long_url, b"three"),
    ]
    assert_rows(warc.read_archives(folder).select("url", "payload"), expected)


def test_corrupt_records_are_reported_with_their_offset(spark, folder):
    first_record = record(1, b"a" * 100)
    write_files(
        folder,
        cut_warc=first_record + record(2, b"b" * 100)[:-20],
        junk_warc=b"junk" + first_record,
        empty_warc=b"",
    )
    for split_bytes in (100, 10**6):
        records_df = warc.read_archives(folder, split_bytes).select(
            "page_id", "record_type", "offset"
        )
        assert_rows(
            records_df,
            [
                (1, "resource", 0),
                (None, "damaged", len(first_record)),
                (None, "damaged", 0),
            ],
        )


def test_empty_input_writes_empty_folder_that_is_never_overwritten(spark, folder):
    assert warc.write_archives(spark.createDataFrame([], PAGES_SCHEMA), folder) == 0
    assert warc.read_archives(folder).count() == 0
    with pytest.raises(FileExistsError):
        warc.write_archives(spark.createDataFrame([], PAGES_SCHEMA), folder)


def test_non_warc_gzip_member_is_not_fully_decompressed():
    # Simulate a gzipped download that expands to 200 MB of zeros.
    compressor = zlib.compressobj(1, wbits=31)
    download = (
        b"".join(compressor.compress(bytes(10**6)) for _ in range(200))
        + compressor.flush()
    )
    first_record = warc_records.format_record(
        {"WARC-Type": "resource"}, b"small", compress=True
    )
    archive = warc_records.Archive(pa.BufferReader(first_record + download))
    tracemalloc.start()
    try:
        candidates = list(archive.candidates(0, len(first_record + download)))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert candidates == [(0, len(first_record))] and peak_bytes < 50 * 10**6
