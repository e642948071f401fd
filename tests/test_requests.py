"""Test synthetic load requests against the built-in catalog."""

from rostrum import default_catalog
from rostrum.operators.requests import match_catalog_files, suggest_corrections
from rostrum.sources.countries import COUNTRY_FILES, LISTED_ALIASES
from tests.support import assert_rows, table


def test_suggests_corrections_within_edit_distance_one(spark):
    corrections = {
        "frace": "france",
        "francee": "france",
        "trance": "france",
        " fr\t": "fr",
        "chil😀": "chile",
    }
    unmatched = dict.fromkeys(["frnace", "usb", "", "english", "x" * 200_000])
    request = {
        "request_id": 1,
        "countries": [*corrections, *unmatched, "France", None],
        "languages": ["Germn"],
    }
    requests_df = table(
        spark,
        "load_requests",
        request,
        request,
        {"request_id": 2, "languages": ["GERMN"]},
    )
    expected = [
        ("country", value, 1, suggestion)
        for value, suggestion in (corrections | unmatched).items()
    ]
    assert_rows(
        suggest_corrections(requests_df, default_catalog(spark)),
        [*expected, ("language", "germn", 2, "german")],
    )


def test_each_country_name_code_and_alias_matches_only_its_file(spark):
    entries = (line.split(",") for line in COUNTRY_FILES.splitlines())
    cases = [
        (value, file)
        for file, _, *values in entries
        for value in values + LISTED_ALIASES.get(file, [])
    ]
    requests = (
        {"request_id": request_id, "countries": [value.swapcase()]}
        for request_id, (value, _) in enumerate(cases)
    )
    matched_df = match_catalog_files(
        table(spark, "load_requests", *requests), default_catalog(spark)
    )
    assert_rows(
        matched_df.select("request_id", "file_name"),
        enumerate(file for _, file in cases),
    )
