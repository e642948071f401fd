"""Check that only JSON objects are parsed as releases and assets, using synthetic listings with object-like strings."""

import json

from rostrum import default_catalog
from rostrum.operators import listings
from tests.support import assert_rows, timestamp_at, table


def test_ignores_strings_that_look_like_json_objects(spark):
    encoded_object = json.dumps({"id": 9, "name": "decoy", "tag_name": "v1"})
    release = {
        "id": 1,
        "name": '{"x": "y"}',
        "body": 'a", "{b',
        "tag_name": "v1",
        "assets": [encoded_object, {"name": "a"}],
    }
    releases_json = (
        json.dumps([encoded_object, release, "{", "\n" + encoded_object, [release]])[
            :-1
        ]
        + r', "{}"]'
    )
    poll = {
        "repo": "a/b",
        "fetched_at": timestamp_at(),
        "latest_json": json.dumps(encoded_object),
    }
    polls_df = table(
        spark,
        "release_listings",
        poll | {"listing_id": 1, "releases_json": releases_json},
        poll | {"listing_id": 0, "releases_json": json.dumps([encoded_object])},
    )

    flattened_df = listings.flatten_releases(polls_df).select(
        "release_no", "release_name", "release_body", "latest", "n_assets"
    )
    assert_rows(flattened_df, [(2, release["name"], release["body"], False, 2)])
    assert_rows(
        listings.find_listing_problems(polls_df).select("listing_id", "problem"),
        [(0, "empty")],
    )
    assert_rows(listings.get_latest_releases(polls_df).select("n_releases"), [(1,)])
    assert_rows(
        listings.compute_release_lifetimes(polls_df).select("release_id"), [(1,)]
    )
    assert_rows(listings.get_listed_versions(polls_df, "a/b"), [(release["name"],)])
    assert_rows(
        listings.check_assets(polls_df, default_catalog(spark)).select("n_unexpected"),
        [(1,)],
    )
