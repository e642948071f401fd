"""Test the corpus loader using the built-in catalog of real countries and synthetic statements."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from rostrum import Corpus, FlatMirror, ReleaseStore
from rostrum.plans.loading import load_cached_selection
from rostrum.schema import PUBLISHED_COLUMNS
from tests.support import assert_rows, table

FILES = [
    ("united_states_of_america", "English"),
    ("united_kingdom", "English"),
    ("russia", "English"),
    ("india", "English"),
    ("india", "Hindi"),
    ("india", None),
    ("france", "French"),
    ("brazil", "Portuguese"),
    ("uncatalogued", "English"),
]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    rows = [
        dict(row_id=i, file_name=file, language=language, text="x")
        for i, (file, language) in enumerate(FILES)
    ]
    store = ReleaseStore(spark, str(tmp_path_factory.mktemp("store")))
    store.publish(table(spark, "statement_rows", *rows), "1.0.0")
    store.publish(table(spark, "statement_rows", rows[0]), "1.10")
    return store


@pytest.fixture
def corpus(store):
    corpus = Corpus(store)
    yield corpus
    corpus.clear_cache()


def ids(df):
    return sorted(row.row_id for row in df.collect())


def test_dictionary_lists_every_row_and_alias_in_lower_case(corpus):
    rows = corpus.country_dictionary().collect()
    assert (len(rows), len(set(rows))) == (53, 51)
    assert [len(set(column)) for column in zip(*rows)] == [42, 22, 46, 46]
    assert ("united_kingdom", "english", "uk", "united kingdom") in rows
    assert ("united_kingdom", "english", "gbr", "great britain") in rows


@pytest.mark.parametrize(
    "arguments, expected",
    [
        ({"country": "United States"}, [0]),
        ({"country": ["United States", "United Kingdom"]}, [0, 1]),
        (
            {"country": {"usa", "US", "united states of america", "Great Britain"}},
            [0, 1],
        ),
        ({"country": {"FR": "the values are ignored"}}, [6]),
        ({"country": "Russia"}, [2]),
        ({"country": "Japan"}, []),
        ({"language": "English"}, [0, 1, 2, 3, 4, 5]),
        ({"language": "hindi", "country": []}, [3, 4, 5]),
        ({"language": "hindi", "exact_language": True}, [4]),
        ({"language": "Portuguese"}, [7]),
        ({"language": "Portugese", "exact_language": True}, [7]),
        ({"country": ("IND", "France"), "language": ["Hindi", "German"]}, [3, 4, 5]),
        ({"full": True}, list(range(9))),
        ({"full": True, "country": "France", "language": "German"}, list(range(9))),
        ({"country": ["US", "UK"], "version": "1.10"}, [0]),
    ],
)
def test_lazy_load_returns_selected_rows(corpus, arguments, expected):
    assert ids(corpus.lazy_load(**arguments)) == expected


@pytest.mark.parametrize(
    "arguments, message",
    [
        ({}, "Give a country"),
        ({"country": [], "language": ""}, "Give a country"),
        ({"country": 5}, "country must be"),
        ({"language": ["English", None]}, "language must be"),
        ({"country": ["Atlantis", "France", " France"]}, r"\[' france', 'atlantis'\]"),
        ({"country": "", "language": "English"}, "Unknown country"),
        ({"country": "English"}, "Unknown country"),
        ({"country": "Atlantis", "language": "Klingon"}, "Unknown country"),
        ({"language": "Klingon", "full": True}, "Unknown language"),
        ({"country": "France", "language": "German"}, "No file matches"),
        ({"country": "France", "version": "1.1"}, r"present are \['1.0.0', '1.10'\]"),
    ],
)
def test_load_rejects_invalid_arguments(corpus, arguments, message):
    with pytest.raises(ValueError, match=message):
        corpus.load(**arguments)


def test_reads_only_selected_files(corpus):
    (path,) = corpus.lazy_load(country="France").inputFiles()
    assert "/1.0.0/file_name=france/" in path


def test_eager_load_stays_cached_until_cache_is_cleared(corpus):
    assert not corpus.load(country="India", cache=False).storageLevel.useMemory
    df = corpus.load(country=["India", "France"])
    assert df.storageLevel.useMemory
    assert corpus.load(country=["FRANCE", "india", "India"]) is df
    corpus.clear_cache()
    assert not df.storageLevel.useMemory


def test_cache_flag_does_not_affect_summary(spark, sample_dir):
    cached = load_cached_selection(spark, sample_dir).collect()
    assert_rows(load_cached_selection(spark, sample_dir, cache=False), cached)


def test_eager_load_fails_fast_on_corrupt_file_even_without_cache(
    spark, store, tmp_path
):
    asset = tmp_path / "1.0.0" / "india.parquet"
    asset.parent.mkdir()
    pq.write_table(store.read("1.0.0").select(*PUBLISHED_COLUMNS).toArrow(), asset)
    # Deliberately corrupt the first Parquet page, leaving the footer intact.
    asset.write_bytes(b"PAR1" + b"\xff" * 30 + asset.read_bytes()[34:])
    corpus = Corpus(FlatMirror(spark, str(tmp_path)))
    corpus.lazy_load(country="India", cache=False)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        corpus.load(country="India", cache=False)


def test_flat_mirror_loads_like_release_store(spark, store, tmp_path):
    df = store.read("1.0.0")
    df.select(*PUBLISHED_COLUMNS).write.parquet(
        str(tmp_path / "1.0.0" / "everything.parquet")
    )
    for name in ("india", "france"):
        country_df = df.filter(col("file_name") == name).select(*PUBLISHED_COLUMNS)
        country_df.write.parquet(str(tmp_path / "1.0.0" / f"{name}.parquet"))
    corpus = Corpus(FlatMirror(spark, str(tmp_path), full_file="everything"))
    assert corpus.lazy_load(country=["IND", "India", "Japan"]).count() == 3
    assert corpus.lazy_load(country="Japan").count() == 0
    assert corpus.lazy_load(full=True).count() == len(FILES)
