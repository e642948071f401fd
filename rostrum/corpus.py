"""Load statements from a release, filtered by country and language."""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower

from rostrum.operators.catalog import Catalog
from rostrum.schema import DEFAULT_VERSION
from rostrum.sources.countries import default_catalog
from rostrum.sources.mirror import FlatMirror
from rostrum.sources.release_store import ReleaseStore
from rostrum.sources.workspace import materialize

Values = str | Collection[str] | None


class _LoaderCacheKey(NamedTuple):
    """Loader arguments, normalized to ignore case, order and duplicates in the country and language filters."""

    countries: tuple[str, ...]
    languages: tuple[str, ...]
    full: bool
    version: str
    exact_language: bool

    @classmethod
    def of(
        cls,
        country: Values,
        language: Values,
        full: bool,
        version: str,
        exact_language: bool,
    ) -> _LoaderCacheKey:
        if not (country or language or full):
            raise ValueError("Give a country or a language, or set full=True")
        return cls(
            _normalize_values("country", country),
            _normalize_values("language", language),
            full,
            version,
            exact_language,
        )


def _normalize_values(param_name: str, values: Values) -> tuple[str, ...]:
    if values is None:
        return ()
    if isinstance(values, str):
        return (values.lower(),)
    if not isinstance(values, Collection) or not all(
        isinstance(value, str) for value in values
    ):
        raise ValueError(
            f"{param_name} must be a string, a collection of strings or a mapping's keys, not {values!r}"
        )
    return tuple(sorted({value.lower() for value in values}))


class Corpus:
    """A loader for stored releases, backed by a catalog that maps countries to files.

    >>> corpus = Corpus(ReleaseStore(spark, "hdfs:///corpus"))
    >>> corpus.lazy_load(country=["US", "Great Britain", "France"]).groupBy("country").count()
    """

    def __init__(
        self, releases: ReleaseStore | FlatMirror, catalog: Catalog | None = None
    ):
        self.releases = releases
        self.catalog = catalog or default_catalog(releases.spark)
        self._kept: dict[_LoaderCacheKey, DataFrame] = {}

    def country_dictionary(self) -> DataFrame:
        """Return every catalog file with its languages, codes and names."""
        return self.catalog.dictionary()

    def lazy_load(
        self,
        country: Values = None,
        language: Values = None,
        full: bool = False,
        version: str = DEFAULT_VERSION,
        cache: bool = True,
        exact_language: bool = False,
    ) -> DataFrame:
        """Return a lazy scan of the selected country files. No statements are read until an action runs.

        :param country: case-insensitive names, codes or aliases, as a string, a collection, or a mapping's keys.
        :param language: languages, in the same formats. Selects whole files, regardless of each row's language.
            If ``country`` is also set, a file must match both filters.
        :param full: load every file. Countries and languages are still validated but not applied as filters.
        :param version: the release version, matched as an exact string.
        :param cache: reuse the cached result for the same arguments, or cache the new result.
        :param exact_language: also drop rows whose language is not in ``language``.
        :raises ValueError: for a missing filter, an invalid type, an unknown value or version, or no matching file.
        """
        cache_key = _LoaderCacheKey.of(country, language, full, version, exact_language)
        if not cache:
            return self._scan(cache_key)
        if cache_key not in self._kept:
            self._kept[cache_key] = self._scan(cache_key)
        return self._kept[cache_key]

    def load(
        self,
        country: Values = None,
        language: Values = None,
        full: bool = False,
        version: str = DEFAULT_VERSION,
        cache: bool = True,
        exact_language: bool = False,
    ) -> DataFrame:
        """Like :meth:`lazy_load`, but read eagerly and persist the rows on the executors until :meth:`clear_cache`.

        Releases are immutable, so cache entries do not expire. With ``cache=False`` the read is still eager, but the
        rows are materialized in the application's scratch space and are not reused by later calls.
        """
        df = self.lazy_load(country, language, full, version, cache, exact_language)
        if not cache:
            return materialize(df)
        if not df.is_cached:
            df.persist().count()
        return df

    def clear_cache(self) -> None:
        """Unpersist all cached DataFrames and clear the loader cache."""
        for df in self._kept.values():
            if df.is_cached:
                df.unpersist()
        self._kept.clear()

    def _scan(self, cache_key: _LoaderCacheKey) -> DataFrame:
        files = self.catalog.select_files(cache_key.countries, cache_key.languages)
        if cache_key.full:
            return self.releases.read(cache_key.version)
        if not files:
            raise ValueError(
                f"No file matches both the countries {cache_key.countries} and the languages {cache_key.languages}"
            )
        df = self.releases.read(cache_key.version, files)
        if cache_key.exact_language and cache_key.languages:
            return df.filter(
                lower("language").isin(self.catalog.spellings(cache_key.languages))
            )
        return df
