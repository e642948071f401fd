"""Catalog of country files, with lookups by country name, country code and language."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    concat,
    explode,
    inline,
    length,
    lit,
    lower,
    struct,
    transform,
    when,
)

from rostrum.functions.lists import drop_nulls


def normalize_keys(entries: DataFrame) -> DataFrame:
    """Lowercase the language, code and name of catalog rows for case-insensitive lookups."""
    return entries.withColumns(
        {name: lower(name) for name in ("language", "abbr", "name_in_dataset")}
    )


def _is_code(alias: Column) -> Column:
    return length(alias) == 2


def expand_aliases(entries: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add a copy of each catalog row per file alias. Two-character aliases replace the code, others the name."""
    # The leading null preserves the original row.
    variants = explode(array_prepend(drop_nulls("aliases"), None))
    alias = col("alias")
    return (
        entries.join(aliases, "file_name", "left")
        .withColumn("alias", variants)
        .select(
            "file_name",
            "language",
            when(_is_code(alias), alias).otherwise(col("abbr")).alias("abbr"),
            when(~_is_code(alias), alias)
            .otherwise(col("name_in_dataset"))
            .alias("name_in_dataset"),
        )
    )


def asset_path(base_path: str, version: Column, file_name: Column) -> Column:
    """Build the distribution path of a release's Parquet file."""
    return concat(lit(f"{base_path}/"), version, lit("/"), file_name, lit(".parquet"))


@dataclass(frozen=True)
class Catalog:
    """A DataFrame-backed catalog of any size.

    ``entries`` has ``file_name``, ``language``, ``abbr`` and ``name_in_dataset``, with one or more rows per file.
    ``aliases`` has one ``aliases`` array per ``file_name``. Lookups also accept ``unlisted_aliases`` and
    ``respellings`` (alternative spellings of lowercase languages), which are omitted from ``dictionary()``.
    """

    entries: DataFrame
    aliases: DataFrame
    unlisted_aliases: DataFrame | None = None
    respellings: Mapping[str, str] = field(default_factory=dict)

    def dictionary(self) -> DataFrame:
        """Return the user-facing table of catalog and alias rows, with keys lowercased and duplicates preserved."""
        return normalize_keys(expand_aliases(self.entries, self.aliases))

    def files(self) -> DataFrame:
        """Return the distinct ``file_name`` values."""
        return self.entries.select("file_name").distinct()

    def valid_values(self) -> DataFrame:
        """Return each accepted ``value`` and its ``field``: ``name``, ``abbr`` or ``language``."""
        return self._values().select("field", "value").distinct()

    def terms(self) -> DataFrame:
        """Return the lookup index from ``field`` (country or language) and ``value`` to matching catalog rows.

        Rows are identified by ``file_name`` and ``language``.
        """
        lookup_field = when(col("field") == "language", "language").otherwise("country")
        return self._values().withColumn("field", lookup_field)

    def select_files(
        self, countries: Collection[str] = (), languages: Collection[str] = ()
    ) -> list[str]:
        """Return the files with a catalog row that matches every non-empty filter. Values must be lowercase.

        Raises a ``ValueError`` listing a filter's unknown values, checking countries first. Only catalog rows
        that match a requested value are collected to the driver.
        """
        if not countries and not languages:
            return []
        filters = {"country": countries, "language": languages}
        term_rows = (
            self.terms().filter(col("value").isin([*countries, *languages])).collect()
        )
        matches = []
        for lookup_field, values in filters.items():
            matched_rows = [
                row
                for row in term_rows
                if row.field == lookup_field and row.value in values
            ]
            known = {row.value for row in matched_rows}
            if unknown := [value for value in values if value not in known]:
                raise ValueError(
                    f"Unknown {lookup_field} values: {unknown}. See country_dictionary() for the accepted ones"
                )
            if values:
                matches.append({(row.file_name, row.language) for row in matched_rows})
        return sorted({file_name for file_name, _ in set.intersection(*matches)})

    def spellings(self, languages: Collection[str]) -> list[str]:
        """Return the given lowercase languages and their alternative spellings."""
        matching_pairs = (
            pair for pair in self.respellings.items() if set(pair) & set(languages)
        )
        return sorted(set(languages).union(*matching_pairs))

    def _values(self) -> DataFrame:
        """Explode each catalog row into one row per lowercase lookup ``value``, with the value's ``field``."""
        joined = self.entries.join(self.aliases, "file_name", "left")
        aliases = drop_nulls("aliases")
        if self.unlisted_aliases is not None:
            joined = joined.join(
                self.unlisted_aliases.withColumnRenamed("aliases", "unlisted"),
                "file_name",
                "left",
            )
            aliases = concat(aliases, drop_nulls("unlisted"))

        def build_term(field_name: Column | str, value: Column | str) -> Column:
            return struct(lit(field_name).alias("field"), lower(value).alias("value"))

        language = lower("language")
        terms = [
            build_term("name", "name_in_dataset"),
            build_term("abbr", "abbr"),
            build_term("language", "language"),
        ]
        terms += [
            build_term("language", when(language == original, variant))
            for original, variant in self.respellings.items()
        ]
        alias_terms = transform(
            aliases,
            lambda alias: build_term(
                when(_is_code(alias), "abbr").otherwise("name"), alias
            ),
        )
        values = joined.select(
            inline(concat(array(*terms), alias_terms)),
            "file_name",
            language.alias("language"),
        )
        return values.filter(col("value").isNotNull())
