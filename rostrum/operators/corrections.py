"""Idempotent corrections to release metadata."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count_distinct,
    inline,
    lit,
    lower,
    min_by,
    struct,
    trim,
    when,
    year,
)

from rostrum.operators.catalog import Catalog
from rostrum.operators.skew import fits_broadcast, lookup_join
from rostrum.operators.statements import validate_code_book
from rostrum.schema import CODE_COLUMNS
from rostrum.sources.workspace import run_concurrently, materialize

LABEL_COLUMNS = ("executive", "type")

CORRECTED_COLUMNS = ("country", *LABEL_COLUMNS, *CODE_COLUMNS, "year_of_statement")


class CorrectionResult(NamedTuple):
    """The corrected ``rows`` with their ``n_changes``, and a ``changes`` log of row ID, column, old and new value."""

    rows: DataFrame
    changes: DataFrame


def apply_corrections(
    release: DataFrame, catalog: Catalog, codes: DataFrame
) -> CorrectionResult:
    """Correct the metadata of a materialized release without dropping any rows.

    * ``country`` is set to the file's country name in the catalog, if there is exactly one.
    * The six codes are set from the code book, if it lists that country.
    * ``executive`` and ``type`` are trimmed, and case variants are replaced with the file's most common spelling.
    * ``year_of_statement`` is set to the year of ``date``.

    Each output partition spans few files. Texts are shuffled only if a lookup table is too large to broadcast.
    """
    spark = release.sparkSession
    catalog_names = catalog.entries.groupBy("file_name").agg(
        F.min("name_in_dataset").alias("catalog_name"),
        count_distinct("name_in_dataset").alias("n_names"),
    )
    code_book = validate_code_book(codes).toDF(
        "mended_country", *(f"book_{name}" for name in CODE_COLUMNS)
    )
    spellings = run_concurrently(
        spark,
        lambda label: materialize(_most_common_spellings(release, label)),
        LABEL_COLUMNS,
    )
    lookups = [
        (catalog_names.filter("n_names = 1").drop("n_names"), ["file_name"]),
        (code_book.withColumn("in_book", lit(True)), ["mended_country"]),
        *(
            (table, ["file_name", f"folded_{label}"])
            for table, label in zip(spellings, LABEL_COLUMNS)
        ),
    ]
    can_broadcast = all(
        run_concurrently(spark, fits_broadcast, (table for table, _ in lookups))
    )

    df = release.withColumns(
        {f"folded_{label}": _normalize_label(label) for label in LABEL_COLUMNS}
    )
    for table, join_keys in lookups:
        df = lookup_join(df, broadcast(table) if can_broadcast else table, join_keys)
        df = df.withColumn("mended_country", coalesce("catalog_name", "country"))
    corrected = {
        "country": col("mended_country"),
        **{label: col(f"usual_{label}") for label in LABEL_COLUMNS},
        **{
            name: when(col("in_book"), col(f"book_{name}")).otherwise(col(name))
            for name in CODE_COLUMNS
        },
        "year_of_statement": year("date"),
    }
    is_changed = {
        name: ~corrected[name].eqNullSafe(col(name)) for name in CORRECTED_COLUMNS
    }

    def build_change_record(name: str) -> Column:
        values = col(name).cast("string").alias("old_value"), corrected[name].cast(
            "string"
        ).alias("new_value")
        return when(is_changed[name], struct(lit(name).alias("column"), *values))

    changes = df.select(
        "row_id",
        inline(array_compact(array(*map(build_change_record, CORRECTED_COLUMNS)))),
    )
    n_changes = sum(flag.cast("int") for flag in is_changed.values())
    df = df.withColumns({**corrected, "n_changes": n_changes}).select(
        *release.columns, "n_changes"
    )
    return CorrectionResult(
        df if can_broadcast else df.hint("rebalance", "file_name"), changes
    )


def _normalize_label(label: str) -> Column:
    return lower(trim(label))


def _most_common_spellings(release: DataFrame, label: str) -> DataFrame:
    """Return the most common trimmed spelling per file and normalized label, breaking ties by sort order."""
    spelling_counts = (
        release.filter(col(label).isNotNull())
        .groupBy("file_name", trim(label).alias(label))
        .count()
    )
    most_common = min_by(label, struct(-col("count"), label)).alias(f"usual_{label}")
    return spelling_counts.groupBy(
        "file_name", _normalize_label(label).alias(f"folded_{label}")
    ).agg(most_common)
