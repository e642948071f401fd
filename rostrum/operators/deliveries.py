"""Validate and deduplicate deliveries: contributor-scraped pages submitted as arrays of texts, titles and dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from rostrum.functions.lists import all_non_empty, record_count
from rostrum.operators.catalog import Catalog
from rostrum.operators.reshape import explode_cycled
from rostrum.operators.skew import latest_per_key, lookup_join
from rostrum.schema import STATEMENT_KEY

DELIVERED_LISTS = {"texts": "text", "titles": "title", "dates": "date"}

DELIVERY_ORDER = ("scraped_at", "delivery_id")


def delivery_rejection_reason(
    has_url: Column | None = None, has_file: Column | None = None
) -> Column:
    """Return a delivery's rejection reason, or null if it is valid. By default, any non-null URL and file pass."""
    has_url = col("url").isNotNull() if has_url is None else has_url
    has_file = col("file_name").isNotNull() if has_file is None else has_file
    return (
        when(col("error").isNotNull(), "failed")
        .when(~has_url, "no_url")
        .when(~has_file, "unknown_file")
        .when(~all_non_empty(DELIVERED_LISTS), "empty_field")
        .when(record_count(DELIVERED_LISTS) == 0, "misaligned")
    )


def explode_delivery_records(deliveries: DataFrame) -> DataFrame:
    """Explode deliveries into one row per record, skipping failed ones and those with incompatible array lengths."""
    return explode_cycled(
        deliveries.filter(col("error").isNull()).dropDuplicates(["delivery_id"]),
        DELIVERED_LISTS,
    )


def newest_usable(deliveries: DataFrame) -> DataFrame:
    """Return the latest valid delivery for each statement."""
    return latest_per_key(
        deliveries.filter(delivery_rejection_reason().isNull()),
        STATEMENT_KEY,
        DELIVERY_ORDER,
    )


def unusable(deliveries: DataFrame) -> DataFrame:
    """Return invalid deliveries with their rejection ``reason``, deduplicated by ``delivery_id``."""
    return (
        deliveries.withColumn("reason", delivery_rejection_reason())
        .dropna(subset="reason")
        .dropDuplicates(["delivery_id"])
    )


def classify_deliveries(deliveries: DataFrame, catalog: Catalog) -> DataFrame:
    """Deduplicate deliveries and add each one's ``verdict`` and the ``n_records`` it contributes.

    The URL must be non-empty and the file must be in the catalog. The latest valid delivery for each statement is
    ``accepted`` and earlier valid ones are ``superseded``.
    """
    files = catalog.files().withColumn("catalogued", lit(True))
    reason = delivery_rejection_reason(
        coalesce(col("url") != "", lit(False)), col("catalogued").isNotNull()
    )

    def with_rejection_reason(df: DataFrame) -> DataFrame:
        return lookup_join(df, files, ["file_name"]).withColumn("fault", reason)

    latest_ids = (
        with_rejection_reason(deliveries)
        .filter(col("fault").isNull())
        .groupBy(*STATEMENT_KEY)
        .agg(max_by("delivery_id", struct(*DELIVERY_ORDER)).alias("newest_id"))
    )
    is_accepted = col("delivery_id").eqNullSafe(col("newest_id"))
    return lookup_join(
        with_rejection_reason(deliveries.dropDuplicates(["delivery_id"])),
        latest_ids,
        STATEMENT_KEY,
    ).select(
        *deliveries.columns,
        coalesce("fault", when(is_accepted, "accepted").otherwise("superseded")).alias(
            "verdict"
        ),
        when(is_accepted, record_count(DELIVERED_LISTS))
        .otherwise(0)
        .alias("n_records"),
    )
