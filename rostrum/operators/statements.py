"""Conform scraped records to the published schema, merge them into a release, and assemble statements."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    year,
)

from rostrum.functions.dates import parse_date
from rostrum.operators.reshape import explode_cycled
from rostrum.operators.skew import (
    fits_broadcast,
    id_block,
    lookup_join,
    compute_block_offsets,
    top_per_key,
)
from rostrum.schema import (
    CODE_COLUMNS,
    PUBLISHED_COLUMNS,
    STATEMENT_KEY,
    require_columns,
)
from rostrum.sources.workspace import materialize_counting

METADATA = ("date", "title", "executive", "type", "language")

# Maximum number of ids to inline in a filter predicate. Larger sets rely on the join alone.
MAX_FILTER_VALUES = 100


def conform_to_schema(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the columns in ``keep``, followed by the 16 published columns.

    Parses ``date`` if it is a string, derives the year from it, and adds missing columns as typed nulls.
    A type mismatch raises an error instead of being cast.
    """
    dtypes = dict(records.dtypes)
    column_exprs = {
        name: lit(None).cast(dtype)
        for name, dtype in PUBLISHED_COLUMNS.items()
        if name not in dtypes
    }
    if dtypes.get("date") == "string":
        column_exprs["date"] = parse_date("date")
    conformed_df = records.withColumns(column_exprs).withColumn(
        "year_of_statement", year("date")
    )
    require_columns(conformed_df, PUBLISHED_COLUMNS, "the records")
    return conformed_df.select(*keep, *PUBLISHED_COLUMNS)


def validate_code_book(codes: DataFrame) -> DataFrame:
    """Return the code book's country and six code columns, raising ``ValueError`` on duplicate countries."""
    require_columns(codes, {"country": "string", **CODE_COLUMNS}, "the code book")
    code_book_df = codes.filter(col("country").isNotNull()).select(
        "country", *CODE_COLUMNS
    )
    if (
        duplicates := code_book_df.groupBy("country")
        .count()
        .filter(col("count") > 1)
        .take(5)
    ):
        raise ValueError(
            f"The code book lists countries twice, among them {sorted(row.country for row in duplicates)}"
        )
    return code_book_df


def with_country_codes(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Look up the six code columns by exact ``country``. ``matched`` flags rows found in the code book."""
    lookup_df = validate_code_book(codes).withColumn("matched", lit(True))
    return lookup_join(rows.drop(*CODE_COLUMNS), lookup_df, ["country"]).fillna(
        {"matched": False}
    )


def find_new_urls(queue: DataFrame, sites: DataFrame, release: DataFrame) -> DataFrame:
    """For each URL not in ``release``, return its first queue entry from a known site, with the site's metadata."""
    entries_df = queue.dropna(subset="url").join(
        sites.select("site_id", "file_name", "country", "language"), "site_id"
    )
    value_cols = [name for name in entries_df.columns if name != "url"]
    deduped_df = (
        entries_df.groupBy("url")
        .agg(min_by(struct(*value_cols), "queue_id").alias("first"))
        .select("url", "first.*")
    )
    return deduped_df.join(release.select("url").distinct(), "url", "left_anti")


def build_new_rows(
    pages: DataFrame,
    array_cols: Mapping[str, str],
    codes: DataFrame,
    release: DataFrame,
) -> DataFrame:
    """Explode the ``array_cols`` of scraped pages into new rows for ``release``, keeping ``record_no``.

    New ``row_id`` values exceed the release's maximum and increase with ``record_no`` within each page. Ids are
    assigned in scan order, so ``pages`` must be a stored table for task retries to produce the same ids.
    """
    first_id = release.agg(coalesce(F.max("row_id") + 1, lit(1))).scalar()
    records_df = explode_cycled(pages, array_cols).withColumn(
        "row_id", monotonically_increasing_id() + first_id
    )
    return conform_to_schema(
        with_country_codes(records_df, codes), keep=["row_id", "file_name", "record_no"]
    )


def _rebalance_by_file(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance", "file_name")


def append_statements(release: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Union a stored release with new rows, keeping few files per partition. Only the new rows are shuffled."""
    return release.unionByName(_rebalance_by_file(new_rows), allowMissingColumns=True)


def with_paragraph_numbers(
    rows: DataFrame, partition_cols: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Add ``para_no``, each row's 1-based position in its statement. Null-URL rows form one statement per file.

    Text is shuffled once, by file and block of consecutive ids, so each output partition covers few files and
    large statements or countries do not cause skew. When a statement spans blocks, a synthetic offset row seeds
    the running sum with the statement's row count from earlier blocks.
    """
    statement_key = [*partition_cols, "url"]
    offsets_df = compute_block_offsets(rows, statement_key, id_block("row_id"))
    blocks_df = rows.withColumn("block", id_block("row_id")).unionByName(
        offsets_df, allowMissingColumns=True
    )
    window = (
        Window.partitionBy(*statement_key, "block")
        .orderBy("row_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    para_no = F.sum(coalesce("before", lit(1))).over(window).cast("int")
    numbered_df = blocks_df.repartition(*partition_cols, "block").withColumn(
        "para_no", para_no
    )
    return numbered_df.filter(col("before").isNull()).drop("block", "before")


def upsert_statements(release: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Upsert whole statements into a stored release, setting ``origin`` to ``kept``, ``updated`` or ``inserted``.

    ``new_rows`` must have all columns of ``release``. Each output partition covers few files. If the new keys are
    small enough to broadcast, only the replaced keys are shuffled on the release side.
    """
    new_keys_df = new_rows.select(*STATEMENT_KEY).distinct()
    existing_keys_df = release.select(*STATEMENT_KEY)
    if fits_broadcast(new_keys_df):
        unchanged_df = release.join(
            broadcast(new_keys_df), list(STATEMENT_KEY), "left_anti"
        )
        existing_keys_df = existing_keys_df.join(
            broadcast(new_keys_df), list(STATEMENT_KEY), "left_semi"
        )
    else:
        unchanged_df = _rebalance_by_file(
            lookup_join(release, new_keys_df, STATEMENT_KEY, "left_anti")
        )
    origin_df = existing_keys_df.distinct().withColumn("origin", lit("updated"))
    upserts_df = lookup_join(
        new_rows.select(*release.columns), origin_df, STATEMENT_KEY
    ).fillna({"origin": "inserted"})
    return append_statements(
        unchanged_df.select(*release.columns, lit("kept").alias("origin")), upserts_df
    )


def _concat_in_order(text: str) -> Column:
    fragments = sort_array(
        collect_list(when(col(text).isNotNull(), struct("row_id", text)))
    )
    return when(array_size(fragments) > 0, array_join(fragments[text], "\n")).alias(
        text
    )


def first_known(name: str) -> Column:
    """Return an aggregate expression for a column's first non-null value, ordered by ``row_id``."""
    return min_by(name, when(col(name).isNotNull(), col("row_id"))).alias(name)


def assemble_statement_parts(rows: DataFrame) -> DataFrame:
    """Concatenate each statement's fragments into parts of bounded size, with ``row_id`` as their sort key.

    Most statements have a single part. Use the parts directly when a statement may be too large for one string.
    """
    return (
        rows.filter(col("url").isNotNull())
        .groupBy(*STATEMENT_KEY, id_block("row_id").alias("block"))
        .agg(
            *map(first_known, METADATA),
            count("*").alias("n_fragments"),
            _concat_in_order("text"),
            F.min("row_id").alias("row_id"),
        )
        .drop("block")
    )


def assemble_statements(rows: DataFrame) -> DataFrame:
    """Return one row per statement, with newline-joined text and the first non-null value of each metadata column."""
    statements_df = (
        assemble_statement_parts(rows)
        .groupBy(*STATEMENT_KEY)
        .agg(
            *map(first_known, METADATA),
            F.sum("n_fragments").alias("n_fragments"),
            _concat_in_order("text"),
        )
    )
    return statements_df.fillna({"text": ""})


def preview(rows: DataFrame, n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows of each version by file order, with ``side`` and ``place`` columns.

    Only ids are sorted. The selected ids are pushed down as a filter, so the scan skips nearly all text.
    """
    ids_df = rows.select("version", "file_name", "row_id")
    sort_cols = ["file_name", "row_id"]
    head_df = top_per_key(ids_df, ["version"], sort_cols, n, "place").withColumn(
        "side", lit("head")
    )
    last_n_df = top_per_key(
        ids_df, ["version"], list(map(desc, sort_cols)), n, "place"
    ).drop("place")
    tail_df = top_per_key(last_n_df, ["version"], sort_cols, n, "place").withColumn(
        "side", lit("tail")
    )
    selected_df, n_selected = materialize_counting(
        head_df.unionByName(tail_df).select("side", "place", "row_id")
    )
    if n_selected <= MAX_FILTER_VALUES:
        # Each equality predicate is pushed down to Parquet, whereas a long ``isin`` list is pushed only as a range.
        rows = rows.filter(
            reduce(
                or_,
                (col("row_id") == row.row_id for row in selected_df.collect()),
                lit(False),
            )
        )
    return selected_df.join(rows, "row_id")
