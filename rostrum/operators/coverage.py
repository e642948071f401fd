"""Coverage statistics for a single release by country, year, statement type and executive.

Window functions here run over one row per file and day, or per country and year, so the date range bounds their
partition size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    get,
    grouping_id,
    lag,
    last,
    lead,
    lit,
    lower,
    min_by,
    row_number,
    sequence,
    struct,
    when,
    year,
)

from rostrum.functions.text import normalize_label, total_length
from rostrum.operators.skew import lookup_join
from rostrum.operators.statements import validate_code_book
from rostrum.schema import CODE_COLUMNS


def summarize_by_country_and_year(df: DataFrame) -> DataFrame:
    """Count statements, paragraphs and characters per country and calendar year."""
    return df.groupBy("country", year("date").alias("year")).agg(
        count_distinct("url").alias("n_statements"),
        count("*").alias("n_paragraphs"),
        total_length("text").alias("n_chars"),
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows and distinct URLs per ``value`` of each string column. ``summary`` holds the column name."""
    unpivoted = df.unpivot(["url"], list(columns), "summary", "value")
    return unpivoted.groupBy("summary", "value").agg(
        count("*").alias("n_rows"), count_distinct("url").alias("n_urls")
    )


def build_year_panel(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Return one row per code book country and year from its first statement to its last, zero-filling gap years."""
    active_years = (
        df.dropna(subset=["country", "url", "date"])
        .select(
            "country",
            year("date").alias("active_year"),
            "url",
            lower("executive").alias("executive"),
        )
        .groupBy("country", "active_year")
        .agg(
            count_distinct("url").alias("n_statements"),
            count_distinct("executive").alias("n_executives"),
        )
    )
    year_window = Window.partitionBy("country").orderBy("active_year")
    end_year = coalesce(lead("active_year").over(year_window) - 1, "active_year")
    years = active_years.withColumn("until", end_year).withColumn(
        "year", explode(sequence("active_year", "until"))
    )
    count_columns = ["n_statements", "n_executives"]
    is_gap_year = col("year") != col("active_year")
    panel = years.withColumns(
        {name: when(is_gap_year, 0).otherwise(col(name)) for name in count_columns}
    )
    prev_statements = lag("n_statements").over(
        Window.partitionBy("country").orderBy("year")
    )
    with_codes = panel.withColumn("prev_statements", prev_statements).join(
        validate_code_book(codes), "country"
    )
    return with_codes.select(
        "country", "year", *CODE_COLUMNS, *count_columns, "prev_statements"
    )


def find_date_gaps(df: DataFrame, longer_than_days: int = 90) -> DataFrame:
    """Find gaps exceeding ``longer_than_days`` between consecutive dates in each file, ranked longest first."""
    dates = (
        df.filter(col("date").isNotNull())
        .select("file_name", col("date").alias("date_before"))
        .distinct()
    )
    date_window = Window.partitionBy("file_name").orderBy("date_before")
    gaps = (
        dates.withColumn("date_after", lead("date_before").over(date_window))
        .withColumn("gap_days", datediff("date_after", "date_before"))
        .filter(col("gap_days") > longer_than_days)
    )
    rank_window = Window.partitionBy("file_name").orderBy(
        desc("gap_days"), "date_before"
    )
    return gaps.withColumn("gap_rank", row_number().over(rank_window))


def rollup_by_file_and_type(df: DataFrame) -> DataFrame:
    """Count rows, statements and characters per file and statement type, with subtotals and a grand total."""
    statement_type = coalesce(normalize_label("type"), lit("unknown")).alias("kind")
    # Pre-aggregate fragments so the cube expands one row per statement instead of every input row.
    statements = df.groupBy("file_name", statement_type, "url").agg(
        count("*").alias("n_rows"), total_length("text").alias("n_chars")
    )
    cube = statements.cube("file_name", "kind").agg(
        get(lit(["cell", "file", "kind", "all"]), grouping_id().cast("int")).alias(
            "level"
        ),
        F.sum("n_rows").alias("n_rows"),
        count_distinct("url").alias("n_statements"),
        F.sum("n_chars").alias("n_chars"),
    )
    share = col("n_rows") / df.agg(count("*")).scalar()
    filled = cube.fillna({"file_name": "", "kind": ""})
    return filled.select(
        "level",
        "file_name",
        "kind",
        "n_rows",
        "n_statements",
        "n_chars",
        share.alias("row_share"),
    )


def find_executive_tenures(df: DataFrame) -> DataFrame:
    """Find each file's runs of successive statement dates on which the same executive has the most statements."""
    attributed = df.select(
        "file_name", "date", "url", normalize_label("executive").alias("executive")
    ).dropna()
    counts = attributed.groupBy("file_name", "date", "executive").agg(
        count_distinct("url").alias("n")
    )
    top_executive = min_by(struct("executive", "n"), struct(-col("n"), "executive"))
    daily_top = (
        counts.groupBy("file_name", "date")
        .agg(top_executive.alias("holder"))
        .select("file_name", "date", "holder.*")
    )

    date_window = Window.partitionBy("file_name").orderBy("date")
    is_new_tenure = ~col("executive").eqNullSafe(lag("executive").over(date_window))
    return (
        daily_top.withColumn("takes_over", is_new_tenure)
        .withColumn("spell_no", count_if("takes_over").over(date_window).cast("int"))
        .groupBy("file_name", "spell_no", "executive")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("n_days"),
            F.sum("n").alias("n_statements"),
        )
    )


def forward_fill_executives(df: DataFrame) -> DataFrame:
    """For each row with a null executive, return the latest executive in its file on or before its date.

    This as-of join is computed once per file and day, then applied with an equi-join.
    """
    source = struct(
        col("row_id").alias("source_row_id"),
        "executive",
        col("date").alias("source_date"),
    )
    daily_executives = (
        df.filter(col("date").isNotNull())
        .groupBy("date", "file_name")
        .agg(F.max(when(col("executive").isNotNull(), source)).alias("source"))
        .withColumn(
            "source",
            last("source", ignorenulls=True).over(
                Window.partitionBy("file_name").orderBy("date")
            ),
        )
    )
    missing_executive = df.filter(col("executive").isNull()).select(
        "row_id", "file_name", "date"
    )
    return lookup_join(
        missing_executive, daily_executives, ["file_name", "date"]
    ).select(
        "row_id",
        "file_name",
        "date",
        "source.executive",
        "source.source_row_id",
        datediff("date", "source.source_date").alias("days_since"),
    )
