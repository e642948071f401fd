"""Detect country mentions in the statements of a release."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    broadcast,
    col,
    concat,
    count,
    count_distinct,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_like,
    year,
)

from rostrum.functions.text import (
    WORD,
    WORD_CHARACTER,
    escape_regex,
    case_preserved_words,
)
from rostrum.operators import graph
from rostrum.operators.catalog import Catalog, expand_aliases
from rostrum.operators.skew import fits_broadcast


def _build_name_patterns(catalog: Catalog) -> DataFrame:
    """Return each ``name`` of a ``mentioned_file``, with its ``first_word`` and a whole-word regex ``pattern``."""
    name = col("name_in_dataset")
    pattern = concat(
        lit(f"(?<!{WORD_CHARACTER})"), escape_regex(name), lit(f"(?!{WORD_CHARACTER})")
    )
    return (
        expand_aliases(catalog.entries, catalog.aliases)
        .filter(length(name) > 2)
        .select(
            regexp_extract(name, WORD, 0).alias("first_word"),
            col("file_name").alias("mentioned_file"),
            name.alias("name"),
            pattern.alias("pattern"),
        )
        .distinct()
    )


def find_mentions(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per text and matched name of another country in the catalog, identified by ``mentioned_file``.

    Matching is case-sensitive and whole-word; two-letter codes are excluded. A name's first word is the join key
    for candidate generation, and only candidates are regex-matched, so the cost does not grow with the catalog.
    """
    name_patterns = _build_name_patterns(catalog)
    # Add an empty token to every text, since that is the join key for names made up only of symbols.
    tokens = df.withColumn(
        "first_word",
        explode(array_append(array_distinct(case_preserved_words("text")), "")),
    )
    if fits_broadcast(name_patterns):
        candidates = tokens.join(broadcast(name_patterns), "first_word")
    else:
        candidates = (
            tokens.select("row_id", "first_word")
            .join(name_patterns, "first_word")
            .join(df, "row_id")
        )
    is_match = (col("name") == col("first_word")) | regexp_like("text", "pattern")
    mentions = candidates.filter((col("mentioned_file") != col("file_name")) & is_match)
    return mentions.select(
        *(column for column in df.columns if column != "text"), "mentioned_file", "name"
    )


def count_yearly_mentions(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Count the rows and statements containing a mention per source file, mentioned file and year."""
    group_cols = ["file_name", "mentioned_file", "year"]
    return (
        find_mentions(df.dropna(subset=["url", "date", "text"]), catalog)
        .withColumn("year", year("date"))
        .select("row_id", *group_cols, "url")
        .distinct()
        .groupBy(*group_cols)
        .agg(count("*").alias("n_rows"), count_distinct("url").alias("n_statements"))
    )


def compute_mention_page_rank(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute each catalog file's PageRank ``score``, weighting edges by the number of statements with a mention."""
    mentions = find_mentions(df.dropna(subset=["url", "text"]), catalog)
    edges = mentions.groupBy("file_name", "mentioned_file").agg(count_distinct("url"))
    scores = graph.page_rank(
        catalog.files().toDF("node"), edges.toDF("node", "target", "weight")
    )
    return scores.withColumnRenamed("node", "file_name")
