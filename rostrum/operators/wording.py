"""Term frequency analysis and full-text search over the rows of a single release."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    least,
    lit,
    log,
    log1p,
    struct,
    transform,
    when,
    year,
)

from rostrum.functions.lists import length
from rostrum.functions.text import may_contain_word, normalize_label, words
from rostrum.operators.skew import lookup_join, top_per_key
from rostrum.schema import STATEMENT_KEY
from rostrum.sources.workspace import materialize

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75

# Round scores to this many decimals for ranking, so floating-point summation order cannot break a tie.
SCORE_DECIMALS = 9


def _score_desc() -> Column:
    return F.round("score", SCORE_DECIMALS).desc()


def _count_words(
    rows: DataFrame, group_cols: Sequence[str], terms: Sequence[str]
) -> DataFrame:
    """Compute ``n_words`` and one ``uses_<i>`` count per term for each group, without exploding the token arrays."""
    matched_tokens = F.filter("words", lambda token: token.isin(list(terms)))
    tokenized_df = rows.select(*group_cols, words("text").alias("words"))
    hits_df = tokenized_df.select(
        *group_cols, length("words").alias("n"), matched_tokens.alias("hits")
    )
    term_counts = (
        F.sum(length("hits") - length(array_remove("hits", term))).alias(
            f"uses_{index}"
        )
        for index, term in enumerate(terms)
    )
    return hits_df.groupBy(*group_cols).agg(F.sum("n").alias("n_words"), *term_counts)


def compute_keyword_rates(rows: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Compute the occurrence count, statement count and rate per 10,000 words for each file, year and keyword."""
    keywords = list(dict.fromkeys(keyword.lower() for keyword in keywords))
    dated_df = rows.filter(col("date").isNotNull()).withColumn("year", year("date"))
    keyword_aggs = (
        struct(
            lit(keyword).alias("keyword"),
            F.sum(f"uses_{index}").alias("n_hits"),
            count(when(col(f"uses_{index}") > 0, col("url"))).alias("n_statements"),
        )
        for index, keyword in enumerate(keywords)
    )
    yearly_counts_df = (
        _count_words(dated_df, ["file_name", "year", "url"], keywords)
        .groupBy("file_name", "year")
        .agg(F.sum("n_words").alias("n_words"), array(*keyword_aggs).alias("tallies"))
        .filter(col("n_words") > 0)
    )
    rate = (10_000 * col("n_hits") / col("n_words")).alias("per_10k_words")
    return yearly_counts_df.select("*", inline("tallies")).select(
        "file_name", "year", "keyword", "n_words", "n_hits", "n_statements", rate
    )


def build_concordance(rows: DataFrame, word: str, width: int = 5) -> DataFrame:
    """Return one row per occurrence of ``word``, with its ``word_no`` and up to ``width`` context words per side."""
    word = word.lower()
    candidates_df = rows.filter(may_contain_word("text", word)).withColumn(
        "words", words("text")
    )

    def extract_context(token: Column, index: Column) -> Column:
        n_before = least(index, lit(width))
        occurrence = struct(
            (index + 1).alias("word_no"),
            array_join(F.slice("words", index - n_before + 1, n_before), " ").alias(
                "left_context"
            ),
            array_join(F.slice("words", index + 2, width), " ").alias("right_context"),
        )
        return when(token == word, occurrence)

    passthrough_cols = [name for name in rows.columns if name != "text"]
    return candidates_df.select(
        *passthrough_cols, inline(array_compact(transform("words", extract_context)))
    )


def find_distinctive_words(rows: DataFrame, n: int = 10) -> DataFrame:
    """Return each executive's top ``n`` words by TF-IDF, treating executives as documents and each file as a corpus."""
    speaker_key = ["file_name", "executive"]
    attributed_df = rows.select(
        "file_name", normalize_label("executive").alias("executive"), "text"
    ).dropna()
    tokens_df = attributed_df.select(*speaker_key, explode(words("text")).alias("word"))
    term_freq_df = materialize(
        tokens_df.groupBy(*speaker_key, "word").agg(count("*").alias("n_uses"))
    )
    speaker_counts_df = term_freq_df.groupBy("file_name").agg(
        count_distinct("executive").alias("n_speakers")
    )
    doc_freq_df = lookup_join(
        term_freq_df.groupBy("file_name", "word").agg(count("*").alias("n_users")),
        speaker_counts_df,
        ["file_name"],
    )
    idf_df = doc_freq_df.filter(col("n_users") < col("n_speakers")).select(
        "file_name", "word", log(col("n_speakers") / col("n_users")).alias("rarity")
    )
    scored_df = lookup_join(
        term_freq_df, idf_df, ["file_name", "word"], "inner"
    ).withColumn("score", col("n_uses") * col("rarity"))
    top_words_df = top_per_key(
        scored_df, speaker_key, [_score_desc(), "word"], n, "place"
    )
    return top_words_df.select(*speaker_key, "place", "word", "n_uses", "score")


def search(rows: DataFrame, phrases: Sequence[str], n: int = 20) -> DataFrame:
    """Return the top ``n`` statements by BM25 score for each phrase, scanning the text once for all phrases."""
    phrases = list(dict.fromkeys(phrases))
    phrase_tokens = (
        rows.sparkSession.sql("SELECT 1")
        .select(*(words(lit(phrase)) for phrase in phrases))
        .first()
    )
    query_terms = sorted({term for tokens in phrase_tokens for term in tokens})
    term_freqs = {term: col(f"uses_{index}") for index, term in enumerate(query_terms)}
    counts_df = materialize(
        _count_words(rows.filter(col("url").isNotNull()), STATEMENT_KEY, query_terms)
    )
    n_statements, mean_length, *doc_freqs = counts_df.agg(
        count("*"),
        avg("n_words"),
        *(count_if(term_freq > 0) for term_freq in term_freqs.values()),
    ).first()

    relative_length = col("n_words") / lit(mean_length or 1.0)
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * relative_length)
    term_scores = {
        term: log1p(lit((n_statements - doc_freq + 0.5) / (doc_freq + 0.5)))
        * ((BM25_K1 + 1) * term_freqs[term] / (term_freqs[term] + length_norm))
        for term, doc_freq in zip(query_terms, doc_freqs)
    }
    phrase_scores = (
        struct(
            lit(phrase).alias("phrase"),
            sum((term_scores[term] for term in tokens), lit(0.0)).alias("score"),
        )
        for phrase, tokens in zip(phrases, phrase_tokens)
    )
    scored_df = counts_df.select(*STATEMENT_KEY, inline(array(*phrase_scores))).filter(
        col("score") > 0
    )
    top_matches_df = top_per_key(
        scored_df, ["phrase"], [_score_desc(), *STATEMENT_KEY], n, "place"
    )
    return top_matches_df.select("phrase", "place", *STATEMENT_KEY, "score")
