"""Column expressions for tokenization, label normalization and whitespace handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    contains,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    sha2,
    struct,
    to_json,
    trim,
    unhex,
    when,
)

ASCII_SPACE = " \t\n\f\r"

# Include combining marks so that decomposed accents and Indic vowel signs do not split a word.
WORD_CHARACTER = r"[\p{L}\p{M}\p{Nd}]"
WORD = WORD_CHARACTER + "+"

# Kana and Chinese characters.
UNSPACED_CHARACTER = r"[\u3040-\u30ff\u3400-\u9fff]"


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing ASCII whitespace."""
    return btrim(text, lit(ASCII_SPACE))


def normalize_label(label: Column | str) -> Column:
    """Trim and lowercase a manually entered name or category. Return null if the result is empty."""
    return nullif(lower(trim(label)), lit(""))


def total_length(text: Column | str) -> Column:
    """Sum the text lengths in a group, in code points. Nulls count as 0."""
    return coalesce(F.sum(length(text)), lit(0))


def case_preserved_words(text: Column | str) -> Column:
    """Tokenize text into maximal runs of letters, combining marks and digits, preserving case and order."""
    return regexp_extract_all(text, lit(WORD), 0)


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words, preserving order. Return null for null text.

    Lowercasing the whole text is faster than lowercasing each word. The results differ only for capital sigma,
    whose lowercase form depends on the characters that follow it.
    """
    lowercased_words = lower(array_join(case_preserved_words(text), " "))
    return case_preserved_words(
        when(contains(text, lit("Σ")), lowercased_words).otherwise(lower(text))
    )


def may_contain_word(text: Column | str, word: str) -> Column:
    """Build a cheap prefilter that passes every text whose :func:`words` include the lowercase ``word``."""
    return replace(lower(text), lit("ς"), lit("σ")).contains(word.replace("ς", "σ"))


def terms(text: Column | str) -> Column:
    """Extract terms for ML features: words, or character bigrams for Chinese and Japanese, which have no spaces."""
    bigrams = regexp_extract_all(text, lit(f"(?=({UNSPACED_CHARACTER}{{2}}))"), 1)
    words_and_bigrams = concat(
        words(regexp_replace(text, UNSPACED_CHARACTER + "+", " ")), bigrams
    )
    return when(
        regexp_like(text, lit(UNSPACED_CHARACTER)), words_and_bigrams
    ).otherwise(words(text))


def escape_regex(text: Column | str) -> Column:
    """Escape ``text`` so that it matches literally in a regular expression."""
    return regexp_replace(text, r"\p{Punct}", r"\\$0")


def fingerprint(*values: Column | str) -> Column:
    """Hash values with SHA-256 to compare long texts without shuffling them. Null and ``''`` hash differently."""
    return unhex(sha2(to_json(struct(*values)), 256))
