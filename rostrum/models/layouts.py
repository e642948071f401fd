"""Suggest selectors for pages where a site's current selectors match nothing.

Candidate selectors are generated for every element that contains text. Each candidate is profiled across all pages
of its site: match frequency, text length, text diversity and whether the text parses as a date. Successfully
scraped pages provide the labels to train a classifier that recognizes text, title and date fields. The selector
string itself is not a feature, which lets the classifier generalize to other layouts.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_max,
    array_position,
    array_size,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    get,
    length,
    lit,
    log,
    posexplode,
    struct,
    transform,
    when,
    xxhash64,
)

from rostrum.functions.dates import parse_date
from rostrum.functions.extraction import CustomExtractor
from rostrum.functions.markup import FORMATTING, HEADINGS, METADATA, STRUCTURAL
from rostrum.functions.selectors import NAME, get_class_names
from rostrum.operators.pages import prefilter_fetches, inner_join_pages
from rostrum.operators.scraping import SITE_SELECTORS, STATEMENT_FIELDS, with_matches
from rostrum.operators.skew import lookup_join, top_per_key
from rostrum.sources.workspace import materialize_counting

_SUGGESTION_SCHEMA = "site_id bigint, field string, selector string, confidence double, n_pages bigint, coverage double"


def candidate_selector_extractor() -> CustomExtractor:
    """Build an extractor of candidate selectors, each with its ``syntax``, last ``tag`` and non-blank ``texts``.

    A candidate is anchored at the nearest ancestor with an id. It is either a CSS child path, optionally with one
    of the element's classes, or a positional XPath.
    """
    candidate_type = pa.struct(
        {
            **dict.fromkeys(["syntax", "selector", "tag"], pa.string()),
            "texts": pa.list_(pa.string()),
        }
    )

    def extract_candidates(document: Element) -> list[tuple]:
        texts_by_candidate = defaultdict(list)
        stack = [(document.find("html/body"), "body", "/html/body")]
        while stack:
            element, css, xpath = stack.pop()
            if re.fullmatch(NAME, element.get("id", "")):
                css, xpath = f"#{element.get('id')}", f'//*[@id="{element.get("id")}"]'
            if (
                not any(child.tag in STRUCTURAL for child in element)
                and (text := "".join(element.itertext())).strip()
            ):
                classes = {
                    f".{name}"
                    for name in get_class_names(element)
                    if re.fullmatch(NAME, name)
                }
                for key in [
                    ("xpath", xpath),
                    ("css", css),
                    *(("css", css + name) for name in classes),
                ]:
                    texts_by_candidate[*key, element.tag].append(text)
            tag_counts, children = Counter(), []
            for child in element:
                tag_counts[child.tag] += 1
                if (
                    child.tag.isalnum()
                    and child.tag not in METADATA
                    and child.tag not in FORMATTING
                ):
                    children.append(
                        (
                            child,
                            f"{css} > {child.tag}",
                            f"{xpath}/{child.tag}[{tag_counts[child.tag]}]",
                        )
                    )
            stack.extend(reversed(children))
        return [(*key, texts) for key, texts in texts_by_candidate.items()]

    return CustomExtractor(extract_candidates, pa.list_(candidate_type))


def _profile_candidates(pages: DataFrame) -> DataFrame:
    """Compute statistics and a majority-vote ``label`` per site, set of ``missing`` fields and candidate.

    The label is the 1-based index of the field whose matches contain all of the candidate's texts, or 0 if none does.
    """
    parsed = with_matches(
        pages,
        STATEMENT_FIELDS,
        SITE_SELECTORS,
        {"candidates": candidate_selector_extractor()},
    )
    missing_fields = array_compact(
        array(*(when(array_size(name) == 0, name) for name in STATEMENT_FIELDS))
    )

    def summarize_candidate(candidate: Column) -> Column:
        texts = candidate["texts"]
        matches_field = (
            array_size(array_except(texts, name)) == 0 for name in STATEMENT_FIELDS
        )
        return struct(
            candidate["syntax"].alias("syntax"),
            candidate["selector"].alias("selector"),
            candidate["tag"].isin(list(HEADINGS)).alias("is_heading"),
            array_size(texts).alias("n_matches"),
            length(array_join(texts, "")).alias("n_chars"),
            texts[0].alias("first_text"),
            array_position(array(*matches_field), True).alias("label"),
        )

    cohort_key = ["site_id", "missing"]
    page_candidates = parsed.select(
        "site_id",
        missing_fields.alias("missing"),
        posexplode(transform("candidates", summarize_candidate)),
    )
    label_counts = array(
        *(count_if(col("label") == label) for label in range(len(STATEMENT_FIELDS) + 1))
    )
    return (
        page_candidates.select(*cohort_key, "pos", "col.*")
        .groupBy(*cohort_key, "syntax", "selector")
        .agg(
            count("*").alias("n_pages"),
            count_if(col("pos") == 0).alias("n_led"),
            count_distinct(xxhash64("first_text")).alias("n_wordings"),
            F.min(xxhash64("first_text")).alias("some_wording"),
            avg(log("n_matches")).alias("repetition"),
            avg(log("n_chars")).alias("bulk"),
            avg(col("is_heading").cast("int")).alias("heading_share"),
            avg(parse_date("first_text").isNotNull().cast("int")).alias("date_share"),
            (array_position(label_counts, array_max(label_counts)) - 1)
            .cast("double")
            .alias("label"),
        )
    )


def _with_features(profiles: DataFrame) -> DataFrame:
    """Add the ``features`` vector used as classifier input."""
    candidate_key = ["syntax", "selector"]
    # Boilerplate such as a footer cannot be detected from a single page, so compare the text across sites.
    cross_site_stats = profiles.groupBy(*candidate_key).agg(
        (count_distinct("some_wording") / count("*")).alias("novelty")
    )
    text_diversity = (col("n_wordings") - 0.5) / col("n_pages")
    features = array(
        text_diversity, "novelty", "repetition", "bulk", "heading_share", "date_share"
    )
    return lookup_join(profiles, cross_site_stats, candidate_key).withColumn(
        "features", array_to_vector(features)
    )


def suggest_selectors(
    queue: DataFrame, sites: DataFrame, fetches: DataFrame, min_confidence: float = 0.5
) -> DataFrame:
    """Return the best new ``selector`` per site and ``field`` that is missing on some of the site's queued pages.

    ``n_pages`` is the number of failing pages the selector matches, and ``coverage`` is their share of the pages with
    the same missing fields. Fields whose best candidate scores below ``min_confidence`` get no suggestion.
    """
    current_selectors = sites.select("site_id", *SITE_SELECTORS.values())
    pages = inner_join_pages(
        queue.select("site_id", "url").join(current_selectors, "site_id"),
        prefilter_fetches(fetches, queue),
    )
    has_all_fields = array_size("missing") == 0
    profiles, n_positive_examples = materialize_counting(
        _profile_candidates(pages), has_all_fields & (col("label") > 0)
    )
    if not n_positive_examples:
        return sites.sparkSession.createDataFrame([], _SUGGESTION_SCHEMA)

    featurized = _with_features(profiles)
    classifier = LogisticRegression(
        family="multinomial", weightCol="n_pages", regParam=0.001, maxIter=30
    )
    model = classifier.fit(featurized.filter(has_all_fields))
    scored = model.transform(featurized.filter(~has_all_fields)).withColumn(
        "field", explode("missing")
    )
    field_index = array_position(lit(list(STATEMENT_FIELDS)), col("field")).cast("int")
    expected_syntax = element_at(
        lit([selector.syntax for selector in STATEMENT_FIELDS.values()]), field_index
    )
    confident_candidates = (
        scored.filter(col("syntax") == expected_syntax)
        .withColumn("confidence", get(vector_to_array("probability"), field_index))
        .filter(col("confidence") >= min_confidence)
    )
    sort_order = [
        (col("confidence") * col("n_pages")).desc(),
        length("selector"),
        "selector",
    ]
    best_candidates = top_per_key(
        confident_candidates, ["site_id", "field"], sort_order, 1, "place"
    )

    # Each page has exactly one candidate at position 0, so summing n_led gives the cohort's page count.
    cohort_sizes = profiles.groupBy("site_id", "missing").agg(
        F.sum("n_led").alias("cohort_pages")
    )
    coverage = (col("n_pages") / col("cohort_pages")).alias("coverage")
    suggestions = best_candidates.join(cohort_sizes, ["site_id", "missing"])
    return suggestions.select(
        "site_id", "field", "selector", "confidence", "n_pages", coverage
    )
