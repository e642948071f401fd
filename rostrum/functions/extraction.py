"""Apply selectors to an HTML column with an Arrow UDF."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from operator import and_
from typing import NamedTuple
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, contains, lit, regexp_like
from pyspark.sql.pandas.types import from_arrow_type

from rostrum.functions import markup, selectors
from rostrum.functions.markup import parse_html
from rostrum.functions.selectors import Selector

# Pickle both helper modules by value with the UDF, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(selectors)

# Matches an id or class attribute containing a character reference, which could decode to any name.
_ESCAPED_ID_OR_CLASS = r"""(?i)(?:id|class)\s*+=\s*+(?:"[^"&]*+|'[^'&]*+|[^\s>&=]*+)&"""


def could_match(html: Column | str, selector: Selector) -> Column:
    """Build a cheap JVM-side prefilter for ``selector`` with no false negatives.

    A page can match only if it contains every id and class in the selector, literally or via character references.
    """
    name_checks = (
        contains(html, lit(name))
        for step in selector.steps
        for name in step.ids + step.classes
    )
    return reduce(and_, name_checks, lit(True)) | regexp_like(
        html, lit(_ESCAPED_ID_OR_CLASS)
    )


class CustomExtractor(NamedTuple):
    """A custom function that extracts a value from a parsed page, with its Arrow return type."""

    read: Callable[[Element], object]
    type: pa.DataType


def select_from_html(
    html: Column | str,
    fields: Mapping[str, Selector],
    overrides: Mapping[str, str] | None = None,
    custom_extractors: Mapping[str, CustomExtractor] | None = None,
) -> Column:
    """Parse each page once and return a struct of per-field match arrays, custom extractor results and an ``error``.

    ``overrides`` maps a field to a column whose non-null values replace the field's selector for that row.
    Null HTML yields no matches. If parsing or extraction fails, the page yields no matches and ``error`` is set.
    """
    fields, overrides = dict(fields), dict(overrides or {})
    custom_funcs = {
        name: extractor.read for name, extractor in (custom_extractors or {}).items()
    }
    custom_types = {
        name: extractor.type for name, extractor in (custom_extractors or {}).items()
    }
    result_type = pa.struct(
        {
            **dict.fromkeys(fields, pa.list_(pa.string())),
            **custom_types,
            "error": pa.string(),
        }
    )
    empty_result = dict.fromkeys(fields, ())

    def extract_batch(*columns: pa.Array) -> pa.Array:
        extractor_cache: dict[tuple, dict[str, Callable[[Element], object]]] = {}

        def extract_page(page: str | None, *sources: str | None) -> dict:
            try:
                if sources not in extractor_cache:
                    row_overrides = {
                        name: source
                        for name, source in zip(overrides, sources)
                        if source is not None
                    }
                    row_selectors = fields | {
                        name: fields[name].with_source(source)
                        for name, source in row_overrides.items()
                    }
                    extractor_cache[sources] = {
                        name: selector.values
                        for name, selector in row_selectors.items()
                    } | custom_funcs
                if page is None:
                    return empty_result
                document = parse_html(page)
                return {
                    name: extract(document)
                    for name, extract in extractor_cache[sources].items()
                }
            except Exception as error:
                return {**empty_result, "error": f"{type(error).__name__}: {error}"}

        return pa.array(
            list(map(extract_page, *(column.to_pylist() for column in columns))),
            result_type,
        )

    # The UDF is deterministic, but marking it nondeterministic stops the optimizer duplicating it in downstream filters.
    return arrow_udf(extract_batch, from_arrow_type(result_type)).asNondeterministic()(
        html, *overrides.values()
    )
