"""The published corpus schema and schema validation helpers.

Each row is a text fragment, usually a paragraph. Rows with the same file and URL form a statement, in ``row_id`` order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

DEFAULT_VERSION = "1.0.0"

# File name used to request and distribute a complete release.
FULL_FILE = "full"

STATEMENT_KEY = ("file_name", "url")

CODE_COLUMNS = {
    "isonumber": "int",
    "gwc": "string",
    "cowcodes": "string",
    "polity_v": "string",
    "polity_iv": "string",
    "vdem": "int",
}

PUBLISHED_COLUMNS = {
    "country": "string",
    "url": "string",
    "text": "string",
    "date": "date",
    "title": "string",
    "executive": "string",
    "type": "string",
    "language": "string",
    "file": "string",
    **CODE_COLUMNS,
    "year_of_statement": "int",
}

STORED_COLUMNS = {"row_id": "bigint", "file_name": "string", **PUBLISHED_COLUMNS}


class SchemaMismatch(ValueError):
    """Raised when ``column`` is missing, unexpected, out of order or of the wrong type in the table ``source``."""

    def __init__(self, source: str, column: str, reason: str):
        super().__init__(f"Column {column!r} of {source} {reason}")
        self.source = source
        self.column = column


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def require_columns(df: DataFrame, expected: Mapping[str, str], source: str) -> None:
    """Raise ``SchemaMismatch`` unless ``df`` has every expected column with exactly the expected type."""
    actual_types = dict(df.dtypes)
    for name, expected_type in expected.items():
        if name not in actual_types:
            raise SchemaMismatch(source, name, "is missing")
        if actual_types[name] != expected_type:
            raise SchemaMismatch(
                source, name, f"is {actual_types[name]}, not {expected_type}"
            )


def require_exact_columns(
    df: DataFrame, expected: Mapping[str, str], source: str
) -> None:
    """Like :func:`require_columns`, but also reject extra or out-of-order columns."""
    require_columns(df, expected, source)
    for name in df.columns:
        if name not in expected:
            raise SchemaMismatch(source, name, "is not expected")
    for name, expected_name in zip(df.columns, expected):
        if name != expected_name:
            raise SchemaMismatch(
                source, name, f"stands where {expected_name!r} belongs"
            )
