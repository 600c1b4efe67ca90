"""Derive column names from a CSV header."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from showledger.functions.constants import typed_literal
from showledger.functions.csv_text import split_fields

# The exporter writes its row numbers under these headers; they serve as the ids.
INDEX_COLUMNS = {
    "Unnamed:_0": "subscription_id",
    "Unnamed:_0.1": "payment_id",
    "Unnamed:_0.2": "log_id",
}
UNNAMED_PREFIX = "Unnamed"


def parse_header(header: Column) -> Column:
    """Split a header record into unquoted fields without normalizing them."""
    return split_fields(header, header.contains('"'))


def normalize_name(name: Column, position: Column) -> Column:
    """Name an empty header after its position, trim, and join words with underscores."""
    filled = F.when(name == "", F.format_string("Unnamed: %d", position)).otherwise(
        name
    )
    return F.regexp_replace(
        F.regexp_replace(filled, r"(?U)\A\s++|\s++\z", ""), r"(?U)\s++", "_"
    )


def column_name(name: Column, position: Column) -> Column:
    """Normalize a header field, mapping index columns to ids and other unnamed columns to null."""
    normalized = normalize_name(name, position)
    id_column = typed_literal(INDEX_COLUMNS, "map<string, string>")[normalized]
    return F.when(normalized.startswith(UNNAMED_PREFIX), id_column).otherwise(
        normalized
    )


def column_names(header: Column) -> Column:
    """Return the target column name for each header field, or null for ignored fields."""
    return F.transform(parse_header(header), column_name)
