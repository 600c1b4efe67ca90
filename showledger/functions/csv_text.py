"""Parse CSV text into records and fields.

Spark's CSV reader binds columns by position across all files, cannot distinguish missing fields
from empty ones, and reads a file with quoted line breaks in a single task. None of these is
acceptable when ingesting deliveries, so the text is parsed with regular expressions instead.

Dialect: fields are comma-delimited and records end with LF or CRLF. A field that starts with a
quote extends to the closing quote and may contain commas, line breaks and doubled quotes; any other
quote is a literal. Groups use possessive quantifiers, so matching takes linear time and does not
grow the stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_INSIDE_QUOTES = r'(?:[^"]+|"")*+'
_OPENING_QUOTE = r'(?<![^,\n])"'
_LITERAL_QUOTE = r'(?<=[^,\n])"'
_RECORD = (
    rf'(?:[^"\r\n]+|{_OPENING_QUOTE}{_INSIDE_QUOTES}"?+|{_LITERAL_QUOTE}|\r(?!\n))*+'
)
_RECORD_END = r"(?:\r?\n|\z)"
_BLANK_LINES = r"(?:[\p{IsWhite_Space}&&[^\n]]*+(?:\n|\z))*+"
_ALL_QUOTES_CLOSED = (
    rf'(?:[^"]+|{_OPENING_QUOTE}{_INSIDE_QUOTES}"|{_LITERAL_QUOTE})*+\z'
)
_FIELD_AND_COMMA = rf'((?:"{_INSIDE_QUOTES}")?+[^,]*),'


def strip_byte_order_mark(text: Column) -> Column:
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def first_record(text: Column) -> Column:
    """Return the first non-blank record, or an empty string if there is none."""
    return F.regexp_extract(text, rf"\A{_BLANK_LINES}({_RECORD})", 1)


def drop_first_record(text: Column) -> Column:
    return F.regexp_replace(text, rf"\A{_BLANK_LINES}{_RECORD}{_RECORD_END}", "")


def rest_of_record(text: Column) -> Column:
    """Return the rest of the record and its line ending, for text starting in a quoted field."""
    return F.regexp_extract(text, rf'\A{_INSIDE_QUOTES}"?+{_RECORD}{_RECORD_END}', 0)


def split_blocks(text: Column, records_per_block: int) -> Column:
    """Split a file into its header followed by blocks of complete records."""
    header_pattern = rf"\A{_BLANK_LINES}{_RECORD}{_RECORD_END}"
    block_pattern = rf"(?!\z)(?:{_RECORD}{_RECORD_END}){{1,{records_per_block}}}+"
    return F.regexp_extract_all(text, F.lit(f"{header_pattern}|{block_pattern}"), 0)


def split_records(text: Column) -> Column:
    """Split text into records, dropping line endings and blank lines."""
    return F.regexp_extract_all(
        text, F.lit(rf"\G{_BLANK_LINES}(?!\z)({_RECORD}){_RECORD_END}"), 1
    )


def split_fields(record: Column, has_quotes: Column) -> Column:
    """Split a record into unquoted fields, using a plain split in the common case of no quotes."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(has_quotes, F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    """Unquote and unescape a field, preserving any text after the closing quote as is."""
    content = F.regexp_extract(field, rf'\A"({_INSIDE_QUOTES})', 1)
    suffix = F.substr(field, F.length(content) + 3)
    unquoted = F.concat(F.replace(content, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def ends_inside_quotes(text: Column) -> Column:
    """Check whether text starting at a record boundary ends in an unterminated quoted field."""
    return ~text.rlike(rf"\A{_ALL_QUOTES_CLOSED}")
