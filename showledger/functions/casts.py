"""Lenient and strict casts from strings to typed values, independent of Spark's ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
)

# Strings treated as null in source files, matched exactly.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_NUMBER_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?+\d++ *+\z"
# Zero with any exponent, or a negative exponent that underflows. Both break a decimal cast.
_ZERO_OR_UNDERFLOW_PATTERN = r"\A[ +\-0.]++[eE]|[eE]-0*+\d{6}"
# An exponent that overflows for any nonzero mantissa. Even try_cast throws on some of these.
_OVERFLOW_PATTERN = r"[eE]\+?+0*+\d{9}"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T]|\z)"


def null_if_token(text: Column) -> Column:
    return F.when(~text.isin(*NULL_TOKENS), text)


def is_number(text: Column) -> Column:
    """Check for a decimal number with optional sign, fraction, exponent and surrounding spaces."""
    return text.rlike(_NUMBER_PATTERN)


def is_bigint(text: Column) -> Column:
    """Check for an integer that fits in 64 bits and has no decimal point or exponent."""
    return text.rlike(_INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()


def parse_number(text: Column, target_type: DataType) -> Column:
    """Parse as ``target_type``, rounding half away from zero; null if invalid or out of range."""
    decimal_type = (
        target_type if isinstance(target_type, DecimalType) else DecimalType(38, 0)
    )
    has_exponent = text.contains("e") | text.contains("E")
    sanitized = (
        F.when(has_exponent & text.rlike(_ZERO_OR_UNDERFLOW_PATTERN), "0")
        .when(has_exponent & text.rlike(_OVERFLOW_PATTERN), None)
        .otherwise(text)
    )
    numeric_text = F.when(is_number(text), sanitized)
    return numeric_text.try_cast(decimal_type).try_cast(target_type)


def parse_year(text: Column) -> Column:
    """Parse a whole number in any notation (2019, 2019.0, 2.019e3); return null otherwise."""
    rounded = parse_number(text, DecimalType(38, 0)).try_cast("bigint")
    # Rounding changes the significant digits if and only if there is a fractional part.
    return F.when(
        _significant_digits(text) == _significant_digits(rounded.cast("string")),
        rounded,
    )


def _significant_digits(numeric_text: Column) -> Column:
    return F.btrim(F.regexp_replace(numeric_text, r"[eE].*|\D", ""), F.lit("0"))


def parse_date(text: Column, fallback_format: str | None = None) -> Column:
    """Parse yyyy-MM-dd, ignoring any time suffix, then try ``fallback_format``; null if invalid."""
    parsed = F.when(
        text.rlike(_ISO_DATE_PATTERN), F.substring(text, 1, 10).try_cast("date")
    )
    return (
        F.coalesce(parsed, F.try_to_date(text, fallback_format))
        if fallback_format
        else parsed
    )


def strict_cast(
    value: Column, source: DataType, target: DataType, label: str
) -> Column:
    """Cast a value, failing the job with an error that names ``label`` if the cast is invalid.

    Unlike a plain cast, fractional-to-integral conversion rounds instead of truncating: half away
    from zero for decimals, half to even for floating-point values.
    """
    if source == target:
        return value
    if isinstance(source, StringType) and isinstance(target, DateType):
        converted = parse_date(F.trim(value))
    elif isinstance(source, FractionalType) and isinstance(target, IntegralType):
        rounded = F.round(value) if isinstance(source, DecimalType) else F.bround(value)
        converted = rounded.try_cast(target)
    else:
        converted = value.try_cast(target)
    message = F.concat(
        F.lit(f"{label} holds a value that is no {target.simpleString()}: "),
        value.cast("string"),
    )
    return F.when(value.isNotNull(), F.coalesce(converted, F.raise_error(message)))
