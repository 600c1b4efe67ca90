"""Constant arrays and bit masks."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build a collection literal like ``lit``, but with one JVM call instead of one per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def string_array(values: Iterable[str]) -> Column:
    return typed_literal(list(values), "array<string>")


def index_sequence(end: int) -> Column:
    return F.sequence(F.lit(0), F.lit(end - 1))


def bit_mask(start_bit: Column, n_bits: int = 1) -> Column:
    """Return a 64-bit mask with ``n_bits`` consecutive bits set, from ``start_bit`` upwards."""
    return F.call_function("shiftleft", F.lit(2**n_bits - 1).cast("bigint"), start_bit)
