"""Business rules shared by the cleaning jobs, marts and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from showledger.model import MONEY_TOTAL

# Reporting bands for adults up to 50, as (label, min age, max age). Bounds are inclusive.
AGE_BANDS = (("18_25", 18, 25), ("26_35", 26, 35), ("36_50", 36, 50))


def age_group(age: Column) -> Column:
    """Map an age to its reporting band. Unmatched ages, including null, default to ``50_plus``."""
    band = F.when(age < 18, "under_18")
    for label, min_age, max_age in AGE_BANDS:
        band = band.when(age.between(min_age, max_age), label)
    return band.otherwise("50_plus")


def flag_to_boolean(flag: Column) -> Column:
    """Map a leading y/Y to true, n/N to false and anything else to null. Input is not trimmed."""
    first_char = F.substring(flag, 1, 1)
    return F.when(first_char.isin("y", "Y"), True).when(
        first_char.isin("n", "N"), False
    )


def has_status(status: str) -> Column:
    """Check whether the trimmed, lowercased ``payment_status`` equals the lowercase ``status``."""
    return F.lower(F.trim("payment_status")) == status


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of monetary amounts, or null if there are no values."""
    return F.sum(amount).cast(MONEY_TOTAL)


def money_sum_or_zero(amount: Column | str) -> Column:
    return F.coalesce(money_sum(amount), F.lit(0).cast(MONEY_TOTAL))


def sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def row_to_json(columns: list[str]) -> Column:
    """Serialize the given columns as a JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
