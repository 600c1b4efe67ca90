"""Bronze-to-silver cleaning.

Cleaning is deliberately minimal: it drops rows without an id and leaves implausible values for the
data quality rules to flag.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showledger.functions.business import flag_to_boolean
from showledger.functions.casts import strict_cast
from showledger.model import PAYMENTS, USERS, VIEWING_LOGS, Entity
from showledger.toolkit.frames import filter_not_null
from showledger.toolkit.skew import lookup_join

VALID_AGE_RANGE = (0, 150)


@dataclass(frozen=True)
class Layout:
    """The optional columns to drop or rename in the silver tables."""

    dropped: tuple[str, ...]
    renamed: Mapping[str, str] = field(default_factory=dict)


STANDARD = Layout(dropped=("payment_method",))
COMPACT = Layout(
    ("payment_method", "completion_flag"), {"release_date": "release_year"}
)
BY_METHOD = Layout(
    ("payment_status", "completion_flag"), {"release_date": "release_year"}
)
LAYOUTS = {"standard": STANDARD, "compact": COMPACT, "by_method": BY_METHOD}
OPTIONAL_COLUMNS = frozenset(
    name
    for layout in LAYOUTS.values()
    for name in (*layout.dropped, *layout.renamed, *layout.renamed.values())
)


def has_valid_age() -> Column:
    return F.col("age").between(*VALID_AGE_RANGE)


def typed_column(df: DataFrame, entity: Entity, name: str) -> Column:
    """Cast a bronze column to its declared type. A value that can't be cast fails the job."""
    source_type = df.schema[name].dataType
    return strict_cast(
        F.col(name), source_type, entity.type_of(name), f"{entity.bronze_table}.{name}"
    )


def clean(entity: Entity, bronze: DataFrame, layout: Layout = STANDARD) -> DataFrame:
    """Transform an entity's bronze rows into silver rows. Supports streaming, except for users.

    Rows with a null id are dropped. Users are also filtered to valid ages and exact duplicates are
    removed, while distinct rows that share an id are kept. Payments drop ``user_id``, since revenue
    is attributed to the subscription's owner. Viewing logs get a ``completed`` column.
    """
    available_columns = [name for name in entity.columns if name in bronze.columns]
    df = filter_not_null(bronze, entity.id_column).select(
        *(typed_column(bronze, entity, name).alias(name) for name in available_columns)
    )
    if entity == USERS:
        df = df.filter(has_valid_age()).distinct()
    elif entity == PAYMENTS:
        df = df.drop("user_id")
    elif entity == VIEWING_LOGS:
        df = df.withColumn("completed", flag_to_boolean(F.col("completion_flag")))
    return df.drop(*layout.dropped).withColumnsRenamed(dict(layout.renamed))


def backfill_payment_users(payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Fill a null ``user_id`` in bronze payments when the subscription has exactly one owner.

    ``user_source`` records whether the id was ``given`` or ``filled``, or why it is still null: the
    subscription has multiple owners (``ambiguous``) or none (``unknown``). No rows are dropped or
    duplicated.
    """
    owners = (
        filter_not_null(subscriptions, "subscription_id", "user_id")
        .groupBy("subscription_id")
        .agg(
            F.min("user_id").alias("first_owner"), F.max("user_id").alias("last_owner")
        )
    )
    has_single_owner = F.col("first_owner") == F.col("last_owner")
    user_source = (
        F.when(F.col("user_id").isNotNull(), "given")
        .when(has_single_owner, "filled")
        .when(~has_single_owner, "ambiguous")
        .otherwise("unknown")
    )
    user_id = F.coalesce("user_id", F.when(has_single_owner, F.col("first_owner")))
    return (
        lookup_join(payments, owners, "subscription_id", "left")
        .withColumns({"user_id": user_id, "user_source": user_source})
        .drop("first_owner", "last_owner")
    )
