"""Data quality rules and the audit rows that record their violations.

A rule flags rows and never removes them: a negative payment is logged and still counts as revenue.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from showledger.functions.business import row_to_json
from showledger.model import (
    CONTENT,
    ENTITIES,
    PAYMENTS,
    SUBSCRIPTIONS,
    TEXT,
    TIMESTAMP,
    USERS,
    VIEWING_LOGS,
    Entity,
    Layer,
    build_schema,
)
from showledger.operators.cleaning import typed_column
from showledger.toolkit.frames import union_by_name
from showledger.toolkit.skew import lookup_join

AUDIT_SCHEMA = build_schema(
    table_name=TEXT,
    rule_name=TEXT,
    rejection_reason=TEXT,
    rejected_at=TIMESTAMP,
    row_data=TEXT,
)


@dataclass(frozen=True)
class Rule(ABC):
    """A check on one column of an entity. ``parents`` holds the silver tables it may reference."""

    entity: Entity
    name: str
    reason: str
    column: str

    @abstractmethod
    def mark(self, df: DataFrame, parents: Layer) -> DataFrame:
        """Return all rows with a non-null boolean ``flagged`` column marking violations."""

    @abstractmethod
    def violations(self, df: DataFrame, parents: Layer) -> DataFrame:
        """Return the rows that violate the rule, unchanged."""

    def audit(self, df: DataFrame, parents: Layer, rejected_at: Column) -> DataFrame:
        """Return one ``AUDIT_SCHEMA`` row per violation, with the offending row as JSON."""
        return self.violations(df, parents).select(
            F.lit(self.entity.silver_table).alias("table_name"),
            F.lit(self.name).alias("rule_name"),
            F.lit(self.reason).alias("rejection_reason"),
            rejected_at.alias("rejected_at"),
            row_to_json(df.columns).alias("row_data"),
        )


@dataclass(frozen=True)
class ValueRule(Rule):
    """Flags rows whose value matches the ``fails`` predicate. Null values pass."""

    fails: Callable[[Column], Column]

    def mark(self, df: DataFrame, parents: Layer) -> DataFrame:
        return df.withColumn("flagged", self._is_broken(df).eqNullSafe(True))

    def violations(self, df: DataFrame, parents: Layer) -> DataFrame:
        return df.filter(self._is_broken(df))

    def _is_broken(self, df: DataFrame) -> Column:
        return self.fails(typed_column(df, self.entity, self.column))


@dataclass(frozen=True)
class ForeignKeyRule(Rule):
    """Flags rows whose foreign key is null or has no matching id in ``parent``."""

    parent: Entity

    def mark(self, df: DataFrame, parents: Layer) -> DataFrame:
        parent_ids = self._parent_ids(parents).withColumn("flagged", F.lit(False))
        return lookup_join(df, parent_ids, self.column, "left").fillna(
            {"flagged": True}
        )

    def violations(self, df: DataFrame, parents: Layer) -> DataFrame:
        return lookup_join(df, self._parent_ids(parents), self.column, "left_anti")

    def _parent_ids(self, parents: Layer) -> DataFrame:
        join_key = F.col(self.parent.id_column).alias(self.column)
        return parents[self.parent].select(join_key).distinct()


# Rule names and reasons are written to the audit table verbatim.
AGE_RANGE_RULE = ValueRule(
    USERS,
    "age_range_check",
    "Age must be between 5 and 120",
    "age",
    lambda v: ~v.between(5, 120),
)
DURATION_RULE = ValueRule(
    CONTENT, "duration_check", "Duration must be > 0", "duration_min", lambda v: v <= 0
)
USER_FK_RULE = ForeignKeyRule(
    SUBSCRIPTIONS, "fk_user_check", "User does not exist", "user_id", parent=USERS
)
AMOUNT_RULE = ValueRule(
    PAYMENTS,
    "amount_check",
    "Payment amount cannot be negative",
    "amount",
    lambda v: v < 0,
)
WATCH_TIME_RULE = ValueRule(
    VIEWING_LOGS,
    "watch_time_check",
    "Watch time cannot be negative",
    "watch_time_m",
    lambda v: v < 0,
)
RULES = (AGE_RANGE_RULE, DURATION_RULE, USER_FK_RULE, AMOUNT_RULE, WATCH_TIME_RULE)

# Not part of the audit, but determines which payments are included in the revenue mart.
SUBSCRIPTION_FK_RULE = ForeignKeyRule(
    PAYMENTS,
    "fk_subscription_check",
    "Subscription does not exist",
    "subscription_id",
    parent=SUBSCRIPTIONS,
)


def audit(tables: Layer, parents: Layer, rejected_at: Column) -> DataFrame:
    """Return the audit rows for all rules that apply to the given bronze or silver tables."""
    return union_by_name(
        rule.audit(tables[rule.entity], parents, rejected_at)
        for rule in RULES
        if rule.entity in tables
    )


def extract_rejected_row_id() -> Column:
    """Extract the offending row's id from an audit row's JSON, as a string."""

    def extract_id(entity: Entity) -> Column:
        row = F.from_json("row_data", build_schema(**{entity.id_column: TEXT}))
        return F.when(F.col("table_name") == entity.silver_table, row[entity.id_column])

    return F.coalesce(*map(extract_id, ENTITIES)).alias("row_id")


def with_offending_values(audit_rows: DataFrame, rule: Rule) -> DataFrame:
    """Return one rule's audit rows, with the row id and checked value as typed columns."""
    fields = [rule.entity.schema[name] for name in (rule.entity.id_column, rule.column)]
    return (
        audit_rows.filter(F.col("rule_name") == rule.name)
        .withColumn("row", F.from_json("row_data", StructType(fields)))
        .select(*AUDIT_SCHEMA.fieldNames(), "row.*")
    )
