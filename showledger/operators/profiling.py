"""Data quality reports per layer: row counts, referential integrity, duplicates, column stats."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from showledger.functions.business import safe_divide, sum_or_zero
from showledger.model import (
    CONTENT,
    PAYMENTS,
    SUBSCRIPTIONS,
    USERS,
    VIEWING_LOGS,
    Entity,
    Layer,
)
from showledger.operators.cleaning import clean, has_valid_age
from showledger.operators.marts import count_by_columns
from showledger.operators.rules import RULES
from showledger.toolkit.checkpoints import checkpointed
from showledger.toolkit.frames import filter_not_null, union_by_name
from showledger.toolkit.sizing import limit_task_size


@dataclass(frozen=True)
class ForeignKey:
    """A column of ``child`` that references the id column of the same name in ``parent``."""

    child: Entity
    parent: Entity

    @property
    def name(self) -> str:
        return f"{self.child.name}.{self.parent.id_column}"


FOREIGN_KEYS = (
    ForeignKey(SUBSCRIPTIONS, USERS),
    ForeignKey(PAYMENTS, USERS),
    ForeignKey(VIEWING_LOGS, USERS),
    ForeignKey(PAYMENTS, SUBSCRIPTIONS),
    ForeignKey(VIEWING_LOGS, CONTENT),
)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, including empty ones."""
    return union_by_name(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def summarize_silver_layer(silver: Layer, audit_rows: DataFrame) -> DataFrame:
    """Count rows, distinct ids and flagged rows per silver table, including empty tables."""
    table_counts = [
        silver[rule.entity].agg(
            F.lit(rule.entity.silver_table).alias("table_name"),
            F.lit(rule.name).alias("rule_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(rule.entity.id_column).alias("distinct_ids"),
        )
        for rule in RULES
        if rule.entity in silver
    ]
    flagged = audit_rows.select(
        "table_name", "rule_name", F.lit(1).alias("flagged_rows")
    )
    measures = ("row_count", "distinct_ids", "flagged_rows")
    return (
        union_by_name([*table_counts, flagged])
        .groupBy("table_name", "rule_name")
        .agg(*(sum_or_zero(name).alias(name) for name in measures))
    )


def count_row_outcomes(bronze: Layer) -> DataFrame:
    """Count bronze rows per table and outcome: dropped (by reason), flagged by a rule, or clean."""
    parents = {USERS: clean(USERS, bronze[USERS])}
    retained_outcome = F.when(F.col("flagged"), "flagged").otherwise("clean")
    outcome_dfs = []
    for rule in RULES:
        entity, df = rule.entity, bronze[rule.entity]
        drop_reason = F.when(F.col(entity.id_column).isNull(), "null_id")
        if entity == USERS:
            outcomes = _user_outcomes(drop_reason, retained_outcome)
            df = count_by_columns(df, *entity.columns)
        else:
            outcomes = F.array(
                _outcome_struct(drop_reason.otherwise(retained_outcome), F.lit(1))
            )
            df = df.select(entity.id_column, rule.column)
        table_name = F.lit(entity.name).alias("table_name")
        outcome_dfs.append(
            rule.mark(df, parents).select(table_name, F.inline(outcomes))
        )
    table_row_count = F.sum("row_count").over(Window.partitionBy("table_name"))
    return (
        union_by_name(outcome_dfs)
        .filter(F.col("rows") > 0)
        .groupBy("table_name", "outcome")
        .agg(F.sum("rows").alias("row_count"))
        .withColumn("share", safe_divide(F.col("row_count"), table_row_count))
    )


def _outcome_struct(outcome: Column, row_count: Column) -> Column:
    return F.struct(outcome.alias("outcome"), row_count.cast("bigint").alias("rows"))


def _user_outcomes(drop_reason: Column, retained_outcome: Column) -> Column:
    """Return the outcome counts for a group of identical user rows.

    If a drop reason applies, it covers the whole group. Otherwise one row is retained and the
    rest count as duplicates.
    """
    drop_reason = drop_reason.when(F.col("age").isNull(), "null_age").when(
        ~has_valid_age(), "impossible_age"
    )
    return F.array(
        _outcome_struct(drop_reason.otherwise(retained_outcome), F.lit(1)),
        _outcome_struct(drop_reason.otherwise("copy"), F.col("copies") - 1),
    )


def count_orphan_references(bronze: Layer) -> DataFrame:
    """Count cleaned rows with a null or unmatched key for each of ``FOREIGN_KEYS``.

    Reads from bronze because silver payments no longer have a ``user_id`` column.
    """
    reports = []
    for foreign_key in FOREIGN_KEYS:
        column = foreign_key.parent.id_column
        key, row_count = F.col(column), F.col("copies")
        child_df = filter_not_null(
            bronze[foreign_key.child], foreign_key.child.id_column
        )
        parent_df = clean(foreign_key.parent, bronze[foreign_key.parent])
        key_dfs = [
            child_df.select(
                column, F.lit(1).alias("copies"), F.lit(False).alias("known")
            ),
            parent_df.select(
                column, F.lit(0).alias("copies"), F.lit(True).alias("known")
            ),
        ]
        is_orphan = key.isNotNull() & ~F.col("known")
        reports.append(
            union_by_name(key_dfs)
            .groupBy(column)
            .agg(F.sum(row_count).alias("copies"), F.bool_or("known").alias("known"))
            .agg(
                F.lit(foreign_key.name).alias("reference_name"),
                sum_or_zero(row_count).alias("child_rows"),
                sum_or_zero(F.when(key.isNull(), row_count)).alias("null_rows"),
                sum_or_zero(F.when(is_orphan, row_count)).alias("orphan_rows"),
                F.count_if(is_orphan).alias("orphan_keys"),
            )
        )
    return union_by_name(reports)


def find_duplicate_keys(tables: Layer) -> DataFrame:
    """Find ids that appear in multiple rows. ``distinct_rows`` is 1 for exact duplicates."""
    return union_by_name(
        count_by_columns(filter_not_null(df, entity.id_column), *df.columns)
        .groupBy(entity.id_column)
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter(F.col("row_count") > 1)
        .select(
            F.lit(entity.name).alias("table_name"),
            F.col(entity.id_column).cast("string").alias("row_id"),
            "row_count",
            "distinct_rows",
        )
        for entity, df in tables.items()
    )


def profile_columns(tables: Layer) -> DataFrame:
    """Compute row, null and exact distinct counts and min/max per column, in one scan per table.

    All columns are unpivoted into one aggregation, with one value column per data type so that
    min and max use native ordering before the cast to string. Tasks hold their distinct values in
    memory, so the profile is computed eagerly under ``limit_task_size``.
    """
    fields = [(entity, field) for entity, df in tables.items() for field in df.schema]
    types = list(dict.fromkeys(field.dataType for _, field in fields))
    value_columns = [f"slot_{i}" for i in range(len(types))]

    def build_value_struct(column_index: int, name: str, data_type: DataType) -> Column:
        values = (F.col(name) if t == data_type else F.lit(None).cast(t) for t in types)
        return F.struct(
            F.lit(column_index).alias("number"),
            *map(Column.alias, values, value_columns),
        )

    def unpivot_columns(entity: Entity) -> Column:
        structs = [
            build_value_struct(i, f.name, f.dataType)
            for i, (e, f) in enumerate(fields)
            if e == entity
        ]
        return F.inline(F.array(*structs))

    unpivoted = union_by_name(
        df.select(unpivot_columns(entity)) for entity, df in tables.items()
    )
    is_null = F.coalesce(
        *(F.when(F.col(c).isNotNull(), False) for c in value_columns), F.lit(True)
    )
    profile = (
        count_by_columns(unpivoted, "number", *value_columns)
        .groupBy("number")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(F.when(is_null, F.col("copies"))).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.coalesce(*(F.min(c).cast("string") for c in value_columns)).alias(
                "min_value"
            ),
            F.coalesce(*(F.max(c).cast("string") for c in value_columns)).alias(
                "max_value"
            ),
        )
    )
    column_labels = [
        F.struct(
            F.lit(entity.name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
        )
        for entity, field in fields
    ]
    labeled_profile = (
        unpivoted.sparkSession.range(1)
        .select(F.posexplode(F.array(*column_labels)).alias("number", "name"))
        .join(profile, "number", "left")
        .select("name.*", *profile.columns[1:])
        .fillna(0)
    )
    with limit_task_size(unpivoted):
        return checkpointed(labeled_profile)


def count_genre_mismatches(viewing_logs: DataFrame, content: DataFrame) -> DataFrame:
    """Count views whose logged genre matches none of the title's catalog genres, per genre pair."""
    catalog = content.select(
        "content_id", F.col("genre").alias("catalog_genre")
    ).distinct()
    view_totals = viewing_logs.groupBy(
        F.col("content_id").alias("logged_id"), F.col("genre").alias("logged_genre")
    ).agg(F.count("*").alias("views"), F.sum("watch_time_m").alias("minutes"))
    same_title = F.col("logged_id") == F.col("content_id")
    same_genre = F.col("logged_genre").eqNullSafe(F.col("catalog_genre"))
    return (
        view_totals.join(catalog, same_title & same_genre, "left_anti")
        .join(catalog, same_title)
        .groupBy("catalog_genre", "logged_genre")
        .agg(
            F.sum("views").alias("view_count"),
            F.count("*").alias("title_count"),
            sum_or_zero("minutes").alias("watch_minutes"),
        )
    )
