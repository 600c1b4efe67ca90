"""Row counts for warehouse tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from showledger.operators.profiling import row_counts
from showledger.sources.warehouse import Warehouse
from showledger.toolkit.checkpoints import checkpointed
from showledger.toolkit.sizing import session_settings

_V1_SOURCES_SETTING = "spark.sql.sources.useV1SourceList"
_AGGREGATE_PUSHDOWN_SETTING = "spark.sql.parquet.aggregatePushdown"


def read_row_counts(warehouse: Warehouse, tables: Iterable[str]) -> DataFrame:
    """Compute the tables' current ``row_counts`` from Parquet footer metadata."""
    spark = warehouse.spark
    # Only Spark's V2 reader supports aggregate pushdown, and it is never used for catalog tables.
    with session_settings(
        spark,
        {
            _V1_SOURCES_SETTING: spark.conf.get(_V1_SOURCES_SETTING).replace(
                "parquet", ""
            )
        },
    ):
        table_dfs = {table: warehouse.open_published(table) for table in tables}
    with session_settings(spark, {_AGGREGATE_PUSHDOWN_SETTING: "true"}):
        counts = checkpointed(row_counts(table_dfs))
    # The sum of footer counts is null for a table with no files.
    return counts.fillna({"row_count": 0})
