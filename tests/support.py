"""Helpers for building small test inputs and comparing results regardless of row order."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from showledger.model import ENTITIES, PAYMENTS
from showledger.queries.expected import prepend_dependency_ctes
from showledger.sources.landing import LANDING_SCHEMA, CsvFiles, from_landing_table
from showledger.sources.warehouse import Warehouse
from showledger.toolkit.skew import ROWS_PER_TASK_SETTING

SCHEMAS = {f"bronze_{e.name}": e.schema for e in ENTITIES}
SCHEMAS |= {"landing_files": LANDING_SCHEMA, "gateway_payments": PAYMENTS.schema}
DELIVERY_DATE = date(2025, 1, 1)
# Simulate large tables: disable automatic broadcast joins and split hot keys even with few rows.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    ROWS_PER_TASK_SETTING: "5",
}


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_dataset(output_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Append one Parquet file to each table of a dataset; omitted tables get a file with no rows."""
    for name, schema in SCHEMAS.items():
        table_dir = output_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), output_dir / "draft"
        )
        (output_dir / "draft").rename(part_path)
    return str(output_dir)


def write_files(output_dir: Path, files: Mapping[str, str | bytes]) -> str:
    for name, body in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(
            body.encode() if isinstance(body, str) else body
        )
    return str(output_dir)


def make_landing_rows(files: Iterable[tuple]) -> list[tuple]:
    """Build landing rows, numbered from 0, from (name, body) or (name, body, delivery_date) tuples."""
    return [
        (index, (*rest, DELIVERY_DATE)[0], name, datetime(2025, 1, 1), body)
        for index, (name, body, *rest) in enumerate(files)
    ]


def make_csv_files(
    spark: SparkSession, *files: tuple, records_per_block: int = 2
) -> CsvFiles:
    return from_landing_table(
        make_df(spark, LANDING_SCHEMA, make_landing_rows(files)), records_per_block
    )


def run_sql(
    dataset_dir: str, statement: str, from_deliveries: bool = False
) -> pa.Table:
    """Run a SELECT in DuckDB. It may reference the dataset's tables and the library's SQL files."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(dataset_dir) / f"{name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return conn.sql(
            prepend_dependency_ctes(statement, from_deliveries)
        ).to_arrow_table()


def sorted_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples, comparing floats last to tolerate floating-point noise."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(
            *(_column_values(name, result[name]) for name in result.column_names)
        )

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, result), key=sort_key)


def _column_values(name: str, column: pa.ChunkedArray) -> list:
    values = column.to_pylist()
    return [json.loads(text) for text in values] if name == "row_data" else values


def assert_same_rows(actual, expected) -> None:
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        approx_row = [
            pytest.approx(v, rel=1e-7) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert list(actual_row) == approx_row


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert [(c.name, c.type) for c in table.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert_same_rows(table, expected)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Simulate a process restart by reopening the same storage with no catalog entries."""
    return Warehouse(
        warehouse.spark, warehouse.root, prefix=f"r{uuid.uuid4().hex[:12]}_"
    )
