"""Schemas, source file names and table names for the five business entities."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)
WIDE_TOTAL = DecimalType(38, 0)

# Despite its name, this column holds a year number.
YEAR_COLUMNS = ("release_date",)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Entity:
    """A business entity. The first column is its ID, which may contain nulls or duplicates."""

    name: str
    schema: StructType = field(compare=False, repr=False)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def id_column(self) -> str:
        return self.columns[0]

    @property
    def lenient_columns(self) -> list[str]:
        """Date and year columns: required in source files, but invalid values load as null."""
        return [
            c.name for c in self.schema if c.dataType == DATE or c.name in YEAR_COLUMNS
        ]

    @property
    def file_name(self) -> str:
        return f"{self.name}_raw.csv"

    @property
    def bronze_table(self) -> str:
        return f"bronze.{self.name}"

    @property
    def silver_table(self) -> str:
        return f"silver.{self.name}"

    def type_of(self, column: str) -> DataType:
        return self.schema[column].dataType


USERS = Entity(
    "users",
    build_schema(
        user_id=TEXT, signup_date=DATE, country=TEXT, age=INT, device_type=TEXT
    ),
)
CONTENT = Entity(
    "content",
    build_schema(
        content_id=TEXT,
        content_type=TEXT,
        genre=TEXT,
        release_date=BIGINT,
        duration_min=INT,
    ),
)
SUBSCRIPTIONS = Entity(
    "subscriptions",
    build_schema(
        subscription_id=BIGINT,
        user_id=TEXT,
        plan=TEXT,
        start_date=DATE,
        end_date=DATE,
        status=TEXT,
    ),
)
PAYMENTS = Entity(
    "payments",
    build_schema(
        payment_id=BIGINT,
        subscription_id=BIGINT,
        amount=MONEY,
        payment_date=DATE,
        payment_status=TEXT,
        payment_method=TEXT,
        user_id=TEXT,
    ),
)
VIEWING_LOGS = Entity(
    "viewing_logs",
    build_schema(
        log_id=BIGINT,
        user_id=TEXT,
        content_id=TEXT,
        genre=TEXT,
        watch_time_m=INT,
        date=DATE,
        completion_flag=TEXT,
    ),
)

# In load order: each entity comes after the entities it references.
ENTITIES = (USERS, CONTENT, SUBSCRIPTIONS, PAYMENTS, VIEWING_LOGS)

# The tables of one layer, bronze or silver.
Layer = Mapping[Entity, DataFrame]


def column_types(entities: Iterable[Entity]) -> dict[str, DataType]:
    """Map column names to types across entities. Columns with the same name must share a type."""
    return {
        column.name: column.dataType for entity in entities for column in entity.schema
    }
