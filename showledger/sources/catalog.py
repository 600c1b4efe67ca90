"""DDL for registering warehouse tables in the Spark catalog as external Parquet tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import SparkSession

_OWNER_PROPERTY = "showledger.warehouse"
_VERSION_PROPERTY = "showledger.version"


class TableExistsError(RuntimeError):
    """Raised when creating a table whose name is already in use."""


@dataclass(frozen=True)
class TableDefinition:
    """A table's column names, SQL types, and table or partition locations."""

    columns: dict[str, str]
    location: str
    partition_column: str | None = None
    partitions: dict[str, str] = field(default_factory=dict)
    version: int = 1

    def updated(self, change: TableDefinition) -> TableDefinition:
        """Return the next version with ``change`` applied, preserving partitions it omits."""
        if change.partition_column != self.partition_column:
            raise ValueError(
                f"The partition column of {self.location} is {self.partition_column}"
            )
        partitions = self.partitions | change.partitions
        return replace(change, partitions=partitions, version=self.version + 1)


class Catalog:
    """Manages catalog entries for the warehouse at ``root``. Other entries are never modified."""

    def __init__(self, spark: SparkSession, root: str, prefix: str):
        self._spark = spark
        self._root = root
        self._prefix = prefix
        self._owner = uuid.uuid5(uuid.NAMESPACE_URL, root).hex

    def version_of(self, table: str) -> int | None:
        """Return the table's definition version in the catalog, or None if it is not registered."""
        name = self._prefix + table
        if not self._spark.catalog.tableExists(name):
            return None
        properties = dict(self._spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        if properties.get(_OWNER_PROPERTY) != self._owner:
            raise TableExistsError(
                f"{name} is in the catalog but is not part of {self._root}"
            )
        return int(properties[_VERSION_PROPERTY])

    def register(self, table: str, definition: TableDefinition) -> None:
        """Create or recreate a table entry, creating its namespace if needed. Data files are kept."""
        name = self._prefix + table
        namespace = table.partition(".")[0]
        self._spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self._prefix}{namespace} "
            f"LOCATION {_quote_sql_string(f'{self._root}/{namespace}')}"
        )
        if self.version_of(table):
            self._spark.sql(f"DROP TABLE {name}")
        columns = ", ".join(
            f"`{column}` {sql_type}" for column, sql_type in definition.columns.items()
        )
        partition_column = definition.partition_column
        self._spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet "
            + (
                f"PARTITIONED BY (`{partition_column}` string) "
                if partition_column
                else ""
            )
            + f"LOCATION {_quote_sql_string(definition.location)} {self._properties(definition)}"
        )
        self._point_partitions(name, definition, before={})

    def update(self, table: str, old: TableDefinition, new: TableDefinition) -> None:
        """Apply a new definition in place, or re-register the table if its columns changed."""
        name = self._prefix + table
        if list(old.columns.items()) != list(new.columns.items()):
            self.register(table, new)
            return
        self._spark.sql(f"ALTER TABLE {name} SET {self._properties(new)}")
        if new.partition_column:
            self._point_partitions(name, new, before=old.partitions)
        else:
            self._spark.sql(
                f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(new.location)}"
            )

    def _properties(self, definition: TableDefinition) -> str:
        return (
            f"TBLPROPERTIES ('{_OWNER_PROPERTY}' = '{self._owner}', "
            f"'{_VERSION_PROPERTY}' = '{definition.version}')"
        )

    def _point_partitions(
        self, name: str, new: TableDefinition, before: Mapping[str, str]
    ) -> None:
        add_clauses = []
        for value, location in new.partitions.items():
            partition_spec = (
                f"PARTITION (`{new.partition_column}` = {_quote_sql_string(value)})"
            )
            if value not in before:
                add_clauses.append(
                    f"{partition_spec} LOCATION {_quote_sql_string(location)}"
                )
            elif location != before[value]:
                self._spark.sql(
                    f"ALTER TABLE {name} {partition_spec} SET LOCATION {_quote_sql_string(location)}"
                )
        if add_clauses:
            self._spark.sql(f"ALTER TABLE {name} ADD {' '.join(add_clauses)}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
