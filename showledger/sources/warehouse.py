"""Parquet tables in the Spark catalog that can be replaced without risking data loss.

Overwriting a Parquet table truncates it first, so a job that fails midway loses the old rows. Here
new rows are written to a new directory, a *snapshot*, which is *published* only once complete by
pointing the catalog at it. Readers never see partial writes, data is written once, and several
tables can be staged before any of them changes. Only ``discard_replaced`` deletes data.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from showledger.functions.casts import strict_cast
from showledger.sources.catalog import Catalog, TableDefinition, TableExistsError
from showledger.toolkit.checkpoints import get_checkpoint_dir
from showledger.toolkit.filesystem import FileSystem

_TABLE_NAME_PATTERN = re.compile(r"[a-z]\w*\.[a-z]\w*", re.ASCII)
_SNAPSHOT_PREFIX = "snapshot-"


@dataclass(frozen=True)
class Snapshot:
    """A fully written directory of Parquet files and its read schema."""

    location: str
    schema: StructType


class Warehouse:
    """Manages the tables under one root directory, named ``namespace.table``.

    ``prefix`` is prepended to each namespace in the catalog, so that several warehouses can share
    a session. Each table definition change is also logged alongside the data, which lets a session
    without a persistent metastore discover tables from earlier sessions. A table must have
    only one writer process at a time.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self._files = FileSystem(spark, root)
        self.spark = spark
        self.root = self._files.qualified(root)
        self.prefix = prefix
        self._catalog = Catalog(spark, self.root, prefix)
        self._known: dict[str, TableDefinition] = {}
        self._locks = defaultdict(threading.RLock)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared checkpoint directory."""
        name = f"w{uuid.uuid4().hex[:16]}"
        return cls(spark, f"{get_checkpoint_dir(spark)}/{name}", prefix=f"{name}_")

    def catalog_name(self, table: str) -> str:
        """Return the validated, prefixed table name for use in SQL."""
        name = self.prefix + table
        if not _TABLE_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"Expected a name like 'silver.users', got {name!r}")
        return name

    def folder(self, table: str) -> str:
        validated_name = self.catalog_name(table).removeprefix(self.prefix)
        return f"{self.root}/{validated_name.replace('.', '/')}"

    def location(self, table: str) -> str:
        """Return the current data location of an unpartitioned table."""
        return self._required(table).location

    def exists(self, table: str) -> bool:
        return self._definition(table) is not None

    def read(self, table: str) -> DataFrame:
        self._required(table)
        return self.spark.table(self.catalog_name(table))

    def open(self, snapshot: Snapshot) -> DataFrame:
        """Read a snapshot, whether or not it has been published."""
        return self.spark.read.schema(snapshot.schema).parquet(snapshot.location)

    def open_published(self, table: str) -> DataFrame:
        """Read a table's currently published snapshots, excluding its partition column."""
        definition = self._required(table)
        schema = StructType(
            [
                field
                for field in self.read(table).schema
                if field.name in definition.columns
            ]
        )
        locations = (
            definition.partitions.values()
            if definition.partition_column
            else [definition.location]
        )
        return self.spark.read.schema(schema).parquet(*locations)

    def stage(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Snapshot:
        """Write a DataFrame to a new snapshot of the table without publishing it."""
        snapshot = self._new_snapshot(table, df.schema)
        df.write.parquet(snapshot.location, partitionBy=list(partition_by))
        return snapshot

    def stage_empty(self, table: str, schema: StructType) -> Snapshot:
        """Create an empty snapshot without running a Spark job."""
        snapshot = self._new_snapshot(table, schema)
        self._files.add_folder(snapshot.location)
        return snapshot

    def split(self, snapshot: Snapshot, column: str) -> dict[str, Snapshot]:
        """Split a snapshot into one snapshot per value of its top-level partition column."""
        schema = StructType(
            [field for field in snapshot.schema if field.name != column]
        )
        return {
            name.removeprefix(f"{column}="): Snapshot(
                f"{snapshot.location}/{name}", schema
            )
            for name in self._files.names_in(snapshot.location)
            if name.startswith(f"{column}=")
        }

    def publish(self, table: str, snapshot: Snapshot) -> None:
        """Point the table at a snapshot, creating the namespace and table if needed."""
        self._define(
            table, TableDefinition(_sql_types(snapshot.schema), snapshot.location)
        )

    def publish_partitions(
        self, table: str, column: str, partitions: Mapping[str, Snapshot]
    ) -> None:
        """Add or replace one or more partitions of a table partitioned by the string ``column``.

        Republishing a partition value replaces its rows, which makes batch retries idempotent.
        """
        columns = _sql_types(next(iter(partitions.values())).schema)
        locations = {value: snapshot.location for value, snapshot in partitions.items()}
        self._define(
            table, TableDefinition(columns, self.folder(table), column, locations)
        )

    def ensure(
        self, table: str, schema: StructType, partition_column: str | None = None
    ) -> None:
        """Create the namespace and an empty table if they do not exist."""
        with self._locks[table]:
            if self.exists(table):
                return
            if partition_column:
                definition = TableDefinition(
                    _sql_types(schema), self.folder(table), partition_column
                )
                self._define(table, definition)
            else:
                self.publish(table, self.stage_empty(table, schema))

    def create(self, table: str, df: DataFrame) -> DataFrame:
        """Save a DataFrame as a new table, raising ``TableExistsError`` if it already exists."""
        if self.exists(table):
            raise TableExistsError(f"Table {table} already exists in {self.root}")
        return self.replace(table, df)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Create or replace a table from a DataFrame and return the stored rows.

        ``df`` may be derived from the table itself. If the job fails, the old rows are preserved.
        """
        self.publish(table, self.stage(table, df))
        return self.read(table)

    def reload(self, table: str, df: DataFrame) -> DataFrame:
        """Replace the rows of an existing table and keep its schema; see ``conform_to_schema``."""
        return self.replace(table, conform_to_schema(df, self.read(table).schema))

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to an existing unpartitioned table; see ``conform_to_schema``."""
        conform_to_schema(df, self.read(table).schema).write.insertInto(
            self.catalog_name(table)
        )

    def add_column_if_missing(
        self, table: str, column: str, data_type: DataType
    ) -> None:
        """Append a column if it is missing. No files are rewritten; it is null for existing rows."""
        definition = self._required(table)
        if column not in definition.columns:
            columns = definition.columns | {column: data_type.simpleString()}
            self._define(
                table,
                TableDefinition(
                    columns, definition.location, definition.partition_column
                ),
            )

    def unused_folders(self) -> list[str]:
        """List unreferenced snapshot directories: replaced, orphaned, or still being written."""
        list_dir = self._files.names_in
        candidates = (
            f"{ns}.{name}"
            for ns in list_dir(self.root)
            for name in list_dir(f"{self.root}/{ns}")
        )
        tables = list(filter(_TABLE_NAME_PATTERN.fullmatch, candidates))
        definitions = filter(None, map(self._definition, tables))
        locations = [
            path for d in definitions for path in (d.location, *d.partitions.values())
        ]
        referenced_names = {
            name for location in locations for name in location.split("/")
        }
        return [
            f"{self.folder(table)}/{name}"
            for table in tables
            for name in list_dir(self.folder(table))
            if name.startswith(_SNAPSHOT_PREFIX) and name not in referenced_names
        ]

    def discard_replaced(self) -> list[str]:
        """Delete the ``unused_folders`` written by this instance and return the remaining ones."""
        unused_locations = set(self.unused_folders())
        self._files.discard_own(
            is_needed=lambda location: location not in unused_locations
        )
        return self.unused_folders()

    def _new_snapshot(self, table: str, schema: StructType) -> Snapshot:
        location = self._files.new_location(f"{self.folder(table)}/{_SNAPSHOT_PREFIX}")
        return Snapshot(location, schema)

    def _note_after(self, table: str, definition: TableDefinition | None) -> str:
        version = definition.version + 1 if definition else 1
        return f"{self.folder(table)}/_definitions/{version}.json"

    def _required(self, table: str) -> TableDefinition:
        definition = self._definition(table)
        if definition is None:
            raise LookupError(f"There is no table {table} in {self.root}")
        return definition

    def _definition(self, table: str) -> TableDefinition | None:
        """Return a table's current definition, syncing the catalog with any external changes."""
        with self._locks[table]:
            cached = current = self._known.get(table)
            while self._files.exists(log_path := self._note_after(table, current)):
                change = TableDefinition(**json.loads(self._files.read_text(log_path)))
                current = current.updated(change) if current else change
            if current is not cached:
                if self._catalog.version_of(table) != current.version:
                    self._catalog.register(table, current)
                self._known[table] = current
            return current

    def _define(self, table: str, change: TableDefinition) -> None:
        with self._locks[table]:
            old = self._definition(table)
            new = old.updated(change) if old else change
            self._known.pop(table, None)
            if old:
                self._catalog.update(table, old, new)
            else:
                self._catalog.register(table, new)
            self._files.add_file(
                self._note_after(table, old), json.dumps(asdict(change))
            )
            self._known[table] = new


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Match columns to a schema by name and cast them strictly.

    Missing columns are filled with null, and unknown columns raise ``ValueError``.
    """
    unknown_columns = [name for name in df.columns if name not in schema.fieldNames()]
    if unknown_columns:
        raise ValueError(f"The table has no column {', '.join(unknown_columns)}")

    def conform_column(field: StructField) -> Column:
        if field.name not in df.columns:
            return F.lit(None).cast(field.dataType)
        source_type = df.schema[field.name].dataType
        return strict_cast(F.col(field.name), source_type, field.dataType, field.name)

    return df.select(*(conform_column(field).alias(field.name) for field in schema))


def _sql_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
